"""Preparation profiles: record layouts plus validate, groupBy and mapToAvro actions.

A profile is held in two small tables (one row per layout field, one row per action) so that
its checks run as ordinary DataFrame queries. A YAML profile is loaded into the same two
tables. The driver reads the distinct rows of one profile to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyweave.functions.numbers import SUPPORTED_TYPES
from tallyweave.sources import files

ACTION_TYPES = ("validate", "groupBy", "mapToAvro")
BUILTIN_CONSTRAINTS = ("NonNullConstraint", "PositiveConstraint")

LAYOUT_SCHEMA = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("field_type", T.StringType()),
])

ACTION_SCHEMA = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("action_no", T.IntegerType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("constraint_name", T.StringType()),
    T.StructField("record_types", T.ArrayType(T.StringType())),
    T.StructField("grouping_key", T.StringType()),
    T.StructField("result_name", T.StringType()),
    T.StructField("source_layout", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("mapping", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("source", T.StringType()),
    ]))),
])


@dataclass(frozen=True)
class Rule:
    action_no: int
    record_type: str
    field: str
    constraint: str  # last dotted segment of the constraint name


@dataclass(frozen=True)
class Grouping:
    action_no: int
    record_types: tuple[str, ...]
    key: str
    result_name: str


@dataclass(frozen=True)
class MappingEntry:
    field: str
    entity: str  # struct name: the prefix with its first letter upper-cased
    layout: str  # layout the field's type comes from: the prefix upper-cased


@dataclass(frozen=True)
class Mapping:
    action_no: int
    source_layout: str
    target_name: str
    entries: tuple[MappingEntry, ...]


@dataclass(frozen=True)
class Profile:
    profile_id: str
    layouts: dict  # layout name -> tuple of (field, type) in position order
    rules: tuple[Rule, ...]
    groupings: tuple[Grouping, ...]
    mappings: tuple[Mapping, ...]

    def field_type(self, layout: str, field: str) -> str | None:
        for name, ftype in self.layouts.get(layout, ()):
            if name == field:
                return ftype
        return None

    def field_names(self, layout: str) -> list[str]:
        return [name for name, _ in self.layouts.get(layout, ())]


def constraint_short_name(name: str | None) -> str | None:
    return None if name is None else name.rsplit(".", 1)[-1]


def mapping_entry(field: str, source: str) -> MappingEntry:
    prefix = source.split(".", 1)[0]
    return MappingEntry(field=field, entity=prefix[:1].upper() + prefix[1:], layout=prefix.upper())


def load_profile(layouts: DataFrame, actions: DataFrame, profile_id: str, constraints=(),
                 strict: bool = True) -> Profile:
    """Build the driver-side profile of ``profile_id`` from its layout and action tables.

    Repeated rows (copies) are ignored. ``constraints`` names user-written constraints the
    profile may use beside the built-in ones. With ``strict`` (the default, used by jobs),
    raises ``ValueError`` if the profile has problems that would make a run wrong or
    impossible (see :func:`profile_check`); otherwise such actions are loaded as they are and
    a rule naming no layout applies to no record.
    """
    problems = []
    if strict:
        problems = profile_check(layouts, actions, constraints).filter(F.col("profile_id") == profile_id).collect()
    if problems:
        listed = ", ".join(f"action {r.action_no}: {r.problem}" for r in problems)
        raise ValueError(f"profile {profile_id!r} cannot run: {listed}")
    lrows = (layouts.filter(F.col("profile_id") == profile_id)
             .select("layout", "position", "field", "field_type").distinct().collect())
    arows = actions.filter(F.col("profile_id") == profile_id).dropDuplicates(["action_no"]).collect()
    if not lrows and not arows:
        raise ValueError(f"no profile named {profile_id!r}")
    by_layout: dict[str, list] = {}
    for r in sorted(lrows, key=lambda r: (r.layout, r.position)):
        by_layout.setdefault(r.layout, []).append((r.field, r.field_type))
    rules, groupings, mappings = [], [], []
    for a in sorted(arows, key=lambda r: r.action_no):
        if a.action_type == "validate":
            rules.append(Rule(a.action_no, a.record_type, a.field, constraint_short_name(a.constraint_name)))
        elif a.action_type == "groupBy":
            groupings.append(Grouping(a.action_no, tuple(a.record_types), a.grouping_key, a.result_name))
        elif a.action_type == "mapToAvro":
            entries = tuple(mapping_entry(m["field"], m["source"]) for m in a.mapping)
            mappings.append(Mapping(a.action_no, a.source_layout, a.target_name, entries))
    return Profile(profile_id, {k: tuple(v) for k, v in by_layout.items()},
                   tuple(rules), tuple(groupings), tuple(mappings))


def profile_tables_from_yaml(spark: SparkSession, path: str, profile_id: str = "main"):
    """Read a YAML profile (``layouts`` and ``actions``) into the two profile tables."""
    import yaml

    text = files.read_text_file(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    doc = yaml.safe_load(text) or {}
    layout_rows = []
    for layout, fields in (doc.get("layouts") or {}).items():
        for pos, (field, ftype) in enumerate((fields or {}).items(), start=1):
            layout_rows.append((profile_id, layout, pos, field, str(ftype)))
    action_rows = []
    for no, a in enumerate(doc.get("actions") or [], start=1):
        mapping = a.get("mapping")
        if isinstance(mapping, dict):
            mapping = [{"field": k, "source": v} for k, v in mapping.items()]
        action_rows.append((profile_id, no, a.get("type"), a.get("recordType"), a.get("field"),
                            a.get("constraint"), a.get("recordTypes"), a.get("groupingKey"),
                            a.get("resultRecordName"), a.get("sourceLayout"), a.get("targetSchema"),
                            mapping))
    return (spark.createDataFrame(layout_rows, LAYOUT_SCHEMA),
            spark.createDataFrame(action_rows, ACTION_SCHEMA))


def profile_check(layouts: DataFrame, actions: DataFrame, constraints=()) -> DataFrame:
    """Every problem of every profile that would make a run wrong or impossible.

    One row per (profile_id, action_no, problem); problem is one of ``unknown_action``,
    ``unknown_constraint``, ``unknown_layout``, ``unknown_field``, ``unsupported_type``,
    ``duplicate_mapping``. A clean profile gives no rows. ``constraints`` names user-written
    constraints that are known beside the built-in ones.
    """
    known_constraints = tuple(BUILTIN_CONSTRAINTS) + tuple(constraints)
    lay = layouts.select("profile_id", "layout", "field", "field_type").distinct()
    lay_names = lay.select("profile_id", "layout").distinct()
    act = actions.dropDuplicates(["profile_id", "action_no"])

    def problem(df: DataFrame, name: str) -> DataFrame:
        return df.select("profile_id", "action_no", F.lit(name).alias("problem"))

    unknown_action = problem(act.filter(~F.coalesce(F.col("action_type").isin(*ACTION_TYPES), F.lit(False))),
                             "unknown_action")
    validates = act.filter(F.col("action_type") == "validate")
    short = F.element_at(F.split(F.col("constraint_name"), r"\."), -1)
    unknown_constraint = problem(
        validates.filter(~F.coalesce(short.isin(*known_constraints), F.lit(False))), "unknown_constraint")

    groupings = act.filter(F.col("action_type") == "groupBy")
    mappings = act.filter(F.col("action_type") == "mapToAvro")
    entries = mappings.select("profile_id", "action_no", "source_layout",
                              F.explode_outer("mapping").alias("m")).select(
        "profile_id", "action_no", "source_layout", F.col("m.field").alias("field"),
        F.upper(F.substring_index(F.col("m.source"), ".", 1)).alias("layout"))

    layout_refs = (validates.select("profile_id", "action_no", F.col("record_type").alias("layout"))
                   .unionByName(groupings.select("profile_id", "action_no",
                                                 F.explode_outer("record_types").alias("layout")))
                   .unionByName(mappings.select("profile_id", "action_no",
                                                F.col("source_layout").alias("layout")))
                   .unionByName(entries.filter(F.col("field").isNotNull())
                                .select("profile_id", "action_no", "layout")))
    unknown_layout = problem(layout_refs.join(lay_names, ["profile_id", "layout"], "left_anti"),
                             "unknown_layout")

    field_refs = (validates.select("profile_id", "action_no", F.col("record_type").alias("layout"), "field")
                  .unionByName(groupings.select("profile_id", "action_no",
                                                F.explode("record_types").alias("layout"),
                                                F.col("grouping_key").alias("field"))))
    unknown_field = problem(
        field_refs.join(lay_names, ["profile_id", "layout"], "left_semi")
        .join(lay.select("profile_id", "layout", "field"), ["profile_id", "layout", "field"], "left_anti"),
        "unknown_field")

    unsupported = problem(
        entries.join(lay, ["profile_id", "layout", "field"], "inner")
        .filter(~F.col("field_type").isin(*SUPPORTED_TYPES)), "unsupported_type")

    first_mapping = F.min("action_no").over(Window.partitionBy("profile_id", "source_layout"))
    duplicate = problem(mappings.withColumn("_first", first_mapping)
                        .filter(F.col("action_no") > F.col("_first")), "duplicate_mapping")

    return (unknown_action.unionByName(unknown_constraint).unionByName(unknown_layout)
            .unionByName(unknown_field).unionByName(unsupported).unionByName(duplicate)
            .distinct())
