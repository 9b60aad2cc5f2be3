"""Record preparation: validate tagged records, merge them by key, type and nest them.

Records have the columns ``recordType``, ``fields`` (map of field name to text) and ``raw``
(the line as read), usually with ``line_id``. A profile (see ``sources.profile``) supplies
layouts, rules, groupings and mappings; it becomes column expressions on the driver.

Scale notes. The merge is not a join: it groups records of several types by one key and
keeps keys with exactly as many records as types. All groupings that share a key field run
in one aggregation with one shuffle; every aggregate in it is bounded (counts and per-field
``min_by``), so a hot key (a house account present in every extract) is pre-aggregated on the
map side and never collected into a list. Only :func:`cogroup_exact`, whose output is the
list itself, collects, and it does so after keys of the wrong size have been removed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping as MappingABC
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.numbers import (FLOAT_TYPES, INTEGER_TYPES, NUMERIC_TYPES, is_positive_decimal,
                                          parse_boolean, parse_float, parse_integer)
from tallyweave.sources.profile import Grouping, Mapping, Profile, Rule

# A constraint turns (fields map column, rule, profile) into a pass condition for records of
# the rule's type. Null counts as a failure.
Constraint = Callable[[Column, Rule, Profile], Column]


def field(name: str, fields: Column | None = None) -> Column:
    """Text of one field of the ``fields`` map; null when absent."""
    return (fields if fields is not None else F.col("fields")).getItem(name)


# --------------------------------------------------------------------------- validation

def non_null(fields: Column, rule: Rule, profile: Profile) -> Column:
    """Present, not empty and not the lower-case text ``null`` ('NULL' is a value)."""
    v = field(rule.field, fields)
    return v.isNotNull() & ~v.isin("", "null")


def positive(fields: Column, rule: Rule, profile: Profile) -> Column:
    """Declared numeric in the layout and a decimal number strictly above zero."""
    if profile.field_type(rule.record_type, rule.field) not in NUMERIC_TYPES:
        return F.lit(False)
    return is_positive_decimal(field(rule.field, fields))


BUILTIN_CONSTRAINTS: dict[str, Constraint] = {
    "NonNullConstraint": non_null,
    "PositiveConstraint": positive,
}


def rule_passes(rule: Rule, profile: Profile, constraints: MappingABC[str, Constraint] | None = None) -> Column:
    """Pass condition of one rule: true for records of other types."""
    if rule.record_type is None:
        return F.lit(True)
    known = {**BUILTIN_CONSTRAINTS, **(constraints or {})}
    if rule.constraint not in known:
        raise ValueError(f"unknown constraint {rule.constraint!r} in action {rule.action_no}")
    check = known[rule.constraint](F.col("fields"), rule, profile)
    return (F.col("recordType") != F.lit(rule.record_type)) | F.coalesce(check, F.lit(False))


def record_passes(profile: Profile, constraints: MappingABC[str, Constraint] | None = None) -> Column:
    """True when every rule that applies to the record passes; types without rules pass."""
    conds = [rule_passes(r, profile, constraints) for r in profile.rules]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def filter_record_types(records: DataFrame, types) -> DataFrame:
    return records.filter(F.col("recordType").isin(*types))


def check_non_null(records: DataFrame, record_type: str, field_name: str) -> DataFrame:
    rule = Rule(0, record_type, field_name, "NonNullConstraint")
    return records.filter(rule_passes(rule, Profile("", {}, (), (), ())))


def check_positive(records: DataFrame, profile: Profile, record_type: str, field_name: str) -> DataFrame:
    return records.filter(rule_passes(Rule(0, record_type, field_name, "PositiveConstraint"), profile))


def validate_records(records: DataFrame, profile: Profile,
                     constraints: MappingABC[str, Constraint] | None = None) -> DataFrame:
    """Keep records that pass every rule of their type; failures vanish silently."""
    return records.filter(record_passes(profile, constraints))


def validation_rule_report(records: DataFrame, profile: Profile,
                           constraints: MappingABC[str, Constraint] | None = None) -> DataFrame:
    """Per rule: records of its type checked, and those the rule alone rejects.

    One global aggregation over all rules (partial per task, tiny final state), then one row
    per rule.
    """
    aggs = []
    for r in profile.rules:
        applies = F.col("recordType") == F.lit(r.record_type)
        aggs.append(F.count_if(applies).alias(f"c{r.action_no}"))
        aggs.append(F.count_if(applies & ~rule_passes(r, profile, constraints)).alias(f"f{r.action_no}"))
    wide = records.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(r.action_no).cast("int").alias("action_no"),
                                 F.lit(r.record_type).alias("record_type"), F.lit(r.field).alias("field"),
                                 F.lit(r.constraint).alias("constraint"),
                                 F.col(f"c{r.action_no}").alias("checked"),
                                 F.col(f"f{r.action_no}").alias("failed")) for r in profile.rules])
    return wide.select(F.inline(entries))


def account_completeness(records: DataFrame, profile: Profile, key: str = "accountId",
                         constraints: MappingABC[str, Constraint] | None = None) -> DataFrame:
    """Per key value: its USER, ACCOUNT and COMPANY records, and how many pass validation."""
    keyed = records.filter(field(key).isNotNull())
    rtype = F.col("recordType")
    return (keyed.groupBy(field(key).alias(key))
            .agg(F.count_if(rtype == "USER").alias("users"),
                 F.count_if(rtype == "ACCOUNT").alias("accounts"),
                 F.count_if(rtype == "COMPANY").alias("companies"),
                 F.count_if(record_passes(profile, constraints)).alias("valid")))


# --------------------------------------------------------------------------- merging

def _type_rank(types) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in types]), F.col("recordType"))


def cogroup_exact(records: DataFrame, types, key: str) -> DataFrame:
    """Records of ``types`` grouped by the key's exact text; keys with exactly len(types) records.

    Records are counted, not types. Group sizes are counted first (bounded), and only
    records of keys with the right size are collected, so hot keys are never listed.
    ``records`` lists (recordType, raw) ordered by the type's position in ``types``, then raw.
    """
    keyed = (records.filter(F.col("recordType").isin(*types) & field(key).isNotNull())
             .withColumn("_key", field(key)))
    sizes = keyed.groupBy("_key").count().filter(F.col("count") == len(types)).select("_key")
    exact = keyed.join(sizes, "_key", "left_semi")
    item = F.struct(_type_rank(types).alias("_rank"), "recordType", "raw")
    return (exact.groupBy("_key")
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select(F.col("_key").alias(key),
                    F.transform("_items", lambda x: F.struct(x["recordType"].alias("recordType"),
                                                             x["raw"].alias("raw"))).alias("records")))


def _candidate_fields(profile: Profile, types) -> list[str]:
    names: list[str] = []
    for t in types:
        for name in profile.field_names(t):
            if name not in names:
                names.append(name)
    return names


def _merge_aggregates(profile: Profile, groupings) -> list[Column]:
    aggs = []
    for i, g in enumerate(groupings):
        member = F.col("recordType").isin(*g.record_types)
        aggs.append(F.count_if(member).alias(f"_n{i}"))
        for j, name in enumerate(_candidate_fields(profile, g.record_types)):
            v = field(name)
            order = F.when(member & v.isNotNull(), F.struct(_type_rank(g.record_types).alias("r"), F.col("raw")))
            aggs.append(F.min_by(v, order).alias(f"_v{i}_{j}"))
    return aggs


def merge_groupings(records: DataFrame, profile: Profile, groupings=None, with_sizes: bool = False) -> DataFrame:
    """Composite records of every grouping: ``recordType``, the key, ``fields``.

    Groupings do not chain: each sees the same records, and one record may feed several.
    For each field, the value of the first record (by the type's position in the grouping,
    then raw text) that holds it wins; '' and 'null' count as present. With
    ``with_sizes=True`` every (grouping, key) with at least one record is returned with its
    group size ``records`` and ``expected``, and ``fields`` is null unless the size is right.
    """
    groupings = tuple(groupings if groupings is not None else profile.groupings)
    if not groupings:
        raise ValueError("the profile has no groupBy action")
    by_key: dict[str, list[Grouping]] = {}
    for g in groupings:
        by_key.setdefault(g.key, []).append(g)
    key_names = list(by_key)
    out_key = key_names[0] if len(key_names) == 1 else "groupKey"
    parts = []
    for key, gs in by_key.items():
        all_types = sorted({t for g in gs for t in g.record_types})
        keyed = records.filter(F.col("recordType").isin(*all_types) & field(key).isNotNull())
        agg = keyed.groupBy(field(key).alias("_key")).agg(*_merge_aggregates(profile, gs))
        entries = []
        for i, g in enumerate(gs):
            names = _candidate_fields(profile, g.record_types)
            fields_map = F.map_filter(
                F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                  F.array(*[F.col(f"_v{i}_{j}") for j in range(len(names))])),
                lambda k, v: v.isNotNull())
            right_size = F.col(f"_n{i}") == len(g.record_types)
            entries.append(F.struct(F.lit(g.result_name).alias("recordType"),
                                    F.col(f"_n{i}").alias("records"),
                                    F.lit(len(g.record_types)).cast("bigint").alias("expected"),
                                    F.when(right_size, fields_map).alias("fields")))
        rows = agg.select(F.col("_key").alias(out_key), F.inline(F.array(*entries)))
        rows = rows.filter(F.col("records") > 0) if with_sizes else rows.filter(F.col("fields").isNotNull())
        parts.append(rows)
    out = reduce(DataFrame.unionByName, parts)
    cols = ["recordType", out_key] + (["records", "expected"] if with_sizes else []) + ["fields"]
    return out.select(*cols)


def merge_records(records: DataFrame, profile: Profile, grouping: Grouping) -> DataFrame:
    """Composite records of one grouping, one per exact group."""
    return merge_groupings(records, profile, [grouping]).select(grouping.key, "recordType", "fields")


def union_composites(records: DataFrame, profile: Profile) -> DataFrame:
    """All groupings of the profile over the same validated records, combined."""
    return merge_groupings(records, profile)


# --------------------------------------------------------------------------- typing and nesting

def typed_value(text: Column, field_type: str) -> tuple[Column, Column]:
    """(typed value, converts) for a text field under one of the eight layout types."""
    if field_type == "string":
        return text, text.isNotNull()
    if field_type in INTEGER_TYPES:
        v = parse_integer(text, INTEGER_TYPES[field_type])
        return v, v.isNotNull()
    if field_type in FLOAT_TYPES:
        v = parse_float(text, FLOAT_TYPES[field_type])
        return v, v.isNotNull()
    if field_type == "boolean":
        return parse_boolean(text), F.lit(True)
    raise ValueError(f"unsupported field type {field_type!r}")


def _guard(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.filter(ok)
    if on_error == "fail":
        return df.filter(F.when(~ok, F.raise_error(F.lit(f"cannot convert {what}"))).otherwise(F.lit(True)))
    raise ValueError("on_error must be 'fail' or 'drop'")


def cast_fields(composites: DataFrame, profile: Profile, layout: str, on_error: str = "fail",
                keep=()) -> DataFrame:
    """One typed column per field of ``layout``, in position order.

    ``on_error='drop'`` drops records with a field that cannot be converted; ``'fail'`` stops
    the job at the first one.
    """
    cols, oks = [], []
    for name, ftype in profile.layouts[layout]:
        value, ok = typed_value(field(name), ftype)
        cols.append(value.alias(name))
        oks.append(F.coalesce(ok, F.lit(False)))
    ok = reduce(lambda a, b: a & b, oks, F.lit(True))
    return _guard(composites.withColumn("_ok", ok), F.col("_ok"), on_error,
                  f"a {layout} record").select(*keep, *cols)


def nest_columns(profile: Profile, mapping: Mapping) -> tuple[list[Column], Column]:
    """The entity struct columns of one mapping and a flag that all mapped fields convert.

    Structs come in order of first mention, fields in mapping order; a field's type comes
    from the layout named by the upper-cased entity prefix, and fields that layout lacks are
    skipped.
    """
    order: list[str] = []
    members: dict[str, list] = {}
    for e in mapping.entries:
        if e.entity not in members:
            order.append(e.entity)
            members[e.entity] = []
        ftype = profile.field_type(e.layout, e.field)
        if ftype is not None:
            members[e.entity].append((e.field, ftype))
    structs, oks = [], []
    for entity in order:
        parts = []
        for name, ftype in members[entity]:
            value, ok = typed_value(field(name), ftype)
            parts.append(value.alias(name))
            oks.append(F.coalesce(ok, F.lit(False)))
        structs.append(F.struct(*parts).alias(entity))
    return structs, reduce(lambda a, b: a & b, oks, F.lit(True))


def nest_records(composites: DataFrame, profile: Profile, mapping: Mapping, key: str,
                 on_error: str = "fail") -> DataFrame:
    """Composites of the mapping's source layout regrouped into one typed struct per entity."""
    structs, ok = nest_columns(profile, mapping)
    src = composites.filter(F.col("recordType") == F.lit(mapping.source_layout))
    return _guard(src.withColumn("_ok", ok), F.col("_ok"), on_error,
                  f"a {mapping.source_layout} record for {mapping.target_name}").select(key, *structs)


def target_schemas(profile: Profile) -> list[tuple]:
    """(target, entity, entity_no, field, field_no, Spark type) for every mapped field."""
    from tallyweave.functions.numbers import SPARK_TYPE_NAMES

    out = []
    for m in profile.mappings:
        entities: list[str] = []
        counters: dict[str, int] = {}
        for e in m.entries:
            if e.entity not in entities:
                entities.append(e.entity)
            ftype = profile.field_type(e.layout, e.field)
            if ftype is None:
                continue
            counters[e.entity] = counters.get(e.entity, 0) + 1
            out.append((m.target_name, e.entity, entities.index(e.entity) + 1, e.field,
                        counters[e.entity], SPARK_TYPE_NAMES.get(ftype, ftype)))
    return out


def _spark_types():
    from pyspark.sql import types as T

    return {"string": T.StringType, "tinyint": T.ByteType, "smallint": T.ShortType, "int": T.IntegerType,
            "bigint": T.LongType, "float": T.FloatType, "double": T.DoubleType, "boolean": T.BooleanType}


_SPARK_TYPES = _spark_types()


def target_struct_type(profile: Profile, mapping: Mapping, key: str | None = None):
    """The nested StructType of one mapping target, every struct and field required."""
    from pyspark.sql import types as T

    by_entity: dict[str, list] = {}
    for _, entity, _, fname, _, tname in [r for r in target_schemas(profile) if r[0] == mapping.target_name]:
        by_entity.setdefault(entity, []).append(T.StructField(fname, _SPARK_TYPES[tname](), False))
    fields = [T.StructField(key, T.StringType(), False)] if key else []
    fields += [T.StructField(e, T.StructType(fs), False) for e, fs in by_entity.items()]
    return T.StructType(fields)


def merge_rejections(records: DataFrame, profile: Profile) -> DataFrame:
    """Every (result name, key) that yields no target row, with its group size and reason.

    ``too_few`` / ``too_many`` for a group of the wrong size, ``cast_failed`` when the size is
    right but the mapped fields do not all convert.
    """
    sized = merge_groupings(records, profile, with_sizes=True)
    key = sized.columns[1]
    ok_by_result = None
    for m in profile.mappings:
        _, ok = nest_columns(profile, m)
        cond = F.col("recordType") == F.lit(m.source_layout)
        ok_by_result = F.when(cond, ok) if ok_by_result is None else ok_by_result.when(cond, ok)
    converts = F.lit(True) if ok_by_result is None else F.coalesce(ok_by_result.otherwise(F.lit(True)), F.lit(False))
    reason = (F.when(F.col("records") < F.col("expected"), F.lit("too_few"))
              .when(F.col("records") > F.col("expected"), F.lit("too_many"))
              .when(~converts, F.lit("cast_failed")))
    return (sized.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.col("recordType").alias("result_name"), key, "records", "reason"))


def validate_custom(records: DataFrame, profile: Profile, constraints: MappingABC[str, Constraint]) -> DataFrame:
    """Apply the profile's rules where some constraints are user-written predicates.

    ``constraints`` maps a constraint name (the last dotted segment used in the profile) to a
    function of (fields map column, rule, profile) returning a boolean column; it sees the
    whole record, so it may compare fields. A pandas_udf call may be returned as well. Null
    counts as failure, and a name that is neither built in nor given is an error.
    """
    return validate_records(records, profile, constraints)
