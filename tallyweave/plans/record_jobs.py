"""Record preparation jobs: the full preparation and the incremental fold of new extracts.

The preparation reads tagged CSV lines, checks the profile before reading any data, parses,
validates, merges by key, types and nests, and writes one Avro output per mapping target
under its target name. Lines with surplus values and composites that cannot be typed are set
aside under ``<output>/_rejected``.

The incremental fold keeps the validated records of every load and versioned snapshots of
the prepared rows. A new load recomputes only the keys it touches, from all records of those
keys, then replaces their rows: inserts, updates and deletes all follow from that.

The change history compares successive full extracts and keeps a log of what each one changed.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.config import build_session, read_table, scratch_path
from tallyweave.operators import records as rec
from tallyweave.plans.record_tables import prepared_rows, profile as table_profile
from tallyweave.sources import files, sinks, tagged
from tallyweave.sources.lines import scan_text_lines
from tallyweave.sources.profile import Profile, load_profile, profile_tables_from_yaml

PREPARED_COLUMNS = ("target", "accountId", "User", "Account", "Company")


def load_profile_from(spark: SparkSession, profile_path: str, profile_id: str = "main", constraints=()) -> Profile:
    """A profile from a YAML file, or from a folder holding the two profile tables."""
    if profile_path.endswith((".yaml", ".yml")):
        layouts, actions = profile_tables_from_yaml(spark, profile_path, profile_id)
    else:
        layouts = read_table(spark, profile_path, "prep_layouts")
        actions = read_table(spark, profile_path, "prep_actions")
    return load_profile(layouts, actions, profile_id, constraints)


def record_preparation_job(spark: SparkSession, input_path: str, output: str, profile: Profile,
                           debug_path: str | None = None, on_error: str = "drop", constraints=None) -> None:
    """Prepare the tagged lines at ``input_path`` and write every mapping target as Avro."""
    lines = scan_text_lines(spark, input_path)
    rejected = f"{output.rstrip('/')}/_rejected"
    surplus = tagged.tagged_line_errors(lines, profile)
    if on_error == "fail":
        if surplus.limit(1).count() > 0:
            raise ValueError(f"{input_path} holds lines with more values than their layout has fields")
    else:
        surplus.write.mode("overwrite").parquet(f"{rejected}/surplus_values")
    parsed = sinks.debug_tap(tagged.parse_tagged_lines(lines, profile), debug_path, "generic_records")
    validated = sinks.debug_tap(rec.validate_records(parsed, profile, constraints), debug_path, "validated_records")
    composites = rec.union_composites(validated, profile).persist(StorageLevel.MEMORY_AND_DISK)
    composites = sinks.debug_tap(composites, debug_path, "grouped_records")
    write_avro_by_layout(composites, profile, output, on_error, rejected)
    composites.unpersist()


def write_avro_by_layout(composites: DataFrame, profile: Profile, output: str, on_error: str = "drop",
                         rejected: str | None = None) -> None:
    """Send each composite record type to its mapping's target, each with its own nested schema.

    Targets go to ``<output>/<target name>`` with the schema as ``.avsc`` beside them; with
    ``on_error='drop'``, composites that cannot be typed go to ``<rejected>/<target name>``.
    The caller should persist ``composites`` when the profile has several mappings.
    """
    key = composites.columns[1]
    for m in profile.mappings:
        _, ok = rec.nest_columns(profile, m)
        if on_error == "drop" and rejected:
            (composites.filter(F.col("recordType") == F.lit(m.source_layout)).filter(~ok)
             .select("recordType", key, "fields").write.mode("overwrite").parquet(f"{rejected}/{m.target_name}"))
        nested = rec.nest_records(composites, profile, m, key, on_error=on_error).drop(key)
        sinks.write_avro(nested, f"{output.rstrip('/')}/{m.target_name}", rec.target_struct_type(profile, m),
                         record_name=m.target_name.split(".")[0],
                         schema_path=f"{output.rstrip('/')}/{m.target_name}.avsc")


def read_targets(spark: SparkSession, output: str, profile: Profile) -> DataFrame:
    """Read every written target back as prepared rows (``target``, ``accountId``, entities)."""
    parts = []
    for m in profile.mappings:
        df = sinks.read_avro(spark, f"{output.rstrip('/')}/{m.target_name}")
        parts.append(df.select(F.lit(m.target_name).alias("target"),
                               F.col("Account.accountId").alias("accountId"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def record_preparation_job_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preparation job on the tables of ``tables_dir`` and read its targets back."""
    prof = table_profile(spark, tables_dir, strict=True)
    out = scratch_path(spark, "record-preparation")
    record_preparation_job(spark, f"{tables_dir.rstrip('/')}/tagged_lines.parquet", out, prof)
    return read_targets(spark, out, prof).select(*PREPARED_COLUMNS)


# --------------------------------------------------------------------------- incremental fold

def _versions(spark: SparkSession, root: str) -> list[int]:
    names = files.list_names(spark, f"{root}/targets")
    done = []
    for n in names:
        if n.startswith("v=") and files.exists(spark, f"{root}/targets/{n}/_SUCCESS"):
            done.append(int(n[2:]))
    return sorted(done)


def current_targets(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete snapshot of prepared rows, or None before the first load."""
    pointer = files.read_text_file(spark, f"{root}/CURRENT")
    if pointer is None:
        return None
    return spark.read.parquet(f"{root}/targets/v={pointer.strip()}")


def apply_record_load(spark: SparkSession, lines: DataFrame, profile: Profile, root: str, load_id: int,
                      quarantine: bool = True) -> None:
    """Fold one load of tagged lines into the prepared rows kept under ``root``.

    Idempotent per ``load_id``: running a load again rewrites its own records and snapshot
    from the latest snapshot older than it, so a replay after a failure lands exactly once.
    """
    keys = {g.key for g in profile.groupings}
    if len(keys) != 1:
        raise ValueError("incremental preparation needs all groupings to share one key field")
    key = keys.pop()
    grouped_types = sorted({t for g in profile.groupings for t in g.record_types})
    if quarantine:
        tagged.tagged_line_errors(lines, profile).write.mode("overwrite").parquet(
            f"{root}/rejected/load={load_id}")
    validated = rec.validate_records(tagged.parse_tagged_lines(lines, profile), profile)
    validated.write.mode("overwrite").parquet(f"{root}/records/load={load_id}")
    new_records = spark.read.parquet(f"{root}/records/load={load_id}")
    affected = (new_records.filter(F.col("recordType").isin(*grouped_types) & rec.field(key).isNotNull())
                .select(rec.field(key).alias(key)).distinct())
    all_records = spark.read.parquet(f"{root}/records").drop("load")
    touched = all_records.join(affected, all_records["fields"].getItem(key) == affected[key], "left_semi")
    recomputed = prepared_rows(rec.union_composites(touched, profile), profile)
    older = [v for v in _versions(spark, root) if v < load_id]
    if older:
        previous = spark.read.parquet(f"{root}/targets/v={older[-1]}")
        kept = previous.join(affected, key, "left_anti")
        snapshot = kept.unionByName(recomputed, allowMissingColumns=True)
    else:
        snapshot = recomputed
    snapshot.select(*[c for c in PREPARED_COLUMNS if c in snapshot.columns] +
                    [c for c in snapshot.columns if c not in PREPARED_COLUMNS]).write.mode(
        "overwrite").parquet(f"{root}/targets/v={load_id}")
    files.write_text_file(spark, f"{root}/CURRENT", str(load_id))


def prepared_targets_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the old half of the extracts, fold in the new half, and read the result."""
    from tallyweave.plans.event_jobs import split_by_source_file

    prof = table_profile(spark, tables_dir, strict=True)
    root = scratch_path(spark, "prepared-targets")
    old, new = split_by_source_file(read_table(spark, tables_dir, "tagged_lines"))
    apply_record_load(spark, old, prof, root, 0)
    apply_record_load(spark, new, prof, root, 1)
    return current_targets(spark, root).select(*PREPARED_COLUMNS)


# --------------------------------------------------------------------------- change history

CHANGE_COLUMNS = ("load_no", "target", "accountId", "change", "User", "Account", "Company")


def _loads(spark: SparkSession, folder: str) -> list[int]:
    """The loads whose part of ``folder`` is complete, in order."""
    names = [n for n in files.list_names(spark, folder) if n.startswith("load_no=")]
    return sorted(int(n[8:]) for n in names if files.exists(spark, f"{folder}/{n}/_SUCCESS"))


def target_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """``target, accountId, change`` and the new values for every target row that is not as it was before.

    Both tables have at most one row for a target and account. One aggregation brings the two together.
    """
    values = F.struct("User", "Account", "Company")
    key = ("target", "accountId")
    both = (before.select(*key, values.alias("old"), F.lit(None).cast(now.select(values.alias("v")).schema["v"].dataType).alias("new"))
            .unionByName(now.select(*key, F.lit(None).cast(before.select(values.alias("v")).schema["v"].dataType).alias("old"),
                                    values.alias("new"))))
    paired = both.groupBy(*key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("changed")
    return paired.where(~F.col("old").eqNullSafe(F.col("new"))).select(*key, change.alias("change"), "new.*")


def append_load_changes(spark: SparkSession, lines: DataFrame, profile: Profile, root: str, load_no: int) -> None:
    """Prepare a full extract and append to ``<root>/changes`` what it changes against the one before.

    Each load has its own part of the targets and of the changes. Running a load again replaces exactly these,
    so no change is recorded twice, and a load stopped halfway is simply run again. Loads are taken in
    ascending order of ``load_no``; before the first, the targets are empty.
    """
    composites = rec.union_composites(rec.validate_records(tagged.parse_tagged_lines(lines, profile), profile), profile)
    part = f"{root}/targets/load_no={load_no}"
    prepared_rows(composites, profile).select(*PREPARED_COLUMNS).write.mode("overwrite").parquet(part)
    now = spark.read.parquet(part)
    earlier = [n for n in _loads(spark, f"{root}/targets") if n < load_no]
    before = spark.read.parquet(f"{root}/targets/load_no={earlier[-1]}") if earlier else now.limit(0)
    target_changes(before, now).write.mode("overwrite").parquet(f"{root}/changes/load_no={load_no}")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/changes").select(*CHANGE_COLUMNS)


def prepared_targets_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the changes of every load of ``record_extracts`` and read the whole history."""
    prof = table_profile(spark, tables_dir, strict=True)
    root = scratch_path(spark, "targets-history")
    extracts = read_table(spark, tables_dir, "record_extracts")
    for row in extracts.select("load_no").distinct().orderBy("load_no").toLocalIterator():  # one row per load
        append_load_changes(spark, extracts.where(F.col("load_no") == row.load_no).drop("load_no"), prof, root, row.load_no)
    return read_changes(spark, root)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m tallyweave.plans.record_jobs --input ... --output ... --profile ...``."""
    parser = argparse.ArgumentParser(prog="tallyweave-prepare")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--profile", required=True, help="YAML file, or folder of the two profile tables")
    parser.add_argument("--profile-id", default="main")
    parser.add_argument("--debug-path", default=None)
    parser.add_argument("--on-error", choices=["drop", "fail"], default="drop")
    args = parser.parse_args(argv)
    spark = build_session("tallyweave-prepare")
    prof = load_profile_from(spark, args.profile, args.profile_id)
    record_preparation_job(spark, args.input, args.output, prof, args.debug_path, args.on_error)


if __name__ == "__main__":
    main()
