"""Streaming record preparation: targets kept equal to a full preparation of all lines seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.config import scratch_path, table_path
from tallyweave.plans.record_jobs import PREPARED_COLUMNS, apply_record_load, current_targets
from tallyweave.plans.record_tables import profile as table_profile
from tallyweave.sources.profile import Profile
from tallyweave.streaming.runner import run_to_completion, stream_table


def record_merge_stream(spark: SparkSession, source: str, profile: Profile, root: str,
                        max_files_per_trigger: int | None = None, fail_on_batch: int | None = None) -> None:
    """Fold each batch of tagged lines into the prepared targets (insert, update, delete).

    A batch keeps its validated records, sets aside lines with surplus values, recomputes
    the keys it touches from all records of those keys, and writes a new snapshot named by
    its batch id; a replayed batch rebuilds the same snapshot.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_record_load(spark, batch, profile, root, batch_id)
        if fail_on_batch is not None and batch_id == fail_on_batch:
            raise RuntimeError(f"stopped on purpose at batch {batch_id}")

    run_to_completion(stream_table(spark, source, max_files_per_trigger), f"{root}/_checkpoint", on_batch)


def streaming_record_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = table_profile(spark, tables_dir, strict=True)
    root = scratch_path(spark, "stream-records")
    record_merge_stream(spark, table_path(tables_dir, "tagged_lines"), prof, root)
    return current_targets(spark, root).select(*PREPARED_COLUMNS)
