"""Streaming flat word index: occurrence counts per distinct word, folded batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.config import scratch_path, table_path
from tallyweave.operators import words as wd
from tallyweave.streaming.runner import compact, current_parts, run_to_completion, stream_table, write_part


def word_index_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      fail_on_batch: int | None = None) -> None:
    """Each batch of text lines adds its per-word occurrence counts as one part."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_part(wd.word_index_flat(batch), f"{root}/partials", batch_id)
        if fail_on_batch is not None and batch_id == fail_on_batch:
            raise RuntimeError(f"stopped on purpose at batch {batch_id}")

    run_to_completion(stream_table(spark, source, max_files_per_trigger), f"{root}/_checkpoint", on_batch)


def _fold_words(parts: DataFrame) -> DataFrame:
    return parts.groupBy("range", "letter", "word").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))


def compact_word_index(spark: SparkSession, root: str) -> None:
    compact(spark, f"{root}/partials", _fold_words)


def word_index_result(spark: SparkSession, root: str) -> DataFrame:
    return _fold_words(current_parts(spark, f"{root}/partials"))


def streaming_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-words")
    word_index_stream(spark, table_path(tables_dir, "text_lines"), root)
    return word_index_result(spark, root)
