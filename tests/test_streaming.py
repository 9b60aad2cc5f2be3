"""Streaming jobs: files arriving over several runs, a crash mid-run and a restart give the
same result as the batch query over all rows, with nothing lost or counted twice."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows_of, tables
from tallyweave.plans import record_tables as rt
from tallyweave.streaming import records as sr

AS_OF = 1_743_465_600_000


def _split(spark, table: str, folder: str, parts: int, order: str):
    """Write a table as ``parts`` Parquet files in ``order`` (as files landing over time)."""
    df = spark.read.parquet(tables("odd") + f"/{table}.parquet")
    staged = f"{folder}/staged"
    df.repartitionByRange(parts, order).write.parquet(staged)
    return df, staged


def _arrive(spark, staged: str, source: str, names: list[str]):
    import shutil
    import os

    os.makedirs(source, exist_ok=True)
    for n in names:
        shutil.copy(f"{staged}/{n}", f"{source}/{n}")


def _part_names(staged: str) -> list[str]:
    import os

    return sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))


def _run_in_two_arrivals_with_crash(spark, scratch, table, order, run, compact=None):
    df, staged = _split(spark, table, scratch, 4, order)
    names = _part_names(staged)
    source, root = f"{scratch}/source", f"{scratch}/state"
    _arrive(spark, staged, source, names[:2])
    with pytest.raises(Exception):
        run(source, root, 1)
    run(source, root, None)
    if compact is not None:
        compact(root)
    _arrive(spark, staged, source, names[2:])
    run(source, root, None)
    return df, root


def test_record_merge_stream(spark, scratch):
    profile = rt.profile(spark, tables("sf0.01"), strict=True)
    df = spark.read.parquet(tables("sf0.01") + "/tagged_lines.parquet")
    staged = f"{scratch}/staged"
    df.repartitionByRange(4, "line_id").write.parquet(staged)
    names = _part_names(staged)
    source, root = f"{scratch}/source", f"{scratch}/state"
    _arrive(spark, staged, source, names[:2])
    with pytest.raises(Exception):
        sr.record_merge_stream(spark, source, profile, root, 1, fail_on_batch=1)
    sr.record_merge_stream(spark, source, profile, root, 1)
    _arrive(spark, staged, source, names[2:])
    sr.record_merge_stream(spark, source, profile, root, 1)
    from tallyweave.plans.record_jobs import PREPARED_COLUMNS, current_targets

    assert_same_rows(rows_of(current_targets(spark, root).select(*PREPARED_COLUMNS)),
                     rows_of(rt.record_preparation(spark, tables("sf0.01"))))
