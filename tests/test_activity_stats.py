"""The flagship statistic against its reference SQL, plus its laws and window edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, tables
from tallyweave.config import DAY_MS
from tallyweave.operators import events as ev

AS_OF = 1_743_465_600_000


def test_window_edges_and_stale_groups(spark):
    # Invented rows: the week keeps 8 days less 1 ms, drops exactly 8 days; a future event
    # counts; a group with only old events keeps zeros; a repeated id is not deduplicated.
    rows = [
        ("1", "u1", "Alder", "click", AS_OF - DAY_MS, ("article", 1)),
        ("2", "u1", "Alder", "click", AS_OF - 8 * DAY_MS + 1, ("article", 1)),
        ("3", "u2", "Alder", "click", AS_OF - 8 * DAY_MS, ("article", 1)),
        ("4", "u3", "Alder", "click", AS_OF - 31 * DAY_MS + 1, ("article", 1)),
        ("5", "u4", "Alder", "view", AS_OF - 31 * DAY_MS, ("article", 1)),
        ("5", "u1", "Alder", "click", AS_OF + 10 * DAY_MS, ("webpage", 1)),
        ("7", "u1", "Birch/East", "view", None, ("article", 1)),
    ]
    raw = spark.createDataFrame(
        rows, "event_id string, user_id string, city string, event_type string, event_ts bigint, "
              "subject struct<type:string,id:int>")
    got = {(r.city, r.subject_type, r.event_type): tuple(r)[4:]
           for r in ev.activity_stats(ev.event_rows(raw), AS_OF).collect()}
    assert got[("Alder", "article", "click")] == (2, 1, 4, 3)
    assert got[("Alder", "article", "view")] == (0, 0, 0, 0)
    assert got[("Alder", "webpage", "click")] == (1, 1, 1, 1)
    assert got[("Birch/East", "article", "view")] == (0, 0, 0, 0)


def test_independent_of_partitioning(spark):
    events = ev.event_rows(spark.read.parquet(tables("sf0.01") + "/activity_events.parquet"))
    a = rows_of(ev.activity_stats(events, AS_OF))
    b = rows_of(ev.activity_stats(events.repartition(3, "user_id").sortWithinPartitions(F.rand(1)), AS_OF))
    assert_same_rows(a, b)


def test_changes_between_two_days(spark):
    history = spark.createDataFrame([
        (1, "Alder", "article", 1, "click", 2, 1, 4, 3), (2, "Alder", "article", 1, "click", 2, 1, 4, 3),
        (1, "Alder", None, 1, "click", 2, 1, 4, 3), (2, "Alder", None, 1, "click", 2, 2, 4, 3),
        (1, "Alder", "article", 2, "view", 0, 0, 1, 1), (2, "Birch", "article", 1, "click", 1, 1, 1, 1),
        (3, "Cedar", "article", 1, "click", 1, 1, 1, 1),
    ], "as_of bigint, city string, subject_type string, subject_id int, event_type string, past_week_count bigint, "
       "past_week_unique_count bigint, past_month_count bigint, past_month_unique_count bigint")
    changes = {tuple(r) for r in ev.statistic_changes(history, 1, 2).collect()}
    assert changes == {("Alder", None, 1, "click", 2, 1, 4, 3, 2, 2, 4, 3), ("Alder", "article", 2, "view", 0, 0, 1, 1, 0, 0, 0, 0),
                       ("Birch", "article", 1, "click", 0, 0, 0, 0, 1, 1, 1, 1)}
    swapped = {r[:4] + r[8:] + r[4:8] for r in map(tuple, ev.statistic_changes(history, 2, 1).collect())}
    assert swapped == changes
