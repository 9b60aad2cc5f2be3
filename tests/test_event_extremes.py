"""Odd but valid events: unusual JSON layout, extreme timestamps, unlisted actions, nameless cities."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tallyweave.functions.time import java_date_text
from tallyweave.operators import activity, events as ev, models
from tallyweave.sources import profile

GOOD = '{"id":%s,"userId":"u","city":"%s","eventType":"view","timestamp":%d,"eventSubject":{"type":"t","id":1}}'
LEAST, MOST = -(1 << 63), (1 << 63) - 1
LINES = "line_id long, source_file string, line_no int, value string"


def good(id_text="1", city="c", ts=0):
    return GOOD % (id_text, city, ts)


def test_dates_of_any_timestamp(spark):
    times = {0: "Thu Jan 01 00:00:00 UTC 1970", 253_402_300_799_999: "Fri Dec 31 23:59:59 UTC 9999",
             253_402_300_800_000: "Sat Jan 01 00:00:00 UTC 10000", MOST: "Sun Aug 17 07:12:55 UTC 292278994"}
    rows = spark.createDataFrame([(t,) for t in [*times, LEAST]], "t long").select("t", java_date_text(F.col("t")).alias("d"))
    found = {r.t: r.d for r in rows.collect()}
    assert {t: found[t] for t in times} == times and found[LEAST].endswith("292275056")


def test_an_unlisted_action_counts_in_a_profile(spark):
    columns = "user_id string, city string, event_type string, subject_type string, subject_id int"
    rows = [("u", "c", "view", "t", 1), ("u", "c", "rotate", "t", 1), ("u", "c", None, "t", 1), ("v", "c", "view", "t", 1)]
    found = {r.user_id: r for r in models.user_activity_features(spark.createDataFrame(rows, columns)).collect()}
    assert found["u"].share_other == pytest.approx(2 / 3) and found["v"].share_other == 0


def test_subjects_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ev, "SUBJECTS_PER_BLOCK", 10)
    rows = [(c, t, i) for c in ("a", None) for t in ("x", None, "y") for i in (None, -15, -1, 0, 9, 10, 250)] * 2
    found = ev.number_subjects(spark.createDataFrame(rows, "city string, subject_type string, subject_id int")).collect()
    low = lambda v, least: (v is not None, least if v is None else v)
    for city in ("a", None):
        order = sorted({(t, i) for c, t, i in rows if c == city}, key=lambda s: (low(s[0], ""), low(s[1], 0)))
        assert {(r.subject_type, r.subject_id): r.subject_no for r in found if r.city == city} == {
            s: n for n, s in enumerate(order, 1)}


def test_every_estimate_of_distinct_users_is_close(spark):
    raw = spark.read.parquet(os.path.join(tables("sf0.1"), "activity_events.parquet"))
    rows, as_of = ev.event_rows(raw), 1_743_465_600_000
    exact = ev.activity_stats(rows, as_of).select(*(F.col(k).alias(f"_{k}") for k in ev.GROUP_KEYS), "past_month_unique_count")
    both = activity.approx_unique_users(rows, as_of).join(exact, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ev.GROUP_KEYS])
    off = F.abs(F.col("month_users_estimate") - F.col("past_month_unique_count")) > 0.1 * F.col("past_month_unique_count")
    assert both.count() > 100_000 and both.where(off).count() == 0


def test_a_profile_may_have_any_number_of_fields(spark):
    fields = spark.range(12_000).select(F.lit("p").alias("profile_id"), F.lit("WIDE").alias("layout"), (F.col("id") + 1).cast(
        "int").alias("position"), F.concat(F.lit("f"), "id").alias("field"), F.lit("string").alias("field_type"))
    loaded = profile.load_profile(fields, spark.createDataFrame([], profile.ACTION_SCHEMA), "p")
    assert len(loaded.layouts["WIDE"]) == 12_000
