"""Activity analysis: estimates within their bounds, learned figures against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import rows_of, tables
from tallyweave.config import DAY_MS
from tallyweave.functions.time import in_window
from tallyweave.operators import activity as act
from tallyweave.operators import events as ev
from tallyweave.operators import models
from tallyweave.plans import activity_tables as at

AS_OF = 1_743_465_600_000


def test_heavy_hitters_bounds(spark):
    d = tables("sf0.01")
    events = ev.event_rows(spark.read.parquet(d + "/activity_events.parquet"))
    month = events.filter(in_window(F.col("event_ts"), AS_OF, 30))
    shares = {(r.city, r.subject_type, r.subject_id): r.share for r in month.groupBy("city", "subject_type", "subject_id")
              .agg(F.count(F.lit(1)).alias("n")).withColumn(
                  "share", F.col("n") / F.sum("n").over(Window.partitionBy("city")))
              .collect()}
    got = {(r.city, r.subject_type, r.subject_id): r.share_estimate for r in at.approx_subject_heavy_hitters(spark, d).collect()}
    for key, share in shares.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - shares[key]) <= 0.0025


def test_delay_quantiles_rank_bounds(spark):
    d = tables("sf0.01")
    raw = spark.read.parquet(d + "/activity_events.parquet").filter(
        F.col("city").isNotNull() & F.col("event_ts").isNotNull())
    delays: dict = {}
    for r in raw.select("city", (F.unix_millis("ingest_ts") - F.col("event_ts")).alias("d")).collect():
        delays.setdefault(r.city, []).append(r.d)
    for r in at.approx_event_delay_quantiles(spark, d).collect():
        values = np.array(delays[r.city])
        assert r.rows == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (values < v).mean() <= q + 0.01
            assert (values <= v).mean() >= q - 0.01


def test_forecast_beats_the_average_on_a_held_out_week(spark):
    events = ev.event_rows(spark.read.parquet(tables("sf0.1") + "/activity_events.parquet"))
    as_of = AS_OF - 7 * DAY_MS
    series = ["city", "subject_type", "subject_id"]
    week = events.filter((F.col("event_ts") >= as_of) & (F.col("event_ts") < AS_OF)).groupBy(*series).count()
    came = {tuple(r)[:3]: r["count"] for r in week.collect()}
    got = rows_of(models.subject_next_week_forecast(events, as_of))
    actual = np.array([came.get(tuple(g[c] for c in series), 0) for g in got])
    error = lambda forecasts: np.abs(np.array(forecasts) - actual).mean()
    assert error([g["forecast_next_week"] for g in got]) < 0.9 * error([g["history_events"] / 4 for g in got])
    assert error([g["forecast_next_week"] for g in got]) < 0.9 * error([g["last_week_events"] for g in got])


def test_forecast_learns_from_subjects_of_the_same_size(spark):
    # Invented events: of two subjects with one event in the earlier weeks, one had another last week.
    at = lambda days, subject: ("A", "article", subject, AS_OF - days * DAY_MS)
    events = spark.createDataFrame([at(20, 1), at(3, 1), at(20, 2), at(2, 3)],
                                   "city string, subject_type string, subject_id int, event_ts long")
    got = {r.subject_id: r.forecast_next_week for r in models.subject_next_week_forecast(events, AS_OF).collect()}
    assert got == {1: 2 * 7 / 28, 2: 0.5, 3: 0.5}


def test_segments_read_the_events_once(spark):
    source = tables("sf0.001") + "/activity_events.parquet"
    _, features = models.fit_segments(ev.event_rows(spark.read.parquet(source)), k=2)
    assert features.inputFiles() and not any("activity_events" in name for name in features.inputFiles())


def test_segments_are_nearest_centres(spark):
    from pyspark.ml.functions import vector_to_array

    d = tables("sf0.001")
    events = ev.event_rows(spark.read.parquet(d + "/activity_events.parquet"))
    model, features = models.fit_segments(events, k=4)
    seg = {r["user_id"]: r for r in rows_of(models.score_segments(model, features))}
    users = events.select("user_id").distinct().count()
    assert len(seg) == users
    again = {r["user_id"]: r["segment"] for r in rows_of(models.user_activity_segments(events, k=4))}
    assert again == {u: r["segment"] for u, r in seg.items()}
    centres = np.array(model.stages[-1].clusterCenters())
    scaled = model.transform(features).select("user_id", vector_to_array("_features").alias("x")).collect()
    for r in scaled:
        dists = np.sqrt(((centres - np.array(r.x)) ** 2).sum(axis=1))
        assert seg[r.user_id]["segment"] == int(np.argmin(dists))
        assert abs(seg[r.user_id]["distance"] - dists.min()) < 1e-9


def test_session_laws(spark):
    d = tables("odd")
    sessions = rows_of(at.user_sessions(spark, d))
    raw = spark.read.parquet(d + "/activity_events.parquet").filter(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    assert sum(s["events"] for s in sessions) == raw.count()
    by_user: dict = {}
    for s in sessions:
        by_user.setdefault(s["user_id"], []).append((s["session_start"], s["session_end"]))
    for spans in by_user.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert s2 - e1 > 1_800_000


def test_sessions_across_midnight_and_exact_gap(spark):
    # Invented rows: one user crossing UTC midnight within the gap, an exact-gap step that
    # stays in the session, and a step just over the gap that starts a new one.
    midnight = 1_736_294_400_000
    rows = [("u", midnight - 60_000, "A"), ("u", midnight + 60_000, "B"), ("u", midnight + 1_860_000, "A"),
            ("u", midnight + 3_660_001, "C"), ("v", midnight, None)]
    raw = spark.createDataFrame(rows, "user_id string, event_ts bigint, city string")
    got = sorted(tuple(r) for r in act.user_sessions(raw).collect())
    assert got == [("u", midnight - 60_000, midnight + 1_860_000, 3, 2), ("u", midnight + 3_660_001,
                   midnight + 3_660_001, 1, 1), ("v", midnight, midnight, 1, 0)]


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(tables("odd") + "/activity_events.parquet")
    shuffled = raw.repartition(5, "city").sortWithinPartitions(F.rand(3))
    from conftest import assert_same_rows

    assert_same_rows(rows_of(act.user_sessions(raw)), rows_of(act.user_sessions(shuffled)))
    assert_same_rows(rows_of(act.event_dedup(raw)), rows_of(act.event_dedup(shuffled)))
