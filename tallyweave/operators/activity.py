"""Activity analysis over the typed landing table: delivery quality, users, sessions, estimates.

These read raw ``activity_events`` rows (``event_id``, ``user_id``, ``city``, ``event_type``,
``event_ts``, ``subject``, ``ingest_ts``, ``source_file``) unless stated otherwise.

Scale notes. Identity columns are grouped directly, nulls equal to nulls, so repeated
deliveries collapse in map-side partial aggregation. Distinct counts are done as two
aggregations instead of ``count(DISTINCT)``. Sessions are cut per user and hour first
(bounded, parallel windows) and the pieces are then merged per user, so one very active
user never has to be sorted as a whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyweave.config import DAY_MS, HOUR_MS
from tallyweave.functions.time import in_window
from tallyweave.operators.events import GROUP_KEYS

WEEK_MS = 7 * DAY_MS
FIRST_MONDAY_MS = 4 * DAY_MS  # 1970-01-05

IDENTITY = ("event_id", "user_id", "city", "event_type", "event_ts", "subject")


def _ingest_ms() -> Column:
    return F.unix_millis(F.col("ingest_ts"))


# --------------------------------------------------------------------------- delivery quality

def event_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct event (all identity columns equal, nulls included).

    ``first_ingest_ts`` is the earliest arrival and ``copies`` the number of rows.
    """
    return raw.groupBy(*IDENTITY).agg(F.min("ingest_ts").alias("first_ingest_ts"),
                                      F.count(F.lit(1)).alias("copies"))


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids on two or more rows, with the number of distinct versions among them."""
    versions = raw.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy("event_id")
            .agg(F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") >= 2))


def late_event_audit(raw: DataFrame, late_ms: int = HOUR_MS) -> DataFrame:
    """Per city and UTC arrival date: rows, rows later than ``late_ms``, and the worst delay."""
    delay = _ingest_ms() - F.col("event_ts")
    arrival_date = F.date_from_unix_date(F.floor(_ingest_ms() / F.lit(DAY_MS)).cast("int"))
    return (raw.filter(F.col("city").isNotNull())
            .groupBy("city", arrival_date.alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > late_ms).alias("late_rows"),
                 F.max(delay).alias("max_delay_ms")))


# --------------------------------------------------------------------------- users

def user_activity_profile(raw: DataFrame) -> DataFrame:
    """Per user: rows, distinct cities, distinct subjects, first and last event time.

    The rows are first reduced to one per (user, city, subject); the three per-user counts
    are read from that and joined back on the user, all partitioned the same way.
    """
    base = (raw.filter(F.col("user_id").isNotNull())
            .groupBy("user_id", "city", "subject")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"),
                 F.max("event_ts").alias("_last")))
    totals = base.groupBy("user_id").agg(F.sum("_n").cast("bigint").alias("events"),
                                         F.min("_first").alias("first_event_ts"),
                                         F.max("_last").alias("last_event_ts"))
    cities = (base.filter(F.col("city").isNotNull()).select("user_id", "city").distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("cities")))
    subjects = (base.filter(F.col("subject").isNotNull()).select("user_id", "subject").distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("subjects")))
    return (totals.join(cities, "user_id", "left").join(subjects, "user_id", "left")
            .fillna(0, ["cities", "subjects"])
            .select("user_id", "events", "cities", "subjects", "first_event_ts", "last_event_ts"))


def session_pieces(rows: DataFrame, gap_ms: int, piece_ms: int = HOUR_MS) -> DataFrame:
    """Sessions cut within each (user, time slice): ``user_id, start, end, events, cities_seen``.

    Input columns: ``user_id``, ``event_ts``, ``city``. Slices are ``piece_ms`` long (an hour),
    so even a user with a large share of all rows is sorted in many small tasks. Pieces of
    one user are disjoint in time; a real session is one piece or a run of pieces.
    """
    time_slice = F.floor(F.col("event_ts") / F.lit(piece_ms))
    w = Window.partitionBy("user_id", "_slice").orderBy("event_ts")
    prev = F.lag("event_ts").over(w)
    starts = rows.withColumn("_slice", time_slice).withColumn(
        "_new", F.when(prev.isNull() | (F.col("event_ts") - prev > gap_ms), 1).otherwise(0))
    pieces = starts.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (pieces.groupBy("user_id", "_slice", "_piece")
            .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"),
                 F.count(F.lit(1)).alias("events"), F.collect_set("city").alias("cities_seen"))
            .select("user_id", "start", "end", "events", "cities_seen"))


def merge_session_pieces(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Join disjoint session pieces of each user whose gap is at most ``gap_ms``.

    Also merges pieces that are themselves sessions from earlier runs, so it can fold new
    pieces into previously computed sessions.
    """
    w = Window.partitionBy("user_id").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") - prev_end > gap_ms), 1)
                                .otherwise(0))
    numbered = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.array_distinct(F.flatten(F.collect_list("cities_seen"))).alias("cities_seen"))
            .select("user_id", "session_start", "session_end", "events", "cities_seen"))


def user_sessions(raw: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_ms`` without events."""
    rows = raw.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", "event_ts", "city")
    merged = merge_session_pieces(session_pieces(rows, gap_ms), gap_ms)
    return merged.select("user_id", "session_start", "session_end", "events",
                         F.size("cities_seen").cast("bigint").alias("cities"))


# --------------------------------------------------------------------------- estimates

def approx_unique_users(events: DataFrame, as_of_ms: int, lg_size: int = 12) -> DataFrame:
    """Estimated past-month distinct users per activity group (HyperLogLog sketch).

    A sketch of ``2^lg_size`` registers has a standard error of about 1.6%, and counts the few
    users of a small group exactly but for a rare hash collision. A group with no in-window user
    gives 0.
    """
    in_month = in_window(F.col("event_ts"), as_of_ms, 30)
    user = F.when(in_month, F.concat(F.lit("u"), F.col("user_id")))  # the sketch would skip an empty string
    return (events.groupBy(*GROUP_KEYS)
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(user, F.lit(lg_size))), F.lit(0)).cast("double")
                 .alias("month_users_estimate")))


def subject_heavy_hitters(events: DataFrame, as_of_ms: int, min_share: float = 0.01) -> DataFrame:
    """Subjects that draw at least ``min_share`` of their city's past-month events.

    Per-subject counts are a plain grouped count with map-side partial aggregation, as cheap
    as a sketch in Spark and exact, so the shares need no error allowance.
    """
    per_subject = (events.filter(in_window(F.col("event_ts"), as_of_ms, 30))
                   .groupBy("city", "subject_type", "subject_id").agg(F.count(F.lit(1)).alias("_n")))
    totals = per_subject.groupBy(F.col("city").alias("_city")).agg(F.sum("_n").alias("_total"))
    return (per_subject.join(totals, F.col("city").eqNullSafe(F.col("_city")))
            .withColumn("share_estimate", F.col("_n") / F.col("_total"))
            .filter(F.col("share_estimate") >= min_share)
            .select("city", "subject_type", "subject_id", "share_estimate"))


def event_delay_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: rows with a delay, and approximate 50th, 90th and 99th percentile delays.

    ``percentile_approx`` keeps a bounded summary per city (rank error about 1/accuracy).
    """
    delay = (_ingest_ms() - F.col("event_ts")).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (raw.filter(F.col("city").isNotNull() & F.col("event_ts").isNotNull())
            .select("city", delay)
            .groupBy("city").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("city", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """How many of the users who first appeared in a week were active again in each later week.

    Weeks begin on Monday at 00:00 UTC. Events without a user or a time are left out, and weeks in
    which nobody of a cohort was active give no row.
    """
    into_week = F.pmod(F.col("event_ts") % WEEK_MS - FIRST_MONDAY_MS, F.lit(WEEK_MS))
    weeks = events.filter("user_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "user_id", (F.col("event_ts") - into_week).alias("week"))
    users = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", ((F.col("week") - F.col("cohort_week")) / WEEK_MS).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = active.filter("weeks_later = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
