"""Activity analysis queries over the typed landing table ``activity_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.config import DEFAULT_AS_OF_MS, read_table
from tallyweave.operators import activity as act
from tallyweave.operators import events as ev
from tallyweave.operators import models, subjects


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_events")


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.event_dedup(_raw(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.duplicate_event_ids(_raw(spark, tables_dir))


def activity_stats_dedup(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The activity statistic over distinct events, so repeated deliveries count once."""
    distinct_events = act.event_dedup(_raw(spark, tables_dir)).drop("first_ingest_ts", "copies")
    return ev.activity_stats(ev.event_rows(distinct_events), as_of_ms)


def related_subjects(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return subjects.related_subjects(ev.event_rows(_raw(spark, tables_dir)), as_of_ms)


def conversion_funnel(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return subjects.conversion_funnel(ev.event_rows(_raw(spark, tables_dir)), as_of_ms)


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.late_event_audit(_raw(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.user_activity_profile(_raw(spark, tables_dir))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.weekly_user_retention(_raw(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    return act.user_sessions(_raw(spark, tables_dir), gap_ms)


def approx_unique_users(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return act.approx_unique_users(ev.event_rows(_raw(spark, tables_dir)), as_of_ms)


def approx_subject_heavy_hitters(spark: SparkSession, tables_dir: str,
                                 as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return act.subject_heavy_hitters(ev.event_rows(_raw(spark, tables_dir)), as_of_ms)


def approx_event_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.event_delay_quantiles(_raw(spark, tables_dir))


def subject_next_week_forecast(spark: SparkSession, tables_dir: str,
                               as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return models.subject_next_week_forecast(ev.event_rows(_raw(spark, tables_dir)), as_of_ms)


def user_activity_segments(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return models.user_activity_segments(ev.event_rows(_raw(spark, tables_dir)), k)


# Reference SQL (DuckDB dialect) over ``activity_events``.
EVENT_DEDUP_SQL = """
SELECT event_id, user_id, city, event_type, event_ts, subject,
       min(ingest_ts) AS first_ingest_ts, CAST(count(*) AS BIGINT) AS copies
FROM activity_events
GROUP BY event_id, user_id, city, event_type, event_ts, subject
"""

WEEKLY_USER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT user_id, epoch_ms(date_trunc('week', make_timestamp(event_ts * 1000))::TIMESTAMP) AS week
  FROM activity_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 604800000 AS INT) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (user_id, city, event_type, event_ts, subject)) AS BIGINT) AS versions
FROM activity_events
GROUP BY event_id
HAVING count(*) >= 2
"""

LATE_EVENT_AUDIT_SQL = """
WITH d AS (
  SELECT city, CAST(epoch_ms(ingest_ts) // 86400000 AS INTEGER) AS day_no,
         epoch_ms(ingest_ts) - event_ts AS delay
  FROM activity_events WHERE city IS NOT NULL
)
SELECT city, DATE '1970-01-01' + day_no AS arrival_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 3600000) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_ms
FROM d GROUP BY city, day_no
"""

USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT city) AS BIGINT) AS cities,
       CAST(count(DISTINCT subject) AS BIGINT) AS subjects,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM activity_events WHERE user_id IS NOT NULL
GROUP BY user_id
"""

USER_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, event_ts, city,
         CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > 1800000
              THEN 1 ELSE 0 END AS new_session
  FROM activity_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM r
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM s GROUP BY user_id, session_no
"""

CITY_WEEK_OVER_WEEK_SQL = """
WITH ev AS (
  SELECT city, coalesce(event_ts, 0) AS ts FROM activity_events
  WHERE city IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND subject IS NOT NULL
), c AS (
  SELECT city,
         CAST(count(*) FILTER (WHERE ts >= 1743465600000 - 7 * 86400000::BIGINT AND ts < 1743465600000) AS BIGINT)
           AS this_week,
         CAST(count(*) FILTER (WHERE ts >= 1743465600000 - 14 * 86400000::BIGINT
                                 AND ts < 1743465600000 - 7 * 86400000::BIGINT) AS BIGINT) AS last_week
  FROM ev GROUP BY city
)
SELECT city, this_week, last_week,
       CASE WHEN last_week > 0 THEN (this_week - last_week) / last_week::DOUBLE END AS change
FROM c
"""

ACTIVITY_STATS_DEDUP_SQL = """
WITH d AS (
  SELECT DISTINCT event_id, user_id, city, event_type, event_ts, subject FROM activity_events
), ev AS (
  SELECT city, subject.type AS subject_type, coalesce(subject.id, 0) AS subject_id, event_type, user_id,
         coalesce(event_ts, 0) AS ts
  FROM d WHERE city IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND subject IS NOT NULL
)
SELECT city, subject_type, subject_id, event_type,
       CAST(count(*) FILTER (WHERE ts > 1743465600000 - 8 * 86400000::BIGINT) AS BIGINT) AS past_week_count,
       CAST(count(DISTINCT user_id) FILTER (WHERE ts > 1743465600000 - 8 * 86400000::BIGINT) AS BIGINT)
         AS past_week_unique_count,
       CAST(count(*) FILTER (WHERE ts > 1743465600000 - 31 * 86400000::BIGINT) AS BIGINT) AS past_month_count,
       CAST(count(DISTINCT user_id) FILTER (WHERE ts > 1743465600000 - 31 * 86400000::BIGINT) AS BIGINT)
         AS past_month_unique_count
FROM ev GROUP BY city, subject_type, subject_id, event_type
"""

HOURLY_CITY_COUNTS_SQL = """
SELECT city, make_timestamp((event_ts // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((event_ts // 3600000) + 1) * 3600000 * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM activity_events WHERE city IS NOT NULL AND event_ts IS NOT NULL
GROUP BY city, event_ts // 3600000
"""

_SUBJECT_EVENTS_SQL = """
WITH ev AS (
  SELECT user_id, subject.type AS t, coalesce(subject.id, 0) AS i, event_type, coalesce(event_ts, 0) AS ts FROM activity_events
  WHERE city IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND subject IS NOT NULL
    AND coalesce(event_ts, 0) > 1743465600000 - 31 * 86400000::BIGINT)
"""

RELATED_SUBJECTS_SQL = _SUBJECT_EVENTS_SQL + """
, seen AS (SELECT DISTINCT user_id, t, i FROM ev)
, pairs AS (SELECT a.t, a.i, b.t AS bt, b.i AS bi, count(*) AS n FROM seen a JOIN seen b USING (user_id)
            WHERE a.t IS DISTINCT FROM b.t OR a.i <> b.i GROUP BY ALL)
SELECT t AS subject_type, i AS subject_id,
       CAST(row_number() OVER (PARTITION BY t, i ORDER BY n DESC, bt NULLS FIRST, bi) AS INT) AS rank,
       bt AS related_type, bi AS related_id, n AS shared_users
FROM pairs QUALIFY rank <= 10
"""

CONVERSION_FUNNEL_SQL = _SUBJECT_EVENTS_SQL + """
, viewed AS (SELECT t, i, user_id, min(ts) AS v FROM ev WHERE event_type = 'view' GROUP BY ALL)
, clicked AS (SELECT v.t, v.i, v.user_id, min(e.ts) AS c FROM viewed v JOIN ev e
              ON e.t IS NOT DISTINCT FROM v.t AND e.i = v.i AND e.user_id = v.user_id
              WHERE e.event_type = 'click' AND e.ts >= v.v GROUP BY ALL)
, bought AS (SELECT DISTINCT c.t, c.i, c.user_id, true AS b FROM clicked c JOIN ev e
             ON e.t IS NOT DISTINCT FROM c.t AND e.i = c.i AND e.user_id = c.user_id
             WHERE e.event_type = 'purchase' AND e.ts >= c.c)
SELECT v.t AS subject_type, v.i AS subject_id, count(*) AS viewers, count(c.c) AS clickers, count(b.b) AS buyers
FROM viewed v LEFT JOIN clicked c ON c.t IS NOT DISTINCT FROM v.t AND c.i = v.i AND c.user_id = v.user_id
LEFT JOIN bought b ON b.t IS NOT DISTINCT FROM v.t AND b.i = v.i AND b.user_id = v.user_id
GROUP BY ALL
"""
