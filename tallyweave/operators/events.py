"""Event statistics: lookback windows, counts, unique users, nesting and the text report.

Events are handled in a flat, normalised shape with the columns ``city``, ``subject_type``,
``subject_id``, ``event_type``, ``user_id``, ``event_ts`` (plus ``event_id`` where needed),
whether they come from the typed landing table or from parsed JSON Lines.

Scale notes. Counting always happens before nesting: every exchange carries partial
aggregates, never whole events. Exact distinct users are counted in two steps (per group and
user, then per group), which keeps map-side partial aggregation for hot groups and avoids the
row-multiplying Expand that several ``count(DISTINCT ...)`` would add. Lists that must be
ordered are sorted in bounded chunks (one per group and UTC day) and only concatenated at the
end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyweave.config import DAY_MS
from tallyweave.functions.time import in_window, java_date_text

GROUP_KEYS = ("city", "subject_type", "subject_id", "event_type")
WEEK_AND_MONTH = (("past_week", 7), ("past_month", 30))


# --------------------------------------------------------------------------- shapes

def event_rows(activity_events: DataFrame) -> DataFrame:
    """Usable rows of the typed landing table, in the normalised flat shape.

    Rows with a null city, user, action or subject are skipped; a null event time or subject
    id counts as 0. Nothing is deduplicated.
    """
    return (activity_events
            .filter(F.col("city").isNotNull() & F.col("user_id").isNotNull()
                    & F.col("event_type").isNotNull() & F.col("subject").isNotNull())
            .select(F.col("event_id"), "city",
                    F.col("subject.type").alias("subject_type"),
                    F.coalesce(F.col("subject.id"), F.lit(0)).alias("subject_id"),
                    "event_type", "user_id",
                    F.coalesce(F.col("event_ts"), F.lit(0).cast("bigint")).alias("event_ts")))


def from_parsed_events(events: DataFrame) -> DataFrame:
    """Normalise typed Event rows (``id``, ``userId``, ``eventSubject``, ...) to the flat shape."""
    return events.select(F.col("id").alias("event_id"), "city",
                         F.col("eventSubject.type").alias("subject_type"),
                         F.col("eventSubject.id").alias("subject_id"),
                         F.col("eventType").alias("event_type"),
                         F.col("userId").alias("user_id"),
                         F.col("timestamp").alias("event_ts"))


def split_event(events: DataFrame) -> DataFrame:
    """Separate each event into its city, its subject and its details."""
    return events.select(
        "city",
        F.struct(F.col("subject_type").alias("type"), F.col("subject_id").alias("id")).alias("eventSubject"),
        F.struct(F.col("event_id").alias("id"), F.col("user_id").alias("userId"),
                 F.col("event_ts").alias("timestamp"), F.col("event_type").alias("eventType")).alias("eventInfo"))


# --------------------------------------------------------------------------- windows and counts

def filter_lookback(df: DataFrame, as_of_ms: int, days: int, ts_col: str = "event_ts") -> DataFrame:
    """Rows at most ``days`` whole days old, future rows included; null times are never kept."""
    return df.filter(in_window(F.col(ts_col), as_of_ms, days))


def lookback_counts(events: DataFrame, keys, as_of_ms: int, days: int, name: str = "events") -> DataFrame:
    """In-window rows per group; groups are formed before the time test, so zeros stay."""
    return events.groupBy(*keys).agg(F.count_if(in_window(F.col("event_ts"), as_of_ms, days)).alias(name))


def lookback_unique_users(events: DataFrame, keys, as_of_ms: int, days: int, name: str = "users") -> DataFrame:
    """Exact distinct users of in-window rows per group; groups with none keep 0.

    Counted in two aggregations (group + user, then group) so a hot group is pre-aggregated
    on the map side instead of being held as one distinct set.
    """
    per_user = events.groupBy(*keys, "user_id").agg(
        F.count_if(in_window(F.col("event_ts"), as_of_ms, days)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.count_if(F.col("_n") > 0).alias(name))


def activity_counts(events: DataFrame, as_of_ms: int, horizons=WEEK_AND_MONTH, keys=GROUP_KEYS) -> DataFrame:
    """Per group: ``<name>_count`` and ``<name>_unique_count`` for each (name, days) horizon.

    One row per group seen, whatever the age of its rows; groups with nothing in a window
    keep zeros. Two hash aggregations and one shuffle each; no Expand.
    """
    per_user = events.groupBy(*keys, "user_id").agg(
        *[F.count_if(in_window(F.col("event_ts"), as_of_ms, d)).alias(f"_{n}") for n, d in horizons])
    aggs = []
    for n, _ in horizons:
        aggs.append(F.sum(f"_{n}").cast("bigint").alias(f"{n}_count"))
        aggs.append(F.count_if(F.col(f"_{n}") > 0).alias(f"{n}_unique_count"))
    return per_user.groupBy(*keys).agg(*aggs)


def activity_stats(events: DataFrame, as_of_ms: int) -> DataFrame:
    """The flagship statistic: per city, subject and action, week and month counts and users."""
    return activity_counts(events, as_of_ms).select(
        *GROUP_KEYS, "past_week_count", "past_week_unique_count",
        "past_month_count", "past_month_unique_count")


def activity_stats_horizons(events: DataFrame, as_of_ms: int, horizons=(1, 7, 30, 90)) -> DataFrame:
    """The statistic for any list of horizons, one row per group and horizon."""
    named = tuple((f"h{d}", d) for d in horizons)
    wide = activity_counts(events, as_of_ms, named)
    entries = F.array(*[F.struct(F.lit(d).cast("int").alias("horizon_days"),
                                 F.col(f"h{d}_count").alias("events"),
                                 F.col(f"h{d}_unique_count").alias("unique_users")) for d in horizons])
    return (wide.select(*GROUP_KEYS, F.inline(entries)))


def statistic_changes(history: DataFrame, old_as_of_ms: int, new_as_of_ms: int) -> DataFrame:
    """The groups whose figures differ between two days of a daily history, with both days' figures.

    ``history`` has the columns of the flagship statistic and ``as_of``, one row per day and group. A
    group without a row on a day has zeros there. One shuffle; a stored history is read for these days only.
    """
    figures = ("past_week_count", "past_week_unique_count", "past_month_count", "past_month_unique_count")
    days = {"old": old_as_of_ms, "new": new_as_of_ms}
    both = history.where(F.col("as_of").isin(*days.values())).groupBy(*GROUP_KEYS).agg(*[
        F.coalesce(F.sum(F.when(F.col("as_of") == day, F.col(f))), F.lit(0)).alias(f"{name}_{f}")
        for name, day in days.items() for f in figures])
    return both.where(F.struct(*[f"old_{f}" for f in figures]) != F.struct(*[f"new_{f}" for f in figures]))


# --------------------------------------------------------------------------- nesting

def _activity_struct() -> Column:
    return F.struct(F.col("event_type").alias("eventType"),
                    F.col("past_week_count").alias("pastWeekCount"),
                    F.col("past_week_unique_count").alias("pastWeekUniqueCount"),
                    F.col("past_month_count").alias("pastMonthCount"),
                    F.col("past_month_unique_count").alias("pastMonthUniqueCount"))


def subject_statistics(stats: DataFrame) -> DataFrame:
    """Nest each subject's per-action statistics: one row per city and subject.

    Activities are sorted by event type in binary order. The lists are short (one entry per
    action type), so collecting them is bounded.
    """
    return (stats.groupBy("city", "subject_type", "subject_id")
            .agg(F.array_sort(F.collect_list(_activity_struct())).alias("activities"))
            .select("city",
                    F.struct(F.col("subject_type").alias("type"), F.col("subject_id").alias("id")).alias("eventSubject"),
                    "activities"))


def city_summary(subjects: DataFrame) -> DataFrame:
    """Nest subject statistics into one Summary row per city, subjects sorted by (type, id)."""
    return (subjects.groupBy("city")
            .agg(F.array_sort(F.collect_list(F.struct("eventSubject", "activities"))).alias("activities")))


def summarise(events: DataFrame, as_of_ms: int) -> DataFrame:
    """Events -> one nested Summary row per city (statistics, nested by subject, then city)."""
    return city_summary(subject_statistics(activity_stats(events, as_of_ms)))


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Inverse of :func:`summarise`'s nesting: back to flat activity statistics."""
    subj = summary.select("city", F.inline("activities"))
    return subj.select("city", F.col("eventSubject.type").alias("subject_type"),
                       F.col("eventSubject.id").alias("subject_id"), F.inline("activities")).select(
        "city", "subject_type", "subject_id", F.col("eventType").alias("event_type"),
        F.col("pastWeekCount").alias("past_week_count"),
        F.col("pastWeekUniqueCount").alias("past_week_unique_count"),
        F.col("pastMonthCount").alias("past_month_count"),
        F.col("pastMonthUniqueCount").alias("past_month_unique_count"))


# --------------------------------------------------------------------------- ordered lists

def ordered_collect(df: DataFrame, keys, sort_cols, chunk: Column, name: str) -> DataFrame:
    """One list per group of ``keys`` with structs of ``sort_cols``, sorted by them.

    ``chunk`` must be non-decreasing in the sort order (for example the UTC day of the first
    sort column). Each (group, chunk) list is sorted by its own task; the final step only
    concatenates chunks in order, so no single task sorts a whole hot group. The lists hold every
    value once; callers put the items into shape afterwards.
    """
    chunks = (df.withColumn("_chunk", chunk)
              .groupBy(*keys, "_chunk")
              .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("_items")))
    return (chunks.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_items"))).alias("_chunks"))
            .select(*keys, F.flatten(F.col("_chunks._items")).alias(name)))


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / F.lit(DAY_MS))


def group_events_by_city(events: DataFrame) -> DataFrame:
    """Every event of a city in one list, sorted by time, id, user, action and subject."""
    lists = ordered_collect(events, ["city"],
                            ["event_ts", "event_id", "user_id", "event_type", "subject_type", "subject_id"],
                            _day("event_ts"), "events")
    return lists.select("city", F.transform("events", lambda e: F.struct(
        e["event_id"].alias("id"), e["user_id"].alias("userId"), F.col("city"), e["event_type"].alias("eventType"),
        e["event_ts"].alias("timestamp"),
        F.struct(e["subject_type"].alias("type"), e["subject_id"].alias("id")).alias("eventSubject"))).alias("events"))


def group_events_by_subject(events: DataFrame) -> DataFrame:
    """A city's events per subject, sorted by time, id, user and action."""
    lists = ordered_collect(events, ["city", "subject_type", "subject_id"],
                            ["event_ts", "event_id", "user_id", "event_type"], _day("event_ts"), "events")
    return lists.select("city", F.struct(F.col("subject_type").alias("type"), F.col("subject_id").alias("id")).alias("eventSubject"),
                        F.transform("events", lambda e: F.struct(
                            e["event_id"].alias("id"), e["user_id"].alias("userId"), e["event_ts"].alias("timestamp"),
                            e["event_type"].alias("eventType"))).alias("events"))


SUBJECTS_PER_BLOCK = 4096


def number_subjects(events: DataFrame) -> DataFrame:
    """Number each city's subjects from 1 by (type, id).

    Subjects are numbered within blocks of neighbouring ids, and each block starts where the blocks
    before it end. So the subjects of a large city are spread over many tasks.
    """
    block = F.floor(F.col("subject_id") / F.lit(SUBJECTS_PER_BLOCK)).alias("_block")
    subjects = events.select("city", "subject_type", "subject_id", block).distinct()
    keys = ("city", "subject_type", "_block")
    before = Window.partitionBy("city").orderBy("subject_type", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (subjects.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    same_block = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("subject_id"))
    return subjects.withColumn("_place", place).join(starts, same_block).select(
        "city", "subject_type", "subject_id", (F.col("_start") + F.col("_place")).cast("int").alias("subject_no"))


def city_report(events: DataFrame) -> DataFrame:
    """The text report block of each city: numbered subjects, each followed by its events.

    Layout per city::

        City: <city>
        \\tSubjects:
        \\t\\t[
        \\t\\t\\tSubject#<n> - EventSubject(type=<type>, id=<id>)
        \\t\\t\\t\\tEvent: SimpleEvent(id=.., userId=.., city=.., timestamp=<date>, eventType=..)
        \\t\\t]

    Each subject's events become one piece of text that begins with the subject's own line. The
    city step only puts these pieces in order and joins them once, so that it holds few copies of
    the text of a large city. The subjects are therefore numbered beforehand.
    """
    # Without null types, the pieces can meet their numbers where they are, without another shuffle.
    keys = ["city", "_typed", "_type", "subject_id"]
    marked = {"_typed": F.col("subject_type").isNotNull(), "_type": F.coalesce("subject_type", F.lit(""))}
    numbers = number_subjects(events).withColumns(marked).select(*keys, "subject_no")
    per_subject = ordered_collect(events.withColumns(marked), keys, ["event_ts", "event_id", "user_id", "event_type"],
                                  _day("event_ts"), "events")
    lines = F.transform("events", lambda e: F.concat(
        F.lit("\t\t\t\tEvent: SimpleEvent(id="), e["event_id"], F.lit(", userId="), e["user_id"], F.lit(", city="), F.col("city"),
        F.lit(", timestamp="), java_date_text(e["event_ts"]), F.lit(", eventType="), e["event_type"], F.lit(")\n")))
    piece = F.concat(F.lit("\t\t\tSubject#"), F.col("subject_no").cast("string"), F.lit(" - EventSubject(type="),
                     F.when(F.col("_typed"), F.col("_type")).otherwise("null"), F.lit(", id="),
                     F.col("subject_id").cast("string"), F.lit(")\n"), F.array_join(lines, ""))
    pieces = (per_subject.join(numbers, keys).select("city", "subject_no", piece.alias("text")).groupBy("city")
              .agg(F.sort_array(F.collect_list(F.struct("subject_no", "text"))).alias("_pieces")))
    text = F.concat(F.array(F.concat(F.lit("City: "), F.col("city"), F.lit("\n\tSubjects:\n\t\t[\n"))), F.col("_pieces.text"),
                    F.array(F.lit("\t\t]\n")))
    return pieces.select("city", F.array_join(text, "").alias("text"))


# --------------------------------------------------------------------------- trends and rankings

def city_week_over_week(events: DataFrame, as_of_ms: int) -> DataFrame:
    """Events in the last seven days against the seven before, per city."""
    ts = F.col("event_ts")
    this_start, last_start = as_of_ms - 7 * DAY_MS, as_of_ms - 14 * DAY_MS
    out = events.groupBy("city").agg(
        F.count_if((ts >= this_start) & (ts < as_of_ms)).alias("this_week"),
        F.count_if((ts >= last_start) & (ts < this_start)).alias("last_week"))
    return out.withColumn("change", F.when(F.col("last_week") > 0,
                                           (F.col("this_week") - F.col("last_week")) / F.col("last_week")))


def top_subjects_per_city(events: DataFrame, as_of_ms: int, k: int = 10) -> DataFrame:
    """The k most active subjects of each city over the past month.

    Ranked by month events descending, then type and id; every subject seen in the city takes
    part, zero counts included. The rank filter lets Spark keep only a top-k per task before
    the shuffle (window group limit).
    """
    w30 = in_window(F.col("event_ts"), as_of_ms, 30)
    per_user = events.groupBy("city", "subject_type", "subject_id", "user_id").agg(
        F.count_if(w30).alias("_n"))
    per_subject = per_user.groupBy("city", "subject_type", "subject_id").agg(
        F.sum("_n").cast("bigint").alias("month_events"), F.count_if(F.col("_n") > 0).alias("month_users"))
    w = Window.partitionBy("city").orderBy(F.desc("month_events"), "subject_type", "subject_id")
    return (per_subject.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("city", "rank", "subject_type", "subject_id", "month_events", "month_users"))
