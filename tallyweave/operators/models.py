"""Learned figures over activity: next-week subject forecasts and user behaviour segments.

Both are fitted on the cluster: the forecast learns from ordinary aggregates how histories went
on, and the segments come from Spark ML's distributed k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.config import DAY_MS, scratch_path

# The event types that have a share of their own in a behaviour profile; all others have one in common.
KNOWN_EVENT_TYPES = ("view", "click", "scroll", "share", "like", "comment", "purchase", "drag")


def subject_next_week_forecast(events: DataFrame, as_of_ms: int, history_days: int = 28) -> DataFrame:
    """Forecast the events of each city's subjects in the week after ``as_of``, for those with a history.

    Most subjects have few events, and one that had a single event in four weeks rarely gets the
    quarter of an event that its average promises. How much of its history a subject repeats in the
    next week is therefore learned from the week before ``as_of``: from all subjects that had about
    as many events in the ``history_days`` before that week. Where no subject had, it is the average.
    """
    series = ["city", "subject_type", "subject_id"]

    def events_between(first_day: int, last_day: int):
        inside = (F.col("event_ts") >= as_of_ms - first_day * DAY_MS) & (F.col("event_ts") < as_of_ms - last_day * DAY_MS)
        return F.count(F.when(inside, 1))

    def size_class(n: str):
        return F.floor(4 * F.log2(n))  # one for each number up to 8, then wider ones

    counts = (events.filter((F.col("event_ts") >= as_of_ms - (history_days + 7) * DAY_MS) & (F.col("event_ts") < as_of_ms))
              .groupBy(*series).agg(events_between(history_days, 0).alias("history_events"),
                                    events_between(7, 0).alias("last_week_events"),
                                    events_between(history_days + 7, 7).alias("_earlier_events")))
    repeated = (counts.filter("_earlier_events > 0").groupBy(size_class("_earlier_events").alias("_class"))
                .agg((F.sum("last_week_events") / F.sum("_earlier_events")).alias("_share")))
    known = counts.filter("history_events > 0").withColumn("_class", size_class("history_events"))
    share = F.coalesce("_share", F.lit(7 / history_days))
    return known.join(repeated, "_class", "left").select(
        *series, "history_events", "last_week_events", (F.col("history_events") * share).alias("forecast_next_week"))


def user_activity_features(events: DataFrame) -> DataFrame:
    """Per user: the share of each known event type and of all others, and log volume, reach and variety."""
    lowered = events.withColumn("_type", F.lower(F.col("event_type")))
    mix = (lowered.groupBy("user_id").pivot("_type", list(KNOWN_EVENT_TYPES))
           .agg(F.count(F.lit(1))).fillna(0))
    reach = events.groupBy("user_id", "city", "subject_type", "subject_id").agg(F.count(F.lit(1)).alias("_n"))
    per_user = reach.groupBy("user_id").agg(F.sum("_n").cast("bigint").alias("events"))
    cities = reach.select("user_id", "city").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("cities"))
    subjects = (reach.select("user_id", "subject_type", "subject_id").distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("subjects")))
    joined = per_user.join(mix, "user_id").join(cities, "user_id").join(subjects, "user_id")
    shares = [(F.col(t) / F.col("events")).alias(f"share_{t}") for t in KNOWN_EVENT_TYPES]
    known = sum((F.col(t) for t in KNOWN_EVENT_TYPES[1:]), F.col(KNOWN_EVENT_TYPES[0]))
    shares.append(((F.col("events") - known) / F.col("events")).alias("share_other"))
    return joined.select("user_id", "events", "cities", "subjects", *shares,
                         F.log1p("events").alias("log_events"), F.log1p("cities").alias("log_cities"),
                         F.log1p("subjects").alias("log_subjects"))


FEATURE_COLUMNS = tuple(f"share_{t}" for t in KNOWN_EVENT_TYPES) + ("share_other", "log_events", "log_cities", "log_subjects")


def fit_segments(events: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 30):
    """Fit the behaviour segmentation; returns (fitted pipeline, per-user features).

    Features are standardised so volume and mix weigh alike; k-means runs in Spark ML. The features are
    stored in the scratch folder, as scaling, clustering and scoring each read them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # A fixed layout (hash by user, sorted within each partition) makes the seeded k-means
    # initialisation see the same rows in the same order on every run, so segments are stable.
    spark = events.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = scratch_path(spark, "user-features")
    user_activity_features(events).write.parquet(stored)
    features = spark.read.parquet(stored).repartition(partitions, "user_id").sortWithinPartitions("user_id")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ])
    return pipeline.fit(features), features


def user_activity_segments(events: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster users into ``k`` behaviour segments by their activity mix (Spark ML k-means).

    Returns ``user_id``, ``segment`` (0..k-1), the distance to the segment's centre in the
    standardised feature space, and the raw profile figures.
    """
    model, features = fit_segments(events, k, seed, max_iter)
    return score_segments(model, features)


def score_segments(model, features: DataFrame) -> DataFrame:
    """Assign each user's features to the nearest centre of a fitted segmentation."""
    from pyspark.ml.functions import vector_to_array

    centres = model.stages[-1].clusterCenters()
    scored = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("_features")
    dist = F.sqrt(F.aggregate(F.zip_with(vec, F.element_at(centre_col, F.col("segment") + 1),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("user_id", F.col("segment").cast("int").alias("segment"), dist.alias("distance"),
                         "events", "cities", "subjects", *[F.col(c) for c in FEATURE_COLUMNS])
