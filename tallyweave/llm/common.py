"""Helpers shared by the training-data operators: written intermediate tables and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.config import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the table read back.

    This cuts the lineage: a lost executor costs at most the tasks it was running. It also gives
    Spark the true size of the table, so later joins broadcast it only when it is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """The rows with their place in the given order, from 0, written to the scratch folder.

    Every task sorts a range of its own, and a range starts where those before it end.
    """
    row = F.monotonically_increasing_id()  # the number of the partition, then 33 bits for the row in it
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row), "in-order")
    part, before = F.shiftright("_row", 33), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sorted_rows.groupBy(part.alias("_range")).agg(F.count("*").alias("n"))  # one row per range
              .select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_rows.join(starts, part == F.col("_range")).select(*rows.columns, place.alias(name))


def with_equal_neighbour(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Sort the rows by ``key``, a long, and keep those with the same one as the row before or after them.

    The sort cuts the rows anywhere, even between equal keys as ``order`` splits them further, so a
    frequent key is no burden to a single task. The outermost rows of each cut can't see their other
    neighbour and are kept too; the exact comparison that follows drops them if they are alone.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = None, None  # the last row is held until its successor is known
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = table.column(key).to_numpy()
            like_next = keys[:-1] == keys[1:]
            like_last = np.concatenate([[before is None or before == keys[0]], like_next])
            yield table.slice(0, len(keys) - 1).filter(pa.array(like_last[:-1] | like_next))
            if len(keys) > 1:
                before = keys[-2]
            held = table.slice(len(keys) - 1)
        if held is not None:
            yield held

    return rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(compare, rows.schema)


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph of long ids.

    ``links`` has columns ``a`` and ``b``. Returns ``id, component_id`` for every id that has a
    link to another id; ``component_id`` is the smallest id of the component.

    Alternates two steps until nothing changes: every id hands the smallest id it knows to its
    larger neighbours, then to its smaller ones. Each round at least shortens every path, so few
    rounds are needed, and no task ever holds a whole component.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == seen or state.n == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                                  .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = written(inward.where("a <> b").distinct(), "links")
