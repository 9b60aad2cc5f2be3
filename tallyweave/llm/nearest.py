"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Every tree halves the vectors again and again by where they lie along a random direction, so that
near vectors tend to share a leaf. A query walks down all trees at once: one priority queue holds
the branches not taken in any of them, and the closest one is opened next. The vectors in the
leaves it reaches are then compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.common import written

TREES = 8
MAX_DEPTH = 8
SAMPLE_VECTORS = 20_000
LEAF_SHARE = 0.09
GROUP_ROWS = 4096


class Tree(NamedTuple):
    """A complete binary tree; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        return (len(self.thresholds) + 1).bit_length() - 1

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of every row of ``unit``."""
        node = np.zeros(len(unit), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", unit, self.directions[node]) > self.thresholds[node])
        return node - len(self.thresholds)


def grow_tree(unit: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Halve the sample ``depth`` times, each time along the widest of a few random directions."""
    directions, thresholds = np.zeros((2**depth - 1, unit.shape[1])), np.zeros(2**depth - 1)
    members = {0: unit}
    for node in range(2**depth - 1):
        own = members.pop(node)
        tried = rng.normal(size=(64, unit.shape[1]))
        tried /= np.linalg.norm(tried, axis=1, keepdims=True)
        if len(own):
            directions[node] = tried[(own[:2000] @ tried.T).var(0).argmax()]
            along = own @ directions[node]
            thresholds[node] = np.median(along)
            members |= {2 * node + 1: own[along <= thresholds[node]], 2 * node + 2: own[along > thresholds[node]]}
        else:
            members |= {2 * node + 1: own, 2 * node + 2: own}
    return Tree(directions, thresholds)


def nearest_leaves(forest: list[Tree], query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The first ``wanted`` ``(tree, leaf)`` that a query reaches, over all trees together.

    A branch not taken is as far away as the squared distances to the walls in between add up to.
    """
    margins = [tree.directions @ query - tree.thresholds for tree in forest]
    queue, found = [(0.0, t, 0) for t in range(len(forest))], []
    while queue and len(found) < wanted:
        far, t, node = heapq.heappop(queue)
        inner = len(margins[t])
        while node < inner:
            margin = float(margins[t][node])
            heapq.heappush(queue, (far + margin * margin, t, 2 * node + (1 if margin > 0 else 2)))
            node = 2 * node + (2 if margin > 0 else 1)
        found.append((t, node - inner))
    return found


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return numbers.reshape(len(column), len(numbers) // max(len(column), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _usable(vectors: DataFrame) -> DataFrame:
    """The rows that have a direction: no null, zero or non-finite vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut into such with vectors of one length."""
    for batch in batches:
        lengths = batch.column("embedding").value_lengths()
        for length in lengths.unique().to_pylist():
            yield length, batch.filter(pc.equal(lengths, length))


def _for_length(values: dict[int, float], otherwise: float) -> Column:
    """What ``values`` holds for the length of the row's vector."""
    if not values:
        return F.lit(otherwise)
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), F.size("embedding"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, trees: int = TREES,
                       leaf_share: float = LEAF_SHARE, seed: int = 1) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. A row is
    not its own neighbour, but its copies are. Nearness is the cosine in double precision; ties go
    to the smaller vec_id. A query opens ``leaf_share`` of all leaves. The trees are grown on about
    ``SAMPLE_VECTORS`` vectors at most, and every vector is then put into a leaf of each.

    Vectors that are null, zero, or hold a null or a non-finite number take no part. Vectors of
    different lengths can't be compared, so each length has trees and neighbours of its own. Equal vectors are searched once; of each, the ``k + 1`` rows
    with the smallest ids are kept, as no other can be among the ``k`` nearest of any query.
    """
    usable = _usable(vectors)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = written(first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                       .select(F.get("ids", F.lit(0)).alias("id"), "ids", "embedding"), "distinct-vectors")
    queries = written(usable.where(is_query).join(distinct.select("id", "embedding"), "embedding")
                      .select(F.col("vec_id").alias("query_id"), "id"), "queries")

    length = F.size("embedding")
    counts = {row.length: row.n for row in distinct.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    sampled = distinct.where(share < _for_length({size: SAMPLE_VECTORS / n for size, n in counts.items()}, 0.0))
    sampled = sampled.select("id", "embedding").toArrow().sort_by("id").combine_chunks()
    samples = {size: _vectors(rows.column("embedding")) for size, rows in _by_length(sampled.to_batches())}
    forests, wanted, slices = {}, {}, {}
    for size, count in counts.items():
        sample = samples.get(size, np.zeros((0, size)))
        depth = min(MAX_DEPTH, max(0, (len(sample) // 64).bit_length() - 1))
        rng = np.random.default_rng(seed)
        forests[size] = [grow_tree(_unit(sample), depth, rng) for _ in range(trees)]
        wanted[size] = max(3 * trees, round(leaf_share * trees * 2**depth))  # small forests are searched almost whole
        slices[size] = -(-count // (GROUP_ROWS << depth))  # of a leaf, so that no task holds more than some thousand rows

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_length(batches):
            unit = _unit(_vectors(batch.column("embedding")))
            for t, tree in enumerate(forests[size]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(unit), t), pa.int32()), pa.array(tree.leaves(unit), pa.int32()),
                     *batch.columns], ["tree", "leaf", "id", "embedding"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_length(batches):
            for i, unit in enumerate(_unit(_vectors(batch.column("embedding")))):
                reached = nearest_leaves(forests[size], unit, wanted[size])
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in reached], pa.int32()), pa.array([leaf for _, leaf in reached], pa.int32()),
                     *(c.take(pa.array([0] * len(reached))) for c in row.columns)], ["tree", "leaf", "id", "embedding"])

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return FOUND.empty_table()
        theirs, ids, found = _vectors(rows["embedding"]), rows["id"].to_numpy(), []
        unit = _unit(theirs)
        for query, mine in zip(asked["id"].to_pylist(), _vectors(asked["embedding"])):
            close = unit @ mine / np.sqrt((mine * mine).sum())
            least = np.partition(close, -k - 1)[-k - 1] if len(close) > k + 1 else -2.0
            near = np.flatnonzero(close >= least - 1e-9)
            near = near if len(near) <= 8 * (k + 1) else near[np.lexsort((ids[near], -close[near].round(12)))[:8 * (k + 1)]]
            score = (theirs[near] * mine).sum(axis=1) / (np.sqrt((theirs[near] * theirs[near]).sum(axis=1))
                                                         * np.sqrt((mine * mine).sum()))
            best = np.lexsort((ids[near], -score))[:k + 1]
            found.append(pa.table([pa.array(np.full(len(best), query)), pa.array(ids[near][best]), pa.array(score[best])],
                                  schema=FOUND))
        return pa.concat_tables(found)

    placed = "tree int, leaf int, id long, embedding array<double>"
    parts = _for_length(slices, 1).cast("long")
    slice_of = F.pmod(F.xxhash64("id"), parts)
    leaves = distinct.select("id", "embedding").mapInArrow(place, placed).withColumn("slice", slice_of)
    asked = distinct.join(queries.select("id").distinct(), "id", "left_semi").select("id", "embedding").repartition("id")
    probes = asked.mapInArrow(walk, placed).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    by_leaf = (length, "tree", "leaf", "slice")
    found = leaves.groupBy(*by_leaf).cogroup(probes.groupBy(*by_leaf)).applyInArrow(
        compare, "query long, id long, score double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    near = (ranked.where(F.col("rank") <= k + 1).join(distinct.select("id", "ids"), "id")
            .select("query", F.explode("ids").alias("vec_id"), "score")
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(near.withColumnRenamed("query", "id"), "id").select("query_id", F.posexplode(others).alias("i", "n"))
            .select("query_id", (F.col("i") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score")))


FOUND = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
