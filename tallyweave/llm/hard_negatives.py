"""Hard negatives: rows of another label that are nearly as close to an anchor as those of its own.

Every vector is turned by a random rotation and cut down to one bit for each component, its sign. Beside this
code lie its alignment, the length of the vector along the code, and the length of the rest. A few popcounts
then estimate an inner product, and the Cauchy-Schwarz inequality bounds how far off the rest can put it. Only
rows whose interval reaches into the wanted scores are scored themselves, in whole numbers.

Anchors are compared with all rows, block by block, so a task holds a bounded number of both.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.common import written

SCALE = 256
BLOCK_BYTES = 32 << 20
TILE_ANCHORS, TILE_ROWS = 64, 4096
PLANES = 4

CODED = "vec_id long, label long, size int, vector array<double>, code binary, along double, rest double"


@functools.lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` components, always the same one."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists of ``size`` doubles as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def words(codes: pa.ChunkedArray) -> np.ndarray:
    """A column of codes as a matrix of 64-bit words."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint64).reshape(len(codes), -1)


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as bytes, filled up to whole 64-bit words."""
    filled = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    filled[:, :bits.shape[1]] = bits
    return np.packbits(filled, axis=1, bitorder="little")


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to whole-numbered vectors their code, their length along it and the length of the rest."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for size in table["size"].unique().to_pylist():
            rows = table.filter(pc.equal(table["size"], size))
            turned = matrix(rows["vector"], size) @ rotation(size)
            along = np.abs(turned).sum(1) / np.sqrt(size)
            rest = np.sqrt(np.maximum((turned * turned).sum(1) - along * along, 0))
            codes = pa.array([code.tobytes() for code in packed(turned > 0)], pa.binary())
            yield from rows.append_column("code", codes).append_column("along", pa.array(along)).append_column(
                "rest", pa.array(rest)).combine_chunks().to_batches()


def score_bounds(anchors: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product that each anchor can have with each coded row.

    The turned anchor is rounded to 16 steps, one popcount for each of the four bits. What the rounding and
    the part of a row beside its code can add is bounded by the product of their lengths.
    """
    size = anchors.shape[1]
    turned = anchors @ rotation(size)
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
    steps = np.rint((turned - low) / step).astype(np.int64)
    off = np.sqrt(((turned - low - steps * step) ** 2).sum(1, keepdims=True))
    set_steps = np.zeros((len(anchors), len(codes)))
    for plane in range(PLANES):
        mask = packed(steps >> plane & 1).view(np.uint64)
        for word in range(codes.shape[1]):
            set_steps += np.bitwise_count(mask[:, word, None] & codes[None, :, word]) * float(1 << plane)
    ones = np.bitwise_count(codes).sum(1)
    along_code = (low * (2.0 * ones - size) + step * (2 * set_steps - steps.sum(1, keepdims=True))) / np.sqrt(size)
    middle = along_code * along
    reach = off * along + np.sqrt((turned * turned).sum(1, keepdims=True)) * rest
    reach = reach * (1 + 1e-9) + 1e-6  # room for rounding
    return middle - reach, middle + reach


def scores_within(anchors: np.ndarray, rows: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Whole-numbered inner products where ``possible``, elsewhere NaN.

    Where most pairs are possible, one matrix product is cheaper than single ones. Doubles are exact below 2^53.
    """
    if possible.mean() > 0.1:
        return np.where(possible, anchors @ rows.T, np.nan)
    scores = np.full(possible.shape, np.nan)
    a, r = np.nonzero(possible)
    scores[a, r] = np.einsum("ij,ij->i", anchors[a], rows[r])
    return scores


def best_rows(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> pa.Table:
    """``anchor_id, window, vec_id, score``: the ``k`` best of ``rows`` for each anchor and each of its windows.

    An anchor's windows are the ranges ``least`` to ``most`` of allowed scores. Only rows of the same label
    count, or only those of others; the anchor itself never does. Ties go to the smaller ``vec_id``.
    """
    if not anchors.num_rows or not rows.num_rows:
        return FOUND.empty_table()
    size = rows["size"][0].as_py()
    ids, labels, vectors, codes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], size), words(rows["code"])
    along, rest = rows["along"].to_numpy(), rows["rest"].to_numpy()
    found = []
    for first in range(0, anchors.num_rows, TILE_ANCHORS):
        mine = anchors.slice(first, TILE_ANCHORS)
        my_ids, my_labels, my_vectors = mine["vec_id"].to_numpy(), mine["label"].to_numpy(), matrix(mine["vector"], size)
        least, most = (np.stack(mine[name].to_numpy(zero_copy_only=False)) for name in ("least", "most"))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] * least.shape[1]  # owner, row, score
        for start in range(0, len(ids), TILE_ROWS):
            part = slice(start, start + TILE_ROWS)
            low, high = score_bounds(my_vectors, codes[part], along[part], rest[part])
            allowed = (my_labels[:, None] == labels[part]) == same_label
            possible = allowed & (my_ids[:, None] != ids[part]) & (high >= least.min(1)[:, None]) & (low <= most.max(1)[:, None])
            scores = scores_within(my_vectors, vectors[part], possible)
            for w, (owner, near, score) in enumerate(best):
                a, r = np.nonzero((scores >= least[:, w, None]) & (scores <= most[:, w, None]))
                owner, near, score = np.append(owner, a), np.append(near, ids[part][r]), np.append(score, scores[a, r])
                order = np.lexsort((near, -score, owner))
                owner, near, score = owner[order], near[order], score[order]
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                full = place == k - 1
                least[owner[full], w] = score[full]  # nothing below the k-th best is of use any more
                best[w] = owner[place < k], near[place < k], score[place < k]
        for w, (owner, near, score) in enumerate(best):
            found.append(pa.table([pa.array(my_ids[owner]), pa.array(np.full(len(owner), w, np.int32)), pa.array(near),
                                   pa.array(score.astype(np.int64))], schema=FOUND))
    return pa.concat_tables(found)


FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, vec_id, score, rank`` over all rows; ``anchors`` has ``least`` and ``most``."""
    parts = lambda table, name: table.groupBy("size").agg(
        F.ceil(F.count("*") * F.col("size") * 8 / BLOCK_BYTES).alias(name))  # blocks of bounded bytes for each length
    counts = written(parts(rows, "slices").join(parts(anchors, "blocks"), "size"), "block-counts")
    part_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asked = anchors.join(counts, "size").withColumn("block", part_of("blocks")).withColumn("slice", every("slices"))
    searched = rows.join(counts, "size").withColumn("slice", part_of("slices")).withColumn("block", every("blocks"))
    keys = ("size", "slice", "block")
    found = asked.drop("slices", "blocks").groupBy(*keys).cogroup(searched.drop("slices", "blocks").groupBy(*keys)).applyInArrow(
        lambda a, r: best_rows(a, r, same_label, k), "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``. Components count as whole 256ths, rounded down, and a score
    is the inner product of two such vectors. The positives of an anchor are its best other rows of the same
    label. The negatives of each are the best rows of other labels whose score is between the two shares of
    the positive's; ties go to the smaller ``vec_id``.

    Rows without an id or a label, and vectors that are null or hold a null or a non-finite number, take no
    part. Vectors of different lengths are never compared. Rows that repeat a ``vec_id`` count as one row each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.size("embedding").alias("size"), whole.alias("vector"))
    coded = written(usable.mapInArrow(encode, CODED), "coded-vectors")
    anchors = written(coded.where(is_anchor).select("vec_id", "label", "size", "vector"), "anchors")
    anything = [F.array(F.lit(bound)).alias(name) for name, bound in (("least", -float("inf")), ("most", float("inf")))]
    near = written(_search(anchors.select("*", *anything), coded, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    of_anchor = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    share = lambda percent: F.transform("p", lambda p: p["positive_score"] * percent / 100)
    widened = lambda scores, bound: F.concat(scores, F.array_repeat(F.lit(bound), positives - F.size("p")))  # equally many for all
    windows = of_anchor.select(F.col("anchor_id").alias("vec_id"), widened(share(least_percent), float("inf")).alias("least"),
                               widened(share(most_percent), -float("inf")).alias("most"))
    found = _search(anchors.join(windows, "vec_id"), coded, False, negatives)
    pairs = found.join(near.withColumn("window", F.col("rank") - 1).drop("rank"), ["anchor_id", "window"])
    return pairs.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
