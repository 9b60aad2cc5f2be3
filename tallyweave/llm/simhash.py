"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole join.

Two fingerprints that differ in at most ``d`` bits must agree closely on one part of the bits:
cut the 64 bits into parts and give part ``i`` a threshold ``t_i`` so that the ``t_i + 1`` add up
to ``d + 1``; then some part differs in at most ``t_i`` bits. Bits that tend to agree with each
other are put in the same part, which leaves the other parts more selective, and the thresholds
are chosen by dynamic programming on the number of rows and candidates each would cause.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.common import connected_groups, written

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer (0 if there is no word)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hash_of = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((hash_of(s, HASH_SEED) for s in shingles), "<u8", len(words) - width + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)]
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every row's whole text."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.select("doc_id", of_texts(F.col("text")).alias("fp"))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every pair of bits how many fingerprints set both."""

    def joint_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(values.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.indices((BITS, BITS))
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()),
                                          pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])

    counts = prints.select("fp").mapInArrow(joint_counts, "i long, j long, n long")
    both = np.zeros((BITS, BITS))
    for row in counts.groupBy("i", "j").agg(F.sum("n").alias("n")).collect():  # 64 x 64 rows at most
        both[row.i, row.j] = row.n
    return prints.count(), both


def _correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` equal groups, each grown around its most correlated bits."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        rest = sorted(left)
        group = [max(rest, key=lambda b: together[b, rest].sum())]
        while len(group) < size:
            rest = sorted(left - set(group))
            group.append(max(rest, key=lambda b: together[b, group].sum()))
        groups.append(sorted(group))
        left -= set(group)
    return groups


def choose_parts(n: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest ``(bits, threshold)`` parts that miss no pair within ``max_distance`` bits.

    The cost of a part is the probes it sends plus the random candidates it meets. Candidates are
    estimated from how often two fingerprints agree on each bit.
    """
    share = np.diag(both) / max(n, 1)
    agree = share**2 + (1 - share) ** 2
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    together = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    best = (np.inf, [])
    for parts in range(1, max_distance + 2):
        groups = _correlated_parts(together, parts)
        # plans[s]: cheapest thresholds so far whose (threshold + 1) add up to s
        plans = {0: (0.0, [])}
        for group in groups:
            differing = np.array([1.0])  # chance that 0, 1, ... bits of the part differ
            for bit in group:
                differing = np.convolve(differing, [agree[bit], 1 - agree[bit]])
            probes, step = 0, {}
            for s, (cost, chosen) in plans.items():
                step[s] = min(step.get(s, (np.inf, [])), (cost, [*chosen, -1]))
            for t in range(max_distance + 1):
                probes += len(list(combinations(group, t))) if t < 3 else np.inf
                if not np.isfinite(probes):
                    break
                more = n * probes + 0.05 * n * n * differing[:t + 1].sum()
                for s, (cost, chosen) in plans.items():
                    step[s + t + 1] = min(step.get(s + t + 1, (np.inf, [])), (cost + more, [*chosen, t]))
            plans = step
        cost, chosen = plans.get(max_distance + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b, fp_a, fp_b``: pairs of distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct fingerprint: ``fp`` and the id ``id`` that stands for it.
    """
    n, both = _bit_statistics(prints)
    parts = choose_parts(n, both, max_distance)
    masks = [sum(1 << b for b in bits) for bits, _ in parts]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
            for k, m in enumerate(signed)]
    index = prints.select("id", "fp", F.inline(F.array(*keys)))
    near = []  # flips of up to `threshold` bits inside each part
    for k, (bits, threshold) in enumerate(parts):
        for t in range(threshold + 1):
            for flipped in combinations(bits, t):
                flip = sum(1 << b for b in flipped)
                near.append((k, signed[k], flip - (1 << BITS) if flip >> (BITS - 1) else flip))
    flips = F.from_json(F.lit(pd.DataFrame(near, columns=["part", "mask", "flip"]).to_json(orient="records")),
                        "array<struct<part:int,mask:long,flip:long>>")
    probes = prints.select(F.col("id").alias("id_b"), F.col("fp").alias("fp_b"), F.inline(flips)).select(
        "id_b", "fp_b", "part", F.col("fp_b").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp_b"))) <= max_distance
    return (index.join(probes, ["part", "key"]).where((F.col("fp") < F.col("fp_b")) & close)
            .select(F.col("id").alias("a"), F.col("id_b").alias("b"), F.col("fp").alias("fp_a"), "fp_b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fp, component_id``: every row's fingerprint and group of near duplicates.

    Fingerprints link when at most ``max_distance`` bits differ, and a group is everything that
    links reach; ``component_id`` is its smallest doc_id. Texts with the same fingerprint are
    linked once, through their smallest id, so a group of a million copies costs one row.

    Null and blank texts share fingerprint 0 and are linked like any other. Rows that repeat a
    doc_id are each returned. A row with a null doc_id gets its group's id, which is null only if
    no row of the group has an id. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = linked_fingerprints(distinct.where("id IS NOT NULL"), max_distance)
    groups = connected_groups(docs.sparkSession, links)
    named = distinct.join(groups, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep of each near-duplicate group the document with the smallest doc_id.

    Rows that repeat a doc_id are one document and stay or go together. A row without a doc_id
    stays, as nothing tells which document it is. All columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    surplus = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "surplus-documents")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
