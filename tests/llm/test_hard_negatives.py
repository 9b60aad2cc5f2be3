"""Hard negatives on small invented vectors, against comparing everything."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, size string, code int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


def mined(spark, rows, every):
    found = hn.hard_negatives(table(spark, rows), F.col("vec_id") % every == 0).collect()
    return {tuple(r) for r in found}


def brute_force(rows, every):
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows
             if None not in (i, v, label) and len(v) and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a, (mine, label) in whole.items():
        if a % every == 0:
            score = {i: int(v @ mine) for i, (v, _) in whole.items() if i != a and len(v) == len(mine)}
            best = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in best if whole[i][1] == label][:5]:
                near = [i for i in best if whole[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
                found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:10], 1)}
    return found


def test_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * rng.choice([0.1, 1])).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 2) for i in range(30)]  # ties
    rows += [(500, [0.0] * 20, 1), (501, None, 1), (502, rows[0][1], None), (503, [None] * 20, 1), (504, [float("nan")] * 20, 1),
             (505, [], 1), (None, rows[0][1], 1), (510, [1.0, 2.0], 0), (511, [2.0, 1.0], 0), (512, [1.0, 0.5], 1), (513, [-9.0, 1.0], 2)]
    expected = brute_force(rows, 10)
    assert len(expected) > 500 and mined(spark, rows, 10) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 1)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_without_positives_or_negatives(spark, rows):
    assert mined(spark, rows, 10) == set()


def test_bounds_hold_and_rule_out_far_rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 100)) * 100
    vectors = np.floor(np.repeat(centres, 20, 0) + rng.normal(size=(400, 100)))
    batch = pa.RecordBatch.from_arrays([pa.array(vectors.tolist()), pa.array([100] * 400)], ["vector", "size"])
    coded = pa.Table.from_batches(list(hn.encode([batch])))
    low, high = hn.score_bounds(vectors[:50], hn.words(coded["code"]), coded["along"].to_numpy(), coded["rest"].to_numpy())
    scores = vectors[:50] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.9 * scores.max(1, keepdims=True)).mean() > 0.8
