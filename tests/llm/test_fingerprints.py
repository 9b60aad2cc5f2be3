"""Fingerprints of invented texts, against the share of shingles that they really have in common."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyweave.llm import fingerprints


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string")
    prints = rows.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    return prints.select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()


def test_likeness_is_close_to_the_common_share(spark):
    rng, pairs, shares = random.Random(3), [], []
    for length in (12, 40, 200, 1500) * 12:
        words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        other = words[:length - rng.randrange(length)] + [f"v{rng.randrange(10**6)}" for _ in range(length // 4)]
        a, b = ({tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} for t in (words, other))
        pairs.append((" ".join(words), " ".join(other)))
        shares.append(len(a & b) / len(a | b))
    errors = [row.near - share for row, share in zip(compared(spark, pairs), shares)]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors) / len(errors)) < 0.015
    assert sum(e * e for e in errors) / len(errors) < 0.035**2


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    found = compared(spark, [(None, ""), ("", "one word"), ("... !", "-"), ("One, two", "one two"), ("one two", "two one"),
                             ("a b c d e f", "a b c d e f"), (long, long + " end"), ("é ü ж", "É Ü Ж")])
    assert [round(r.near, 1) for r in found] == [1, 0, 1, 1, 0, 1, 1, 1]
    assert [len(r.a) for r in found] == [0, 0, 0, 256, 256, 256, 256, 256]
    assert all(set(r.a + r.b) <= set("0123456789abcdef") for r in found)


def test_a_table_keeps_its_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "a", "y")], "doc_id long, text string, hash string")
    assert fingerprints.with_fingerprint(docs).columns == ["doc_id", "text", "hash", "fingerprint"]
    assert fingerprints.with_fingerprint(docs).count() == 3
    assert fingerprints.with_fingerprint(docs.limit(0)).count() == 0
