"""The dataset manifest on small invented documents, against hashlib."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyweave.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string, leaf string, tree int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(doc, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*doc[:4], text)))


def top_of(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0]


def audited(spark, docs):
    rows = [(*doc, "clash", 1) for doc in docs]  # two columns named like the operator's own
    return manifest.audit_documents(spark.createDataFrame(rows, SCHEMA)).collect()


def test_every_row_is_proved_and_altered_ones_are_found(spark):
    docs = [(i, "s", "en", 3, f"Text {i}", f"Text {i}") for i in range(75)]
    docs += [(i, None, "é", None, None, None) for i in range(100, 109)]
    docs += [(200, "s", None, 0, "", "x"), (None, "s", "de", 1, "no id", None), (7, "s", "en", 3, "Text 7", "text 7")]
    groups = {}
    for doc in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, leaf_of(d, d[4]))):
        groups.setdefault(doc[2], []).append(leaf_of(doc, doc[4]))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    root = top_of([top_of(groups[n]) for n in names])

    found = audited(spark, docs)
    assert sorted(r.leaf for r in found) == sorted(leaf_of(d, d[4]) for d in docs)
    assert {r.root for r in found} == {root}
    assert {r.subroot for r in found} == {top_of(g) for g in groups.values()}
    altered = sorted(str(d[0]) for d in docs if d[4] != d[5])
    assert sorted(str(r.doc_id) for r in found if not r.verified) == altered
    assert all(r.verified == (r.folded_root == root) for r in found)


def test_proof_lists_the_digests_beside_the_way_up(spark):
    docs = [(i, "s", "en", 1, "x" * i, "x" * i) for i in range(10)] + [(50, "s", "fr", 1, "y", "y")]
    leaves = [leaf_of(d, d[4]) for d in docs]
    left, right = sha(*leaves[:8]), sha(*leaves[8:10])
    found = {r.doc_id: r for r in audited(spark, docs)}
    assert found[9].proof_sha256 == sha(leaves[8], left, leaves[10])
    assert found[2].proof_sha256 == sha(*leaves[:2], *leaves[3:8], right, leaves[10])
    assert found[50].proof_sha256 == sha(sha(left, right)) and found[50].subroot == leaves[10]


@pytest.mark.parametrize("docs", [[], [(1, "s", "en", 1, "only", "only")]])
def test_smallest_tables(spark, docs):
    found = audited(spark, docs)
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found] == [
        (leaf_of(d, d[4]),) * 3 + (sha(""), True) for d in docs]


def test_single_rows_are_proved_from_the_stored_manifest(spark, scratch):
    leaves = spark.range(1000).select("id", (F.col("id") % 3).alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest.write_manifest(leaves, scratch + "/m", "part", "id")
    wanted = spark.read.parquet(scratch + "/m/leaves").where("id IN (5, 998)")
    folded = manifest.prove(spark, scratch + "/m", wanted).select("id", manifest.fold(F.col("leaf"), F.col("path")).alias("root"))
    assert sorted(map(tuple, folded.collect())) == [(i, manifest.root_digest(spark, scratch + "/m")) for i in (5, 998)]
