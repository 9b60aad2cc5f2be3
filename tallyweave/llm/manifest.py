"""Merkle manifests: one digest that stands for a whole dataset, and a short proof for each of its rows.

Every row has a digest. In each group of rows, such as the documents of a language, every eight
neighbouring digests are hashed into one, again and again, until one is left for the group. The groups'
digests are joined in the same way into the root.

The manifest stores a record for every inner digest: the digests it was made of. A proof is found by
descending through these records from the root. The digits of a row's rank, to base eight, say which child
is next, and the digests beside it are collected on the way. Rows that share part of their way share the
work for it. Whoever holds the root can check a single row with its proof, without the rest of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.config import scratch_path
from tallyweave.llm.common import numbered, written

CHILD_BITS = 3
CHILDREN = 1 << CHILD_BITS
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH_TYPE = "array<struct<before:string,after:string>>"


def fields_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: ``-`` for a null one, else its number of UTF-8 bytes, a colon and its value.

    The lengths keep apart rows whose values would read alike when written one after the other.
    """
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_trees(nodes: DataFrame, path: str) -> DataFrame:
    """Join the digests of each tree until one is left; returns ``tree, digest, height`` of these.

    ``nodes`` has ``tree, place, digest`` and ``n``, the number of digests in the tree. The records of each
    level are written below ``path``.
    """
    level = 0
    tops = nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    left = nodes.agg(F.max("n")).first()[0] or 0
    while left > 1:
        level, left = level + 1, -(-left // CHILDREN)
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        nodes = _stored(nodes.where("n > 1").groupBy("tree", F.shiftright("place", CHILD_BITS).alias("place"))
                        .agg(children.alias("children"), F.ceil(F.first("n") / CHILDREN).alias("n"))
                        .withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{path}/level={level}")
        tops = tops.union(nodes.where("n = 1").select("tree", "digest", F.lit(level)))
    return tops


def write_manifest(leaves: DataFrame, path: str, group: str, order: str) -> None:
    """Write the manifest of all rows below ``path``.

    ``leaves`` has the row's digest as ``leaf``, the columns named by ``group`` and ``order``, and any others,
    which are kept beside it (but not ``tree``, ``place``, ``first`` or ``n``). Groups and rows are in ascending order, null first; rows of equal order follow
    each other by digest. A group's only row is its own top. An empty table has no root.
    """
    placed = numbered(leaves, "leaf_place", group, order, "leaf")
    groups = placed.groupBy(F.col(group).alias("member_group")).agg(F.min("leaf_place").alias("first"),
                                                                    F.count("*").alias("n"))
    trees = numbered(groups, "tree", "first")
    stored = _stored(placed.join(trees, F.col(group).eqNullSafe(F.col("member_group")))
                     .withColumn("place", F.col("leaf_place") - F.col("first")).drop("leaf_place", "first", "member_group"),
                     f"{path}/leaves")
    nodes = stored.select("tree", "place", F.col("leaf").alias("digest"), "n")
    tops = _stored(_write_trees(nodes, f"{path}/groups"), f"{path}/tops")
    root = _write_trees(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                    F.lit(tops.count()).alias("n")), f"{path}/dataset")
    root.write.parquet(f"{path}/root")


def root_digest(spark: SparkSession, path: str) -> str | None:
    """The digest of the whole dataset, or None if it has no rows."""
    root = spark.read.parquet(f"{path}/root").first()  # one row
    return root and root.digest


def _descend(spark: SparkSession, path: str, tops: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with ``top`` and ``path``: the digests beside their way down, from the top on.

    ``tops`` has ``tree, digest, height, top, path``, where ``path`` is the way already gone, and ``wanted``
    has ``tree, place`` and any other columns.
    """
    tallest = tops.agg(F.max("height")).first()[0] or 0
    parent = F.shiftright("place", CHILD_BITS)
    asked = [wanted]  # the nodes of each level that lead to a wanted leaf
    if tallest > 1:
        asked.append(written(wanted.select("tree", parent.alias("place")).distinct(), "asked-nodes"))
        asked += (asked[1].select("tree", F.shiftright("place", CHILD_BITS * level).alias("place")).distinct()
                  for level in range(1, tallest - 1))
    arriving = tops.withColumn("place", F.lit(0).cast("long"))
    reached = arriving.where(F.col("height") == tallest)
    for level in range(tallest, 0, -1):
        records = spark.read.parquet(f"{path}/level={level}").select("digest", "children").dropDuplicates(["digest"])
        opened = reached.join(records, "digest").select("tree", F.col("place").alias("above"), "top", "path", "children")
        digit = F.col("place").bitwiseAND(F.lit(CHILDREN - 1)).cast("int")
        beside = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                          F.array_join(F.slice("children", digit + 2, F.lit(CHILDREN)), "").alias("after"))
        nodes = asked[level - 1].withColumn("above", parent).join(opened, ["tree", "above"]).select(
            *asked[level - 1].columns, F.get("children", digit).alias("digest"), "top",
            F.concat("path", F.array(beside)).alias("path"))
        others = asked[level - 1].join(arriving.where(F.col("height") == level - 1).drop("place", "height"), "tree")
        reached = nodes.unionByName(others.select(nodes.columns))
    return reached if tallest else wanted.join(arriving.drop("place", "height"), "tree")


def prove(spark: SparkSession, path: str, requests: DataFrame | None = None) -> DataFrame:
    """The requested leaves of a manifest with ``subroot``, ``root`` and ``path``, the digests from leaf to root.

    ``requests`` are rows of the manifest's table ``leaves``, by default all. Each step of ``path`` holds the
    digests ``before`` and ``after`` the row's own.
    """
    leaves = spark.read.parquet(f"{path}/leaves") if requests is None else requests
    root = root_digest(spark, path)
    tops = spark.read.parquet(f"{path}/tops")
    start = spark.read.parquet(f"{path}/root").select("*", F.lit("").alias("top"), F.array().cast(PATH_TYPE).alias("path"))
    trees = leaves.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place")).distinct()
    ways = _descend(spark, f"{path}/dataset", start, trees).select(F.col("place").alias("tree"), "path")
    tops = written(tops.join(ways, "tree").select("tree", "digest", "height", F.col("digest").alias("top"), "path"), "tops")
    found = _descend(spark, f"{path}/groups", tops, leaves.drop("n"))
    return found.select(*(c for c in found.columns if c not in ("tree", "place", "digest", "top", "path")),
                        F.col("top").alias("subroot"), F.lit(root).alias("root"), F.reverse("path").alias("path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's own level up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def audit_documents(docs: DataFrame) -> DataFrame:
    """Record all documents in a manifest and check the texts received later against its root.

    ``docs`` has the columns of documents and ``received_text``, the text to check. Returns ``doc_id, leaf,
    subroot, root, proof_sha256`` of the recorded document, and the ``folded_root`` that the received one
    leads to with the same proof; ``verified`` tells whether that is the root. Every row has a result,
    also where it repeats another or holds nulls; an empty table gives none.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "manifest")
    *others, _ = (F.col(name) for name in DOCUMENT_FIELDS)
    same = F.col("received_text").eqNullSafe(F.col("text"))
    leaves = docs.select("doc_id", "lang", fields_digest(*others, F.col("text")).alias("leaf"),
                         F.when(~same, fields_digest(*others, F.col("received_text"))).alias("received"))
    write_manifest(written(leaves, "document-digests"), path, "lang", "doc_id")
    folded = prove(spark, path).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                                       fold(F.coalesce("received", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
