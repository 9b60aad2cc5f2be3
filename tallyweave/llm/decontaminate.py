"""Find benchmark items inside documents by MinHash containment search.

An item is contained in a document when at least 80% of its distinct five-word shingles occur
there. Each item is represented by its smallest shingle hashes, a bottom-k MinHash signature. Items
are partitioned by size, and each size class takes just enough hashes that an item contained at the
threshold must share one of them with the document, however long the document is. Documents that
meet a signature are candidates, and their shingles are then compared with the whole items.

An item of fewer than five words is a single shingle of its own length, so documents are searched for
runs of that length too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.common import written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that punctuation and layout do not matter."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, *widths: int) -> Column:
    """Hashes of a text's runs of so many words, five if not said; a shorter text is one shingle, a blank one none."""

    def hashes(words: Column, width: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    # binding the words to a lambda variable makes Spark split the text once
    return F.flatten(F.transform(F.array(plain_words(text)), lambda w: F.when(
        F.size(w) > 0, F.concat(*(hashes(w, n) for n in widths or (SHINGLE_WORDS,)))).otherwise(F.array().cast("array<long>"))))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id, words, hashes, signature`` per item that has a word; ``words`` is the length of its shingles.

    A size class holds items of up to ``2^c`` distinct shingles. Missing shingles of a contained
    item number at most ``(1 - containment) * 2^c``, so one hash more than that must meet.
    """
    hashes = items.select("item_id", F.least(F.size(plain_words(F.col("text"))), F.lit(SHINGLE_WORDS)).alias("words"),
                          F.array_sort(F.array_distinct(shingle_hashes(F.col("text")))).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    needed = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    return hashes.where(F.size("hashes") > 0).withColumn("signature", F.slice("hashes", F.lit(1), needed))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment``: every benchmark item found inside a document.

    Blank items and texts match nothing. An item of fewer than five words matches where exactly those
    words follow each other. Rows without an id are not searched; rows that repeat an id are read as one
    document or item. Empty tables give an empty result.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = written(item_signatures(items.where("item_id IS NOT NULL")), "benchmark-signatures")
    probes = signed.select(F.explode("signature").alias("hash")).distinct()
    widths = {row.words for row in signed.select("words").distinct().collect()} | {SHINGLE_WORDS}  # 1 to 5
    runs = shingle_hashes(F.col("text"), *sorted(widths))
    shingles = texts.select("doc_id", F.explode(runs).alias("hash"))
    candidates = written(shingles.join(written(probes, "benchmark-probes"), "hash", "left_semi")
                         .select("doc_id").distinct(), "contamination-candidates")
    suspects = texts.join(candidates, "doc_id", "left_semi").select(
        "doc_id", F.explode(F.array_distinct(runs)).alias("hash"))
    parts = written(signed.select("item_id", F.explode("hashes").alias("hash")).distinct(), "benchmark-shingles")
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("size"))
    found = (suspects.join(parts, "hash").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
             .join(sizes, "item_id").withColumn("containment", F.col("shared") / F.col("size")))
    return found.where(F.col("containment") >= containment).select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged. Rows without an id stay."""
    found = written(contained_items(docs, items, containment).select("doc_id").distinct(), "contaminated-documents")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
