"""Mix sources to target weights by repeating or thinning out their documents.

The words of every source are counted, the wanted total is shared out by weight, and each source
gets a repetition rate: its target over its size. A document is then taken ``floor(rate)`` times,
plus once more with a probability equal to the rest of the rate, drawn from a seeded hash of the
document, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (0 for a null text)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A number in [0, 1) that depends only on the seed and the document."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sources: DataFrame, total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` and ``rate`` to a table of ``source, source_size, weight``.

    The targets add up to ``total_share`` of all words and follow the weights, except that none
    exceeds ``most_repeats`` times its source's size. What such a source cannot take is shared
    among the others by weight, which is the same as raising one common level until the total
    fits. If every source is at its limit, the targets are the limits.
    """
    sources = written(sources, "source-sizes")
    limit = F.col("source_size") * most_repeats
    total, weights = sources.agg(F.sum("source_size") * total_share, F.sum("weight")).first()
    level, before = (total / weights if weights else 0.0), None
    while level != before:
        full = F.col("weight") * level >= limit
        taken, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double")))).first()
        before, level = level, max(level, (total - taken) / open_weight) if open_weight else level
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def with_copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's figures and ``copies`` to rows that have ``source`` and ``draw``."""
    named = targets.withColumnRenamed("source", "target_source")
    whole = F.floor("rate")
    return (rows.join(named, rows["source"].eqNullSafe(named["target_source"])).drop("target_source")
            .withColumn("copies", (whole + (F.col("draw") < F.col("rate") - whole).cast("long")).cast("long")))


def mixing_plan(docs: DataFrame, weigh, total_share: float = 1.5, most_repeats: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Per row of ``docs``: ``doc_id, source, size, source_size, weight, target, rate, copies``.

    ``weigh`` turns the table of ``source, source_size`` into one that also has ``weight``. A null
    source is a source of its own, a null text has no words, and rows that repeat a document are
    drawn alike. An empty table gives an empty plan.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")),
                    "document-sizes")
    sources = weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return with_copies(sized, source_targets(sources, total_share, most_repeats)).drop("draw")


def mix(docs: DataFrame, weigh, total_share: float = 1.5, most_repeats: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    sources = weigh(docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size")))
    targets = source_targets(sources, total_share, most_repeats).select("source", "rate")
    packed = docs.select("source", draw(seed).alias("draw"), F.struct(*docs.columns).alias("doc"))
    taken = with_copies(packed, targets).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
