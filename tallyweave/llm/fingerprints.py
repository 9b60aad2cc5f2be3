"""Short fingerprints of texts that tell how much two texts have in common.

A text is the set of its five-word shingles. Each shingle is hashed once, and its hash picks one of 256 bins.
A bin keeps the smallest hash that falls into it (one-permutation MinHash). A bin that stays empty borrows
from another one: it has a list of all bins in a random order of its own, the same for every text, and takes
the first that is not empty (optimal densification). Of each bin, four bits are kept, a hexadecimal digit.

Two bins agree with a probability equal to the share of shingles that the texts have in common, and else by
chance in one of 16 cases. ``likeness`` corrects for that.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
SHINGLE_WORDS = 5

# The first bins that each bin would borrow from. Few texts need more, so the rest of the order is only worked out then.
BORROWED_FIRST = 16


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _shingles(text: Column) -> Column:
    """One hash for each run of five words, or for all words if there are fewer; none for a text without words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
    return _given(F.transform(words, lambda word: F.xxhash64(word)), lambda w: F.when(F.size(w) > 0, F.transform(
        starts(w), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))).otherwise(F.array().cast("array<long>")))


def _bin(shingle: Column) -> Column:
    return (F.shiftright(shingle, 64 - BIN_BITS) + BINS // 2).cast("int")


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin that is not empty. In ascending order, the hashes of a bin lie together."""
    return _given(F.sort_array(hashes), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, F.greatest(i - 1, F.lit(0)))))))


def _in_bins(smallest: Column) -> Column:
    """The hashes at their bins' places, null where a bin is empty."""
    nothing = F.lit(None).cast("long")
    gap = lambda x, i: _bin(x) - F.when(i == 0, F.lit(-1)).otherwise(_bin(F.get(smallest, F.greatest(i - 1, F.lit(0))))) - 1
    return F.flatten(F.transform(smallest, lambda x, i: F.concat(F.array_repeat(nothing, gap(x, i)), F.array(x))))


def _digits(bins: Column, smallest: Column) -> Column:
    """One digit for each bin, of its own or a borrowed hash.

    The number of the bin is hashed with it, or the bins of a short text would agree by chance all at once.
    """
    rng = random.Random(1)
    orders = [F.lit([rng.randrange(BINS) for _ in range(BINS)]) for _ in range(BORROWED_FIRST)]

    def digit(i: Column) -> Column:
        last = F.array_min(F.transform(smallest, lambda x: F.struct(F.xxhash64(i, _bin(x)).alias("at"), x.alias("hash"))))
        kept = F.coalesce(F.get(bins, i), *(F.get(bins, F.get(order, i)) for order in orders), last["hash"])
        return F.lower(F.hex(F.xxhash64(kept, i).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), digit), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: 256 hexadecimal digits, or an empty text if it has no word.

    A null text is an empty one, and a text of fewer than five words is one shingle. Letter case,
    punctuation and layout do not matter.
    """
    return _given(_smallest(_shingles(F.coalesce(text, F.lit("")))), lambda s: F.when(F.size(s) == 0, "").otherwise(
        _given(_in_bins(s), lambda bins: _digits(bins, s))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1, from their fingerprints.

    Its standard error is 0.03 at most for texts of several hundred words. Texts without a word are like
    each other and unlike all others.
    """
    agree = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda same: same))
    chance = 1 / (1 << KEPT_BITS)
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(F.greatest((agree / BINS - chance) / (1 - chance), F.lit(0.0))))


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """The documents with the ``fingerprint`` of their whole text; all other columns stay."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint the edited text of every document and compare the document with it and with another one.

    ``docs`` has ``doc_id, text, fingerprint, edited_text, next_fingerprint``. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, one row for each of ``docs``.
    """
    edited = F.coalesce("edited_text", F.lit(""))
    prints = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                         F.sha2(edited, 256).alias("edited_sha256"), "fingerprint",
                         fingerprint(edited).alias("edited_fingerprint"), "next_fingerprint")
    return prints.withColumns({"near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
                               "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint"))}).drop("next_fingerprint")
