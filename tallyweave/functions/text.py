"""Text expressions: trimming, full-match patterns, letter runs and first letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters of Unicode general category L.
LETTER_RUN = r"\p{L}+"

# The three alphabet ranges of the word index, keyed by output field name. Only ASCII letters
# count, in either case; the first range that matches a word's first character wins.
LETTER_RANGES = (
    ("wordsFromAToH", "[A-Ha-h]"),
    ("wordsFromIToQ", "[I-Qi-q]"),
    ("wordsFromRToZ", "[R-Zr-z]"),
)


def control_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, control codes)."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``, not merely a part of it."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def letter_runs(col: Column) -> Column:
    """Array of the maximal runs of Unicode letters in ``col``, in order; never an empty word."""
    return F.regexp_extract_all(col, F.lit(LETTER_RUN), 0)


def first_char(col: Column) -> Column:
    return F.substring(col, 1, 1)


def ascii_lower_initial(col: Column) -> Column:
    """Lower-cased first character, folding ASCII letters only."""
    return F.translate(first_char(col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_range(word: Column, ranges=LETTER_RANGES) -> Column:
    """Name of the first range whose class matches the word's first character, else null."""
    initial = first_char(word)
    expr = None
    for name, char_class in ranges:
        cond = full_match(initial, char_class)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
