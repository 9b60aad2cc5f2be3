"""Word index: tokens, ranges, the one-record index and its flat form."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import tables
from tallyweave.plans import word_tables as wt


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def test_vocabulary_estimate_within_five_percent(spark):
    d = tables("sf0.01")
    exact = {r.range: r.n for r in wt.route_letter_ranges(spark, d).groupBy("range")
             .agg(F.countDistinct("word").alias("n")).collect()}
    for r in wt.approx_vocabulary_size(spark, d).collect():
        assert abs(r.distinct_words_estimate - exact[r.range]) <= 0.05 * exact[r.range]
