"""Tagged CSV lines: ``TAG,value,value,...`` where the tag picks the record layout.

The split is a bare comma split with no quoting or header. Trailing empty tokens are dropped
first; the tag is compared exactly (case-sensitive, untrimmed); values are stripped of
leading and trailing characters up to U+0020 and named by the layout's fields in position
order. Fields beyond the last value are absent; an empty value is present as ''. Lines whose
tag names no layout are skipped; lines with more values than the layout has fields are set
aside as errors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import control_trim
from tallyweave.sources.profile import Profile


def _layout_names(profile: Profile) -> Column:
    """Literal map: layout name -> array of its field names in position order."""
    pairs = [(F.lit(name), F.array(*[F.lit(f) for f in profile.field_names(name)]).cast("array<string>"))
             for name in sorted(profile.layouts)]
    return F.create_map(*chain.from_iterable(pairs))


def _split(lines: DataFrame, profile: Profile) -> DataFrame:
    tokens = F.split(F.regexp_replace(F.col("value"), ",+$", ""), ",", -1)
    # Produced by a generator so the regex split runs once per line, not once per use.
    return (lines.select("*", F.inline(F.array(F.struct(tokens.alias("_tokens")))))
            .withColumn("_tag", F.get(F.col("_tokens"), 0))
            .withColumn("_names", F.element_at(_layout_names(profile), F.coalesce(F.col("_tag"), F.lit(""))))
            .withColumn("_nvalues", F.size("_tokens") - 1))


def parse_tagged_lines(lines: DataFrame, profile: Profile, on_error: str = "drop") -> DataFrame:
    """Tagged records: ``line_id``, ``recordType``, ``fields`` (map of text) and ``raw``.

    A line with more values than its layout has fields is left out with ``on_error='drop'``
    (see :func:`tagged_line_errors`) and stops the job with ``'fail'``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    split = _split(lines, profile)
    if on_error == "fail":
        surplus = F.col("_names").isNotNull() & (F.col("_nvalues") > F.size("_names"))
        split = split.filter(F.when(surplus, F.raise_error(F.concat(F.lit("surplus values in line: "),
                                                                    F.substring("value", 1, 200))))
                             .otherwise(F.lit(True)))
    n = F.least(F.col("_nvalues"), F.size("_names"))
    values = F.transform(F.slice(F.col("_tokens"), 2, F.greatest(n, F.lit(0))), control_trim)
    fields = F.map_from_arrays(F.slice(F.col("_names"), 1, F.greatest(n, F.lit(0))), values)
    carried = [c for c in ("line_id",) if c in lines.columns]
    return (split
            .filter(F.col("_names").isNotNull() & (F.col("_nvalues") <= F.size("_names")))
            .select(*carried, F.col("_tag").alias("recordType"), fields.alias("fields"),
                    F.col("value").alias("raw")))


def tagged_line_errors(lines: DataFrame, profile: Profile) -> DataFrame:
    """Lines whose tag names a layout but which carry more values than it has fields."""
    split = _split(lines, profile)
    carried = [c for c in ("line_id", "source_file", "line_no") if c in lines.columns]
    return (split
            .filter(F.col("_names").isNotNull() & (F.col("_nvalues") > F.size("_names")))
            .select(*carried, F.col("_tag").alias("recordType"),
                    F.col("_nvalues").cast("int").alias("values"),
                    F.size("_names").cast("int").alias("expected")))
