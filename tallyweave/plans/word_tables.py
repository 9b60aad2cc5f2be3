"""Word index queries over the table ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweave.config import read_table
from tallyweave.operators import words as wd

# Default pattern of the full-match filter: an ASCII a-h initial in either case, then letters.
A_TO_H_WORD = r"[A-Ha-h]\p{L}*"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.route_letter_ranges(wd.tokenize_words(_lines(spark, tables_dir)))


def drop_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.drop_empty_lines(_lines(spark, tables_dir)).select("line_id", "value")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.tokenize_words(_lines(spark, tables_dir))


def filter_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = A_TO_H_WORD) -> DataFrame:
    return wd.filter_by_pattern(wd.tokenize_words(_lines(spark, tables_dir)), pattern)


def route_letter_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(spark, tables_dir)


def group_words_by_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.group_words_by_letter(_routed(spark, tables_dir))


def combine_letter_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.combine_letter_maps(wd.group_words_by_letter(_routed(spark, tables_dir)))


def letter_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.letter_word_counts(_routed(spark, tables_dir))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_index(_lines(spark, tables_dir))


def word_index_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_index_flat(_lines(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.approx_vocabulary_size(_routed(spark, tables_dir))


# Reference SQL (DuckDB dialect). DuckDB's regexp_extract_all with \p{L} and explicit ASCII
# character classes match the Java patterns used above.
_ROUTED_WORDS_SQL = r"""
WITH tokens AS (
  SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines
), routed AS (
  SELECT word,
         CASE WHEN regexp_full_match(substr(word, 1, 1), '[A-Ha-h]') THEN 'wordsFromAToH'
              WHEN regexp_full_match(substr(word, 1, 1), '[I-Qi-q]') THEN 'wordsFromIToQ'
              WHEN regexp_full_match(substr(word, 1, 1), '[R-Zr-z]') THEN 'wordsFromRToZ' END AS range,
         translate(substr(word, 1, 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS letter
  FROM tokens
)
"""

LETTER_WORD_COUNTS_SQL = _ROUTED_WORDS_SQL + """
SELECT range, letter, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM routed WHERE range IS NOT NULL
GROUP BY range, letter
"""

WORD_INDEX_FLAT_SQL = _ROUTED_WORDS_SQL + """
SELECT range, letter, word, CAST(count(*) AS BIGINT) AS occurrences
FROM routed WHERE range IS NOT NULL
GROUP BY range, letter, word
"""

DROP_EMPTY_LINES_SQL = """
SELECT line_id, value FROM text_lines WHERE length(value) > 0
"""

TOKENIZE_WORDS_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS position, words[pos] AS word
FROM (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS words FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""

ROUTE_LETTER_RANGES_SQL = r"""
WITH t AS (
  SELECT line_id, CAST(pos AS INTEGER) AS position, words[pos] AS word
  FROM (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS words FROM text_lines),
       LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
), r AS (
  SELECT *, CASE WHEN regexp_full_match(substr(word, 1, 1), '[A-Ha-h]') THEN 'wordsFromAToH'
                 WHEN regexp_full_match(substr(word, 1, 1), '[I-Qi-q]') THEN 'wordsFromIToQ'
                 WHEN regexp_full_match(substr(word, 1, 1), '[R-Zr-z]') THEN 'wordsFromRToZ' END AS range
  FROM t
)
SELECT line_id, position, word, range FROM r WHERE range IS NOT NULL
"""

FILTER_BY_PATTERN_SQL = r"""
WITH t AS (
  SELECT line_id, CAST(pos AS INTEGER) AS position, words[pos] AS word
  FROM (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS words FROM text_lines),
       LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
)
SELECT line_id, position, word FROM t WHERE regexp_full_match(word, '[A-Ha-h]\p{L}*')
"""

_LETTER_GROUPS_SQL = _ROUTED_WORDS_SQL + """
, groups AS (
  SELECT range, letter, list(word ORDER BY word) AS words FROM routed WHERE range IS NOT NULL GROUP BY range, letter
)
"""

GROUP_WORDS_BY_LETTER_SQL = _LETTER_GROUPS_SQL + "SELECT range, letter, words FROM groups"

COMBINE_LETTER_MAPS_SQL = _LETTER_GROUPS_SQL + """
SELECT range, map_from_entries(list(struct_pack(k := letter, v := words))) AS words FROM groups GROUP BY range
"""

WORD_INDEX_SQL = _LETTER_GROUPS_SQL + """
, maps AS (
  SELECT range, map_from_entries(list(struct_pack(k := letter, v := words))) AS m FROM groups GROUP BY range
)
SELECT coalesce((SELECT m FROM maps WHERE range = 'wordsFromAToH'), MAP {}) AS wordsFromAToH,
       coalesce((SELECT m FROM maps WHERE range = 'wordsFromIToQ'), MAP {}) AS wordsFromIToQ,
       coalesce((SELECT m FROM maps WHERE range = 'wordsFromRToZ'), MAP {}) AS wordsFromRToZ
"""

WORD_SEARCH_INDEX_SQL = r"""
WITH words AS (SELECT doc_name, line_no, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
, found AS (SELECT translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, doc_name,
                   count(*) AS occurrences, CAST(min(line_no) AS INT) AS first_line FROM words GROUP BY ALL)
SELECT *, occurrences * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / count(*) OVER (PARTITION BY term)) AS weight
FROM found
"""
