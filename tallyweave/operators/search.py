"""A search index over text files: which files hold a term, how often, and how tellingly.

A term weighs more in a file the more often it occurs there and the fewer files hold it.

Scale notes. Occurrences are counted per term and file before anything is shuffled. The stored index is
spread over folders by a hash of the term and sorted by term inside them, so a lookup opens one folder for
each term and reads only the parts of its files that can hold it. Terms of very many files are cut over
several tasks and files.

Most searches hold a common word, so almost every file has some score for almost every search. These scores
are added up inside the tasks, for a block of searches and a block of files at a time, and only the best of
each block are shuffled.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyweave.operators.words import tokenize_words

FOLDERS = 64

# About how many rows of the index, and of the searches, one task compares, and how many scores it holds at a time.
BLOCK_ROWS = 1 << 19
SCORES_AT_A_TIME = 1 << 21


def as_term(word: Column) -> Column:
    """The word with A-Z in lower case; all other characters, accented ones included, stay as they are."""
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def search_index(lines: DataFrame) -> DataFrame:
    """``term, doc_name, occurrences, first_line, weight`` for every term of every file.

    ``weight`` is ``occurrences * ln(all files / files that hold the term)``, where files without a
    word count too.
    """
    files = lines.select("doc_name").distinct().count()
    postings = (tokenize_words(lines, keep=("doc_name", "line_no")).groupBy(as_term(F.col("word")).alias("term"), "doc_name")
                .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line")))
    holders = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_files"))
    return postings.join(holders, "term").select("term", "doc_name", "occurrences", "first_line",
                                                 (F.col("occurrences") * F.log(files / F.col("_files"))).alias("weight"))


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def write_search_index(index: DataFrame, path: str) -> None:
    """Store the index so that the files of a term can be found without reading the rest."""
    order = ("folder", "term", "doc_name")
    (index.withColumn("folder", _folder(F.col("term"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("folder").parquet(path))


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("folder")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold a word, whatever the case of its ASCII letters."""
    term = as_term(F.lit(word))
    return spark.read.parquet(path).where((F.col("folder") == _folder(term)) & (F.col("term") == term)).drop("folder")


def _best_of_block(searches: pa.Table, telling: pa.Table, k: int) -> pa.Table:
    """``search_doc, doc_name, score``: the ``k`` best files of one block for each search of another."""
    names = telling["doc_name"].unique()
    names = names.take(pc.sort_indices(names, null_placement="at_start"))  # so equal scores are in the order of the names
    terms = telling["term"].unique()
    term = pc.index_in(telling["term"], terms).to_numpy()
    order = np.argsort(term, kind="stable")
    files, weights = pc.index_in(telling["doc_name"], names).to_numpy()[order], telling["weight"].to_numpy()[order]
    starts = np.searchsorted(term[order], np.arange(len(terms) + 1))

    askers = searches["search_doc"].unique()
    searches = searches.append_column("_term", pc.index_in(searches["term"], terms)).filter(pc.field("_term").is_valid())
    asker, wanted = pc.index_in(searches["search_doc"], askers).to_numpy(), searches["_term"].to_numpy()
    order = np.argsort(asker, kind="stable")
    asker, wanted = asker[order], wanted[order]
    found, step = [], max(1, SCORES_AT_A_TIME // max(1, len(names)))
    for first in range(0, len(askers), step):
        scores = np.zeros((min(step, len(askers) - first), len(names)))
        low, high = np.searchsorted(asker, [first, first + step])
        for row, t in zip((asker[low:high] - first).tolist(), wanted[low:high].tolist()):
            np.add.at(scores[row], files[starts[t]:starts[t + 1]], weights[starts[t]:starts[t + 1]])
        rounded = np.floor(scores * 1e6 + 0.5)
        least = np.partition(rounded, -k, axis=1)[:, -k, None] if k < len(names) else 0
        row, file = np.nonzero((rounded >= least) & (rounded > 0))
        best = np.lexsort((file, -rounded[row, file], row))
        row, file = row[best], file[best]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[kept] + first, file[kept], scores[row[kept], file[kept]]))
    row, file, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.table({"search_doc": askers.take(pa.array(row)), "doc_name": names.take(pa.array(file)), "score": score})


def ranked_matches(index: DataFrame, searches: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``search_doc, rank, doc_name, score``: the ``k`` files that fit each search best.

    ``searches`` has a row ``search_doc, term`` for each term of a search. A file's score is the sum of its
    weights for these terms, rounded to 6 decimals. Files without a score above 0 are left out, and ties go
    to the first name.
    """
    telling = index.where("weight > 0").select("term", "doc_name", "weight")  # a term of all files adds nothing
    searches = searches.select("search_doc", "term").distinct()
    file_blocks, search_blocks = (rows.count() // block_rows + 1 for rows in (telling, searches))

    def in_blocks(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = in_blocks(searches, "search_doc", "_searches", search_blocks, "_files", file_blocks)
    held = in_blocks(telling, "doc_name", "_files", file_blocks, "_searches", search_blocks)
    block = [F.col(c).cast("long") for c in ("_searches", "_files")]
    best = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(
        lambda some_searches, some_files: _best_of_block(some_searches, some_files, k),
        "search_doc string, doc_name string, score double")
    scores = best.withColumn("score", F.round("score", 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("search_doc").orderBy(F.desc("score"), "doc_name"))
    return scores.select("search_doc", rank.alias("rank"), "doc_name", "score").where(F.col("rank") <= k)
