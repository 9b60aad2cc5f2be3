"""Turn a table of raw documents into a training corpus of token ids.

Documents in other than the wanted languages go, then near duplicates and documents that hold items of
a benchmark. The rest is mixed by source, and the mix is written as compressed token ids.

Every stage is a function of the session, the documents that the stage before it kept, and the
folder of tables. Its result is written before the next one starts, so a lost executor never costs
more than part of one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.config import read_table, scratch_path
from tallyweave.llm import decontaminate, language, mixing, simhash, token_files
from tallyweave.llm.queries import read_tokenizer, weigh_sources

# The corpus takes documents in these languages whose language is clear enough.
LANGUAGES = ("de", "en", "es", "fr")
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str, languages: Sequence[str] = LANGUAGES,
                   least_score: float = LEAST_SCORE) -> DataFrame:
    """Keep the documents that are in one of ``languages`` with a score of ``least_score`` or more.

    The languages are learned from the documents that name theirs. If none does, no language can be told
    apart, and all documents with a letter in their text stay.
    """
    model = language.fit_languages(docs)
    if not model.families:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = language.predicted_language(F.col("text"), model)
    return docs.where(F.exists(F.array(found), lambda f: f["lang"].isin(*languages) & (f["score"] >= least_score)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mix(docs, weigh_sources)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token ids and return the index of the files."""
    path = scratch_path(spark, "corpus")
    token_files.write_token_files(docs, path, read_tokenizer())
    return token_files.token_file_index(spark, path)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_sources),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages and return the index of the token files."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
