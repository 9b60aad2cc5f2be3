"""Each operator applied to a whole table of a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.config import read_table, scratch_path
from tallyweave.llm import decontaminate, language, licenses, mixing, nearest, repeated_lines, repeated_passages
from tallyweave.llm import simhash, token_files, url_rules

SITE_RULES = [
    url_rules.site_rule("allow", "org"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
]

SOURCE_WEIGHTS = (3, 1, 2)


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def weigh_sources(sources: DataFrame) -> DataFrame:
    """Give the sources the weights 3, 1 and 2 in turn, in the order of their names, a null one last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weights = F.array(*(F.lit(w) for w in SOURCE_WEIGHTS))
    return sources.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name or quote."""
    return licenses.license_matches(read_table(spark, tables_dir, "documents"))


def passages_in_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passages that other documents hold too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and list where each begins, how long it is and its checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, read_tokenizer())
    return token_files.token_file_index(spark, path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontaminate.contained_items(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def surplus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one in almost the same words."""
    return repeated_lines.repeated_lines(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    plan = mixing.mixing_plan(read_table(spark, tables_dir, "documents"), weigh_sources)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")
