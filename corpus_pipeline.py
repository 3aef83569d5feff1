"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import line_runs, near_duplicates, quality_rules, queries, source_mix, word_tokens
from triagekit.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    judged = quality_rules.judged(docs.withColumn("__all", F.struct(*docs.columns)).select("__all", "text"))
    # The row number keeps the verdict out of the filter, which would evaluate its parts many times.
    numbered = judged.withColumn("__row", F.monotonically_increasing_id())
    return numbered.where("quality.kept and __row >= 0").select("__all.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without runs of lines that stand in an earlier document; documents that lose all their words go."""
    out = line_runs.without_repeated_lines(docs)
    left = out.where("removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A share of the documents, by target weights of domains, languages and sources."""
    named = docs.withColumn("domain", queries.text_domain(F.col("text")))
    mix = source_mix.mixed(named, queries.MIX_LEVELS, queries.MIX_WEIGHTS, queries.word_count(F.col("text")), budget_ratio=0.8)
    return mix.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    path = queries.tokenizer_file("word_bpe_49k.json")
    out = word_tokens.decoded(word_tokens.encoded(docs, path), path)
    return out.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is kept under the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
