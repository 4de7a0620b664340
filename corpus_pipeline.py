"""Clean a document corpus for training, stage by stage.

Each stage takes what the one before kept, with the columns of ``documents``,
and its result is written to a table before the next begins:

1. ``quality_rules``: documents that fail the rules, or whose host does, go.
2. ``near_duplicates``: one document of each near-duplicate class stays.
3. ``repeated_passages``: passages that an earlier document has are cut out.
4. ``benchmark_leaks``: documents that hold a benchmark item go.
5. ``encoding``: the texts that remain are encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.llm import bpe, decontamination, jaccard, quality_rules, substrings
from txfraud.llm.jobs import word_tokenizer
from txfraud.llm.scratch import small_batches, written
from txfraud.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars`` is counted anew, as texts have become shorter."""
    small_batches(spark)
    return substrings.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (four little-endian bytes a token)."""
    small_batches(spark)
    encoded = docs.select("doc_id", bpe.encode("text", word_tokenizer()).alias("token_ids"))
    return encoded.select("doc_id", bpe.token_count("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
