"""Ready-made corpus jobs: each takes a session and a folder of ``<table>.parquet`` inputs.

Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    link_trust,
    quality_model,
    quality_rules,
    substrings,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from txfraud.llm.scratch import written
from txfraud.session import work_path
from txfraud.sources.tables import read_table

CONTEXT_TOKENS = 2048

# Sites known to be good or bad, by host (with its subdomains) and beginning of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the context length."""
    cache = work_path(spark, "llm", "token_counts", fresh=True)
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), word_tokenizer(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, its own verdict and the one that includes its host."""
    docs = read_table(spark, root, "documents")
    counts = docs.select("doc_id", F.col("source").alias("host"), quality_rules.rule_counts("text").alias("counts"))
    failed = quality_rules.fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    measured = written(counts.select("doc_id", "host", "counts.*").withColumn("base_failed", failed), "quality_rules")
    verdicts = quality_rules.host_verdicts(measured, failed="base_failed").select("host", "failure_rate", "rejected")
    kept = ~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))
    return quality_rules.join_hosts(measured, verdicts).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", kept.alias("kept"), F.col("failure_rate").alias("host_failure_rate")
    )


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", bpe.encode("text", word_tokenizer()).alias("ids"))
    return docs.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", word_tokenizer()), 256).alias("decoded_sha256"),
    )


def held_out(modulus: int, remainder: int) -> Column:
    """Rows kept from learning: those whose CRC-32 of the id, as text, leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(3, 1))
    model = language.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on four fifths of them."""
    docs = read_table(spark, root, "documents")
    measured = written(
        docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_model.figures("text").alias("figures")),
        "quality_figures",
    )
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~held_out(5, 0))
    model = quality_model.fit(measured.where(~F.col("held_out")), labels)
    scored = measured.select("doc_id", "held_out", quality_model.score("figures", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records as read back."""
    pages = warc.with_revisits(read_table(spark, root, "pages").select("page_id", "url", "html"))
    archives = warc.write_archives(pages, work_path(spark, "llm", "warc", fresh=True))
    records = warc.read_archives(archives, with_data=False).where("last")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with word weights learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(5, 0) & F.col("toxic").isNotNull())
    scored = docs.select(
        "doc_id", held_out(5, 0).alias("held_out"), toxicity.score("text", toxicity.fit(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, with the item and the alignment score."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that an earlier document has are removed."""
    docs = substrings.cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Number of five-word shingles of every document and the smallest id of its near-duplicate class."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the rules for its site or else by the sites linked with it."""
    return link_trust.judge_pages(read_table(spark, root, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, one row each."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whitening.on_grid("embedding").alias("x"))
    model = whitening.fit(vectors, "x", components=4)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    found = vectors.where("x is not null").select("vec_id", whitening.whiten("x", model).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
