"""Token counts and encodings against the tokenizer library, rules and host verdicts by hand."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txfraud.llm import bpe, quality_rules, token_counts
from txfraud.llm.jobs import word_tokenizer

# Texts made up to meet the tokenizer's odd cases.
ODD = ["Σας ΟΔΟΣ", "I'm we'LL", "a\xa0b\x1cc", "x<|endoftext|>y <|ENDOFTEXT|>", "日本 12½", "é ́", "ab" * 300, "ﬁ İ ẞ", "😀​!?.,"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_tokenizer())


def test_encoding_equals_library_and_decodes(spark, docs, library):
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd).withColumn("ids", bpe.encode("text", word_tokenizer()))
    rows = rows.withColumn("n", bpe.token_count("ids")).withColumn("decoded", bpe.decode("ids", word_tokenizer()))
    for r in rows.collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_counts_come_from_the_cache_the_second_time(spark, docs, no_docs, library, scratch):
    cache = f"{scratch}/counts"
    rows = token_counts.count_tokens(docs, word_tokenizer(), cache)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library.encode(r.text or "").ids)) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in rows.collect()) == want
    stored = spark.read.parquet(cache).count()
    assert stored == docs.select(F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""), " ")).distinct().count()
    assert token_counts.count_tokens(docs, word_tokenizer(), cache).count() == len(want)
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(no_docs, word_tokenizer(), cache).count() == 0


def test_common_and_rare_texts_get_their_own_counts(spark, library, scratch, monkeypatch):
    """With a bound of 4, only the text that most rows share is common."""
    monkeypatch.setattr(token_counts, "COMMON_CONTENTS", 4)
    texts = ["the same page", "rare words here", None, "", "another text of its own"]
    rows = spark.createDataFrame([(i, texts[max(i - 20, 0)]) for i in range(25)] + [(3, texts[0])], "doc_id long, text string")
    found = token_counts.count_tokens(rows, word_tokenizer(), f"{scratch}/common")
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "").ids)) for r in rows.collect()]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_sentencepiece_files_count_whole_texts(docs, scratch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(docs.where("doc_id < 5"), path, f"{scratch}/c").join(docs, "doc_id").collect():
        assert r.n_tokens == len(model.encode(r.text))


def test_rule_counts(spark):
    # Made-up texts for each rule.
    cases = {
        "a b\na b\n\n\na b": (6, 6, 0, 2, 0),
        "#x* <y> é": (3, 7, 4, 0, 0),
        "a b c d e a b c d e z": (11, 11, 0, 0, 10),
        "": (0, 0, 0, 0, 0),
    }
    rows = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    for r in rows.select("text", quality_rules.rule_counts("text").alias("c")).collect():
        assert tuple(r.c) == cases[r.text or ""]


def test_small_hosts_lean_on_the_corpus(spark, docs, no_docs):
    failures = [("bad", i < 95) for i in range(100)] + [("good", i < 2) for i in range(100)]
    failures += [(f"h{h}", h % 4 == 0 and i < 3) for h in range(20) for i in range(20)] + [("tiny", True), (None, True)]
    found = {r.host: r for r in quality_rules.host_verdicts(spark.createDataFrame(failures, "host string, failed boolean")).collect()}
    assert {h for h, r in found.items() if r.rejected} == {"bad"} and None not in found
    assert found["good"].failure_rate < 0.1 < found["tiny"].failure_rate < 1
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {0, 1, 2} <= {r.doc_id for r in kept.collect()}
    assert quality_rules.keep_good(no_docs).count() == 0


@pytest.fixture
def plain_shuffles(spark):
    """Joins that shuffle, into partitions that stay as they are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_documents_of_one_host_are_dealt_over_tasks(spark, plain_shuffles):
    docs = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else f"h{i}") for i in range(600)], "doc_id long, host string")
    joined = quality_rules.join_hosts(docs, docs.where("host is not null").groupBy("host").count())
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.doc_id, r["count"]) for r in rows) == [(i, 400 if i % 3 else None if i % 2 else 1) for i in range(600)]
    tasks = [r.task for r in rows if r.host == "hot"]
    assert max(map(tasks.count, set(tasks))) < 200
