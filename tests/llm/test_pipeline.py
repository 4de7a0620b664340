"""The corpus pipeline and ready-made jobs over a folder of small tables, made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose
from txfraud.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(prose(900, 40))
    texts = {i: " ".join(prose(i, 60 + i)) for i in range(20)}
    near = texts[3].split()
    near[30] = "changed"
    texts |= {100: texts[2], 101: " ".join(near), 102: f"{texts[5][:200]} {item} {' '.join(prose(77, 80))}", 103: "too short", 104: None}
    rows = [(i, t, "en", f"host{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found) == list(range(20))
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 20").collect():
        ids = tokenizer.encode(r.text, add_special_tokens=False).ids
        assert found[r.doc_id].n_tokens == len(ids)
        assert bytes(found[r.doc_id].token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_digests_and_limits_of_the_jobs(spark, folder):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in docs.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.document_token_counts(spark, folder).collect()}
    assert counts == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in docs.items()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    encoded = {r.doc_id: (r.ids_sha256, r.decoded_sha256) for r in jobs.document_encodings(spark, folder).collect()}
    assert encoded == {
        i: (sha(b"".join(x.to_bytes(4, "little") for x in v)), sha(tokenizer.decode(v, skip_special_tokens=False).encode()))
        for i, v in ids.items()
    }
    repeats = {r.doc_id: r for r in jobs.document_repeats(spark, folder).collect()}
    assert (repeats[100].n_removed, repeats[100].kept_sha256) == (repeats[100].n_words, sha(b""))
    quality = jobs.document_quality(spark, folder).where(F.col("base_failed")).select("doc_id", "kept").collect()
    assert sorted(map(tuple, quality)) == [(103, False), (104, False)]
