"""Held-out accuracy of the classifiers, and archives read back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from txfraud.llm import language, quality_model, toxicity, warc
from txfraud.llm.samples import sample_groups


def test_languages_of_unseen_texts(spark, no_docs):
    # Two made-up languages with syllables of their own.
    kinds = {"aa": ["ba", "lu", "mo"], "bb": ["kri", "sten", "ö"]}
    text = lambda rng, k: " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(8))
    rng = random.Random(1)
    rows = [(i, text(rng, k), k) for i, k in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa"), (501, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 60 or doc_id >= 500"))
    found = df.where("doc_id >= 60").select("lang", "text", language.predict("text", model).alias("p")).collect()
    assert all(r.p.language == r.lang for r in found if r.text and r.lang)
    assert next(r for r in found if r.text is None).p.language == "und"
    assert all(0 <= r.p.score <= 1 for r in found)
    assert language.fit(no_docs).languages == []


def test_quality_from_good_and_unlabelled_rows():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (3000, 2)), rng.normal(5, 1, (600, 2))
    model = quality_model.fit_risk(good[:1000], np.concatenate([good[1000:2000], bad[:250]]), 0.8)
    assert (model.score(good[2000:]) >= 0.3).mean() > 0.97 and (model.score(bad[300:]) < 0.3).mean() > 0.9


def test_quality_of_empty_texts_has_a_score(spark, docs, no_docs):
    measured = docs.select("doc_id", quality_model.figures("text").alias("figures"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    model = quality_model.fit(measured, labels)
    scores = [r[0] for r in measured.select(quality_model.score("figures", model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # Invented texts; the insults are mild and stand for a word list.
    insults = ["idiot", "moron", "scum"]
    rows = [(i, " ".join([*prose(i, 30), insults[i % 3]] if i % 2 else prose(i, 30)), i % 2) for i in range(160)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(df, df.select("doc_id", "toxic"))


def test_texts_are_not_shuffled_to_choose_examples(spark):
    # Invented rows; without a size limit for automatic broadcasts, tables join as large ones do.
    df = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = toxicity.learning_sample(df, df.select("doc_id", "toxic"), "doc_id", "text", "toxic", 100)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        assert sample.count() == 20 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _toxic(spark, model, texts):
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.score("text", model).alias("s"))
    return {r.text for r in found.collect() if r.s >= 0.5}


def test_disguised_insults_are_restored_and_scored(spark, toxicity_model):
    tests = ["you 1d1ot", "what a m0r0n", "s.c.u.m", "i d i o t", "idiooooot", "IDIOT!!!"]
    clean = [" ".join(prose(1000 + i, 40)) for i in range(20)] + ["", None]
    assert _toxic(spark, toxicity_model, tests + clean) == set(tests)


def test_insults_next_to_signs_are_scored(spark, toxicity_model):
    # Made-up lines.
    tests = ["(idiot)", "complete-idiot", "kalo,idiot", "mira.Idiot", "(m0r0n)", "kalo/1d1ot"]
    assert _toxic(spark, toxicity_model, [*tests, "(kalo)", "mira-tuve", "lo,ka"]) == set(tests)


def test_insults_in_pieces_are_scored(spark, toxicity_model):
    # Made-up lines.
    tests = ["kalo mi a m o r o n tuve", "k a i d i o t", "mira id iot", "tuve m oron", "i - d - i - o - t"]
    assert _toxic(spark, toxicity_model, [*tests, "k a l o m i", "mo ra tu", "a a a a a a"]) == set(tests)


def test_insults_of_any_length_are_restored(spark, toxicity_model):
    # Made-up lines.
    tests = ["m" + "o" * 90 + "ron", "i" + "-" * 50 + "diot", "-".join(c * 12 for c in "idiot"), "s" + ".c" * 40 + ".u.m"]
    assert _toxic(spark, toxicity_model, [*tests, "k" + "a" * 90 + "lo", "x" * 5000]) == set(tests)


def test_insults_with_doubled_letters_are_restored(spark, toxicity_model):
    # Made-up lines.
    tests = ["iddiot", "kalo moorron", "sccum", "mira idiott tuve"]
    assert _toxic(spark, toxicity_model, [*tests, "kallo", "mirra tuvve", "iddo"]) == set(tests)


def test_short_insults_and_harmless_words_with_doubled_letters(spark):
    # Made-up words: "zog" and "lopar" stand for insults, "loppar" is harmless.
    extra = {0: ["zog"], 1: ["loppar"], 2: ["lopar"], 3: []}
    rows = [(i, " ".join([*prose(i, 30), *extra[i % 4]]), int(i % 2 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.select("doc_id", "toxic"))
    tests = ["you zog", "z0g", "zzog", "kalo lopar", "loparr"]
    assert _toxic(spark, model, [*tests, "you", "kalo loppar", "zo ka"]) == set(tests)


def test_samples_stay_bounded(spark):
    df = spark.range(40_000).select("id", F.when(F.col("id") < 300, "few").when(F.col("id") < 39_000, "many").alias("kind"))
    sizes = {r["kind"]: r["count"] for r in sample_groups(df, "kind", "id", 1000).groupBy("kind").count().collect()}
    assert sizes["few"] == 300 and 850 < sizes["many"] < 1150 and len(sizes) == 2
    assert sample_groups(df.limit(0), "kind", "id", 10).count() == 0


@pytest.fixture()
def pages(spark):
    big = "ü<p>" * 700_000
    rows = [(1, "http://a/1", "x" * 1500), (7, "http://a/ 7\r\n", "x" * 1500), (3, None, "x" * 1500), (4, "u", "s"), (5, "u", "s")]
    rows += [(6, "u", None), (8, "u", ""), (9, "u", big), (10, "u", "WARC/1.1\r\n\r\n" * 200)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_archives_give_back_every_payload(spark, pages, scratch):
    archives = warc.write_archives(warc.with_revisits(pages), f"{scratch}/warc")
    chunks = warc.read_archives(archives).orderBy("record_id", "chunk_no").collect()
    want = {str(r.page_id): (r.html or "").encode() for r in pages.collect()}
    for name, payload in want.items():
        own = [c for c in chunks if c.record_id == name]
        assert own[-1].last and not any(c.last for c in own[:-1])
        assert (own[-1].n_bytes, own[-1].sha1) == (len(payload), hashlib.sha1(payload).hexdigest())
        if name in ("1", "3"):
            assert (own[0].record_type, own[0].refers_to, own[0].data) == ("revisit", "7", None)
        else:
            assert own[0].record_type == "response" and b"".join(c.data for c in own) == payload
            assert all(len(c.data) <= warc.CHUNK_BYTES for c in own)
            assert own[0].sha1 == hashlib.sha1(own[0].data).hexdigest()
    assert sum(c.record_id == "9" for c in chunks) > 2


def test_archives_keep_the_scheme_of_their_store(pages, scratch):
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{scratch}/store/")
    assert all(r.path.startswith(f"file://{scratch}/store/") for r in archives.collect())
    assert warc.read_archives(archives, with_data=False).where("last").count() == pages.count()


def test_no_pages(pages, scratch):
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), f"{scratch}/w")).count() == 0
