"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import string
from itertools import combinations

import numpy as np
import pytest

from tests.llm.conftest import prose
from txfraud.llm import decontamination, jaccard, substrings
from txfraud.llm.scratch import written

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text):
    return (text or "").encode().split()


def _shingles(text):
    words = _words((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_equal_all_pairs(docs, texts):
    rows = [(i, t) for i, t in texts if i is not None]
    sets = {i: _shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            union = len(sets[a] | sets[b])
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * union:
                label[a] = label[b] = min(label[a], label[b])
    got = jaccard.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), label[i]) for i in sets
    }
    assert len(set(label.values())) < len(sets) - 8


@pytest.mark.parametrize("n", [100, 200])
def test_pages_of_one_template_are_not_all_paired(spark, monkeypatch, n):
    """Also when frequencies counted in slots tell nothing, as in a very large corpus."""
    tables = {}

    def noted(df, name):
        tables[name] = written(df, name)
        return tables[name]

    monkeypatch.setattr(jaccard, "written", noted)
    monkeypatch.setattr(jaccard, "_frequency_ranks", lambda *_: np.zeros(1 << jaccard.SLOT_BITS, np.int8))
    template = prose(400, 120)
    rows = [(i, " ".join([*template, *(f"own{i}x{k}" for k in range(80))])) for i in range(n)]
    near = [(1000 + i, rows[i][1] + " end") for i in range(0, n, 10)]  # each links with one page only
    found = jaccard.near_duplicates(spark.createDataFrame(rows + near, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows + near}
    assert tables["open_candidates"].count() <= n and not tables["crowded_tokens"].isEmpty()


def test_one_document_of_a_class_stays(docs, texts):
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {0, 3, 62, 63, 64, 65, None} <= set(ids) and not {60, 61, 66} & set(ids)


def test_repeated_windows_equal_brute_force(docs, texts):
    first = {}
    for i, t in texts:
        w = _words(t)
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), i), i)
    got = {r.doc_id: r.cut for r in substrings.cut_repeats(docs).collect()}
    assert len(got) == len({i for i, _ in texts})
    for i, t in texts:
        w = _words(t)
        gone = set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), kept)
        assert sum(x.end - x.first for x in got[i].intervals) == len(gone)
        assert all(a.end < b.first for a, b in zip(got[i].intervals, got[i].intervals[1:]))
    assert got[60].n_removed == got[60].n_words and got[41].n_removed == 20


def test_leaks_are_found_copied_or_edited(spark, docs):
    item = prose(99, 20)
    edited = [*item[:4], "other", *item[5:12], *item[13:]]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(prose(123, 30))), (3, None), (4, "two words")], "item_id long, text string"
    )
    more = spark.createDataFrame([(80, " ".join(prose(7, 30) + edited)), (81, " ".join(item).upper())], "doc_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(more), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in (*range(40, 46), 80, 81)}
    assert all(r.score == 1 for r in found if r.doc_id < 80) and all(0.5 <= r.score <= 1 for r in found)
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 6


def test_a_copy_behind_repeats_of_its_opening_is_found(spark):
    item = [f"rare{k}" for k in range(40)]
    repeats = [w for k in range(10) for w in [*item[:3], *prose(210 + k, 7)]]
    rows = [(1, " ".join(repeats + item)), (2, " ".join(prose(230, 6000)))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [(r.doc_id, r.score) for r in found] == [(1, 1.0)]


def test_items_of_frequent_words_are_found(spark):
    item = [f"often{k}" for k in range(37)]
    short = ["often1", "often5", "often3"]
    rows = [(i, " ".join(item if i % 3 == 0 else prose(300 + i, 50))) for i in range(90)]
    rows += [(90, " ".join([*item[:9], "other", *item[10:]])), (91, " ".join([*prose(1, 9), *short]))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {(i, 1) for i in range(0, 91, 3)} | {(91, 2)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == want
    few = decontamination.find_leaks(docs.where("doc_id in (0, 1)"), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in few] == [(0, 1)]


@pytest.mark.parametrize("operator", [jaccard.near_duplicates, substrings.cut_repeats, substrings.drop_repeats])
def test_empty_tables(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_empty_benchmark_and_no_documents(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert decontamination.find_leaks(docs, none).count() == 0
    assert decontamination.find_leaks(no_docs, one).count() == 0


def test_tables_of_finished_steps_are_removed(spark):
    from pathlib import Path

    from txfraud.llm.jaccard import near_duplicates
    from txfraud.session import work_path

    docs = spark.range(40).selectExpr("id AS doc_id", "concat_ws(' ', 'one two three four five six seven eight', id % 4) AS text")
    assert near_duplicates(docs).select("component_id").distinct().count() <= 4
    folder = Path(work_path(spark, "llm").removeprefix("file:"))
    for name in ("profiles", "shared_tokens", "token_members", "fragments", "open_tokens"):
        assert not any((folder / name).iterdir())
    assert any((folder / "sets").iterdir())
