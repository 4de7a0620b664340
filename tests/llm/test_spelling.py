"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

from txfraud.llm import spelling
from txfraud.llm.spelling import near_words, spelling_variants, word_counts


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words() -> dict[str, int]:
    """Invented words over few letters, so that many lie one edit apart."""
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(500)} | {"aaaaa" + "b" * k for k in range(9)}
    return {w: rng.choice([1, 3, 3, 6, 12, 25, 60]) for w in sorted(words)}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {w: min(x, key=lambda v: (-words[v], v)) if (x := near[w]) else None for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words[form[w]] if form[w] else None)
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    counts = some_words()
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)], "word string, n long, root int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == expected(counts)
    assert any(form and root != form for form, root, *_ in found.values())


def test_near_words_come_once_in_both_orders(spark):
    words = [w for w in some_words() if len(w) >= 5]
    pairs = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_words_of_odd_texts(spark):
    texts = ["Über über ÜBER a-b_c1d", None, "", "x" * 200_000, "straße\nSTRASSE", "Über über ÜBER a-b_c1d"]
    rows = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string")
    counts = {r.word: r.n for r in word_counts(rows).collect()}
    # Only A-Z change case, so the capital with dots stays.
    assert counts == {
        "Über": 4, "über": 2, "a": 2, "b": 2, "c": 2, "d": 2, "x" * 200_000: 1, "straße": 1, "strasse": 1,
    }


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert word_counts(empty).collect() == []
    assert spelling_variants(word_counts(empty)).collect() == []


def test_joins_gather_no_word_list_on_the_driver(spark):
    words = spark.range(100).selectExpr("concat('letters', id) AS word")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
