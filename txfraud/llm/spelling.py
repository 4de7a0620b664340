"""Groups spelling variants: words of a corpus that differ by one letter.

Two words are near when one inserted, deleted or replaced code point turns one
into the other.  A near word that is at least twice as frequent is taken for
the intended spelling.

Near words are found by chunks that an edit leaves whole.  A word is cut in two
halves; one edit can touch only one of them, and the half it touches is cut in
two again, of which one is left whole.  So the shorter word of a pair gives
four keys, each the word without one of its quarters, and the longer word gives
the pieces of itself that can stand beside a chunk: those at the same place
and those shifted by one, where the other word is a letter shorter.  Words that
share a key differ in the missing quarter only, and just these few letters are
compared.

Word lists are short files but long tables.  Joins therefore ask for a merge: a
broadcast would gather all words on the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
LEAD = 2  # an intended spelling is at least so many times as frequent
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all documents.

    Words are maximal runs of ASCII and Latin-1 letters (U+00C0 to U+00FF) with
    A-Z in lower case.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(
                {"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())}
            )
            found.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                found.update(WORD.findall((value.as_py() or "").encode().lower().decode()))
                if len(found) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: str, length: Column) -> Column:
    """The word without each of its quarters, as if it had ``length`` letters, and the letters left out.

    ``length`` is the word's own or one less.  Quarters before the one left out
    are counted from the start, those behind it from the end.
    """
    half = F.floor(length / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    w, own = F.col(word), F.length(word)
    keys = []
    for k in range(4):
        first, behind = bounds[k].cast("int"), (length - bounds[k + 1]).cast("int")
        keys.append(
            F.struct(
                length.cast("int").alias("length"),
                F.lit(k).alias("quarter"),
                F.concat(F.substring(w, F.lit(1), first), F.substring(w, own - behind + 1, behind)).alias("rest"),
                F.substring(w, first + 1, own - behind - first).alias("left_out"),
            )
        )
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of distinct words one edit apart, each pair in both orders.

    ``words`` has one row per ``word``.  Words of fewer than four letters may
    share a key of one letter; callers leave them out.
    """
    length = F.length("word")
    chunks = words.select("word", F.inline(_keys("word", length)))
    grams = words.select(
        F.col("word").alias("other"), F.inline(F.concat(_keys("word", length), _keys("word", length - 1)))
    ).withColumnRenamed("left_out", "other_left_out")
    # Of two equally long words, the first in order gives the chunks.
    one_way = (F.length("other") > length) | (F.col("word") < F.col("other"))
    one_edit = F.levenshtein("left_out", "other_left_out", 1) == 1
    found = (
        chunks.join(grams.hint("merge"), ["length", "quarter", "rest"]).where(one_way & one_edit).select("word", "other").distinct()
    )
    both = F.array(
        F.struct("word", F.col("other").alias("near")), F.struct(F.col("other").alias("word"), F.col("word").alias("near"))
    )
    return found.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round lets every word point to where its target points, which doubles
    the distance covered.  Forms grow in frequency, so there are no circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_ahead"))
        roots = written(
            roots.join(ahead.hint("merge"), "root", "left").select(
                "word", F.coalesce("_ahead", "root").alias("root"), F.col("_ahead").isNotNull().alias("moved")
            ),
            "spelling_roots",
        )
    return roots.drop("moved")


def spelling_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      lead: int = LEAD) -> DataFrame:
    """The intended spelling of every word: ``word, form, root, n, n_near, form_n``.

    ``counts`` has one row per ``word`` with its occurrences ``n``; words
    shorter or rarer than the limits are left out, and so is a null word.
    ``form`` is the most frequent of the ``n_near`` near words (ties: the first
    in code-point order) if it occurs at least ``lead`` times as often, else
    null.  ``root`` is where following the forms ends, the word itself if it
    has none.  An empty table gives an empty result.
    """
    words = written(
        counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"), "spelling_words"
    )
    near = near_words(words.select("word")).join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near"
    )
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    judged = words.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.less"))
    followed = F.col("form_n") >= lead * F.col("n")
    forms = written(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(followed, F.col("best.near")).alias("form"), F.when(followed, F.col("form_n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
