"""Removal of passages that repeat across documents.

A window is a run of consecutive words of one document, told apart by its
Rabin-Karp hash.  A window repeats when its words also start in a document with
a smaller id; all words of repeating windows go, so overlapping ones merge into
maximal intervals, and the first document keeps the passage.

Most windows occur once.  To shuffle few of those, every window is first filed
under its anchor, the smallest hash among the shorter runs inside it.  Equal
windows have equal anchors and neighbouring windows mostly share theirs, so
there are about a fifth as many anchors as windows.  Only windows whose anchor
occurs in several documents are then counted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written
from txfraud.llm.text import Words, covered, hashed_words, utf8, window_hashes

WINDOW = 13
ANCHOR_WORDS = 6
_ROW = np.uint64(0xA24BAED4963EE407)


def _anchored(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window in a block."""
    start, hashes = window_hashes(words, window)
    at, short = window_hashes(words, anchor)
    lowest = np.full(len(words.hash) + window, np.iinfo(np.uint64).max, np.uint64)
    lowest[at] = short
    smallest = lowest.copy()
    for k in range(1, window - anchor + 1):
        np.minimum(smallest[:-k], lowest[k:], out=smallest[:-k])
    return start, hashes, smallest[start]


def _by_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes made different from one row to the next."""
    return hashes + row.astype(np.uint64) * _ROW


def _listed(row: np.ndarray, hashes: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each hash is in its row's list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(_by_row(row, hashes), _by_row(np.repeat(np.arange(len(lists)), sizes), values))


def _pairs(ids: pa.Array, words: Words, row: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Distinct (id, hash) rows of a block."""
    _, first = np.unique(_by_row(row, hashes), return_index=True)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row[first] + words.first)), pa.array(hashes[first].view(np.int64))], ["id", "hash"]
    )


def _shared(pairs: DataFrame) -> DataFrame:
    """Hashes found under several ids, with the smallest."""
    ends = pairs.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return ends.where("first < last").select("hash", "first")


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document ``id``, the ``hashes`` of its windows that also start in a document with a smaller id.

    Rows without a key or text take no part.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    schema = f"id {source.schema['id'].dataType.simpleString()}, hash long"
    anchor = min(ANCHOR_WORDS, window)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                start, _, smallest = _anchored(words, window, anchor)
                yield _pairs(batch["id"], words, words.row[start], smallest)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                start, hashes, smallest = _anchored(words, window, anchor)
                lists = batch["hashes"].slice(words.first, words.last - words.first)
                keep = _listed(words.row[start], smallest, lists)
                yield _pairs(batch["id"], words, words.row[start[keep]], hashes[keep])

    found = source.mapInArrow(anchors, schema)
    shared = written(_shared(found), "shared_anchors")
    per_text = found.join(shared.select("hash"), "hash").groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    candidates = written(source.join(per_text, "id").mapInArrow(windows, schema), "window_candidates")
    first = written(_shared(candidates), "shared_windows")
    later = candidates.join(first, "hash").where(F.col("id") > F.col("first"))
    return written(later.groupBy("id").agg(F.collect_set("hash").alias("hashes")), "repeated_windows")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``cut``: what removing repeated windows does to each text.

    ``cut`` has ``n_words``, ``n_removed``, the maximal ``intervals`` of removed
    words (first, and one past the last, counted from 0) and ``kept``, the
    remaining words joined by single spaces.  A null text has no words.  Of rows
    with equal keys each is judged against smaller keys only.
    """
    interval = "struct<first:long,end:long>"
    kind = f"struct<n_words:long,n_removed:long,intervals:array<{interval}>,kept:string>"

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        raw = utf8(texts)
        for words in hashed_words(texts):
            start, hashes = window_hashes(words, window)
            hit = _listed(words.row[start], hashes, lists.slice(words.first, words.last - words.first))
            gone = covered(start[hit], window, len(words.hash))
            bounds = np.searchsorted(words.row, np.arange(words.last - words.first + 1))
            for k in range(words.last - words.first):
                mask = gone[bounds[k] : bounds[k + 1]]
                split = raw[words.first + k].as_py().split()
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))).reshape(-1, 2)
                rows.append({
                    "n_words": len(mask),
                    "n_removed": int(mask.sum()),
                    "intervals": [{"first": a, "end": b} for a, b in edges.tolist()],
                    "kept": b" ".join(compress(split, (~mask).tolist()) if mask.any() else split).decode(),
                })
        fields = [("first", pa.int64()), ("end", pa.int64())]
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_removed", pa.int64()), ("intervals", pa.list_(pa.struct(fields))), ("kept", pa.string()),
        ]))

    repeated = repeated_windows(docs, key, text, window).select(F.col("id").alias("_id"), F.col("hashes").alias("_hashes"))
    joined = docs.join(repeated, F.col(key) == F.col("_id"), "left")
    return joined.withColumn("cut", F.arrow_udf(cut, kind)(F.col(text), F.col("_hashes"))).drop("_id", "_hashes")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; rows left without words go.

    Texts that repeat nothing keep their white space; other columns stay as they are.
    """
    rest = cut_repeats(docs, key, text, window).where("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    new = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col(text))
    return rest.withColumn(text, new).drop("cut")
