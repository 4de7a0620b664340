"""Passages of benchmark items in training texts, copied word for word or edited.

Seeds are runs of three words of an item that chance would hardly produce,
judged by how often the corpus uses each word; an item that has none gets
longer ones.  Where a text has a seed, the
passage around it is aligned with the item (Smith-Waterman), which allows for
words that were changed, left out or put in.  Words are compared in lower case
without ASCII signs.

The benchmark is the fixed side: its seeds and words go to every task, in
blocks of bounded size, and each block is held against all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.llm.text import Words, hashed_words, window_hashes

SEED_WORDS = 3
MAX_CHANCE = 1e-7  # expected share of text positions at which a seed begins by chance
MIN_SCORE = 0.5
BLOCK_WORDS = 1_000_000  # words of benchmark items sent to the tasks at once
MATCH, MISMATCH, GAP = 2, -1, -1
_BATCH = 512


class Seeds(NamedTuple):
    """Seeds of ``size`` words, in order of their hash."""

    size: int
    hash: np.ndarray
    item: np.ndarray
    offset: np.ndarray


class Items(NamedTuple):
    """Benchmark items of one block."""

    ids: list
    start: np.ndarray  # per item, place of its first word in ``words``; one more entry closes the last
    words: np.ndarray
    seeds: tuple[Seeds, ...] = ()


def _pack(ids: list, texts: pa.Array) -> Items:
    words, start = [np.zeros(0, np.uint64)], [0]
    for block in hashed_words(texts, fold_case=True, bare=True):
        sizes = np.bincount(block.row, minlength=block.last - block.first)
        words.append(block.hash)
        start.extend((np.cumsum(sizes) + start[-1]).tolist())
    return Items(ids, np.array(start), np.concatenate(words))


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of ``values`` that occur in the sorted array ``among``, and the first place of each there."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.searchsorted(among, values)
    hit = np.flatnonzero(among[np.minimum(place, len(among) - 1)] == values)
    return hit, place[hit]


def _word_shares(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """Share of the corpus's words that each word of ``vocabulary`` (sorted hashes) has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)  # the last is the number of all words
        for batch in batches:
            for block in hashed_words(batch.column(0), fold_case=True, bare=True):
                counts[:-1] += np.bincount(_found(block.hash, vocabulary)[1], minlength=len(vocabulary))
                counts[-1] += len(block.hash)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    rows = docs.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[rows["place"].to_numpy(int)] = rows["n"]
    return np.maximum(counts[:-1], 1) / max(counts[-1], 1)


def _with_seeds(items: Items, docs: DataFrame, text: str) -> Items:
    """The items with their rare runs of three words as seeds.

    Where an item has none, its runs are lengthened word by word until one is
    rare or is the whole item.
    """
    vocabulary = np.unique(items.words)
    chance = np.log(_word_shares(docs, text, vocabulary))[np.searchsorted(vocabulary, items.words)]
    length = np.diff(items.start)
    owner = np.repeat(np.arange(len(length)), length)
    seeds, size, left = [], SEED_WORDS, length >= SEED_WORDS
    while left.any():
        place = np.flatnonzero(left[owner])
        at, hashes = window_hashes(Words(0, len(length), owner[place], items.words[place]), size)
        sums = np.concatenate([[0.0], np.cumsum(chance[place])])
        item = owner[place[at]]
        keep = (sums[at + size] - sums[at] <= np.log(MAX_CHANCE)) | (length[item] == size)
        at, hashes, item = at[keep], hashes[keep], item[keep]
        if len(at):
            order = np.argsort(hashes, kind="stable")
            seeds.append(Seeds(size, hashes[order], item[order], (place[at] - items.start[item])[order]))
            left[item] = False
        size += 1
    return items._replace(seeds=tuple(seeds))


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with its passage.

    Both are matrices of word hashes with a row per pair, filled up with 0 in
    ``items`` and 1 in ``passages``, which match nothing.
    """
    steps = -GAP * np.arange(passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(items.shape[1]):
        upper = np.maximum(row + GAP, 0)
        step = row[:, :-1] + np.where(passages == items[:, k : k + 1], MATCH, MISMATCH)
        upper[:, 1:] = np.maximum(upper[:, 1:], step)
        row = np.maximum.accumulate(upper + steps, 1) - steps  # gaps along the passage
        best = np.maximum(best, row.max(1))
    return best


def _openings(row: np.ndarray, item: np.ndarray, begin: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Places of the passages to align, so that each start is at most the slack after that of an aligned one.

    The starts are in order within each row and item.
    """
    pair = np.zeros(len(row), np.int64)
    pair[1:] = np.cumsum((row[1:] != row[:-1]) | (item[1:] != item[:-1]))
    span = int(begin.max(initial=0) - begin.min(initial=0) + slack.max(initial=0)) + 1
    place = pair * span + begin - begin.min(initial=0)  # one line of starts, in which pairs lie apart
    following = np.searchsorted(place, place + slack, "right")  # the first start that this passage does not cover
    last = np.searchsorted(pair, pair, "right")
    at = np.flatnonzero(np.diff(pair, prepend=-1))
    kept = []
    while len(at):  # all pairs take a step at once
        kept.append(at)
        ahead = following[at]
        at = ahead[ahead < last[at]]
    return np.sort(np.concatenate(kept)) if kept else np.zeros(0, np.int64)


def _candidates(block, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and expected first word of passages that share seeds with an item."""
    none = np.zeros(0, np.int64)
    rows, which, begins = [none], [none], [none]
    for seeds in items.seeds:
        at, hashes = window_hashes(block, seeds.size)
        hit, first = _found(hashes, seeds.hash)
        repeats = np.searchsorted(seeds.hash, hashes[hit], "right") - first
        place = np.repeat(first - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        word = np.repeat(at[hit], repeats)
        rows.append(block.row[word])
        which.append(seeds.item[place])
        begins.append(word - seeds.offset[place])
    row, item, begin = np.concatenate(rows), np.concatenate(which), np.concatenate(begins)
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    slack = (items.start[item + 1] - items.start[item]) // 4 + 2
    opens = _openings(row, item, begin, slack)
    return row[opens], item[opens], begin[opens]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """One row per text and benchmark item found in it: ``key``, ``item_key`` and ``score``.

    The score is the best alignment's share of a perfect one, from
    ``min_score`` to 1.  Items of fewer than three words have no seeds and are
    not found; null texts hold nothing.  Repeated rows give one result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.size(F.split("text", r"\s+"))).alias("words")).first()["words"] or 0
    blocks = size // BLOCK_WORDS + 1
    key_type, item_type = docs.schema[key].dataType, benchmark.schema[item_key].dataType
    schema = spark.createDataFrame([], "score double").schema.add("key", key_type).add("item", item_type)
    found = [
        source.mapInArrow(_search(_with_seeds(items, source, "text"), min_score), schema)
        for b in range(blocks)
        if (items := _block(asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b))).ids
    ]
    rows = reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
    best = rows.groupBy("key", "item").agg(F.max("score").alias("score"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), "score")


def _block(items: DataFrame) -> Items:
    table = items.toArrow().combine_chunks()
    if not table.num_rows:
        return _pack([], pa.array([], pa.string()))
    return _pack(table["item"].to_pylist(), table["text"].chunk(0))


def _search(items: Items, min_score: float):
    length = np.diff(items.start)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for block in hashed_words(batch.column(1), fold_case=True, bare=True):
                rows, which, begin = _candidates(block, items)
                order = np.argsort(length[which], kind="stable")  # pairs of like length are aligned together
                for at in range(0, len(order), _BATCH):
                    part = order[at : at + _BATCH]
                    row, item, first = rows[part], which[part], begin[part]
                    m = length[item]
                    slack, widest = m // 4 + 2, int(m.max())
                    column = np.arange(widest)
                    place = np.minimum(items.start[item][:, None] + column, len(items.words) - 1)
                    wanted = np.where(column < m[:, None], items.words[place], np.uint64(0))
                    column = np.arange(widest + 2 * (widest // 4 + 2))
                    place = (first - slack)[:, None] + column
                    inside = (place >= 0) & (place < len(block.hash)) & (column < (m + 2 * slack)[:, None])
                    place = np.clip(place, 0, len(block.hash) - 1)
                    inside &= block.row[place] == row[:, None]
                    score = align(wanted, np.where(inside, block.hash[place], np.uint64(1))) / (MATCH * m)
                    good = np.flatnonzero(score >= min_score)
                    if len(good):
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(score[good]),
                                keys.take(pa.array(row[good] + block.first)),
                                pa.array([items.ids[i] for i in item[good]]),
                            ],
                            ["score", "key", "item"],
                        )

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns unchanged."""
    leaks = find_leaks(docs, benchmark, key, text).select(F.col(key).alias("_leaked")).distinct()
    return docs.join(leaks, F.col(key) == F.col("_leaked"), "left_anti")
