"""Near-duplicate documents: an exact Jaccard join over word n-grams, cut vertically.

A document is the set of its distinct n-grams.  Two documents link when the
common part of their sets is a large enough share of the union; documents
joined by links, directly or through others, form a class.

All n-grams have one global order: those that fill the corpus last, the others
by hash.  Two linked documents share an n-gram among the first few of each
(prefix filter), which gives the candidate pairs.  The order is cut into
fragments; the overlap of a pair is counted in each fragment by itself and
summed per pair.

Classes may hold a large part of the corpus, so pairs inside a class are not
listed.  Equal sets count as one.  Every set is first compared with the most
central set among those it shares n-grams with, which joins nearly all of a
class.  Then every set is compared with its likeliest partner in another class.
Only pairs from classes that are still apart remain, and all of them are compared.

Documents of one template share n-grams without linking.  Where such an n-gram
would pair very many sets, these sets are ordered anew by exact frequencies, so
that the template's n-grams come last and pair nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfraud.llm.scratch import dropped, written
from txfraud.llm.text import Words, hashed_words, window_hashes

SHINGLE = 5
MIN_PERCENT = 75
SLOT_BITS = 22  # frequencies are counted for 2**22 groups of n-grams
BLOCK_SLOTS = 1 << 14  # that many counts travel in one row
FRAGMENTS = 4  # equal parts of the order, besides one for frequent n-grams
CROWD = 32  # partners that an n-gram may give each of its sets before they are ordered anew
SALTS = 16  # tasks that the documents of one class are dealt over
_ROW = np.uint64(0xA24BAED4963EE407)


def _sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct n-gram, by row; a text with fewer words is one n-gram as a whole."""
    start, hashes = window_hashes(words, size)
    rows, values = [words.row[start]], [hashes]
    length = np.bincount(words.row, minlength=words.last - words.first)
    for n in range(1, size):
        if (length == n).any():
            at, short = window_hashes(words, n)
            whole = length[words.row[at]] == n
            rows.append(words.row[at[whole]])
            values.append(short[whole] + np.uint64(n))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequency_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """Per slot of n-grams, how many times over (in powers of two) it is fuller than usual.

    Any fixed ranks give the same links; these keep n-grams that very many
    documents share out of the prefixes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for words in hashed_words(batch["text"], fold_case=True):
                np.add.at(counts, _slots(window_hashes(words, size)[1]), 1)
        yield from rows(enumerate(counts.reshape(-1, BLOCK_SLOTS)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from rows(sums.items())

    def rows(blocks) -> Iterator[pa.RecordBatch]:
        for block, counts in blocks:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [counts.tobytes()]})

    schema = "block int, counts binary"
    partial = docs.select("text").mapInArrow(count, schema)
    counts = np.zeros(1 << SLOT_BITS, np.int64).reshape(-1, BLOCK_SLOTS)
    for block, total in written(partial.repartition("block").mapInArrow(add, schema), "frequencies").collect():
        counts[block] = np.frombuffer(total, np.int64)
    usual = max(counts.mean(), 4)
    return np.floor(np.log2(np.maximum(counts.ravel() / usual, 1))).astype(np.int8)


def _overlap_needed(n, percent: int):
    """The least overlap that a set of ``n`` has with any set it links to."""
    return -(-n * percent // 100)


def _profiles(docs: DataFrame, ranks: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row its set's ``n``, ``signature`` and ``prefix``; a text without words has no signature."""

    def profile(texts: pa.Array) -> pa.Array:
        sizes, signatures, starts, tokens = [], [], [0], []
        for words in hashed_words(texts, fold_case=True):
            row, value = _sets(words, size)
            order = np.lexsort((value, ranks[_slots(value)], row))
            count = np.bincount(row, minlength=words.last - words.first)
            first = np.cumsum(count) - count
            keep = np.where(count > 0, count - _overlap_needed(count, percent) + 1, 0)
            place = np.arange(len(row)) - np.repeat(first, count)
            tokens.append(value[order][place < np.repeat(keep, count)])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * _ROW ^ value >> np.uint64(29), dtype=np.uint64)])
            sizes.append(count)
            signatures.append(sums[first + count] - sums[first])
            starts.extend((np.cumsum(keep) + starts[-1]).tolist())
        if not sizes:
            return pa.array([], kind)
        n = np.concatenate(sizes)
        prefix = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(tokens).view(np.int64)))
        signature = pa.array(np.concatenate(signatures).view(np.int64), mask=n == 0)
        return pa.StructArray.from_arrays([pa.array(n), signature, prefix], ["n", "signature", "prefix"])

    kind = pa.struct([("n", pa.int64()), ("signature", pa.int64()), ("prefix", pa.list_(pa.int64()))])
    found = F.arrow_udf(profile, "struct<n:long,signature:long,prefix:array<long>>")("text")
    return docs.select("id", found.alias("set")).select("id", "set.*")


def _fragments(docs: DataFrame, ranks: np.ndarray, size: int) -> DataFrame:
    """The sets of ``docs`` (``signature``, ``text``) in parts: a row per set and fragment of the order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], fold_case=True):
                row, value = _sets(words, size)
                part = np.where(ranks[_slots(value)] > 0, FRAGMENTS, value >> np.uint64(62)).astype(np.int64)
                group = row * (FRAGMENTS + 1) + part
                order = np.argsort(group, kind="stable")
                groups, start = np.unique(group[order], return_index=True)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(start, len(group)), pa.int32()), pa.array(value[order].view(np.int64))
                )
                ids = batch["signature"].take(pa.array(groups // (FRAGMENTS + 1) + words.first))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array((groups % (FRAGMENTS + 1)).astype(np.int32)), lists], ["signature", "fragment", "tokens"]
                )

    return docs.select("signature", "text").mapInArrow(cut, "signature long, fragment int, tokens array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, texts: DataFrame, ranks: np.ndarray, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``n_a``, ``n_b``) whose overlap, summed over the fragments, suffices.

    ``texts`` names a document of ``docs`` for each signature; only the sets
    that occur in pairs are made again.
    """
    needed = texts.join(pairs.select("a").union(pairs.select("b")).distinct().toDF("signature"), "signature")
    parts = written(_fragments(docs.join(needed, "id").select("signature", "text"), ranks, size), "fragments")
    left = parts.select(F.col("signature").alias("a"), "fragment", F.col("tokens").alias("tokens_a"))
    right = parts.select(F.col("signature").alias("b"), "fragment", F.col("tokens").alias("tokens_b"))
    partial = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common"))
        .distinct()  # a repeated row gives its fragments twice
    )
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    linked = total.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")
    linked = written(linked, "verified")
    dropped(parts)
    return linked


def _crowded(open_: DataFrame) -> DataFrame:
    """The n-grams of ``open_`` that give their sets more than ``CROWD`` partners of other classes on average."""
    by_class = open_.groupBy("token", "label").agg(F.count("*").alias("n"))
    sums = by_class.groupBy("token").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    return sums.where(F.col("n") * F.col("n") - F.col("within") > 2 * CROWD * F.col("n")).select("token")


def _rarest_first(sets: DataFrame, docs: DataFrame, texts: DataFrame, ranks: np.ndarray, size: int, percent: int) -> DataFrame:
    """New prefixes of ``sets`` (``signature``, ``n``, ``label``), ordered by how many of these sets hold an n-gram.

    N-grams that only one set holds pair nothing; they count as the first of
    the order but are left out of the result.
    """
    needed = texts.join(sets.select("signature"), "signature")
    parts = _fragments(docs.join(needed, "id").select("signature", "text"), ranks, size)
    tokens = written(parts.select("signature", F.explode("tokens").alias("token")), "crowd_tokens")
    frequent = tokens.groupBy("token").agg(F.count("*").alias("frequency")).where("frequency > 1")
    # Counted from the end, so that what is left out does not matter; a repeated row has the same places.
    from_end = F.dense_rank().over(Window.partitionBy("signature").orderBy(F.desc("frequency"), F.desc("token")))
    left = from_end - F.ceil(F.col("n") * percent / 100) + 1
    placed = tokens.join(frequent, "token").join(sets, "signature").select("token", "signature", "n", left.alias("left"), "label")
    return placed.where("left > 0")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of ``links`` (``a``, ``b``).

    Every node takes the least label around it, then the label of its label,
    until nothing changes.
    """
    edges = written(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = stored = written(
        edges.groupBy("node").agg(F.min("other").alias("o")).select("node", F.least("node", "o").alias("label")), "labels"
    )
    while True:
        around = edges.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        least = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = written(least.join(jump, "next").select("node", "label", F.least("next", "beyond").alias("next")), "labels")
        dropped(stored)
        stored, labels = moved, moved.select("node", F.col("next").alias("label"))
        if moved.where("label != next").isEmpty():
            dropped(edges)
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                    percent: int = MIN_PERCENT) -> DataFrame:
    """Per row ``key``, ``n_shingles`` (size of its set) and ``component_id`` (smallest key of its class).

    Words are lower-cased (A-Z).  A text of fewer than ``size`` words is one
    n-gram; one without words, or null, has an empty set and a class of its own.
    Repeated rows and keys stay.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    ranks = _frequency_ranks(source, size)
    profiles = written(_profiles(source, ranks, size, percent), "profiles")
    rows = written(profiles.select("id", "n", "signature"), "signatures")
    sets = profiles.where("signature is not null").select("signature", "n", "prefix").dropDuplicates(["signature"])
    sets = written(sets, "sets")
    dropped(profiles)
    tokens = sets.select("signature", "n", F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "token"))
    ends = tokens.groupBy("token").agg(F.min("signature").alias("least"), F.max("signature").alias("most"))
    several = written(ends.where("least < most").select("token"), "tokens_of_several")
    shared = written(tokens.join(several, "token"), "shared_tokens")
    dropped(several)

    # The most central set of a token is the one with the largest share of its prefix found elsewhere.
    share = shared.groupBy("signature").agg((F.count("*") / F.first("length")).alias("share"))
    member = written(shared.join(share, "signature"), "token_members")
    dropped(shared)
    centre = member.groupBy("token").agg(F.max(F.struct("share", "signature", "n")).alias("c"))
    votes = (
        member.join(centre, "token")
        .where(F.col("signature") != F.col("c.signature"))
        .groupBy(F.col("signature").alias("a"), F.col("c.signature").alias("b"), F.col("n").alias("n_a"), F.col("c.n").alias("n_b"))
        .agg(F.count("*").alias("votes"))
        .where(_sizes_allow(percent) & (F.col("votes") >= _votes_needed(percent)))
    )
    best = votes.groupBy("a", "n_a").agg(F.max(F.struct("votes", "b", "n_b")).alias("v"))
    pairs = written(best.select("a", "v.b", "n_a", "v.n_b"), "centre_pairs")
    texts = rows.where("signature is not null").groupBy("signature").agg(F.min("id").alias("id"))
    links = _verified(pairs, source, texts, ranks, size, percent)

    classes = connected(links).toDF("signature", "label")
    known = member.join(classes, "signature", "left").select(
        "token", "signature", "n", (F.col("length") - F.col("place")).alias("left"), F.coalesce("label", "signature").alias("label")
    )
    mixed = known.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("token")
    open_ = written(known.join(mixed, "token"), "open_tokens")
    dropped(member)
    # The first n-gram that two linked sets share has the others they need after it in both prefixes.
    enough_left = F.least("left_a", "left_b") >= _votes_needed(percent)

    def partners(members: DataFrame) -> DataFrame:
        return (
            members.toDF("token", "a", "n_a", "left_a", "label_a")
            .join(members.toDF("token", "b", "n_b", "left_b", "label_b"), "token")
            .where((F.col("label_a") < F.col("label_b")) & _sizes_allow(percent) & enough_left)
            .select("a", "b", "n_a", "n_b")
        )

    crowded = written(_crowded(open_), "crowded_tokens")
    pairs = partners(open_.join(crowded, "token", "left_anti"))
    if not crowded.isEmpty():
        crowd = written(open_.join(crowded, "token", "left_semi").select("signature", "n", "label").distinct(), "crowd")
        pairs = pairs.union(partners(written(_rarest_first(crowd, source, texts, ranks, size, percent), "crowd_prefixes")))
    pairs = written(pairs.distinct(), "open_candidates")
    dropped(open_)
    prefix = sets.select("signature", "prefix")
    shared_part = F.size(F.array_intersect("prefix_a", "prefix_b"))
    votes = (
        pairs.join(prefix.toDF("a", "prefix_a"), "a")
        .join(prefix.toDF("b", "prefix_b"), "b")
        .select("a", "b", "n_a", "n_b", shared_part.alias("votes"))
    )
    pairs = written(votes.where(F.col("votes") >= _votes_needed(percent)), "open_pairs")

    # The likeliest partner of every set first: it joins most classes that belong together.
    likely = F.struct(F.col("votes") / (F.col("n_a") + F.col("n_b")), "a", "b", "n_a", "n_b")
    best = pairs.groupBy("a").agg(F.max(likely).alias("v")).union(pairs.groupBy("b").agg(F.max(likely).alias("v")))
    best = written(best.select("v.a", "v.b", "v.n_a", "v.n_b").distinct(), "likely_pairs")
    links = written(links.union(_verified(best, source, texts, ranks, size, percent)), "likely_links")
    classes = connected(links)
    apart = (
        pairs.drop("votes")
        .join(classes.toDF("a", "label_a"), "a", "left")
        .join(classes.toDF("b", "label_b"), "b", "left")
        .where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b"))
        .select("a", "b", "n_a", "n_b")
    )
    rest = written(apart.join(best, ["a", "b"], "left_anti"), "last_pairs")
    classes = connected(links.union(_verified(rest, source, texts, ranks, size, percent))).toDF("signature", "label")

    labelled = written(
        rows.join(classes, "signature", "left").select("id", "n", F.coalesce("label", "signature").alias("label")), "classes"
    )
    several = labelled.groupBy("label").agg(F.min("id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    smallest = several.select("label", "smallest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = labelled.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(smallest, ["label", "salt"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def _sizes_allow(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _votes_needed(percent: int) -> Column:
    """How many n-grams of their prefixes two linked sets share at least.

    Up to the end of the prefix that ends first, all common n-grams are in both
    prefixes; after it, at most the rest of that set is common.
    """
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    rest = F.ceil(F.greatest("n_a", "n_b") * percent / 100) - 1
    return F.greatest(overlap - rest, F.lit(1))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest key of their class, all columns unchanged.

    Rows without a key stay.
    """
    classes = near_duplicates(docs, key, text)
    others = classes.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_other")).distinct()
    return docs.join(others, F.col(key) == F.col("_other"), "left_anti")
