"""Quality rules for documents, and verdicts on the hosts they come from.

Each text is measured as a whole and fails when it has too few words or repeats
itself too much.  Failures are then counted by host.  A host's failure rate is
shrunk towards the corpus by a beta prior fitted to all hosts, so a host with a
handful of documents is not condemned by one of them, and documents of a host
whose shrunk rate is above the limit go too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.text import covered, hashed_words, utf8, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.8
SALTS = 64  # tasks that the documents of one host are dealt over

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    if b"\n" not in text:
        return 0
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return repeated


def _repeated_words(texts: pa.Array) -> np.ndarray:
    """Per text, the words inside windows that the text holds at least twice."""
    out = np.zeros(len(texts), np.int64)
    for words in hashed_words(texts):
        start, hashes = window_hashes(words, REPEAT_WINDOW)
        order = np.lexsort((hashes, words.row[start]))
        h, row = hashes[order], words.row[start][order]
        same = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
        repeated = np.zeros(len(h), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        inside = covered(start[order[repeated]], REPEAT_WINDOW, len(words.hash))
        out[words.first : words.last] = np.bincount(words.row[inside], minlength=words.last - words.first)
    return out


def _measure(texts: pa.Array) -> pa.Array:
    rows = []
    for value in utf8(texts):
        text = value.as_py()
        words = text.split()
        letters = b"".join(words)
        symbols = len(letters) - len(letters.translate(None, SYMBOLS))
        rows.append((len(words), len(letters.decode()), symbols, _duplicate_lines(text)))
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.StructArray.from_arrays([pa.array(c) for c in (*columns, _repeated_words(texts))], COUNTS)


def rule_counts(text: str | Column) -> Column:
    """What the rules look at in each whole text, as a struct of ``COUNTS``; null counts as empty, with zeros.

    Words, their code points, the signs of ``SYMBOLS``, lines with a word that
    repeat an earlier line, and words in repeated five-word windows.
    """
    return F.arrow_udf(_measure, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")(text)


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """True for a text with too few words or too large a share of repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def host_verdicts(measured: DataFrame, host: str = "host", failed: str = "failed",
                  max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: ``n_docs``, ``n_failed``, shrunk ``failure_rate`` and ``rejected``.

    The prior is the beta distribution whose mean and variance match the host
    rates after taking off the spread that chance alone gives.  When hosts
    differ no more than by chance, every host gets the rate of the corpus.
    Rows without a host have no verdict and stay out of the counts.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    sums = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
        F.count("*").alias("hosts"),
    ).first()
    docs = sums["docs"] or 0
    mean = (sums["failed"] / docs) if docs else 0.0
    noise = mean * (1 - mean) * sums["hosts"] / docs if docs else 0.0
    between = (sums["squares"] / docs - mean * mean - noise) if docs else 0.0
    # Weight of the prior in documents; no difference between hosts means the prior alone decides.
    weight = max(mean * (1 - mean) / between - 1, 0.0) if between > 1e-12 else 1e12
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") > max_failure_rate)


def join_hosts(docs: DataFrame, hosts: DataFrame, host: str = "host", key: str = "doc_id", how: str = "left") -> DataFrame:
    """``docs`` joined with ``hosts``, a row per ``host``, so that a host with very many documents takes several tasks.

    Every host is repeated for each of ``SALTS`` parts, and a hash of ``key``
    says to which part a document belongs.  Documents without a host match none
    and are spread likewise.
    """
    parts = hosts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    part = F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int")
    return docs.withColumn("_part", part).join(parts, [host, "_part"], how).drop("_part")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host is not rejected, all columns unchanged.

    Null and empty texts fail for want of words.  A row without a host is
    judged by its text alone.
    """
    counts = rule_counts(F.col(text))
    failed = fails_rules(counts["n_words"], counts["n_repeat_words"])
    verdicts = host_verdicts(docs.select(F.col(host).alias("host"), failed.alias("failed")))
    rejected = verdicts.where("rejected").select(F.col("host").alias(host))
    return join_hosts(docs.where(~failed), rejected, host, key, "left_anti").select(docs.columns)
