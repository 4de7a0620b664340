"""Token counts of texts, with a cache of counts by content digest.

The cache is a table of (tokenizer digest, content digest, count).  A text is
looked up under the digest of its normalised content and that of the tokenizer
file, so a new tokenizer version never meets old counts.  Only contents that
the table lacks are tokenized, each once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written
from txfraud.llm.text import grouped

COMMON_CONTENTS = 10_000  # a content is common when more than one in so many rows have it
KEPT_WORDS = 500_000
GROUP_BYTES = 1 << 20
CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens long"


class _Counter:
    """Counts tokens with the library that the file belongs to.

    A ``.json`` file whose model marks word ends drops white space, so a text
    has the tokens of its words, and the counts of words met before are kept.
    Other files count whole texts.
    """

    def __init__(self, kind: str, content: bytes):
        self.known: dict[bytes, int] = {}
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.by_word = False
        else:
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._lengths = lambda texts: [
                len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self.by_word = drops_white_space(kind, content)

    def count(self, texts: list[bytes]) -> list[int]:
        if not self.by_word:
            return self._lengths([t.decode() for t in texts])
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        split = [t.split() for t in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self._lengths([w.decode() for w in new])))
        return [sum([known[w] for w in words]) for words in split]


def drops_white_space(kind: str, content: bytes) -> bool:
    """Whether the tokenizer gives the same tokens however words are spaced."""
    return kind == "json" and bool(json.loads(content)["model"].get("end_of_word_suffix"))


@lru_cache(maxsize=2)
def _counter(kind: str, content: bytes) -> _Counter:
    return _Counter(kind, content)


def content_digest(text: str | Column, squeeze: bool) -> Column:
    """SHA-256 of a text, null as empty; ``squeeze`` first reduces white space to single spaces."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        values = (x for group in grouped(texts, GROUP_BYTES) for x in group)
        return pa.array((hashlib.sha256(b" ".join(x.split()) if squeeze else x).digest() for x in values), pa.binary())

    return digest(text)


def _stored(cache: DataFrame, tokenizer: bytes) -> DataFrame:
    """Counts of one tokenizer; runs at the same time may have stored a content twice."""
    own = cache.where(F.col("tokenizer") == F.lit(tokenizer))
    return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` (.json) or ``sentencepiece``
    (.model) file.  No begin, end or other special tokens are added, nothing is
    truncated or padded.  Null texts count as empty: no bytes, no tokens.
    Repeated rows stay repeated; other columns are ignored.

    Copies of a text meet in their own task before they are tokenized, so a text
    with very many copies costs one row per task.  Counts of common contents,
    fewer than ``COMMON_CONTENTS`` in a corpus of any size, are sent to the rows;
    all other rows are joined by content.
    """
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    kind = tokenizer_file.rsplit(".", 1)[-1]
    version = hashlib.sha256(content).digest()
    spark = docs.sparkSession
    digest = content_digest(text, drops_white_space(kind, content))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(kind, content)
        return pa.array((n for group in grouped(texts, GROUP_BYTES) for n in counter.count(group)), pa.int64())

    # An empty append creates the table on first use and changes nothing later.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    distinct = docs.select(digest.alias("content"), F.col(text).alias("text")).dropDuplicates(["content"])
    misses = distinct.join(_stored(cache, version), "content", "left_anti")
    misses.select(F.lit(version).alias("tokenizer"), "content", tokens("text").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_path)

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rows = written(docs.select(F.col(key), size.alias("n_bytes"), digest.alias("content")), "digests")
    counts = _stored(spark.read.schema(CACHE_SCHEMA).parquet(cache_path), version)
    copies = rows.groupBy("content").agg(F.count("*").alias("copies"))
    common = copies.where(F.col("copies") * COMMON_CONTENTS > rows.count()).select("content")
    common = F.broadcast(written(counts.join(common, "content", "left_semi"), "common_counts"))
    others = rows.join(common, "content", "left_anti").join(counts, "content", "left")
    return rows.join(common, "content").unionByName(others).select(key, "n_bytes", "n_tokens")
