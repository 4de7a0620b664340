"""Language identification with string kernels.

Two texts are alike by the n-grams (runs of one to three bytes) that both
contain: the kernel is the size of the common set over the geometric mean of
both sizes.  Ridge regression with one output per language is fitted in the
span of a few landmark texts (Nyström approximation).  Since the kernel is a
product of presence vectors, the landmarks fold into one weight column per
language, and a block of texts is scored with one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.samples import sample_groups
from txfraud.llm.text import utf8

DIMENSIONS = 1 << 14  # n-grams are hashed to so many places
TRAIN_ROWS = 500  # texts per language that the regression is fitted on
LANDMARKS = 60  # of them, landmarks per language
RIDGE = 1e-2
BLOCK_ROWS = 64
PIECE_BYTES = 1 << 18
UNDETERMINED = "und"

_SHIFT = np.uint32(32 - 14)


def _mark(data: np.ndarray, row: np.ndarray) -> None:
    """Set the places of all n-grams of ``data`` in one presence vector."""
    codes = data.astype(np.uint32)
    for size in (1, 2, 3):
        if size > 1:
            if len(data) < size:
                return
            codes = codes[:-1] * np.uint32(257) + data[size - 1 :]
        row[(codes * np.uint32(2654435769) + np.uint32(size * 40503)) * np.uint32(2246822519) >> _SHIFT] = 1


def presence(texts: list[bytes]) -> np.ndarray:
    """Presence of n-grams: one row of zeros and ones per text, A-Z read as a-z."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer(text.lower(), np.uint8)
        for at in range(0, len(data), PIECE_BYTES):
            _mark(data[at : at + PIECE_BYTES + 2], row)
    return out


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one column per language


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        rows: int = TRAIN_ROWS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on about ``rows`` texts per language, chosen by a hash of ``key``.

    Rows without a text or language are left out.  What reaches the driver is
    one bit per place for each chosen text, whatever its length.  Without any
    labelled text the model knows no language.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    known = known.where(F.col("text").isNotNull() & F.col("language").isNotNull())
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array((np.packbits(presence([t.as_py()])[0] > 0).tobytes() for t in utf8(texts)), pa.binary())

    sample = (
        sample_groups(known, "language", "key", rows)
        .select("language", F.arrow_udf(bits, "binary")("text").alias("bits"))
        .toPandas()
        .sort_values(["language", "bits"], ignore_index=True)
    )
    languages = sorted(sample["language"].unique())
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    packed = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1)
    x = np.unpackbits(packed, axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    place = sample.groupby("language").cumcount().to_numpy()
    size = sample.groupby("language")["bits"].transform("size").to_numpy()
    marks = x[place % np.maximum(size // landmarks, 1) == 0]
    target = np.where(sample["language"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    balance = np.sqrt(1.0 / size)[:, None]  # every language weighs the same
    to_marks = (x @ marks.T).astype(np.float64) * balance
    among = (marks @ marks.T).astype(np.float64)
    left = to_marks.T @ to_marks + RIDGE * among + 1e-6 * np.eye(len(marks))
    alpha = np.linalg.solve(left, to_marks.T @ (target * balance))
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def predict(text: str | Column, model: LanguageModel) -> Column:
    """A struct of the best ``language`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0.
    """
    names, weights = model

    def classify(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        raw = utf8(texts)
        for at in range(0, len(raw), BLOCK_ROWS):
            seen = presence([t.as_py() for t in raw.slice(at, BLOCK_ROWS)])
            outputs = seen @ weights / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
            best += outputs.argmax(1).tolist()
            scores += np.clip((outputs.max(1) + 1) / 2, 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(scores, pa.float64())],
                                          ["language", "score"])

    kind = "struct<language:string,score:double>"
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not names:
        return unknown
    column = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(classify, kind)(column)).otherwise(unknown)
