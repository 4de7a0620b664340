"""Toxicity scores for texts whose insults may be disguised.

Writers disguise a word by swapping letters for look-alikes, repeating letters
or putting signs and spaces between them.  Such a word is read as the output of
a noisy channel: every sign may stand for several letters, for nothing or for a
word boundary, and the likeliest reading under a character language model of the corpus is
restored (Viterbi search).  The restored words are then scored by how much
more often words like them occur in toxic texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.samples import sample_groups
from txfraud.llm.text import grouped, utf8

TRAIN_ROWS = 6_000  # labelled texts of each class that the word weights are learnt from
MIN_TEXTS = 5  # toxic texts that a word or word beginning must occur in to count,
MIN_SHARE = 0.005  # and the least share of them
MIN_WEIGHT = 2.0
SHORTEST = 3  # letters of a word that counts; single letters and pairs are mostly pieces of split words
STEMS = (4, 5)  # lengths of word beginnings that count besides whole words
KEPT_WORDS = 400_000
GROUP_BYTES = 1 << 20

# Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = set(".-_*~'`,:/\\")
SWAP_COST, SKIP_COST, REPEAT_COST = 1.0, 0.5, 0.7
JOIN_COST = 2.0  # of a space left out between pieces that may be words themselves
BREAK_COST = 4.0  # of a word boundary at a sign that has look-alikes
ENTRY_GAIN = 6.0  # of a reading that finds a word known to be toxic

_ENDS = re.compile(r"^[^\w@$!|+(€£]+|[^\w@$+€£]+$")
_ODD = re.compile(r"[^\W\d_][\d@$!|+(€£.\-_*~'`,:/\\]+[^\W\d_]|[\d@$!|+(€£][^\W\d_]|[^\W\d_][\d@$+€£]|(\w)\1\1")
_LETTERS = re.compile(r"[^\W\d_]+")
_THRICE = re.compile(r"(.)\1\1+")
_REPEATED = re.compile(r"(.)\1+")
_DECORATION = re.compile(r"([@$+])\1\1+$")
_SPACED = re.compile(rb"(?<!\S)(?:[A-Za-z0-9@$!|+][.,*_-]?[ \t](?:[.,*_-][ \t])?){2,}[A-Za-z0-9@$!|+](?!\S)")

_CODE = np.zeros(256, np.int64)  # a-z are 1 to 26, everything else ends a word
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after two others, from all texts of the corpus.

    Indexed by three codes, 0 for a word's edge and 1 to 26 for a to z.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(27**3, np.int64)
        for batch in batches:
            for group in grouped(batch.column(0), 1 << 18):
                code = _CODE[np.frombuffer(b"  ".join([b"", *group, b""]), np.uint8)]
                counts += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    rows = docs.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(27**3)
    counts[rows["place"].to_numpy(int)] = rows["n"]
    counts = counts.reshape(27, 27, 27)
    pairs = counts.sum(0) + 0.5
    backed = pairs / pairs.sum(1, keepdims=True)  # a letter after one other, for pairs that are rare
    return np.log((counts + 20 * backed) / (counts.sum(2, keepdims=True) + 20))


class Lexicon(NamedTuple):
    """Words and word beginnings that a reading should find where the signs allow it."""

    words: frozenset[str] = frozenset()
    beginnings: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()  # every beginning of an entry, and the entries
    single: tuple[str, ...] = ()  # the entries without repeated letters; whole words end in a full stop

    @classmethod
    def of(cls, weights: dict[str, float]) -> Lexicon:
        toxic = [f for f, weight in weights.items() if weight > 0]
        words = frozenset(f[:-1] for f in toxic if f.endswith("."))
        beginnings = frozenset(f for f in toxic if not f.endswith("."))
        parts = frozenset(w[:n] for w in words | beginnings for n in range(1, len(w) + 1))
        return cls(words, beginnings, parts, tuple(sorted({_REPEATED.sub(r"\1", f) for f in toxic})))


def restore(text: str, letters: np.ndarray, lexicon: Lexicon = Lexicon(), join_cost: float = SKIP_COST) -> list[str]:
    """The words of the likeliest plain reading of a lower-case text.

    Each sign is a column of a lattice: it may be read as itself or a
    look-alike, skipped as a separator, dropped as a repetition of the letter
    before, or, unless it is a letter, read as a word boundary.  A state is the
    last two letters read and, while it may become an entry of ``lexicon``, the
    word so far: entries are likelier than their letters alone tell.  Without
    entries, a sign that has look-alikes is no boundary.  ``join_cost`` is that
    of leaving out a space.
    """
    states: dict[tuple, tuple] = {(0, 0, ""): (0.0, None)}  # a reading is its last letter and the reading before
    for sign in text:
        is_letter = sign.isalpha()
        readings = [(sign, 0.0)] if is_letter else [(x, SWAP_COST) for x in LOOK_ALIKES.get(sign, "")]
        after: dict[tuple, tuple] = {}

        def offer(state: tuple, score: float, read: tuple | None) -> None:
            if state not in after or score > after[state][0]:
                after[state] = (score, read)

        for state, (score, read) in states.items():
            a, b, begun = state
            for letter, cost in readings:
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                longer = None if begun is None or begun + letter not in lexicon.parts else begun + letter
                value = score - cost + (letters[a, b, code] if code else -5.0)
                if longer in lexicon.beginnings:
                    value, longer = value + ENTRY_GAIN, None
                offer((b, code, longer), value, (letter, read))
                if read and read[0] == letter:
                    offer(state, score - cost - REPEAT_COST, read)
            if sign in SEPARATORS or not readings:
                offer(state, score - (join_cost if sign == " " else SKIP_COST), read)
            if not is_letter and (lexicon.parts or not readings or sign in SEPARATORS):
                cost = BREAK_COST if readings else SKIP_COST
                offer((b, 0, ""), score - cost + _end(state, letters, lexicon), (" ", read))
        states = after
    read = max(((score + _end(state, letters, lexicon), read) for state, (score, read) in states.items()), key=itemgetter(0))[1]
    signs = []
    while read:
        signs.append(read[0])
        read = read[1]
    return "".join(reversed(signs)).split()


def _end(state: tuple, letters: np.ndarray, lexicon: Lexicon) -> float:
    """What it adds to the score of a reading to end its last word here."""
    a, b, begun = state
    return 0.0 if begun == "" else letters[a, b, 0] + (ENTRY_GAIN if begun in lexicon.words else 0.0)


class Reader:
    """Turns texts into the features of their restored words, remembering words met before."""

    def __init__(self, letters: np.ndarray, weights: dict[str, float] | None = None):
        self.letters, self.weights = letters, weights
        self.lexicon = Lexicon.of(weights or {})
        self.known: dict[bytes, tuple] = {}
        self.openings: dict[bytes, frozenset[str]] = {}  # tokens that may begin a known word, and its part they may be
        self.single_parts = {_REPEATED.sub(r"\1", part) for part in self.lexicon.parts}
        self.stops: dict[frozenset[str], bytes] = {}

    def words(self, token: bytes) -> set[str]:
        """The words that a token may stand for: its runs of letters, and its likeliest reading if it looks disguised."""
        text = token.decode().lower().strip(".,!?;:*#%&")
        if text.isalpha():
            if not _THRICE.search(text):
                return {text, *restore(text, self.letters, self.lexicon)} if self._may_hide_entry(text) else {text}
            return set(restore(_THRICE.sub(r"\1\1", text), self.letters, self.lexicon))
        found = set(_LETTERS.findall(text))
        text = _DECORATION.sub("", _ENDS.sub("", text))
        if _ODD.search(text) or _THRICE.search(text):
            found.update(restore(_THRICE.sub(r"\1\1", text), self.letters, self.lexicon))
        return found

    def _may_hide_entry(self, word: str) -> bool:
        """Whether an unknown word would be an entry of the lexicon with fewer repetitions of its letters."""
        single = _REPEATED.sub(r"\1", word) + "."
        return len(single) <= len(word) and single.startswith(self.lexicon.single) and word + "." not in self.weights

    def _values(self, words: set[str]) -> tuple:
        """All features of the words or, with weights, the weight of each word that has one."""
        features = [(w + ".", *(w[:n] for n in STEMS if len(w) >= n)) for w in words if len(w) >= SHORTEST]
        if self.weights is None:
            return tuple(f for word in features for f in word)
        weight = self.weights.get
        return tuple(v for word in features if (v := max(weight(f, 0.0) for f in word)))

    def _may_open(self, token: bytes) -> bool:
        """False for plain words that are no part of a known word, however their letters are repeated."""
        text = token.decode().lower()
        return not text.isalpha() or _REPEATED.sub(r"\1", text) in self.single_parts

    def _stops(self, begun: frozenset[str]) -> bytes:
        """The letters from A to Z, in both cases, that go on with none of the beginnings of known words."""
        if begun not in self.stops:
            parts = self.lexicon.parts
            stops = "".join(x for x in ascii_lowercase if not any(w[-1:] == x or w + x in parts for w in begun))
            self.stops[begun] = (stops + stops.upper()).encode()
        return self.stops[begun]

    def _grown(self, begun: frozenset[str], token: bytes) -> tuple[frozenset[str], bool]:
        """What the beginnings of known words become with the signs of a token, and whether one is whole then.

        Up to two more signs may follow it, as in a plural.
        """
        if token[0] in self._stops(begun):
            return frozenset(), False
        whole, signs = False, token.decode().lower().strip(".,!?;:*")
        for place, sign in enumerate(signs, 3):
            is_letter = sign.isalpha()
            readings = sign if is_letter else LOOK_ALIKES.get(sign, "")
            longer = {w + x for w in begun for x in readings if w + x in self.lexicon.parts}
            same = {w for w in begun if (w[-1:] in readings if readings else not is_letter)} - {""}
            whole = whole or place >= len(signs) and not longer.isdisjoint(self.lexicon.words)
            begun = frozenset(longer | same)
            if not begun:
                break
        return begun, whole

    def _split_words(self, tokens: list[bytes]) -> Iterator[bytes]:
        """Neighbouring tokens that hold a known word together, with the single signs around them."""
        openings, n, first, last = self.openings, len(tokens), 0, -1
        for at in [i for i, token in enumerate(tokens) if token in openings]:
            if at and tokens[at - 1] == tokens[at]:
                continue  # the first of equal tokens stands for all
            begun, end, whole = openings[tokens[at]], at + 1, False
            while begun and not whole and end < n:
                before = begun
                begun, whole = self._grown(begun, tokens[end])
                if begun == before and tokens[end] != tokens[end - 1]:
                    break
                end += 1
            if not whole:
                continue
            if at > last:
                if last >= 0:
                    yield b" ".join(tokens[first : last + 1])
                first = at
                while first > last + 1 and len(tokens[first - 1]) == 1:
                    first -= 1
            last = max(last, end - 1)
            while last + 1 < n and len(tokens[last + 1]) == 1:
                last += 1
        if last >= 0:
            yield b" ".join(tokens[first : last + 1])

    def read(self, text: bytes) -> list:
        """The features of all distinct tokens or, with weights, the weights of their words.

        Letters with spaces between them, and known words in pieces, are
        restored as a whole, where each space may stay or go.
        """
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
            self.openings.clear()
        known, tokens = self.known, text.split()
        words = set(tokens)
        for word in words.difference(known):
            known[word] = self._values(self.words(word))
            if self._may_open(word):
                begun, whole = self._grown(frozenset([""]), word)
                if begun and not whole:
                    self.openings[word] = begun
        spaced = {b" ".join(run.split()) for run in _SPACED.findall(text)}
        split = set(self._split_words(tokens)) - spaced
        for runs, join_cost in ((spaced, SKIP_COST), (split, JOIN_COST)):
            for run in runs.difference(known):
                found = set(restore(run.decode().lower(), self.letters, self.lexicon, join_cost))
                known[run] = self._values(found.difference(*map(self.words, set(run.split()))))
        return [v for values in map(known.__getitem__, words | spaced | split) if values for v in values]


_readers: dict[bytes, Reader] = {}


def _reader(letters: np.ndarray, weights: dict[str, float] | None) -> Reader:
    """One reader per model in each worker process."""
    name = hashlib.sha256(letters.tobytes() + repr(sorted((weights or {}).items())).encode()).digest()
    if name not in _readers:
        _readers.clear()
        _readers[name] = Reader(letters, weights)
    return _readers[name]


class ToxicityModel(NamedTuple):
    letters: np.ndarray
    weights: dict[str, float]  # of words, which end in a full stop, and of word beginnings; see ``fit`` for those of 0
    slope: np.ndarray  # for the constant, the largest weight and the logarithm of the sum


def _evidence(text: str | Column, letters: np.ndarray, weights: dict[str, float]) -> Column:
    def weigh(texts: pa.Array) -> pa.Array:
        reader = _reader(letters, weights)
        found = (reader.read(t.as_py()) for t in utf8(texts))
        return pa.array(([max(x, default=0.0), float(np.log1p(sum(x)))] for x in found), pa.list_(pa.float64()))

    return F.arrow_udf(weigh, "array<double>")(text)


def learning_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """``toxic, text`` of about ``rows`` labelled texts of each class.

    The chosen keys are few whatever the size of the corpus, so they are sent
    to the texts, which stay where they are.
    """
    ids = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(sample_groups(ids, "toxic", "id", rows)), "id").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn the letter model from all ``docs`` and word weights from labelled ones.

    ``labels`` has ``key`` and ``label`` (0 or 1) of rows to learn from.  About
    ``rows`` texts of each class are used, chosen by a hash of ``key``; equal
    texts count once.  Harmless words that differ from toxic ones only by
    repeated letters are kept with weight 0, so they are never taken for a
    disguise.  Without toxic examples every score is low.
    """
    letters = letter_model(docs, text)
    sample = learning_sample(docs, labels, key, text, label, rows).dropDuplicates(["text", "toxic"]).cache()

    def features(texts: pa.Array) -> pa.Array:
        reader = _reader(letters, None)
        return pa.array((set(reader.read(t.as_py())) for t in utf8(texts)), pa.list_(pa.string()))

    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = (
        sample.select("toxic", F.explode(F.arrow_udf(features, "array<string>")("text")).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    )
    share = lambda n, total: F.log((n + F.lit(0.5)) / F.lit(total + 1.0))
    weight = share(F.col("bad"), size.get(1, 0)) - share(F.col("n") - F.col("bad"), size.get(0, 0))
    strong = counts.where(F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * size.get(1, 0))).select("feature", weight.alias("w")).where(F.col("w") >= MIN_WEIGHT)
    weights = {r["feature"]: round(r["w"], 6) for r in strong.collect()}
    if weights:
        entries = "|".join(map(re.escape, Lexicon.of(weights).single))
        alike = F.regexp_replace("feature", r"(.)\1+", "$1").rlike(f"^(?:{entries})") & F.col("feature").rlike(r"(.)\1.*\.$")
        harmless = counts.where(alike & (2 * F.col("bad") < F.col("n"))).select("feature")
        weights = dict.fromkeys((r["feature"] for r in harmless.collect()), 0.0) | weights
    seen = sample.select("toxic", _evidence("text", letters, weights).alias("x")).toPandas()
    sample.unpersist()
    x = np.column_stack([np.ones(len(seen)), np.array(seen["x"].tolist(), float).reshape(-1, 2)])
    return ToxicityModel(letters, weights, _logistic(x, seen["toxic"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton's method with shortened steps."""
    loss = lambda w: (np.logaddexp(0, x @ w) - y * (x @ w)).sum() + ridge / 2 * w @ w
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
    return w


def score(text: str | Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null counts as empty, which is harmless."""
    x = _evidence(text, model.letters, model.weights)
    constant, largest, total = (float(v) for v in model.slope)
    return 1 / (1 + F.exp(-(F.lit(constant) + x[0] * largest + x[1] * total)))
