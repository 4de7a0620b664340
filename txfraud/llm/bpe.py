"""Byte-pair encoding and decoding with the vocabulary file of a word-level BPE tokenizer.

The file is a ``tokenizers`` JSON file whose model marks word ends with a
suffix.  Text is composed to NFC and lower-cased, split into runs of letters,
single digits, English contractions and runs of other signs, and each part is
merged pair by pair.  Special strings in a text are single tokens.  No begin,
end, padding or truncation is applied.

White space never lies inside a part, so a text's tokens are those of its
words one after the other.  Each worker keeps the result of the words it has
met, up to ``KEPT_WORDS``, and merges a word only when it is new to it.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from txfraud.llm.text import grouped

KEPT_WORDS = 200_000
GROUP_BYTES = 1 << 20
SHORT_WORD = 64  # bytes of a part; longer parts keep their pairs in a heap

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+")
_NEVER = np.int64(1 << 40)


def _byte_signs() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordPairEncoder:
    """Merges the parts of words by the ranks of a vocabulary file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (ids | self.special).items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        signs = _byte_signs()
        self.inner = np.array([ids[c] for c in signs], np.int64)
        self.final = np.array([ids[c + end] for c in signs], np.int64)
        # Pairs of ids in order, so that many are looked up at once; a rank also tells the merged token.
        pairs = np.array([ids[a] << 20 | ids[b] for a, b in merges], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.known: dict[bytes, bytes] = {}  # ids of words and of their parts, which encode as words do

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], _NEVER)

    def _merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and ids of parts of equal length, given as a matrix of symbol ids.

        Every row holds its part's boundaries and the rank of each adjacent
        pair.  A step finds each row's lowest rank, the leftmost on a tie,
        deletes that boundary and ranks the two pairs beside it anew, so all
        rows stay equally long.  Rows without a pair to merge leave.
        """
        row = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(row) and ranks.shape[1]:
            at = ranks.argmin(1)
            lowest = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            go = lowest < _NEVER
            if not go.all():
                yield row[~go], parts[~go]
                row, parts, ranks, at, lowest = row[go], parts[go], ranks[go], at[go], lowest[go]
                if not len(row):
                    return
            here, width = np.arange(len(row)), parts.shape[1]
            parts[here, at] = self.merged[lowest]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(row), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(row), width - 2)
            for beside in (at - 1, at):
                has = np.flatnonzero((beside >= 0) & (beside < width - 2))
                pair = beside[has]
                ranks[has, pair] = self._ranks(parts[has, pair], parts[has, pair + 1])
        yield row, parts

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))

    def _merge_long(self, part: list[int]) -> list[int]:
        """The same merges of one part with a heap of pairs, for time that grows with n log n."""
        rank_of = self.rank_of_pair.get
        ids, after, before = list(part), [*range(1, len(part)), -1], list(range(-1, len(part) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] >= 0 and (rank := rank_of(key := ids[a] << 20 | ids[after[a]])) is not None:
                heapq.heappush(heap, (rank, a, key))

        for a in range(len(ids)):
            offer(a)
        while heap:
            rank, a, key = heapq.heappop(heap)
            b = after[a]
            if ids[a] < 0 or b < 0 or ids[a] << 20 | ids[b] != key:
                continue  # one of the two has been merged meanwhile
            ids[a], ids[b], after[a] = int(self.merged[rank]), -1, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return [i for i in ids if i >= 0]

    def _encode_parts(self, parts: set[bytes]) -> None:
        by_length: dict[int, list[bytes]] = defaultdict(list)
        for part in parts:
            by_length[len(part)].append(part)
        for length, names in by_length.items():
            signs = np.frombuffer(b"".join(names), np.uint8).reshape(-1, length)
            symbols = self.inner[signs]
            symbols[:, -1] = self.final[signs[:, -1]]
            if length > SHORT_WORD:
                found = ((np.array([k]), np.array([self._merge_long(x)])) for k, x in enumerate(symbols.tolist()))
            else:
                found = self._merge_short(symbols)
            for rows, ids in found:
                packed = ids.astype("<u4").view(f"V{4 * ids.shape[1]}").ravel().tolist()
                self.known.update(zip([names[r] for r in rows.tolist()], packed))

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that contain no special string, all at once."""
        if not words:
            return
        # Lower-casing goes letter by letter: a sigma at a word's end is an ordinary sigma.
        text = unicodedata.normalize("NFC", b" ".join(words).decode()).replace("Σ", "σ").lower()
        split = [
            (w.encode(),) if w.isalpha() else (w[:-1].encode(), w[-1].encode())
            if w[-1:] in (".", ",") and w[:-1].isalpha() else [part.encode() for part in _PARTS.findall(w)]
            for w in text.split(" ")
        ]
        known = self.known
        self._encode_parts(set(chain.from_iterable(split)).difference(known))
        known.update(zip(words, [known[p[0]] if len(p) == 1 else b"".join([known[x] for x in p]) for p in split]))

    def _encode_special(self, word: bytes) -> bytes:
        out = []
        for piece in self.special_strings.split(word.decode()):
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                self._learn([piece.encode()])
                out.append(self.known[piece.encode()])
        return b"".join(out)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        split = [text.split() for text in texts]
        new = set().union(*split).difference(known)
        special = [w for w in new if b"<" in w and self.special and self.special_strings.search(w.decode())]
        self._learn(list(new.difference(special)))
        for word in special:
            known[word] = self._encode_special(word)
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with a space between, as a file without a decoder asks for."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> WordPairEncoder:
    return WordPairEncoder(file_text)


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(text: str | Column, tokenizer_file: str) -> Column:
    """Token ids of a text column: binary, four little-endian bytes a token.

    Null and empty texts have no tokens and give an empty value.  The file is
    read where the job is planned and travels to the tasks with the function.
    """
    vocabulary = _read(tokenizer_file)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        found = [pa.array(encoder.encode(group), pa.binary()) for group in grouped(texts, GROUP_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return ids(text)


def decode(ids: str | Column, tokenizer_file: str) -> Column:
    """Text of token ids as :func:`encode` gives them; null is the empty text."""
    vocabulary = _read(tokenizer_file)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        return pa.array((encoder.decode(x.as_py() or b"") for x in column), pa.string())

    return text(ids)


def token_count(ids: str | Column) -> Column:
    """Number of tokens in the result of :func:`encode`."""
    return F.coalesce(F.octet_length(ids) / 4, F.lit(0)).cast("long")
