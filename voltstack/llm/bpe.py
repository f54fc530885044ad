"""Exact byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one last token in its encoding. It is the
token that ends there and is compatible with the last token of the prefix before it:
merging their bytes gives the same two tokens again. An automaton over the vocabulary
lists the tokens that end at each position, a compatibility test picks the one that
counts, and following the stored tokens back from the end gives the encoding. Merging
is never replayed over a text, so time grows with its length and not with its square.
"""

from __future__ import annotations

import json
from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from voltstack.llm.columns import add_column, add_columns, arrays_of, held

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space beside other white space: there, a text does not fall apart at its spaces.
WIDE_SPACE = regex.compile(r"\s | \s")
CACHED_PIECES = 150_000
CACHED_PAIRS = 250_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class _Cache(dict):
    """Results of ``make`` by argument; emptied when full, so its memory is bounded."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        made = self.make(key)
        if isinstance(key, int) or len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = made
        return made


class Decoder:
    """Decoder for one byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        byte_of = {letter: value for value, letter in enumerate(byte_letters())}
        added = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        vocab = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items()} | added
        self._bytes = [vocab.get(i, b"") for i in range(max(vocab) + 1)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class PrefixEncoder:
    """Encoder for one byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self._letter_of = dict(enumerate(byte_letters()))
        size = max([*vocab.values(), *[t["id"] for t in parsed["added_tokens"]]]) + 1
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self._rank[pair] = rank
            self._parts.setdefault(vocab[left + right], (*pair, rank))
        self._ending = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._ending.add_word(token, (len(token), i))
        self._ending.make_automaton()
        self._size = size
        self._fits = _Cache(lambda pair: self.compatible(*divmod(pair, size)), CACHED_PAIRS)
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self._word = _Cache(self._encode_word, CACHED_PIECES)
        self._spaced = _Cache(lambda piece: self._encode_words(f" {piece}"), CACHED_PIECES)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at a token's left (0) or right (1) edge while it is merged together, each
        with the rank of the merge that ends its time there."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            until = self._parts[token][2]
            token = self._parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` side by side stay apart when their bytes are merged."""
        left_parts = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in left_parts:
                rank = self._rank.get((a, b))
                # Of two merges of equal rank, the one further left comes first.
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1").translate(self._letter_of)
        last: list[int] = []
        start: list[int] = []
        fits, done = self._fits, -1
        # The automaton lists the tokens that end at a position from the longest to the shortest.
        for end, (length, token) in self._ending.iter(text):
            if end == done:
                continue
            before = end + 1 - length
            if before == 0 or fits[last[before - 1] * self._size + token]:
                last.append(token)
                start.append(before)
                done = end
        ids, end = [], len(text)
        while end:
            ids.append(last[end - 1])
            end = start[end - 1]
        ids.reverse()
        return array("i", ids).tobytes()

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self._word.__getitem__, WORDS.findall(text)))

    def _encode_plain(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return self._encode_words(text)
        # Words never span a lone space, so the pieces between spaces encode on their own.
        first, *rest = text.split(" ")
        return self._encode_words(first) + b"".join(map(self._spaced.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; special tokens written out in it become their own ids."""
        parts, at = [], 0
        for found in self._special_text.finditer(text) if self._special_text else ():
            if found.start() > at:
                parts.append(self._encode_plain(text[at : found.start()]))
            parts.append(np.int32(self._special[found[0]]).tobytes())
            at = found.end()
        if at < len(text):
            parts.append(self._encode_plain(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), np.int32)


class _Vocabulary:
    """Encoder and decoder of one vocabulary file, each built when first used."""

    def __init__(self, spec: str):
        self.spec = spec

    @cached_property
    def encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self.spec)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.spec)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _decoded(decoder: Decoder, ids: pa.ListArray) -> pa.Array:
    values, ends = np.asarray(ids.values), np.asarray(ids.offsets)
    return pa.array([decoder.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def encode(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the array column ``ids`` with the token ids of each whole text.

    Null and empty texts give an empty array. All other columns are kept; an existing
    column named ``ids`` is replaced. ``decoded`` names a further column for the text that the
    ids decode to, made in the same pass; it may be ``text`` itself. The vocabulary file is
    read on the driver.
    """
    spec = df.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    added = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})

    def convert(column: pa.Array) -> list[pa.Array]:
        vocabulary = held(tokenizer_path, lambda: _Vocabulary(spec.value))
        made = arrays_of([vocabulary.encoder.encode(t or "") for t in column.to_pylist()], pa.int32())
        return [made, _decoded(vocabulary.decoder, made)] if decoded else [made]

    return add_columns(df, text, added, convert, holds=True)


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` decoded from the array column ``ids``; null or empty arrays give ''."""
    spec = df.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def convert(column: pa.Array) -> pa.Array:
        return _decoded(held(tokenizer_path, lambda: _Vocabulary(spec.value)).decoder, column)

    return add_column(df, ids, text, T.StringType(), convert, holds=True)
