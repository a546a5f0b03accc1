"""Byte-pair encoding that reuses the encodings of passages shared by many documents.

A rolling hash over the characters cuts texts into chunks, so a passage yields the same
chunks wherever it stands.  A task encodes each distinct chunk once and keeps the result in
a bounded cache.  What a chunk's edges encode to depends on its neighbours, so the joins are
repaired: the text around each cut is encoded again in a window that grows on both sides
until it reaches places where every encoding of the text begins a new word.  From there on
the encodings agree exactly, and the whole equals the encoding of the uncut text.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import OrderedDict
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from chainlake.llm.text import map_texts, tokenizer_file

# Split pattern of the byte-pair vocabulary files.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# By that pattern a space or line end after anything but white space always begins a word.
WORD_START = re.compile(r"(?<=\S)[ \n]")
LONG_SPACE = 10_000
SPACES = re.compile(rf"[^\S\x1C-\x1F]{{{LONG_SPACE},}}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

ROLL = 16  # characters under the rolling hash, a power of two
CUT_BITS = 10  # one cut in 1024 characters on average
MIN_CHUNK = 256
CACHE_CHARS = 16_000_000
LONGEST_CACHED = 65_536


class Chunk(NamedTuple):
    """First and last word start of a chunk, and the ids of the text between them."""

    first: int
    last: int
    ids: array


class Encoding(tiktoken.Encoding):
    """A byte-pair encoding that also takes very long white space, at which the split pattern gives up."""

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]) -> None:
        super().__init__("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special_tokens)
        self.ranks, self.special_tokens = ranks, tuple(special_tokens)

    @cached_property
    def pieces(self) -> tiktoken.Encoding:
        """Encodes a text that is known to be one piece."""
        return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _in_parts(self, text: str, encode: Callable[[str], list[int]], special_tokens: tuple[str, ...]) -> list[int]:
        if len(text) < LONG_SPACE:
            return encode(text)
        ids, done = [], 0
        for space in SPACES.finditer(text):
            start, end = space.span()
            # White space is one piece, but for its last character where a word follows.
            if end < len(text) and not text.startswith(special_tokens, end):
                end -= 1
            ids += encode(text[done:start]) + self.pieces.encode_ordinary(text[start:end])
            done = end
        return ids + encode(text[done:])

    def encode_ordinary(self, text: str) -> list[int]:
        return self._in_parts(text, super().encode_ordinary, ())

    def encode_all(self, text: str) -> list[int]:
        """Ids of a text in which the strings of special tokens are those tokens."""
        return self._in_parts(text, partial(super().encode, allowed_special="all"), self.special_tokens)


def vocabulary(ranks: bytes, special_tokens: dict[str, int]) -> Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return Encoding({base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens)


def cuts(text: str) -> list[int]:
    """Starts of the chunks of a text; they depend only on the characters around them."""
    if len(text) <= MIN_CHUNK:
        return [0]
    rolled = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) * np.uint32(2654435761)
    rolled ^= rolled >> np.uint32(15)
    width, factor = 1, 0x01000193
    while width < ROLL:
        rolled[width:] = rolled[width:] + rolled[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor % 2**32
    starts = [0]
    for at in np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0).tolist():
        if at - starts[-1] >= MIN_CHUNK:
            starts.append(at)
    return starts


class ChunkEncoder:
    """Encodes texts chunk by chunk with a cache; results equal those of the plain encoding."""

    def __init__(self, encoding: Encoding, cache_chars: int = CACHE_CHARS) -> None:
        self.encoding = encoding
        self.cache: OrderedDict[str, Chunk | None] = OrderedDict()
        self.cached_chars, self.cache_chars = 0, cache_chars

    def _ids(self, text: str) -> list[int]:
        return self.encoding.encode_all(text)

    def _chunk(self, text: str) -> Chunk | None:
        """The encoded inside of a chunk; None if no two word starts are in it."""
        if text in self.cache:
            self.cache.move_to_end(text)
            return self.cache[text]
        chunk, first = None, WORD_START.search(text)
        if first:
            last = max(text.rfind(" "), text.rfind("\n"))
            while last > first.start() and text[last - 1].isspace():
                last -= 1
            if last > first.start() and text[last] in " \n":
                chunk = Chunk(first.start(), last, array("I", self._ids(text[first.start() : last])))
        if len(text) <= LONGEST_CACHED:
            self.cache[text] = chunk
            self.cached_chars += len(text)
            while self.cached_chars > self.cache_chars:
                self.cached_chars -= len(self.cache.popitem(last=False)[0])
        return chunk

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, special tokens in it recognised and none added."""
        starts = cuts(text)
        ids, done = array("I"), 0
        if len(starts) > 1:
            for start, end in zip(starts, [*starts[1:], len(text)]):
                if chunk := self._chunk(text[start:end]):
                    ids.extend(self._ids(text[done : start + chunk.first]))
                    ids.extend(chunk.ids)
                    done = start + chunk.last
        ids.extend(self._ids(text[done:]))
        return np.frombuffer(ids, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, special_tokens: tuple[tuple[str, int], ...]) -> ChunkEncoder:
    return ChunkEncoder(vocabulary(ranks, dict(special_tokens)))


def encode_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    special_tokens: dict[str, int] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids``, and with ``with_decoded`` the text decoded again.

    One row per input row, repeated rows included; a null or empty text has no ids.
    Strings of special tokens in a text become those tokens.  The rank file is read here
    and sent to the tasks.
    """
    with open(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    special = tuple((SPECIAL_TOKENS if special_tokens is None else special_tokens).items())

    def prepare() -> Callable:
        encoder = _encoder(ranks, special)

        def convert(keys: list, texts: list[str | None]) -> Iterable[tuple]:
            ids = [encoder.encode(text or "") for text in texts]
            return zip(keys, ids, map(encoder.decode, ids)) if with_decoded else zip(keys, ids)

        return convert

    result = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, ids array<int>"
    return map_texts(docs, [id_col, text_col], prepare, result + ", decoded string" * with_decoded)
