"""Packing of tokenized documents into sequences of a fixed length.

Documents are encoded, cut where they are longer than a sequence, and dealt by hash into groups
of bounded size, each packed by one task.  A group starts from best fit, longest piece first.
A local search then empties sequences: pieces move from the emptiest sequence to fuller ones,
alone or in exchange for shorter pieces (one for one, two for one, one for two).  Every step
makes a fuller sequence fuller, so the sum of squared fills grows and the search ends.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from chainlake.llm.components import stored
from chainlake.llm.text import map_texts, tokenizer_file

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 16_384
END_OF_DOCUMENT = 0
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts word by word and keeps the ids of known words, as little-endian 32-bit numbers.

    White space never is part of a token, so a text's ids are those of its words in turn.  The
    vocabulary ignores case, so ASCII letters are lowered first, except where a text may hold
    special tokens, whose case counts.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def _known(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of the words; new ones are encoded in one call."""
        known = {word: self.known[word] for word in words if word in self.known}
        new = list(words - known.keys())
        found = self.tokenizer.encode([word.decode() for word in new], is_pretokenized=True, add_special_tokens=False)
        ids, places = np.array(found.ids, dtype="<u4"), np.array(found.word_ids, dtype=np.int64)
        bounds = np.searchsorted(places, np.arange(len(new) + 1)).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return known | {word: ids[first:last].tobytes() for word, first, last in zip(new, bounds, bounds[1:])}

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        words = (raw if b"<|" in raw else raw.lower()).split()
        ids = list(map(self.known.get, words))
        if None in ids:
            unknown = {word for word, known in zip(words, ids) if known is None}
            # A comma or full stop after a letter is a token of its own.
            ended = {word for word in unknown if word[-1:] in (b",", b".") and word[:-1].decode()[-1:].isalpha()}
            parts = unknown - ended | {word[:-1] for word in ended} | {word[-1:] for word in ended}
            known = self._known(parts)
            known |= {word: known[word[:-1]] + known[word[-1:]] for word in ended}
            self.known |= known
            ids = [known[word] if found is None else found for word, found in zip(words, ids)]
        return b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def encode_pieces(
    docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None
) -> DataFrame:
    """Token ids of all documents in pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Every document ends with id 0, so a null or empty text has that id alone.  Only documents
    longer than ``sequence_tokens`` are cut, and only their last piece may be shorter.  ``ids``
    holds little-endian 32-bit numbers.  Rows that repeat a document give pieces each.  The
    vocabulary must drop white space, as those with word ends do.
    """
    with open(vocabulary_path or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()

    def prepare() -> Callable:
        encoder = _encoder(vocabulary)
        end = END_OF_DOCUMENT.to_bytes(4, "little")

        def pieces(text: str | None) -> list[dict]:
            ids = encoder.encode(text or "") + end
            cut = [ids[at : at + 4 * sequence_tokens] for at in range(0, len(ids), 4 * sequence_tokens)]
            return [
                {"piece": i, "start": i * sequence_tokens, "length": len(part) // 4, "ids": part}
                for i, part in enumerate(cut)
            ]

        return lambda keys, texts: [(key, pieces(text)) for key, text in zip(keys, texts)]

    piece = "piece: int, start: bigint, length: bigint, ids: binary"
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<struct<{piece}>>"
    return map_texts(docs, ["doc_id", "text"], prepare, result).select("doc_id", F.inline("pieces"))


class Sequences:
    """Sequences of one group: the pieces in each, by index, and the room left."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.pieces: list[list[int]] = []
        self.room: list[int] = []
        with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        rooms = 0  # bit r is set while a sequence has room for exactly r tokens
        for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            length = lengths[piece]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
                self.pieces[sequence].append(piece)
            else:
                room, sequence = capacity, len(self.pieces)
                self.pieces.append([piece])
                self.room.append(capacity)
            room -= length
            self.room[sequence] = room
            with_room[room].append(sequence)
            rooms |= 1 << room

    def _choices(self, sequence: int) -> np.ndarray:
        """What a sequence with room can give back: nothing, a piece of each length or a pair of each two lengths.

        Rows of sequence, room, tokens and two pieces, -1 where there is none; some 2,000 at most
        for sequences of 2,048 tokens.
        """
        alike: dict[int, list[int]] = {}
        for piece in self.pieces[sequence]:
            alike.setdefault(self.lengths[piece], []).append(piece)
        ones = [pieces[0] for pieces in alike.values()]
        pairs = [pieces[:2] for pieces in alike.values() if len(pieces) > 1]
        several = [(-1, -1), *((piece, -1) for piece in ones), *combinations(ones, 2), *pairs]
        length = [*self.lengths, 0]
        return np.array([(sequence, self.room[sequence], length[a] + length[b], a, b) for a, b in several])

    def improve(self) -> None:
        """Exchange pieces, emptiest sequence first, until no exchange makes a fuller one fuller.

        Stops at once when no packing can have fewer sequences.
        """
        least = -(-sum(self.lengths) // self.capacity)
        used, better = len(self.pieces), True
        if used == least:
            return
        choices = np.concatenate([self._choices(i) for i, room in enumerate(self.room) if room])
        while better and used > least:
            better = False
            for giver in sorted(set(choices[:, 0].tolist()), key=lambda i: -self.room[i]):
                while exchange := self._exchange(giver, choices):
                    taker, given, returned = exchange
                    for source, target, moved in ((giver, taker, given), (taker, giver, returned)):
                        self.pieces[source] = [piece for piece in self.pieces[source] if piece not in moved]
                        self.pieces[target] = self.pieces[target] + [piece for piece in moved if piece >= 0]
                    gain = sum(self.lengths[i] for i in given if i >= 0) - sum(self.lengths[i] for i in returned if i >= 0)
                    self.room[giver] += gain
                    self.room[taker] -= gain
                    same = choices[(choices[:, 0] != giver) & (choices[:, 0] != taker)]
                    changed = [self._choices(i) for i in (giver, taker) if self.room[i] and self.pieces[i]]
                    choices, better = np.concatenate([same, *changed]), True
                if not self.pieces[giver]:
                    used -= 1
                    if used == least:
                        break

    def _exchange(self, giver: int, choices: np.ndarray) -> tuple[int, list[int], list[int]] | None:
        """The exchange with a sequence at least as full that leaves it the least room: taker, given, returned."""
        own = choices[:, 0] == giver
        takers = choices[~own & (choices[:, 1] <= self.room[giver])]
        room, single = takers[:, 1], (takers[:, 3] >= 0) & (takers[:, 4] < 0)
        best = None
        for _, _, tokens, *given in choices[own][1:].tolist():
            gain = tokens - takers[:, 2]
            # One piece for none, one or two; two pieces for one.
            fits = (gain > 0) & (gain <= room)
            if given[1] >= 0:
                fits &= single
            left = np.where(fits, room - gain, self.capacity)
            at = int(left.argmin()) if len(left) else -1
            if at >= 0 and fits[at] and (best is None or left[at] < best[0]):
                best = left[at], int(takers[at, 0]), given, takers[at, 3:].tolist()
        return best and best[1:]


def place_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Lengths are in ``length``, from 1 to ``sequence_tokens``; other columns stay as they are, but
    for any named ``sequence_id`` or ``offset``.  Sequences have no gaps.  One task packs about
    ``group_pieces`` pieces, so each group may waste at most about one sequence more than a
    packing of all at once.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*columns))
    groups = max(1, -(-rows.count() // group_pieces))
    # Places in the stored table never change, so a repeated task finds the same group.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("_row")
        packed = Sequences(group["length"].to_pylist(), sequence_tokens)
        packed.improve()
        first = group["_group"][0].as_py() << 32
        ids, offsets = np.zeros((2, group.num_rows), dtype=np.int64)
        for sequence, members in enumerate(packed.pieces):
            at = 0
            for piece in members:
                ids[piece], offsets[piece] = first + sequence, at
                at += packed.lengths[piece]
        group = group.drop_columns(["_row", "_group"])
        return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    placed = StructType(rows.select(*columns).schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    return rows.groupBy("_group").applyInArrow(pack, placed)


def pack_documents(
    docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None
) -> DataFrame:
    """Pieces of all documents with their ids and places in as few sequences as the search finds."""
    return place_pieces(encode_pieces(docs, sequence_tokens, vocabulary_path), sequence_tokens)
