"""Packing of documents into sequences."""

import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from chainlake.llm import packing
from chainlake.llm.text import tokenizer_file

TEXTS = [
    None, "", "   ", "One two, three. three", "it's IT'S ,. .. 12,3.4", "<|ENDOFTEXT|> a<|endoftext|>b C",
    "İSTANBUL ΑΣ É É x\u0085y z", "\x1c\x1d a\x1cb ​ ﻿ x 　", "a" * 5_000, " " * 1_000_000 + "end",
    "some words again and again " * 3_000,
]


def test_pieces_are_the_tokenizers_ids(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    found = packing.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((row for row in found if row.doc_id == doc_id), key=lambda row: row.piece)
        if doc_id == 3:
            pieces = pieces[::2]
        ids = np.frombuffer(b"".join(row.ids for row in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [row.length for row in pieces[:-1]] == [2048] * (len(pieces) - 1)
        assert [row.start for row in pieces] == list(range(0, len(ids), 2048))


def test_places_have_no_gaps_and_few_sequences(spark):
    draw = random.Random(2)
    rows = [(i % 900, draw.randint(1, 100), "own") for i in range(1_000)] + [(i, 100, "own") for i in range(50)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    found = packing.place_pieces(pieces, sequence_tokens=100, group_pieces=400).collect()
    assert sorted((row.doc_id, row.length) for row in found) == sorted(row[:2] for row in rows)
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= sum(row[1] for row in rows) / 100 * 1.03 + 3


def test_search_never_needs_more_and_finds_exchanges():
    better = 0
    for seed in range(60):
        draw = random.Random(seed)
        lengths = [draw.randint(20, 45) for _ in range(120)]
        packed = packing.Sequences(lengths, 100)
        before = len(packed.pieces)
        packed.improve()
        used = [pieces for pieces in packed.pieces if pieces]
        assert sorted(piece for pieces in used for piece in pieces) == list(range(len(lengths)))
        assert all(sum(lengths[piece] for piece in pieces) <= 100 for pieces in used)
        assert len(used) <= before
        better += len(used) < before
    assert better


def test_packs_documents_with_their_ids(spark):
    rows = [(i, f"Text number {i}. " * i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    found = packing.pack_documents(docs, sequence_tokens=64).collect()
    assert {row.doc_id for row in found} == set(range(300))
    assert all(crc32(row.ids) and len(row.ids) == 4 * row.length for row in found)
    assert packing.pack_documents(docs.limit(0)).count() == 0
