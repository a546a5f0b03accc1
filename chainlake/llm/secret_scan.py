"""Secret scan: credential patterns plus a token-efficiency test for random strings.

A byte-pair vocabulary packs ordinary words and identifiers into few tokens, while random
strings fall apart into tokens of one or two characters.  Strings with few characters per
token are therefore reported, after known digests, identifiers and names are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame

from chainlake.llm.bpe import vocabulary
from chainlake.llm.text import map_texts, tokenizer_file

Span = tuple[str, int, int]

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hexadecimal digests of the usual lengths and UUIDs are public identifiers, not secrets.
DIGEST = re.compile(
    r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)
# Runs of capitals, each with the small letters after it.
CASED = re.compile(r"([A-Z]*+)([a-z]*+)")
# Random keys of capitals and digits can look the same, so without a separator between all
# parts the letters must be words: in lower case those take few tokens.
SEPARATED = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+|$))+")
LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAX_CHARS_PER_TOKEN, MIN_CHARS_PER_WORD_TOKEN = 2.0, 2.5


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    return vocabulary(ranks, special_tokens={})


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed credential patterns: assignments, access keys, long hex strings."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    return found


def is_worded(word: str) -> bool:
    """Whether a string can be cut into numbers and words of two letters or more, capitals in front."""
    return not re.search("[0-9][a-z]", word) and all(len(small) > 1 and len(capitals) != 2 if small else len(capitals) != 1 for capitals, small in CASED.findall(word))


def is_identifier(word: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is made of words, or of parts with separators between them, and numbers."""
    if not is_worded(word):
        return False
    runs = [run.lower() for run in LETTERS.findall(word)]
    n_tokens = sum(len(encoding.encode_ordinary(run)) for run in runs)
    return bool(SEPARATED.fullmatch(word)) or sum(map(len, runs)) >= MIN_CHARS_PER_WORD_TOKEN * n_tokens


def random_spans(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> list[Span]:
    """Strings of 20 characters or more that mix digits and letters and tokenize badly."""
    found = []
    for match in CANDIDATE.finditer(text):
        word = match[0]
        if word.isalpha() or not re.search("[0-9]", word) or not re.search("[A-Za-z]", word):
            continue
        if DIGEST.fullmatch(word) or len(word) >= max_chars_per_token * len(encoding.encode_ordinary(word)):
            continue
        if not is_identifier(word, encoding):
            found.append(("random", *match.span()))
    return found


def scan(text: str | None, encoding: tiktoken.Encoding) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and random strings that overlap none of them; by start, then kind."""
    by_start = lambda span: (span[1], KINDS.index(span[0]))
    base = sorted(pattern_spans(text or ""), key=by_start)
    reach, covered = 0, []
    for _, start, end in base:
        reach = max(reach, end)
        covered.append((start, reach))
    more, i = [], 0
    for span in random_spans(text or "", encoding):
        while i < len(covered) and covered[i][1] <= span[1]:
            i += 1
        if i == len(covered) or covered[i][0] >= span[2]:
            more.append(span)
    return base, more


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None
) -> DataFrame:
    """Secrets of every text: ``doc_id``, ``patterns`` and ``random``, arrays of (kind, start, end).

    Offsets are code points, ends exclusive.  One row per input row, repeated rows
    included; a null or empty text has no spans.  ``ranks_path`` is a rank file of a
    byte-pair vocabulary; it is read here and sent to the tasks.
    """
    with open(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def prepare() -> Callable:
        encoding = _vocabulary(ranks)
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), span)) for span in spans]
        return lambda ids, texts: [
            (i, *map(as_rows, scan(text, encoding))) for i, text in zip(ids, texts)
        ]

    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(docs, [id_col, text_col], prepare, f"{id_col} {kind}, patterns {spans}, random {spans}")
