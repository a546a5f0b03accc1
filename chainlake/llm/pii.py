"""Personal data: fixed patterns plus a linear-chain conditional random field over word shapes.

The patterns find e-mail and IP addresses, payment cards and international phone numbers.
The random field reads the shapes of words (``+d1 (d3) d3-d4``), not the words, so it also
finds numbers written in ways the patterns miss: local phone numbers, cards grouped by
other signs, account and social security numbers.  It is trained here from a small
labelled table and decodes runs of words around every word with a digit or an at sign.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from chainlake.llm.text import WORD, map_texts

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

MAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes all digits at its end, so the next one never begins after a digit.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Labelled training rows, all invented: [kind|text] marks personal data.  Rows without a
# mark teach which numbers are none.
EXAMPLES = (
    "call [phone|(555) 010-2234] before noon",
    "phone [phone|555-010-2234] or write",
    "tel. [phone|555.010.2234] for help",
    "ring [phone|+1 (555) 010-2234] today",
    "mobile [phone|+44 20 7946 0958] please",
    "fax [phone|+49 30 901820] office",
    "reach us at [phone|(020) 555-0199].",
    "his number is [phone|555-0100-22] now",
    "numbers [phone|(555) 010-7788] and [phone|(555) 010-7789] work",
    "write to [email|jo.doe@example.com] soon",
    "mail [email|anna@mail.example.org], thanks",
    "contact [email|x.y27@mail3.example.com] or call",
    "from [email|info@example.net] to [email|sales@example.net] today",
    "host [ip|192.0.2.17] is down",
    "ping [ip|198.51.100.4], then wait",
    "address [ip|203.0.113.250] was seen",
    "card [card|4000 0000 0000 0002] expires soon",
    "paid with [card|4000-0000-0000-0002] today",
    "paid with [card|4000.0000.0000.0002] today",
    "card number [card|4000000000000002] was used",
    "account [iban|DE00 1234 5678 9012 3456 00] at the bank",
    "account [iban|GB00ABCD12345612345678] at the bank",
    "to [iban|FR0012345678901234567890123] by transfer",
    "number [ssn|000-12-3456] is on file",
    "his [ssn|000-98-7654], born here",
    "in 1998 the town had 12 schools",
    "about 3,500 people and 17 dogs",
    "the price is 19.99 today",
    "sold for $1,250,000 in May 2004",
    "on 2024-10-14 at 15:30 we met",
    "on 14.10.2024 or 10/14/2024 we met",
    "between 1914-1918 and 1939-1945 there was war",
    "version 2.11.4 and 3.0.1-rc2 differ",
    "see page 12, line 7 and table 3",
    "chapter 4: the 21st day",
    "it rose by 45% to 1.2 million",
    "blocks 100200 and 100300000 are missing",
    "order 4711-22 came with 3 parts",
    "isbn 978-3-16-148410-0 is a book",
    "digest 9e107d9d372bb6826bd81d3542a419d6 matches",
    "token 1f0e3dad99908345f7439f8ffabdffc4 was set",
    "id 7f3c-11aa-09 belongs to row 88",
    "scored 3-2 and 10-12 in 2 games",
    "1 2 3 4 5 6 7 8",
    "12 34 56 78 90 11",
    "x1 = 0.25, x2 = 1.75 and x3 = 12",
    "at 5pm @home with 2 friends",
    "follow @someone for more",
    "from 10.5 to 12.75 metres",
    "pi is 3.14159265358979 or so",
    "the 1980s, the 90s and 2001",
    "room B12, floor 3",
    "section 1.2.3 of the rules",
    "call 5 friends in 10 days",
    "3/4 cup and 1/2 spoon",
    "60 km (37 miles) away",
    "(12) and (13) follow from (11)",
)

INFORMATIVE = re.compile("[0-9@]")
EDGE = "\"'`([{<>)]}.,;:!?*#%$&|"
CONTEXT = 2  # words taken on each side of a word with a digit or an at sign
CELLS = 200_000  # words in one padded batch of sequences


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check sum of payment cards."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their at signs so that long words cost no more."""
    done = 0
    for host in MAIL_HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in MAIL_LOCAL:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    found = [("email", *span) for span in mail_addresses(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def shape(word: str) -> str:
    """Letters as x or X, runs of digits as d and their length, other signs as they are."""
    word = re.sub("[0-9]+", lambda m: f"\0{min(len(m[0]), 30)}\1", word)
    word = re.sub("[^\\W\\d_]+", lambda m: "X" if m[0].isupper() else "x", word)
    return word.replace("\0", "d").replace("\1", "")


def features(words: list[str]) -> list[list[str]]:
    """For each word its shape, a coarser shape, its digits and signs, and its neighbours' shapes."""
    known = {}
    for word in words:
        if word not in known:
            fine = shape(word.strip(EDGE.replace("(", "").replace(")", "")) or word)
            digits, signs = f"n{min(sum(c.isdigit() for c in word), 24)}", "".join(sorted(set(re.sub(r"\w", "", fine))))
            known[word] = fine, re.sub("d[0-9]+", "d", fine), digits, f"{digits}{signs}", f"s{signs}"
    own = [known[word] for word in words]
    rows = []
    for i, (fine, coarse, *other) in enumerate(own):
        before, after = own[i - 1][0] if i else "^", own[i + 1][0] if i + 1 < len(own) else "$"
        rows.append([fine, coarse, *other, f"<{before}", f">{after}", f"{coarse}<{before}", f"{coarse}>{after}"])
    return rows


class Tagger(NamedTuple):
    """A linear-chain conditional random field: weights of features and of label pairs."""

    vocabulary: dict[str, int]
    weights: np.ndarray  # features x labels; the last row is of unknown features
    pairs: np.ndarray  # label before x label

    def scores(self, words: list[str]) -> np.ndarray:
        """Words x labels."""
        unknown = len(self.vocabulary)
        at = [[self.vocabulary.get(name, unknown) for name in row] for row in features(words)]
        return self.weights[np.array(at)].sum(axis=1)


# Label 0 is no personal data; each kind has one label for its first word and one for others.
LABELS = 1 + 2 * len(KINDS)


def _parse(example: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for kind, marked, plain in re.findall(r"\[(\w+)\|([^]]*)\]\S*|([^\s\[]+)", example):
        for i, word in enumerate((marked or plain).split()):
            words.append(word)
            labels.append(1 + 2 * KINDS.index(kind) + (i > 0) if kind else 0)
    return words, labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: tuple[str, ...] = EXAMPLES, steps: int = 300, rate: float = 0.1, decay: float = 0.002) -> Tagger:
    """Fit the tagger by gradient steps on the regularised log-likelihood of the labelled rows."""
    rows = [_parse(example) for example in examples]
    named = [features(words) for words, _ in rows]
    vocabulary = {name: i for i, name in enumerate(dict.fromkeys(n for row in named for word in row for n in word))}
    n, longest = len(rows), max(len(words) for words, _ in rows)
    has = np.zeros((n, longest, len(vocabulary) + 1))
    gold, real = np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, (_, labels) in enumerate(rows):
        for j, label in enumerate(labels):
            has[i, j, [vocabulary[name] for name in named[i][j]]] += 1
            gold[i, j], real[i, j] = label, True
    both = real[:, 1:, None, None]
    seen_pairs = (np.eye(LABELS)[gold[:, :-1], :, None] * np.eye(LABELS)[gold[:, 1:], None, :] * both).sum((0, 1))
    seen = np.einsum("btf,btl->fl", has, np.eye(LABELS)[gold] * real[..., None])
    model = [np.zeros((len(vocabulary) + 1, LABELS)), np.zeros((LABELS, LABELS))]
    mean, spread = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        emitted = (has @ model[0]) * real[..., None]
        forward, backward = emitted.copy(), np.zeros_like(emitted)
        for t in range(1, longest):
            reached = _log_sum(forward[:, t - 1, :, None] + model[1], 1) + emitted[:, t]
            forward[:, t] = np.where(real[:, t, None], reached, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(model[1] + (emitted[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], onward, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        one = np.exp(forward + backward - total) * real[..., None]
        two = forward[:, :-1, :, None] + model[1] + (emitted + backward)[:, 1:, None, :] - total[..., None]
        expected = [np.einsum("btf,btl->fl", has, one), np.exp(np.where(both, two, -np.inf)).sum((0, 1))]
        for i, observed in enumerate((seen, seen_pairs)):
            slope = (observed - expected[i]) / n - decay * model[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            model[i] += rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    return Tagger(vocabulary, *model)


def viterbi(scores: list[np.ndarray], pairs: np.ndarray) -> list[np.ndarray]:
    """Best label sequence of each sequence of word scores, in padded batches of like lengths."""
    best: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(scores)
    order = sorted(range(len(scores)), key=lambda i: len(scores[i]))
    while order:
        longest = len(scores[order[-1]])
        batch = [order.pop() for _ in range(min(len(order), max(1, CELLS // longest)))]
        padded = np.zeros((longest, len(batch), len(pairs)), dtype=np.float32)
        sizes = np.array([len(scores[i]) for i in batch])
        for column, i in enumerate(batch):
            padded[: sizes[column], column] = scores[i]
        came = np.zeros(padded.shape, dtype=np.int8)
        state = padded[0]
        for t in range(1, longest):
            options = state[:, :, None] + pairs
            came[t] = options.argmax(axis=1)
            state = np.where((sizes > t)[:, None], options.max(axis=1) + padded[t], state)
        labels = np.zeros((longest, len(batch)), dtype=int)
        now = state.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            labels[t] = now
            if t:
                now = np.where(sizes > t, came[t, np.arange(len(batch)), now], now)
        for column, i in enumerate(batch):
            best[i] = labels[: sizes[column], column]
    return best


def _runs(places: list[tuple[int, int]], text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around every word with a digit or an at sign."""
    first = last = -1
    for i, (start, end) in enumerate(places):
        if INFORMATIVE.search(text, start, end):
            if first >= 0 and i - CONTEXT > last:
                yield places[first:last]
                first = -1
            first = max(i - CONTEXT, 0) if first < 0 else first
            last = i + 1 + CONTEXT
    if first >= 0:
        yield places[first:last]


def tag(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    word, owners, runs, scores = re.compile(WORD), [], [], []
    for owner, text in enumerate(texts):
        if INFORMATIVE.search(text):
            for run in _runs([m.span() for m in word.finditer(text)], text):
                owners.append(owner)
                runs.append(run)
                scores.append(tagger.scores([text[start:end] for start, end in run]))
    found: list[list[Span]] = [[] for _ in texts]
    for owner, run, labels in zip(owners, runs, viterbi(scores, tagger.pairs)):
        text, open_kind = texts[owner], 0
        for (start, end), label in zip(run, labels.tolist()):
            if label and (label % 2 or open_kind != (label + 1) // 2):
                found[owner].append((KINDS[(label - 1) // 2], start, end))
            elif label:
                found[owner][-1] = (*found[owner][-1][:2], end)
            open_kind = (label + 1) // 2
    return [[trimmed for span in spans if (trimmed := _trim(span, text))] for spans, text in zip(found, texts)]


def _trim(span: Span, text: str) -> Span | None:
    """The span without signs at its edges; None without digits, or for a card with a wrong check sum."""
    kind, start, end = span
    while start < end and text[start] in EDGE.replace("(", ""):
        start += 1
    while end > start and text[end - 1] in EDGE:
        end -= 1
    if not INFORMATIVE.search(text, start, end) or kind == "card" and not luhn(re.sub("[^0-9]", "", text[start:end])):
        return None
    return kind, start, end


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others; each list on its own may overlap."""
    marks = sorted((start, end) for _, start, end in others)
    reach, kept, i = 0, [], 0
    for span in sorted(spans, key=lambda s: s[1]):
        while i < len(marks) and marks[i][0] < span[2]:
            reach = max(reach, marks[i][1])
            i += 1
        if reach <= span[1]:
            kept.append(span)
    return kept


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: tuple[str, ...] = EXAMPLES
) -> DataFrame:
    """Personal data of every text: ``doc_id``, ``patterns`` and ``tagged``, arrays of (kind, start, end).

    ``tagged`` holds what the trained tagger finds apart from the pattern matches.  Offsets
    are code points, ends exclusive.  One row per input row, repeated rows included; a
    null or empty text has no spans.
    """
    tagger = train(examples)

    def prepare() -> Callable:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), span)) for span in spans]

        def convert(ids: list, texts: list[str | None]) -> list[tuple]:
            texts = [text or "" for text in texts]
            base = [pattern_spans(text) for text in texts]
            more = map(apart, tag(texts, tagger), base)
            return [(i, as_rows(b), as_rows(m)) for i, b, m in zip(ids, base, more)]

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(docs, [id_col, text_col], prepare, f"{id_col} {kind}, patterns {spans}, tagged {spans}")
