"""Quality rules: a table of thresholds compiled into one projection of text ratios.

Everything is an array expression on the text's own row, so the scan stage does all the
work: no user functions, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import WORD, words

WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it was for on as at by this from or an are not which a "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "le la les de des du et en un une est que qui dans pour au sur par ne pas "
    "el los y se las del al con por para su lo como más"
).split()


class Rule(NamedTuple):
    """Bounds on a ratio; null ratios (empty texts) pass."""

    ratio: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", 2.0, 15.0),  # characters a word
    Rule("symbol_ratio", None, 0.15),  # symbols a word
    Rule("stop_word_ratio", 0.04, None),  # common function words a word
    Rule("duplicate_line_ratio", None, 0.4),  # lines with words that repeat an earlier one
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(tokens: Column) -> Column:
    """Number of words that stand in a window of three words found twice or more in the text.

    Windows are compared by a 64-bit hash.  Only where some are equal are they sorted, which
    brings equal ones together.
    """
    windows = F.when(
        F.size(tokens) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - WINDOW),
            lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(WINDOW))),
        ),
    )

    def in_pairs(ordered: Column) -> Column:
        same = lambda window, i: F.coalesce(F.get(ordered, i)["hash"] == window["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(repeated, lambda w: F.array(*(w["at"] + k for k in range(WINDOW)))))
            )
        )

    def in_all(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), _with(F.sort_array(placed), in_pairs)
        )

    return F.coalesce(_with(windows, in_all), F.lit(0))


def quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the struct ``quality``: counts, ratios, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows.  ``kept``: not so, and all rules hold.  A null text counts as
    empty and fails; repeated rows are judged alike; a column named ``quality`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stop_words = [F.lit(form) for word in STOP_WORDS for form in (word, word.capitalize())]

    def judged(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        counts = F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
        )
        return _with(counts, ratios)

    def ratios(counts: Column) -> Column:
        part = lambda of, whole: F.try_divide(counts[of], counts[whole])
        value = {
            "word_length": part("word_chars", "n_words"),
            "symbol_ratio": part("n_symbols", "n_words"),
            "stop_word_ratio": part("n_stop_words", "n_words"),
            "duplicate_line_ratio": part("n_dup_lines", "n_lines"),
        }
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        kept = ~failed
        for rule in rules:
            if rule.least is not None:
                kept &= F.coalesce(value[rule.ratio] >= rule.least, F.lit(True))
            if rule.most is not None:
                kept &= F.coalesce(value[rule.ratio] <= rule.most, F.lit(True))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(counts[name].alias(name) for name in names),
            *(ratio.alias(name) for name, ratio in value.items()),
            failed.alias("base_failed"),
            kept.alias("kept"),
        )

    return docs.withColumn("quality", _with(words(F.col(text_col)), judged))
