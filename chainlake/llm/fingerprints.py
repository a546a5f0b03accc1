"""Document fingerprints by I-Match: hashes of a text's terms of middling document frequency.

Very common terms say little and very rare ones change with every typing error, so only
terms within a band of inverse document frequency count.  The whole term set is hashed, and
so is its overlap with each of 48 random parts of the lexicon: an edit changes only the
parts that hold one of the changed terms, so the share of equal parts measures likeness.

A few terms can be common to unrelated texts, so a text of which the lexicon knows too little
(a short one, or one in a rare language or style) is hashed by all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import words

# Terms in 1 to 20 of 100 documents.
LEAST_SHARE, MOST_SHARE = 0.01, 0.2
# Terms of the lexicon that a text must have, and their least share of its distinct words.
LEAST_TERMS, LEAST_KNOWN = 16, 0.1
SUBSETS = 48
# Random parts hold every 16th, 64th or 256th term, so that short and long texts have some
# parts with few of their terms.
THINNING = (16, 64, 256)


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE, text_col: str = "text") -> list[int]:
    """Hashes of the terms whose share of documents lies in the band, counted over all documents.

    Each document adds to as many terms as it has distinct words, so there are at most
    1 / ``least`` times as many terms as a document has distinct words on average.
    """
    total = docs.count()
    terms = docs.select(F.explode(F.array_distinct(words(F.col(text_col)))).alias("word"))
    counted = terms.groupBy(F.xxhash64("word").alias("term")).count()
    inside = counted.filter((F.col("count") >= least * total) & (F.col("count") <= most * total))
    return sorted(row.term for row in inside.select("term").collect())


def fingerprint(text: Column, terms: list[int]) -> Column:
    """The fingerprint of a text: 49 hashes or dashes (for parts without terms), joined by dots.

    Equal texts have equal fingerprints.  A text with fewer than ``LEAST_TERMS`` terms
    of the lexicon, or with a share below ``LEAST_KNOWN`` of its words in it, is hashed by all
    its words; null and empty texts have dashes only.
    """
    every = F.array_distinct(F.transform(words(text), lambda word: F.xxhash64(word)))

    def parts(terms_of_text: Column) -> Column:
        short = lambda terms: F.hash(terms).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
        digest = lambda terms: F.when(F.size(terms) > 0, F.lower(F.hex(short(terms)))).otherwise("-")
        places = F.array(*(F.struct(F.lit(i), F.lit(THINNING[i % len(THINNING)])) for i in range(SUBSETS)))
        inside = lambda place: F.filter(
            terms_of_text, lambda term: F.pmod(F.xxhash64(term, place["col1"]), place["col2"]) == 0
        )
        return F.array_join(
            F.concat(F.array(digest(terms_of_text)), F.transform(places, lambda place: digest(inside(place)))), "."
        )

    def sorted_terms(hashes: Column) -> Column:
        known = F.filter(hashes, lambda term: term.isin(terms))
        enough = lambda x: (F.size(x) >= LEAST_TERMS) & (F.size(x) >= LEAST_KNOWN * F.size(hashes))
        return F.transform(F.array(known), lambda x: F.sort_array(F.when(enough(x), x).otherwise(hashes)))

    return F.get(F.transform(F.flatten(F.transform(F.array(every), sorted_terms)), parts), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the parts that either fingerprint has terms in; 1 for equal ones."""
    pairs = F.arrays_zip(F.split(one, "\\.").alias("a"), F.split(other, "\\.").alias("b"))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != "-") | (p["b"] != "-")))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] != "-") & (p["a"] == p["b"])))
    return F.when(one == other, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(equal, used), F.lit(0.0)))
