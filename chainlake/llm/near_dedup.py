"""Near-duplicate groups: MinHash signatures joined by a multi-index Hamming search.

A document's signature holds 32 MinHash values of 16 bits.  It is split into eight chunks of
four values.  By the pigeonhole principle two signatures that differ in at most 15 values
have a chunk in which at most one value differs, so each chunk is looked up with each of
its values left out: every pair within that distance shares a lookup key.  Documents with a
Jaccard similarity of 0.8 miss all keys about once in a million pairs.

Candidates are confirmed on the full shingle sets.  Groups of similar documents may be huge,
so pairs are not listed within a group.  Every document is compared with the most central
document under each of its keys.  Two documents near the same centre, of which one isn't
linked to it, can only be linked if they differ from the centre in the same shingles.  So
they are looked up by those differences, rarest first, of which few documents share any.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.components import connected_components, stored
from chainlake.llm.text import map_texts

SHINGLE = 5
PERCENT = 80
VALUES, CHUNK = 32, 4
# Among 32 values of a pair at similarity 0.8, more than 17 differ once in a million pairs.
MAX_DISTANCE = 17
KNOWN_WORDS = 500_000
# Ids of documents to confirm are broadcast up to this many (a few MB), joined by shuffle beyond.
BROADCAST_IDS = 250_000

_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept while they are few."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``size`` words, A-Z in lower case.

    A text of fewer words has one shingle, all its words; an empty or null text has none.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += hashed[i : len(words) - size + 1 + i] * ORDER[i]
        total ^= total >> np.uint64(29)
    return np.unique(total * ORDER[-1])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of each of 32 hash orders."""
    least = np.array([(hashes * factor >> np.uint64(20)).min() for factor in FACTORS], dtype=np.uint64)
    return (least * ORDER[0]) >> np.uint64(48)


def lookup_keys(values: np.ndarray) -> np.ndarray:
    """For each chunk and each of its places, a key of the chunk's other values: 64 bits, exact but for the place."""
    keys = []
    for first in range(0, VALUES, CHUNK):
        for left_out in range(CHUNK):
            key = np.uint64(first + left_out)
            for i in range(CHUNK):
                if i != left_out:
                    key = key << np.uint64(16) | values[first + i]
            keys.append(key)
    return np.array(keys, dtype=np.uint64).view(np.int64)


def packed(values: np.ndarray) -> list[int]:
    """The lowest four bits of all values in two 64-bit numbers, to estimate distances."""
    low = (values & np.uint64(15)).reshape(2, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(low, axis=1).view(np.int64).tolist()


def _differing(a: Column, b: Column) -> Column:
    """Number of four-bit fields that differ."""
    x = a.bitwiseXOR(b)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))


def _alike(percent: int) -> Column:
    """Whether sketches a and b can belong to documents that are similar enough: sizes and distance."""
    one, two = F.col("a.n_shingles"), F.col("b.n_shingles")
    distance = sum(_differing(F.col(f"a.{part}"), F.col(f"b.{part}")) for part in ("low", "high"))
    return (100 * F.least(one, two) >= percent * F.greatest(one, two)) & (distance <= MAX_DISTANCE)


def _compared(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) with their set sizes, whether they are similar enough, and hashes of ``a`` with
    each shingle that only one of them has."""

    def prepare() -> Callable:
        known = lru_cache(maxsize=16)(lambda text: shingles(text, size))

        def compare(a: int, b: int, a_text: str, b_text: str) -> tuple:
            x, y = known(a_text), known(b_text)
            apart = np.setxor1d(x, y, assume_unique=True)
            linked = (100 + percent) * len(apart) <= (100 - percent) * (len(x) + len(y))
            apart = (apart ^ np.uint64(xxhash.xxh3_64_intdigest(str(a)))) * ORDER[0]
            return a, b, len(x), len(y), linked, apart.view(np.int64)

        return lambda *columns: list(map(compare, *columns))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id"])
    both = pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a")
    result = "a bigint, b bigint, a_size bigint, b_size bigint, linked boolean, apart array<bigint>"
    return map_texts(both, ["a", "b", "a_text", "b_text"], prepare, result)


def _differing_alike(compared: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between documents compared with the same centre, found by how each differs from it.

    Let x and y differ from the centre c in dx and dy shingles.  They are linked if they differ
    from each other in at most q (|x| + |y|), with q = (100 - percent) / (100 + percent), so they
    must share (dx + dy - q (|x| + |y|)) / 2 differences.  If y isn't linked to c, dy exceeds
    q (|y| + |c|), and x must share more than (dx + q (|c| - |x|)) / 2 with any such y.  In turn
    y must share at least (dy - q (|c| + |y|)) / 2, which is above 0, with any x.  One shared
    difference is then among the rarest of both (prefix filter).  What x and y differ in, and so
    whether they are linked, follows from the differences alone.
    """
    unlinked = compared.groupBy("a").agg(F.count_if(~F.col("linked")).alias("open"), F.count("*").alias("near"))
    centres = unlinked.filter("open > 0 AND near > 1").select("a")
    q = (100 - percent) / (100 + percent)
    n = F.size("apart")
    rows = compared.join(centres, "a").select(
        "a", "b", "b_size", "linked", n.alias("n"),
        # A little is added to or taken from the bounds to be safe from rounding.
        (n - F.floor((n + q * (F.col("a_size") - F.col("b_size"))) / 2 - 1e-6)).alias("few"),
        (n - F.ceil((n - q * (F.col("a_size") + F.col("b_size"))) / 2 - 1e-6) + 1).alias("many"),
        F.explode("apart").alias("token"),
    )
    # Differences of one document alone come first in its order, and match nothing.
    shared = rows.groupBy("token").count().filter("count > 1")
    document = Window.partitionBy("a", "b")
    alone = F.col("n") - F.count("*").over(document)
    placed = rows.join(shared, "token").withColumn(
        "place", alone + F.row_number().over(document.orderBy("count", "token"))
    )
    placed = stored(placed.filter("place <= greatest(few, many)").select("token", *rows.columns[:-1], "place"))
    x, y = placed.filter("place <= few").alias("x"), placed.filter("NOT linked AND place <= many").alias("y")
    sizes = F.col("x.b_size") + F.col("y.b_size")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    needed = (F.col("x.n") + F.col("y.n") - q * sizes) / 2 - 1e-6
    one, two = F.col("x.b"), F.col("y.b")
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (one != two) & (left >= needed))
    met = met.select("x.a", F.least(one, two).alias("b"), F.greatest(one, two).alias("other")).distinct()
    sets = compared.select("a", "b", "b_size", "apart")
    met = met.join(sets, ["a", "b"]).join(sets.toDF("a", "other", "other_size", "other_apart"), ["a", "other"])
    differing = n + F.size("other_apart") - 2 * F.size(F.array_intersect("apart", "other_apart"))
    linked = (100 + percent) * differing <= (100 - percent) * (F.col("b_size") + F.col("other_size"))
    return met.filter(linked).select(F.col("b").alias("a"), F.col("other").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100.  Ids are integers.  Texts without words are linked with nothing.  Rows
    that repeat an id are returned each, in one group.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def prepare() -> Callable:
        def sketch(doc_id: int, text: str | None) -> tuple:
            hashes = shingles(text, shingle)
            if not len(hashes):
                return doc_id, 0, None, None, None, None
            values = signature(hashes)
            return doc_id, len(hashes), blake2b(hashes, digest_size=16).digest(), *packed(values), lookup_keys(values)

        return lambda ids, texts: list(map(sketch, ids, texts))

    sketches = stored(
        map_texts(
            docs, ["doc_id", "text"], prepare,
            "doc_id bigint, n_shingles bigint, digest binary, low bigint, high bigint, keys array<bigint>",
        )
    )
    # Documents with equal sets form a class; from here on its lowest id stands for it.
    classes = sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class"))
    member = stored(sketches.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")))
    keyed = (
        sketches.filter("n_shingles > 0")
        .join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "low", "high", F.explode("keys").alias("key"))
    )
    often = keyed.groupBy("key").count().filter("count > 1")
    # Central documents share their keys with many others.
    score = F.sum("count").over(Window.partitionBy("doc_id"))
    met = stored(
        keyed.join(often, "key").select("key", F.struct(score.alias("score"), "doc_id", "n_shingles", "low", "high").alias("b"))
    )
    placed = met.join(met.groupBy("key").agg(F.max("b").alias("a")), "key").withColumn("near", _alike(percent))
    centres = F.collect_set(F.when(F.col("near"), F.col("a.doc_id"))).over(Window.partitionBy("b.doc_id"))
    placed = stored(placed.select("key", "b", "near", F.col("a.doc_id").alias("centre"), centres.alias("centres")))
    a, b = F.col("a.doc_id"), F.col("b.doc_id")
    stars = stored(placed.filter(F.col("near") & (F.col("centre") != b)).select(F.col("centre").alias("a"), b.alias("b")).distinct())
    compared = stored(_compared(stars, docs, shingle, percent))
    # Documents under a key whose centre is far from one of them, and that have no other centre in common.
    far = placed.filter("NOT near").select("key", "b", "centres")
    others = placed.select("key", F.col("b").alias("a"), F.col("near").alias("a_near"), F.col("centres").alias("a_centres"))
    # If both are far, the pair is taken in one order only.
    once = (a != b) & (F.col("a_near") | (a < b))
    apart = far.join(others, "key").filter(once & _alike(percent) & ~F.arrays_overlap("centres", "a_centres"))
    pairs = stored(apart.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    links = compared.union(_compared(pairs, docs, shingle, percent)).filter("linked").select("a", "b")
    groups = connected_components(links.union(_differing_alike(compared, percent)))

    found = member.join(groups.toDF("class", "component_id"), "class", "left")
    component = F.coalesce("component_id", "class")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )

