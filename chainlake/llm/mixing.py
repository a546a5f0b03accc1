"""Mixing of sources to target weights by weighted fair queueing.

Documents queue up by source in a seeded shuffle.  A document's virtual finish time is the
running total of its source's words over the source's target, so all sources reach time 1
together, when the whole budget is spent.  The mix is the queue up to then; sources whose
target is above their size are queued again, up to three times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.running import hash_block, running_totals
from chainlake.llm.text import n_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0, most: int = MAX_REPEATS
) -> DataFrame:
    """Targets of sources: ``sizes`` (``source``, ``source_size``) with ``target``.

    Sources in code point order, null last, take the weights in turn and split ``share`` of
    all words by them.  A target stops at ``most`` times its source's size and the excess
    goes to the others.  With sources ordered by that limit for one unit of weight, the
    level at which all is given out is the highest of the levels that follow from filling
    the sources before.  The windows see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    limit = most * F.col("source_size")
    before = Window.orderBy(limit / F.col("weight"), "turn").rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    filled = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    level = (share * F.sum("source_size").over(everything) - filled(limit)) / (
        F.sum("weight").over(everything) - filled(F.col("weight"))
    )
    return (
        sizes.withColumn("turn", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("turn") - 1) % len(weights)))
        .withColumn("level", level)
        .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def queue_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.0,
    most: int = MAX_REPEATS,
    seed: int = 42,
    id_col: str = "doc_id",
) -> DataFrame:
    """Every row of ``docs`` with its place in the mix.

    Adds ``size`` (words; 0 for null), ``source_size``, ``target``, ``finish`` (virtual
    time at which its first copy ends) and ``copies``, the number of copies that end, to the
    nearest document, by time 1.  Columns of these names are replaced.  Reruns agree; repeated
    rows are documents of their own; null sources form one source; an empty text is never taken.
    """
    mark = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.withColumns({"size": n_words(F.col("text")), "_mark": mark, "_block": hash_block(mark)}).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"), "source_size", "target"
    )
    queued = running_totals(
        sized.drop("source_size", "target"), ["_source"], "_block", ["_mark", id_col, "size"], {"_before": "size"}
    ).join(targets, "_source")
    middle = F.col("_before") + F.col("size") / 2
    rounds = F.floor(F.try_divide(F.col("target") - middle, F.col("source_size"))) + 1
    return queued.withColumns(
        {
            "finish": F.try_divide(F.col("_before") + F.col("size"), F.col("target")),
            "copies": F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most), rounds)))
            .otherwise(0)
            .cast("int"),
        }
    ).drop("_source", "_mark", "_block", "_before")


def mix_sources(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, sorted by virtual finish time.

    Options are those of :func:`queue_documents`.
    """
    taken = queue_documents(docs, **options).filter(F.col("copies") > 0)
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        taken.withColumn("_copy", copy)
        .orderBy(F.col("finish") + F.col("_copy") * F.col("source_size") / F.col("target"))
        .select(*docs.columns)
    )
