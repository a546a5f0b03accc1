"""Gaps in an integer sequence without a global sort on one task.

``lag`` runs inside fixed-width buckets of the value, which Spark spreads over tasks.
The first row of each bucket takes its predecessor from a small table of bucket maxima
(one row per bucket, so its size is the span divided by the width).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 100_000


def neighbours(df: DataFrame, col: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every value with the value before it in ascending order (``prev``; NULL for the first).

    Repeated values are kept, so a repeat has itself as predecessor.
    """
    ids = df.select(F.col(col).alias("id")).where(F.col("id").isNotNull())
    ids = ids.withColumn("__bucket", F.floor(F.col("id") / F.lit(width)))
    inner = ids.withColumn("prev", F.lag("id").over(Window.partitionBy("__bucket").orderBy("id")))
    maxima = ids.groupBy("__bucket").agg(F.max("id").alias("__max"))
    # One row per non-empty bucket: ordering it is a small, bounded job.
    edges = maxima.select(
        F.col("__bucket").alias("__b"),
        F.lag("__max").over(Window.orderBy("__bucket")).alias("__edge"),
    )
    joined = inner.join(F.broadcast(edges), inner["__bucket"] == edges["__b"], "left")
    return joined.select("id", F.coalesce("prev", "__edge").alias("prev"))


def sequence_gaps(df: DataFrame, col: str = "block_id", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Neighbouring values whose difference is not 1, with ``gap = diff - 1``, largest first.

    A repeated value shows as gap -1.
    """
    pairs = neighbours(df, col, width).where(F.col("prev").isNotNull())
    gaps = pairs.where(F.col("id") - F.col("prev") != 1).select(
        F.col("prev").alias(f"prev_{col}"),
        F.col("id").alias(col),
        (F.col("id") - F.col("prev") - 1).alias("gap"),
    )
    return gaps.orderBy(F.col("gap").desc(), F.col(col))


def gap_ranges(df: DataFrame, col: str = "block_id", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Maximal runs of absent values strictly between the smallest and largest present value."""
    pairs = neighbours(df.select(col).distinct(), col, width).where(F.col("prev").isNotNull())
    return pairs.where(F.col("id") - F.col("prev") > 1).select(
        (F.col("prev") + 1).alias("first_missing"),
        (F.col("id") - 1).alias("last_missing"),
        (F.col("id") - F.col("prev") - 1).alias("n_missing"),
    )


def _gap_ranges_sql() -> str:
    from chainlake.plans.blocks import FACT_BLOCKS_SQL

    return f"""
WITH ids AS (SELECT DISTINCT block_id FROM ({FACT_BLOCKS_SQL})),
pairs AS (SELECT block_id, lag(block_id) OVER (ORDER BY block_id) AS prev FROM ids)
SELECT prev + 1 AS first_missing, block_id - 1 AS last_missing, block_id - prev - 1 AS n_missing
FROM pairs WHERE block_id - prev > 1
"""


# Check SQL (DuckDB): missing height ranges of the published blocks.
GAP_RANGES_SQL = _gap_ranges_sql()
