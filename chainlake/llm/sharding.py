"""Sharding by proportional stratified interleaving.

Rows are shuffled within their source and placed at the fraction of the source that lies
before them.  Sorted by that fraction, every stretch of rows holds the sources in their
overall proportions, so cutting the order into equal stretches gives shards that all match
the mixture, with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.running import BLOCKS, hash_block, running_totals


def assign_shards(docs: DataFrame, shards: int, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).

    Columns of these names are replaced.  Null sources form one source, repeated rows are
    placed one by one, and reruns agree up to the order of equal rows.
    """
    mark = F.xxhash64(F.lit(seed), F.col(id_col))
    marked = docs.drop("shard", "slot").withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "_mark": mark,
            "_row": F.xxhash64(*docs.columns),
            "_block": hash_block(mark),
            "_one": F.lit(1).cast("long"),
        }
    )
    order = ["_mark", id_col, "_row"]
    counts = marked.groupBy("_source").agg(F.sum("_one").alias("_rows"))
    counts = counts.withColumn("_all", F.sum("_rows").over(Window.partitionBy()))
    ranked = running_totals(marked, ["_source"], "_block", order, {"_rank": "_one"}).join(counts, "_source")
    placed = ranked.withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rows")).withColumn(
        "_block", F.floor(F.col("_place") * BLOCKS)
    )
    placed = running_totals(placed, [], "_block", ["_place", "_source", *order], {"_at": "_one"})
    return (
        placed.withColumn("shard", F.expr(f"({shards} * (_at + 1) - 1) div _all").cast("int"))
        .withColumn("slot", F.col("_at") - F.expr(f"(shard * _all) div {shards}"))
        .drop("_source", "_mark", "_row", "_block", "_one", "_rank", "_rows", "_all", "_place", "_at")
    )


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 42) -> None:
    """Write ``docs`` below ``path``, a folder of Parquet files for each shard, rows by slot."""
    assigned = assign_shards(docs, shards, seed)
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
