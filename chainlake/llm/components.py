"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chainlake.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps never redo them."""
    shared_dir(rows.sparkSession)  # sets the folder where only the configuration names it
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like ``stored``, but as a Parquet table: smaller, and later steps read only the columns they need."""
    path = f"{shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _state(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``, without the smallest itself.

    ``links`` has two columns of ids; direction, repeats and loops don't matter.  Every round
    ties each node's larger neighbours, then its smaller ones, to the smallest node among
    them, which shortens long chains by half or more.  In the end each component is a star.
    Only the number of links and a checksum reach the driver.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("low"))
        larger = both.join(lowest, "node").filter("next > node").select(F.col("next").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "node")
        edges = stored(
            smaller.select("node", F.col("lowest").alias("low"))
            .union(smaller.filter("low > lowest").select("low", "lowest"))
            .distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            return edges.toDF("node", "component")
