"""Landed-feed scans, the landed-height ledger and the backfill request manifest."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import config
from chainlake.functions.chain import json_text, vget
from chainlake.operators.merge import upsert


def parse_feed(feed: DataFrame) -> DataFrame:
    """Usable feed lines, parsed once into a variant.

    A line is usable when it parses as JSON, its ``data`` is an object and that object
    has no ``error`` key (a JSON-null ``error`` also excludes it).  Output columns:
    ``block_number`` (the height, NULL when absent), ``block`` (the ``data`` variant),
    ``line`` (the raw text), ``partition_key``, ``file_name``, ``inserted_timestamp``.
    """
    # The usability test runs inside a generator over the parsed row.  A plain filter
    # would be pushed below the projection and substitute the parse into the predicate,
    # parsing every line twice.
    row = F.struct(
        F.col("data").alias("line"),
        F.try_parse_json("data").alias("doc"),
        "partition_key",
        "file_name",
        "inserted_timestamp",
    )
    parsed = feed.select(F.inline(F.filter(F.array(row), lambda r: _usable(r["doc"]))))
    return parsed.select(
        vget("doc", "$.data.header.metadata.height", "bigint").alias("block_number"),
        vget("doc", "$.data").alias("block"),
        "line",
        "partition_key",
        "file_name",
        "inserted_timestamp",
    )


def _usable(doc):
    """``data`` is an object without an ``error`` key (a JSON-null error also excludes the line).

    Casting ``data`` to a one-field struct is NULL for non-objects and keeps a JSON-null error.
    """
    probe = vget(doc, "$.data", "struct<error:variant>")
    return probe.isNotNull() & probe.getField("error").isNull()


def classified_lines(feed: DataFrame) -> DataFrame:
    """All lines with ``reason``, why ingest can't use them (null if it can), and their height.

    One parse splits the feed: a line is ``invalid_json``, has ``no_data_object``, or is a
    ``failed_fetch``.  Failed fetches name their height outside the block.  Only unusable lines
    keep their text.
    """
    doc = F.col("doc")
    reason = (
        F.when(doc.isNull(), "invalid_json")
        .when(vget(doc, "$.data", "struct<error:variant>").isNull(), "no_data_object")
        .when(~_usable(doc), "failed_fetch")
    )
    row = F.struct("data", F.try_parse_json("data").alias("doc"), "file_name", "partition_key", "inserted_timestamp")
    # The generator keeps the parse from being repeated for each use of the document.
    parsed = feed.select(F.inline(F.array(row)))
    height = vget("doc", "$.data.header.metadata.height", "bigint")
    return parsed.withColumn("reason", reason).select(
        "reason",
        F.when(F.col("reason").isNull(), height).otherwise(F.coalesce(vget("doc", "$.block_number", "bigint"), height))
        .alias("block_number"),
        F.when(F.col("reason").isNotNull(), F.col("data")).alias("line"),
        "file_name", "partition_key", "inserted_timestamp",
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Unusable lines of ``classified_lines``, and whether a usable line has their height after all."""
    landed = lines.where("reason IS NULL AND block_number IS NOT NULL").select("block_number", F.lit(True).alias("landed")).distinct()
    recovered = F.when(F.col("block_number").isNotNull(), F.coalesce("landed", F.lit(False)))
    return lines.where("reason IS NOT NULL").join(landed, "block_number", "left").select(
        "reason", "block_number", recovered.alias("recovered"), "line", "file_name", "partition_key", "inserted_timestamp"
    )


def ingest_raw_blocks(feed: DataFrame) -> DataFrame:
    """Every usable landed line with its block as JSON text; repeated lines stay repeated."""
    return parse_feed(feed).select(
        "block_number",
        json_text(F.col("block")).alias("data"),
        "partition_key",
        "file_name",
        "inserted_timestamp",
    )


def recent_lines(feed: DataFrame, as_of, days: int = config.LOOKBACKS.raw_days) -> DataFrame:
    """Feed lines whose files were registered at or after ``as_of - |days|`` (no upper bound)."""
    bound = _as_datetime(as_of) - _dt.timedelta(days=abs(days))
    return feed.where(F.col("inserted_timestamp") >= F.lit(bound))


def ingest_recent_blocks(feed: DataFrame, as_of, days: int = config.LOOKBACKS.raw_days) -> DataFrame:
    """The raw scan limited to files registered within ``|days|`` before ``as_of``."""
    return ingest_raw_blocks(recent_lines(feed, as_of, days))


def landed_heights(parsed: DataFrame) -> DataFrame:
    """One row per landed height (NULL included): file and time of its latest arrival.

    Ties on time go to the greatest file name.  A hash aggregate with map-side partial
    aggregation, so a file holding many lines does not concentrate work.
    """
    latest = F.max(F.struct("inserted_timestamp", "file_name")).alias("latest")
    return (
        parsed.groupBy("block_number")
        .agg(latest)
        .select("block_number", "latest.file_name", "latest.inserted_timestamp")
    )


def expected_heights(spark: SparkSession, head: int) -> DataFrame:
    """Every height from 0 through the chain head."""
    return spark.range(0, int(head) + 1).withColumnRenamed("id", "block_number")


def backfill_manifest(
    expected: DataFrame, landed: DataFrame, limit: int = config.REQUEST_LIMIT
) -> DataFrame:
    """The ``limit`` lowest expected heights that have not landed, as fetch requests.

    ``partition_key`` rounds the height to the nearest 10,000 (halves up); the request
    path is the service prefix and the height.  The ordered limit is a per-partition
    top-k merged on one task, so only ``limit`` rows per partition move.
    """
    have = landed.where(F.col("block_number").isNotNull()).select("block_number")
    missing = expected.join(have, "block_number", "left_anti")
    return (
        missing.orderBy("block_number")
        .limit(int(limit))
        .select(
            "block_number",
            F.round("block_number", -4).cast("int").alias("partition_key"),
            F.concat(F.lit(config.REQUEST_PATH_PREFIX), F.col("block_number").cast("string")).alias(
                "request_path"
            ),
        )
    )


def merge_ledger(prior: DataFrame | None, recent: DataFrame) -> DataFrame:
    """Fold recently landed heights into a prior ledger; recent values win on a shared height."""
    if prior is None:
        return recent
    return upsert(prior, recent, ["block_number"], keep=())


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


# Check SQL (DuckDB over ``block_feed``): the landed-height ledger.
LANDED_HEIGHTS_SQL = """
WITH parsed AS (
  SELECT file_name, inserted_timestamp,
         CASE WHEN json_valid(data) THEN json_extract(data, '$.data') END AS block
  FROM block_feed
), usable AS (
  SELECT TRY_CAST(json_extract_string(block, '$.header.metadata.height') AS BIGINT) AS block_number,
         file_name, inserted_timestamp
  FROM parsed WHERE json_type(block) = 'OBJECT' AND NOT json_exists(block, '$.error')
)
SELECT block_number, arg_max(file_name, (inserted_timestamp, file_name)) AS file_name,
       max(inserted_timestamp) AS inserted_timestamp
FROM usable GROUP BY block_number
"""
