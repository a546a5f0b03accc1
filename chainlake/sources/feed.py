"""The landed block feed.

A feed line is one JSON response of the block fetch service: ``{"data": BLOCK}``, or an
error object for a failed fetch.  Each line carries the file it landed in, the file's
registration time and the request partition (the 4th ``/``-segment of the file path up
to the first ``_``).

Two readers give the same frame ``(data, partition_key, file_name, inserted_timestamp)``:
``read_block_feed`` over a table of landed lines, and ``read_feed_files`` over the raw
JSON-lines files themselves, taking path and registration time from file metadata.
Neither infers a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("partition_key", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("inserted_timestamp", T.TimestampType()),
    ]
)


def partition_key_of(file_name) -> "F.Column":
    """4th ``/``-segment of a feed path, up to the first ``_``, as an int."""
    segment = F.split_part(file_name, F.lit("/"), F.lit(4))
    return (F.split_part(segment, F.lit("_"), F.lit(1))).try_cast("int")


def read_block_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed lines stored as a table (Parquet) with the declared feed columns."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


# Session setting: number of partitions to spread the raw lines over before parsing.
PARSE_PARTITIONS = "spark.chainlake.parse.partitions"


def spread(feed: DataFrame, spark: SparkSession) -> DataFrame:
    """Lines dealt over as many partitions as the session setting ``spark.chainlake.parse.partitions`` names.

    Parsing a block line is the costliest step of every job, and a feed landed as a few
    large files scans as a few partitions.  Without the setting the scan stays as it is.
    """
    partitions = spark.conf.get(PARSE_PARTITIONS, None)
    return feed.repartition(int(partitions)) if partitions else feed


def _feed_lines(lines: DataFrame, root: str) -> DataFrame:
    """Text lines of files under ``root`` as feed lines.

    ``file_name`` is the path from the feed root's own folder down (``feed/blocks/...`` for
    a root named ``feed``), so the request partition is its 4th segment; ``inserted_timestamp``
    is the file's modification (registration) time.
    """
    parent = root.rstrip("/").rsplit("/", 1)[0] + "/"
    file_name = F.regexp_replace(
        F.col("_metadata.file_path"), r"^.*?" + _escape(parent.split("://")[-1]), ""
    )
    return lines.select(
        F.col("value").alias("data"),
        partition_key_of(file_name).alias("partition_key"),
        file_name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("inserted_timestamp"),
    )


def read_feed_files(spark: SparkSession, root: str, modified_after: str | None = None) -> DataFrame:
    """Raw JSON-lines feed files under ``root``: one row per line, without schema inference.

    ``modified_after`` skips older files at listing time.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    return _feed_lines(reader.text(root), root)


def stream_feed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream: files that land later arrive in later micro-batches."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _feed_lines(reader.text(root), root)


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
