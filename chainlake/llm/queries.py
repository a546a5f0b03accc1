"""Queries over a data folder: each takes (spark, data_dir) and applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import bpe, mixing, near_dedup, packing, pii, quality, secret_scan, sharding, whitening
from chainlake.llm.text import documents

SHARDS = 40


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether the rules keep it."""
    return quality.quality(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "quality.*")


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds]


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings of every document, as counts and spans by start."""
    patterns, every = F.col("patterns"), F.concat("patterns", "random")
    kind = lambda span: F.array_position(F.array(*map(F.lit, secret_scan.KINDS)), span["kind"])
    by_start = F.transform(
        F.sort_array(F.transform(every, lambda s: F.struct(s["start"], kind(s), s.alias("span")))), lambda s: s["span"]
    )
    return secret_scan.scan_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *_counts(patterns, ("assign", "access", "hex")),
        F.sha2(_spans_text(patterns), 256).alias("base_sha256"),
        _spans_text(by_start).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, as counts and spans by kind."""
    patterns, every = F.col("patterns"), F.concat("patterns", "tagged")
    kind = lambda span: F.array_position(F.array(*map(F.lit, pii.KINDS)), span["kind"])
    by_kind = F.transform(
        F.sort_array(F.transform(every, lambda s: F.struct(kind(s), s["start"], s.alias("span")))), lambda s: s["span"]
    )
    return pii.find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *_counts(patterns, ("email", "ip", "card", "phone")),
        F.sha2(_spans_text(patterns), 256).alias("base_sha256"),
        _spans_text(by_kind).alias("spans"),
        F.size("tagged").cast("long").alias("n_tagged"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_texts(documents(spark, data_dir), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.queue_documents(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish"
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(documents(spark, data_dir), shingle=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    pieces = packing.encode_pieces(documents(spark, data_dir).select("doc_id", "text"))
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(checked)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the eight components of greatest variance."""
    rows = whitening.whiten_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
