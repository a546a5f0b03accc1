"""Preparation of a training corpus: five stages over the documents table.

Every stage is a function of (spark, docs, data_dir).  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.bpe import encode_texts
from chainlake.llm.line_dedup import remove_similar_lines
from chainlake.llm.mixing import mix_sources
from chainlake.llm.near_dedup import near_duplicate_groups
from chainlake.llm.quality import quality
from chainlake.llm.text import WORD, documents
from chainlake.session import shared_dir


def _packed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, with all others in one struct, where no name can clash with its own."""
    return docs.select(*read, F.struct(*(c for c in docs.columns if c not in read)).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame, *read: str) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*(F.col(c) if c in read else F.col("others")[c].alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _unpacked(quality(_packed(docs, "text")).filter("quality.kept"), docs, "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines like an earlier one; a document left without any text goes."""
    read = ("doc_id", "text", "n_chars")
    kept = remove_similar_lines(_packed(docs, *read)).filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return _unpacked(kept.withColumn("n_chars", F.length("text").cast("long")), docs, *read)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the lowest id."""
    kept = near_duplicate_groups(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources at their target weights; documents may repeat."""
    read = ("doc_id", "source", "text")
    return _unpacked(mix_sources(_packed(docs, *read)), docs, *read)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each written to the shared folder and read again by the next."""
    docs = documents(spark, data_dir)
    folder = os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
