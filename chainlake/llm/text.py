"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are runs of anything but ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

ROWS_AT_ONCE = 256
# Ids are broadcast up to this many (a few MB), joined by shuffle beyond.
BROADCAST_IDS = 250_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is among ``ids``, which may repeat; few ids leave the texts where they are."""
    ids = ids.distinct()
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(words(text)).cast("long")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def map_texts(
    docs: DataFrame,
    columns: list[str],
    prepare: Callable[[], Callable[..., Iterable[tuple]]],
    result: str,
) -> DataFrame:
    """Turn rows into rows in Arrow batches: one output row for each input row.

    ``prepare`` runs once per task and returns a function from lists of column values
    (a few hundred rows at a time, so that memory stays bounded) to tuples in the order of
    the ``result`` schema.
    """
    schema = to_arrow_schema(StructType.fromDDL(result))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = prepare()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                rows = convert(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
                    schema=schema,
                )

    return docs.select(*columns).mapInArrow(run, result)
