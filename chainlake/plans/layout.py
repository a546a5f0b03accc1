"""Write layout for date-range scans and point lookups.

Rows are range-partitioned on (date, id) so one busy day spreads over several tasks,
sorted within each file by the lookup ids (tight Parquet min/max statistics), written
into one folder per date, with Parquet bloom filters on the lookup columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_clustered(df: DataFrame, path: str, ts_col: str, lookup_cols: list[str],
                    date_col: str = "block_date", mode: str = "overwrite") -> None:
    dated = df.withColumn(date_col, F.to_date(F.col(ts_col)))
    laid = dated.repartitionByRange(F.col(date_col), *[F.col(c) for c in lookup_cols[:1]]).sortWithinPartitions(
        date_col, *lookup_cols
    )
    writer = laid.write.mode(mode).partitionBy(date_col)
    for c in lookup_cols:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
