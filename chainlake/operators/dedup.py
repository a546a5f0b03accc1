"""Keep the first row per key under an ordering, with a total tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNORDERABLE = (T.VariantType, T.MapType)


def sort_spec(spec: str | Column) -> Column:
    """``"col desc"`` / ``"col"`` / Column → a sort column; NULLs last ascending, first descending."""
    if isinstance(spec, Column):
        return spec
    parts = spec.split()
    name = parts[0]
    if len(parts) > 1 and parts[1].lower() == "desc":
        return F.col(name).desc_nulls_first()
    return F.col(name).asc_nulls_last()


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, _UNORDERABLE):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Exactly one row per distinct key (NULL keys form their own group): the first under ``order``.

    Remaining ties are broken by every other orderable column ascending, so the choice
    is deterministic.  Spark plans ``row_number() == 1`` with a per-partition group limit
    before the shuffle, so only candidate rows cross the network.
    """
    named = {s.split()[0] for s in order if isinstance(s, str)}
    tie = [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in keys and f.name not in named and _orderable(f.dataType)
    ]
    w = Window.partitionBy(*keys).orderBy(*[sort_spec(s) for s in order], *tie)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
