"""Incremental loading: cursors, upserts, bounded upserts and delete-then-insert.

Each merge returns the merged DataFrame; ``chainlake.operators.store`` writes it back
only where it changed.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_DATE = "2099-12-31"


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _align(df: DataFrame, columns: list[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def cursor_value(target: DataFrame | None, column: str = "modified_timestamp"):
    """The target's latest change time (a one-row aggregate), or None for an empty target."""
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def changed_since(
    source: DataFrame,
    target: DataFrame | None,
    lookback_minutes: float = 5,
    source_col: str = "modified_timestamp",
    target_col: str = "modified_timestamp",
) -> DataFrame:
    """Source rows at or after the target's latest change minus a lookback.

    The cursor is collected as one scalar and applied as a literal, so the filter pushes
    down to the scan.  An empty target (or NULL cursor) loads everything.
    """
    cursor = cursor_value(target, target_col)
    if cursor is None:
        return source
    bound = cursor - _dt.timedelta(minutes=lookback_minutes)
    return source.where(F.col(source_col) >= F.lit(bound))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    keep: tuple[str, ...] = ("inserted_timestamp",),
) -> DataFrame:
    """Update matches and insert the rest; matched rows keep the target's ``keep`` columns.

    Keys compare NULL-safe.  Columns of either side are kept; a column missing on one side
    is NULL there.  The batch must hold one row per key.
    """
    columns = list(dict.fromkeys(target.columns + batch.columns))
    untouched = target.join(batch, _key_match(target, batch, keys), "left_anti")
    kept = [c for c in keep if c in target.columns]
    if kept:
        # The first value per key, so repeated stored keys never multiply batch rows.
        old = target.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
            *[F.min(c).alias(f"__old_{c}") for c in kept])
        cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(old[f"__k_{k}"]) for k in keys])
        joined = batch.join(old, cond, "left")
        updated = joined.select(
            *[
                (F.coalesce(F.col(f"__old_{c}"), batch[c]) if c in kept and c in batch.columns
                 else F.col(f"__old_{c}") if c in kept else batch[c]).alias(c)
                for c in batch.columns + [c for c in kept if c not in batch.columns]
            ]
        )
    else:
        updated = batch
    return _align(untouched, columns).unionByName(_align(updated, columns))


def upsert_bounded(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    date_col: str,
    mode: str = "from_start",
    keep: tuple[str, ...] = ("inserted_timestamp",),
    null_date: str | None = NULL_DATE,
) -> DataFrame:
    """Upsert matching only stored rows dated on or after the batch's earliest date.

    ``date_col`` is a date or timestamp column; its UTC date is compared.

    In ``dynamic_range`` mode stored rows must also be dated at most the batch's latest
    date.  Stored rows with a NULL date count as ``null_date``.  A key whose stored row
    predates the bound is not matched, so both rows remain, as the chain tables merge.
    """
    day = F.to_date(F.col(date_col))
    bounds = batch.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    stored_date = F.coalesce(day, F.lit(null_date).cast("date")) if null_date else day
    if bounds["lo"] is None:
        return union_all([target, batch.limit(0)])
    in_scope = stored_date >= F.lit(bounds["lo"])
    if mode == "dynamic_range":
        in_scope = in_scope & (stored_date <= F.lit(bounds["hi"]))
    scoped = target.where(in_scope)
    outside = target.where(~in_scope | in_scope.isNull())
    merged = upsert(scoped, batch, keys, keep)
    return union_all([merged, outside])


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then insert every batch row as is."""
    columns = list(dict.fromkeys(target.columns + batch.columns))
    untouched = target.join(batch, _key_match(target, batch, keys), "left_anti")
    return _align(untouched, columns).unionByName(_align(batch, columns))
