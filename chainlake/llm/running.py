"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024


def hash_block(order_hash: Column) -> Column:
    """Block of a row in the order of a 64-bit hash."""
    return F.shiftright(order_hash, 54)  # the upper ten bits, signed like the hash


def running_totals(
    rows: DataFrame, groups: list[str], block: str, order: list[str], values: dict[str, str]
) -> DataFrame:
    """Add the totals of the rows before each row: ``values`` maps new columns to summed ones.

    The order within a group is by ``block``, then by ``order``.  Each block is one window,
    so a group that holds a third of all rows still spreads over as many tasks as it has
    blocks; the totals of the blocks before come from a table with one row for each block.
    ``groups`` and ``block`` must not be null.
    """
    keys = [*groups, block]
    sums = rows.groupBy(*keys).agg(*(F.sum(value).alias(f"_of_{name}") for name, value in values.items()))
    blocks_before = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *keys,
        *(F.coalesce(F.sum(f"_of_{name}").over(blocks_before), F.lit(0)).alias(f"_of_{name}") for name in values),
    )
    rows_before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(sums, keys)
        .withColumns(
            {
                name: F.col(f"_of_{name}") + F.coalesce(F.sum(value).over(rows_before), F.lit(0))
                for name, value in values.items()
            }
        )
        .drop(*(f"_of_{name}" for name in values))
    )
