"""Data-quality checks.  Each returns its violating rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _cond(where: str | Column | None) -> Column:
    if where is None:
        return F.lit(True)
    c = F.expr(where) if isinstance(where, str) else where
    return F.coalesce(c, F.lit(False))


def check_not_null(df: DataFrame, column: str, where: str | Column | None = None) -> DataFrame:
    """Rows whose column is NULL and whose condition holds (a NULL condition counts as false)."""
    return df.where(F.col(column).isNull() & _cond(where))


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring in more than one row, with ``n``.

    One column ignores NULL keys; several columns group every row, NULLs included.
    """
    rows = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose non-NULL value is outside the allowed set (exact comparison)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_min(df: DataFrame, id_cols: list[str], columns: list[str], minimum=0,
              value_type: str = "decimal(38,6)") -> DataFrame:
    """One row per (row, column) whose value is below ``minimum``; NULLs are not flagged."""
    stacked = df.select(
        *id_cols,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns])
        ).alias("__v"),
    ).select(*id_cols, "__v.column_name", "__v.value")
    return stacked.where(F.col("value") < F.lit(minimum))


def check_freshness(df: DataFrame, column: str, max_age_seconds: int, as_of) -> DataFrame:
    """One row (latest, age in seconds) when the newest value is NULL or older than allowed."""
    stamp = F.lit(as_of).cast("timestamp")
    latest = df.agg(F.max(column).alias("latest"))
    age = (F.unix_micros(stamp) - F.unix_micros(F.col("latest"))) / F.lit(1_000_000)
    return latest.select("latest", F.floor(age).cast("bigint").alias("age_seconds")).where(
        F.col("latest").isNull()
        | (F.col("latest") < stamp - F.make_dt_interval(secs=F.lit(max_age_seconds)))
    )


def check_column_types(spark: SparkSession, df: DataFrame, declared: list[tuple[str, list[str]]]) -> DataFrame:
    """Declared columns that are missing or whose type is not among the accepted types.

    Names compare without case; types compare by Spark's simple type name
    (``bigint``, ``timestamp``, ``string``, ...).
    """
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, accepted in declared:
        found = actual.get(name.lower())
        ok = found is not None and found.lower() in {a.lower() for a in accepted}
        if not ok:
            rows.append((name, ", ".join(accepted), found))
    schema = "column_name string, accepted_types string, actual_type string"
    return spark.createDataFrame(rows, schema)


def compare_subset(actual: DataFrame, expected: DataFrame, cols: list[str], where: str | Column | None = None) -> DataFrame:
    """Two-way set difference over ``cols``, tagged by the side each row is missing from.

    ``where`` filters ``actual`` only.  NULLs compare equal and multiplicity is ignored.
    """
    a = actual.where(_cond(where)).select(*cols)
    e = expected.select(*cols)
    return a.subtract(e).select(F.lit("in_actual_not_in_expected").alias("which_diff"), *cols).unionByName(
        e.subtract(a).select(F.lit("in_expected_not_in_actual").alias("which_diff"), *cols)
    )


def tx_gaps(blocks: DataFrame, child: DataFrame, include_missing: bool = False) -> DataFrame:
    """Blocks whose declared ``tx_count`` differs from the distinct transactions of a child table.

    Blocks without child rows are hidden unless ``include_missing`` (then shown with a
    NULL count, except blocks declaring 0).
    """
    counts = child.where(F.col("tx_id").isNotNull()).groupBy(F.col("block_id").alias("__b")).agg(
        F.count_distinct("tx_id").alias("model_tx_count")
    )
    joined = blocks.select("block_id", "tx_count").join(counts, F.col("block_id") == F.col("__b"), "left")
    differs = F.col("model_tx_count").isNotNull() & (F.col("model_tx_count") != F.col("tx_count"))
    if include_missing:
        differs = differs | (F.col("model_tx_count").isNull() & (F.col("tx_count") != 0))
    return joined.where(differs).select("block_id", "tx_count", "model_tx_count")


@dataclass(frozen=True)
class TableChecks:
    """Declared checks of the rows of one table.

    ``required`` columns must never be null.  ``rules`` gives further checks by name, each as
    the condition of a violating row.  Each of ``keys`` must identify a row.  The newest
    ``time`` may be at most ``max_age`` seconds old.  ``columns`` are kept for checks across
    tables and to tell failing rows apart.  Checks named in ``warnings`` warn instead of failing.
    """

    table: str
    rows: DataFrame
    required: tuple[str, ...] = ()
    rules: dict[str, Column] = field(default_factory=dict)
    keys: tuple[tuple[str, ...], ...] = ()
    time: str | None = None
    max_age: int | None = None
    columns: tuple[str, ...] = ()
    warnings: tuple[str, ...] = ()

    def conditions(self) -> dict[str, Column]:
        """Condition of a violating row by check name."""
        return {f"{column}_not_null": F.col(column).isNull() for column in self.required} | self.rules


@dataclass(frozen=True)
class Check:
    """A check across tables: a function from the checked tables by name to violating rows.

    It fails when more than ``tolerated`` rows violate it, and warns instead if ``warning``.
    """

    name: str
    table: str
    run: Callable[[dict[str, DataFrame]], DataFrame]
    tolerated: int = 0
    warning: bool = False


RESULT_SCHEMA = "check_name string, table_name string, severity string, failures bigint, status string"


def _check_table(checks: TableChecks, as_of) -> tuple[DataFrame, list[tuple[str, int, DataFrame]]]:
    """Compute a table once, and count the violations of each of its checks.

    Only columns that a check needs are kept, with a flag for each row check; all flags are
    then counted in one aggregation.
    """
    conditions = {name: F.coalesce(condition, F.lit(False)) for name, condition in checks.conditions().items()}
    shown = dict.fromkeys([*checks.columns, *(c for key in checks.keys for c in key), *([checks.time] if checks.time else [])])
    flags = F.struct(F.lit(True).alias("row"), *(condition.alias(name) for name, condition in conditions.items()))
    rows = checks.rows.select(*shown, flags.alias("__fails")).checkpoint()
    counts = rows.agg(F.count("*").alias("row"), *(F.count_if(F.col(f"__fails.{name}")).alias(name) for name in conditions)).first()
    plain = rows.drop("__fails")
    found = [(name, counts[name], rows.where(F.col(f"__fails.{name}")).drop("__fails")) for name in conditions]
    others = [(f"{'_'.join(key)}_unique", check_unique(plain, list(key))) for key in checks.keys]
    if checks.max_age is not None:
        others.append(("fresh", check_freshness(plain, checks.time, checks.max_age, as_of)))
    return plain, found + [(name, bad.count(), bad) for name, bad in others]


def check_suite(spark: SparkSession, tables: list[TableChecks], across: list[Check], as_of,
                store_failures: str | None = None) -> DataFrame:
    """Run all checks and report pass, warn or fail for each, plus a totals row.

    Every table is computed once, however many checks it has; checks across tables read the
    columns kept of it.  Violating rows go to one folder for each check below
    ``store_failures``.  Only counts reach the caller.
    """
    rows, kept = [], {}

    def report(name: str, table: str, n: int, bad: DataFrame, tolerated: int, warning: bool) -> None:
        status = "pass" if n <= tolerated else "warn" if warning else "fail"
        if store_failures and n:
            bad.write.parquet(f"{store_failures}/{table}/{name}")
        rows.append((f"{table}_{name}", table, "warn" if warning else "error", n, status))

    for checks in tables:
        kept[checks.table], found = _check_table(checks, as_of)
        for name, n, bad in found:
            report(name, checks.table, n, bad, 0, name in checks.warnings)
    for check in across:
        bad = check.run(kept)
        report(check.name, check.table, bad.count(), bad, check.tolerated, check.warning)
    statuses = [row[-1] for row in rows]
    totals = " ".join(f"{status}={statuses.count(status)}" for status in ("pass", "warn", "fail"))
    return spark.createDataFrame([*rows, ("TOTAL", None, None, sum(row[3] for row in rows), totals)], RESULT_SCHEMA)
