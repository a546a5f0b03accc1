"""Each query with check SQL returns the same rows as DuckDB running that SQL."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from chainlake import jobs
from chainlake.oracle import ORACLE_SQL

TABLES = [
    "block_feed", "address_labels", "native_asset_meta", "native_price_feed", "provider_asset_meta",
    "provider_price_feed", "token_asset_meta", "token_price_feed",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_check_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = _rows(df.collect())
    want = _rows(_duck(folder).execute(ORACLE_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
