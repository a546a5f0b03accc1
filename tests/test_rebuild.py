"""Stored tables that are replaced together, and the full rebuild of the chain tables."""

import pytest

from chainlake import jobs
from chainlake.lake import Lake
from chainlake.operators.store import TableStore
from chainlake.plans import refresh


def test_a_draft_replaces_all_tables_at_once_or_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name in ("one", "two"):
        store.write(name, spark.range(3))
    sizes = lambda: [store.read(name).count() for name in ("one", "two")]
    stopped = store.draft()
    stopped.write("one", spark.range(9))
    draft = store.draft()
    assert draft.read("one") is None
    draft.write("one", spark.range(5))
    draft.append("one", spark.range(2))
    assert sizes() == [3, 3] and draft.read("one").count() == 7
    draft.write("two", spark.range(6))
    draft.publish()
    assert sizes() == [7, 6]
    store.append("one", spark.range(1))
    assert sizes() == [8, 6]
    with pytest.raises(RuntimeError):
        stopped.publish()
    assert sizes() == [8, 6]


def test_a_rebuild_equals_the_reports_and_a_failed_one_changes_nothing(spark, small_dir, tmp_path, monkeypatch):
    run = lambda: {r.table_name: tuple(r)[1:] for r in jobs.rebuild_chain_tables(spark, small_dir, store_dir=str(tmp_path)).collect()}
    first = run()
    store = TableStore(spark, str(tmp_path))
    lake = Lake.with_next(spark, small_dir)
    assert set(first) == set(refresh.CHAIN_TABLES)
    assert all(after == before - removed + added for before, after, removed, added in first.values())
    assert first["fact_blocks"][1] == lake.fact_blocks.count() and first["fact_transfers"][1] == lake.fact_transfers.count()

    def fail(*args, **options):
        raise OSError("made up for the test")

    monkeypatch.setattr(refresh, "refresh_hourly", fail)
    with pytest.raises(OSError):
        run()
    monkeypatch.undo()
    assert {name: store.read(name).count() for name in first} == {name: counts[1] for name, counts in first.items()}
    assert all(removed == added == 0 for _, _, removed, added in run().values())
