"""The kept panel equals one load of all deliveries and rewrites only what they touch; all records are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from trendfold.plans import panel_jobs
from trendfold.sources.feed import FEED_SCHEMA, load_panel
from trendfold.sources.panel_store import PanelStore
from trendfold.sources.versioned_tables import parts_of


def record(asset, day, ret, batch):
    return (asset, day, ret, "made up", batch, None if batch is None else dt.datetime(2020, 1, batch))


FIRST = [
    *(record(asset, f"{year}-03-0{day}", 0.01 * day, 5) for asset in ("A1", "B é", "C1", None) for year in (2017, 2018, 2019) for day in (1, 2)),
    record("A1", "2018-02-30", 0.5, 5),
    record("A1", None, 0.5, 5),
]
SECOND = [
    record("A1", "2018-03-01", None, 6),
    record("A1", "2018-03-02", 0.7, 4),
    record("B é", "2021-01-04", float("nan"), None),
]


def test_deliveries_rewrite_only_their_years(spark):
    first, second = (spark.createDataFrame(rows, FEED_SCHEMA) for rows in (FIRST, SECOND))
    store = PanelStore(spark, tempfile.mkdtemp(prefix="panel-"))
    assert store.panel().count() == 0
    assert len({year for _, year in store.upsert(first)}) == 3
    before = store.tables.versions()
    touched = store.upsert(second)
    assert touched == parts_of(load_panel(second)) and len(touched) == 2
    after = store.tables.versions()
    assert {part[1:] for part in after if after[part] != before.get(part)} == touched

    def rows(panel):
        return sorted(map(repr, panel.collect()))

    assert rows(store.panel()) == rows(load_panel(first.unionByName(second)))
    found = {(r.asset, str(r.date)): r.ret for r in store.panel().collect()}
    assert found["A1", "2018-03-01"] is None and found["A1", "2018-03-02"] == 0.02
    store.upsert(second)
    assert rows(store.panel()) == rows(load_panel(first.unionByName(second)))


def test_nothing_to_take_in(spark):
    store = PanelStore(spark, tempfile.mkdtemp(prefix="panel-"))
    assert store.upsert(spark.createDataFrame(FIRST[-2:], FEED_SCHEMA)) == set()
    assert store.panel().count() == 0


def test_the_loading_job_keeps_a_panel(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="panel-")
    kept, whole = panel_jobs.load_returns(spark, small_dir, store=folder), panel_jobs.load_returns(spark, small_dir)
    assert kept.schema == whole.schema
    assert kept.exceptAll(whole).count() == 0 and whole.exceptAll(kept).count() == 0


def test_the_last_month_rewrites_part_of_the_panel(spark, small_dir):
    parts = panel_jobs.panel_upsert(spark, small_dir).collect()
    assert sum(r.n_rows for r in parts) == panel_jobs.load_returns(spark, small_dir).count()
    assert 0 < sum(r.rewritten for r in parts) < len(parts)
