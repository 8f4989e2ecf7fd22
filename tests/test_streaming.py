"""The streamed panel and signal table equal the batch results; a restart changes nothing."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendfold.plans import backtest_jobs, panel_jobs
from trendfold.sources.feed import FEED_SCHEMA
from trendfold.streaming.feed_stream import FeedStream


def test_stream_matches_batch_and_survives_restart(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-")
    feed = spark.read.parquet(os.path.join(small_dir, "return_feed.parquet"))
    parts = feed.withColumn("part", F.ntile(3).over(Window.orderBy("loaded_at", "batch_id", "source")))
    for k in (1, 2, 3):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(f"{folder}/feed/return_feed_{k}.parquet")
    files = f"{folder}/feed/return_feed_*.parquet/*.parquet"
    stream = FeedStream(spark, f"{folder}/tables", with_signals=True)
    stream.run(files, files_per_batch=1)

    batch_panel = panel_jobs.load_returns(spark, small_dir)
    assert stream.panel().exceptAll(batch_panel).count() == 0
    assert batch_panel.exceptAll(stream.panel()).count() == 0
    batch_q = panel_jobs.quarantine_returns(spark, small_dir)
    assert stream.quarantine_table().exceptAll(batch_q).count() == 0
    assert batch_q.exceptAll(stream.quarantine_table()).count() == 0
    batch_sig = backtest_jobs.trend_signals(spark, small_dir)
    assert stream.signals().exceptAll(batch_sig).count() == 0
    assert batch_sig.exceptAll(stream.signals()).count() == 0

    stream.run(files, files_per_batch=1)  # restart: every batch is committed, nothing is applied twice
    assert stream.panel().count() == batch_panel.count()
    assert stream.quarantine_table().count() == batch_q.count()


def test_portfolio_follows_late_days_and_survives_a_crash(spark, monkeypatch):
    """Made-up returns of three contracts; the last part adds one contract's record on a day new to all."""
    folder = tempfile.mkdtemp(prefix="stream-")
    days = [d for d in (dt.date(2015, 1, 1) + dt.timedelta(n) for n in range(640)) if d.weekday() < 5]
    late = days[-30]

    def record(asset, day, batch):
        ret = 0.01 * math.sin(days.index(day) * (1 + ord(asset[0]) % 7) + 1) + 0.001
        return (asset, day.isoformat(), ret, "made up", batch, dt.datetime(2020, 1, batch))

    parts = [
        [record(a, d, 1) for a in ("A1", "B1", "C1") for d in days[:-40] if d != late],
        [record(a, d, 2) for a in ("A1", "B1", "C1") for d in days[-40:] if d != late],
        [record("A1", late, 3)],
    ]
    order = ["asset", "trade_date", "ret", "source", "batch_id", "loaded_at"]
    assert FEED_SCHEMA.fieldNames() == order

    def add(part):
        table = spark.createDataFrame(parts[part], FEED_SCHEMA).coalesce(1)
        table.write.mode("append").parquet(f"{folder}/return_feed.parquet")

    stream = FeedStream(spark, f"{folder}/tables", with_portfolio=True)
    files = f"{folder}/return_feed.parquet"
    add(0)
    stream.run(files)
    before = stream.panel().count()
    add(1)
    with monkeypatch.context() as patch:
        patch.setattr(stream.tables, "publish", lambda versions: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            stream.run(files)
    assert stream.panel().count() == before
    stream.run(files)
    add(2)
    stream.run(files)

    expected = {r.date: r for r in backtest_jobs.portfolio_returns(spark, folder).collect()}
    found = {r.date: r for r in stream.portfolio().collect()}
    assert found.keys() == expected.keys() and late in found
    for day, row in expected.items():
        assert found[day].n_assets == row.n_assets
        assert math.isclose(found[day].port_ret, row.port_ret, rel_tol=1e-9, abs_tol=1e-12)
