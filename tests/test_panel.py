"""Laws of the feed merge: record order and repeated delivery do not matter; corrections win by load time."""

from __future__ import annotations

import datetime as dt

from trendfold.operators import clocks
from trendfold.sources.feed import FEED_SCHEMA, load_panel, quarantine


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_merge_rules_and_laws(spark):
    t = dt.datetime(2020, 1, 3, 9, 0)
    # Made-up feed records: a correction, a tie on load time, a NULL replacing a value, bad dates.
    rows = [
        ("ZQ1", "2020-01-02", 0.01, "s-b", 1, t),
        ("ZQ1", "2020-01-02", 0.02, "s-a", 1, t),  # same time and batch: smaller source wins
        ("ZQ1", "2020-01-03", 0.05, "s-a", 2, t),
        ("ZQ1", "2020-01-03", None, "s-a", 3, t + dt.timedelta(hours=1)),  # later NULL replaces
        ("zq1", "2020-01-03", float("nan"), "s-a", 3, t),
        ("ZQ1", "2020-01-06", 0.03, "s-a", 4, t),
        ("ZQ1", "2020-01-06", None, "s-a", 4, t),  # tie: a value beats NULL
        ("ZQ1 ", "2020-01-06", 0.04, "s-a", 4, t),  # trailing space: another contract
        ("ZQ1", "2020-02-30", 0.03, "s-a", 5, t),
        ("ZQ1", " 2020-01-07", 0.03, "s-a", 5, t),
        ("ZQ1", None, 0.03, "s-a", 5, t),
    ]
    panel = {(r["asset"], str(r["date"])): r["ret"] for r in load_panel(_feed(spark, rows)).collect()}
    assert panel == {
        ("ZQ1", "2020-01-02"): 0.02,
        ("ZQ1", "2020-01-03"): None,
        ("zq1", "2020-01-03"): None,
        ("ZQ1", "2020-01-06"): 0.03,
        ("ZQ1 ", "2020-01-06"): 0.04,
    }
    twice = load_panel(_feed(spark, rows + rows[::-1]))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, load_panel(_feed(spark, rows)).collect()))
    q = quarantine(_feed(spark, rows + rows)).collect()
    assert sorted(r["reason"] for r in q) == ["bad_date"] * 4 + ["null_date"] * 2


def made_up_panel(spark, contracts, days):
    first = dt.date(2001, 1, 1)
    rows = [(f"C{c}", first + dt.timedelta(days=d), 0.01) for c in range(contracts) for d in range(days)]
    return spark.createDataFrame(rows, "asset string, date date, ret double")


def test_the_days_of_all_contracts_are_not_shuffled_by_date(spark):
    clock = clocks.calendar_clock(made_up_panel(spark, 3, 40))
    assert "SortMergeJoin" not in clock._jdf.queryExecution().executedPlan().toString()
    assert clock.count() == 120


def test_more_contracts_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(clocks, "CONTRACTS_PER_TASK", 2, raising=False)
    assert clocks.calendar_clock(made_up_panel(spark, 40, 3)).rdd.getNumPartitions() == 20
