"""trendfold: trend-following research on large panels of daily asset returns, as Spark jobs.

The library is a set of DataFrame-in, DataFrame-out operators over a long
``(asset, date, ret)`` panel.  Every operator partitions its work by contract,
date, fold or model candidate, so the same code runs on a laptop session and
on a large cluster.

Sub-packages:

* ``sources``   - readers for the raw feed, the contract dimension, the signal
                  panels and the model grid; table writers.
* ``functions`` - column expressions (date validation, business months,
                  safe arithmetic, moment corrections).
* ``operators`` - clocks, windows, summaries, signals, portfolios, risk
                  metrics, features, validation splits, evaluation, models.
* ``plans``     - end-to-end jobs that read the raw tables and compose the
                  operators (one function per published result).
* ``streaming`` - Structured Streaming jobs that keep the panel, the signal
                  table and the portfolio current as the feed arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
