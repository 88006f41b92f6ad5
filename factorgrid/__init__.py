"""Earnings-growth versus forward-return studies on Apache Spark.

The library turns four raw inputs -- a master list of companies, a feed of
trailing-twelve-month (TTM) net income, daily price bars as downloaded and
saved income-statement web pages -- into an event table with one row per
company-quarter, and summarises forward returns on a grid of earnings-yield
by earnings-growth buckets.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators so that Catalyst plans it and the work spreads over a cluster:

* ``factorgrid.functions`` -- column expressions (guarded division, clipping,
  text cleanup, payload cutting).
* ``factorgrid.sources`` -- loading and cleaning the raw tables.
* ``factorgrid.operators`` -- reusable operators: per-key and file-order
  lags, forward as-of price lookups, distributed global ranks, equal-width
  bins and cell statistics.
* ``factorgrid.plans`` -- the study itself and the jobs that read a folder of
  tables and return a result.
* ``factorgrid.streaming`` -- incremental versions of the loaders.
"""

__version__ = "0.1.0"
