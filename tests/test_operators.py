import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorgrid.operators.binning import with_equal_width_bin
from factorgrid.operators.lag import lag_in_file_order, lag_periods
from factorgrid.operators.ordering import (
    approx_percentile_score,
    global_positions,
    percentile_score,
    rank_max,
)
from factorgrid.operators.profile import column_profile
from factorgrid.operators.stats import cell_stats, histogram, kernel_density, least_squares, robust_range

INF = float("inf")


def test_lag_per_ticker_and_in_file_order(spark):
    rows = [("A", i, float(v), i) for i, v in enumerate([10, 20, 30, 40, 50])]
    rows += [("B", i, float(v), 5 + i) for i, v in enumerate([1, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "ticker string, q int, v double, line bigint")
    per = {(r.ticker, r.q): r.prev_v for r in lag_periods(df, "v", "q").collect()}
    assert [per[("A", i)] for i in range(5)] == [None, None, None, None, 10.0]
    assert [per[("B", i)] for i in range(5)] == [None, None, None, None, 1.0]
    glob = {r.line: r.prev_v for r in lag_in_file_order(df, "v", "line").collect()}
    assert [glob[i] for i in range(10)] == [None] * 4 + [10.0, 20.0, 30.0, 40.0, 50.0, 1.0]


@pytest.mark.parametrize("n, ranges", [(1, 8), (3, 8), (5, 1), (37, 16), (400, 8)])
def test_lag_in_file_order_matches_brute_force(spark, n, ranges):
    # Ranges with fewer rows than the lag, a single range, and null and NaN values.
    rng = random.Random(n)
    keys = rng.sample(range(1_000_000), n)
    vals = [rng.choice([None, float("nan"), rng.random()]) for _ in keys]
    df = spark.createDataFrame(list(zip(keys, vals)), "k bigint, v double")
    got = {r.k: r.prev_v for r in lag_in_file_order(df, "v", "k", 4, ranges=ranges).collect()}
    order = sorted(range(n), key=lambda i: keys[i])
    want = {keys[i]: (vals[order[pos - 4]] if pos >= 4 else None) for pos, i in enumerate(order)}
    assert len(got) == n
    for k, w in want.items():
        assert got[k] == w or (w != w and got[k] != got[k])


def test_global_positions_match_sorting(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.position for r in global_positions(df, "k", ranges=6).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_rank_max_and_percentile(spark, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 2.0, INF, None])], "id int, v double")
    ranks = {r.id: r["rank"] for r in rank_max(df, "v", ranges=ranges).collect()}
    assert ranks == {0: 1, 1: 3, 2: 3, 3: 4, 4: None}
    scores = {r.id: r.score for r in percentile_score(df, "v", ranges=ranges).collect()}
    assert scores == {0: 0.0, 1: 50.0, 2: 50.0, 3: 75.0, 4: None}
    non_null = {r.id: r.score for r in percentile_score(df, "v", denominator="non_null", ranges=ranges).collect()}
    assert non_null[3] == 100.0


def test_percentile_single_row_is_null(spark):
    df = spark.createDataFrame([(1, 5.0)], "id int, v double")
    assert percentile_score(df, "v").first().score is None


def test_rank_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    vals = [float(rng.randint(0, 40)) for _ in range(400)] + [None] * 10 + [INF] * 3
    df = spark.createDataFrame(list(enumerate(vals)), "id int, v double")
    got = {r.id: r["rank"] for r in rank_max(df, "v", ranges=5).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else sum(1 for w in present if w <= v))


def test_approx_percentile_within_one_point(spark):
    rng = random.Random(11)
    vals = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 500 + [None] * 50 + [INF] * 5
    df = spark.createDataFrame(list(enumerate(vals)), "id int, v double")
    exact = {r.id: r.score for r in percentile_score(df, "v").collect()}
    approx = {r.id: (r.v, r.score) for r in approx_percentile_score(df, "v", grid=200).collect()}
    for i, e in exact.items():
        v, a = approx[i]
        if e is None:
            assert a is None
        else:
            assert abs(a - e) <= 1.0
    ordered = sorted((v, s) for v, s in approx.values() if v is not None)
    for (v1, s1), (v2, s2) in zip(ordered, ordered[1:]):
        assert s2 >= s1 and (v1 != v2 or s1 == s2)


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 20.0, 20.5, 40.0, 100.0, None]], "v double")
    got = [r.b for r in with_equal_width_bin(df, F.col("v"), 5, "b").collect()]
    assert got == [0, 0, 1, 1, 4, None]
    same = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "v double")
    assert [r.b for r in with_equal_width_bin(same, F.col("v"), 5, "b").collect()] == [2, 2, 2]
    zero = spark.createDataFrame([(0.0,)], "v double")
    lo, hi = -0.001, 0.001
    edges = [i * ((hi - lo) / 10) + lo for i in range(1, 10)]
    assert with_equal_width_bin(zero, F.col("v"), 10, "b").first().b == sum(e < 0.0 for e in edges)


def test_cell_stats(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.3), (1, None), (2, 0.1), (3, None)], "g int, r double")
    got = {r.g: (r.n, r.mean_return, r.stddev_return) for r in cell_stats(df, ["g"], "r").collect()}
    assert got[1][0] == 2 and abs(got[1][1] - 0.2) < 1e-12 and abs(got[1][2] - 0.141421356) < 1e-6
    assert got[2] == (1, 0.1, None)
    assert got[3] == (0, None, None)


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (3.0,), (None,)], "v double")
    got = [(r.bin, r["count"]) for r in histogram(df, "v", 1.0).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 1), (2, 1)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert histogram(empty, "v", 1.0).count() == 0
    single = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [(r.bin, r["count"]) for r in histogram(single, "v", 0.04).collect()] == [(0, 2)]


def test_kernel_density(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "v double")
    rows = {r.i: r for r in kernel_density(df, "v", points=3, bin_width=0.04).collect()}
    assert abs(rows[1].bandwidth - 0.802742) < 1e-6
    assert abs(rows[1].density - 0.318156) < 1e-6
    assert abs(rows[1].scaled_density - 0.318156 * 3 * 0.04) < 1e-6
    flat = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert kernel_density(flat, "v").count() == 0


def test_robust_range(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "v double")
    r = robust_range(df, "v").first()
    assert abs(r.low - 1.04) < 1e-12 and abs(r.high - 2.96) < 1e-12 and r.cells == 3
    none = spark.createDataFrame([(None,)], "v double")
    r = robust_range(none, "v").first()
    assert r.low is None and r.high is None and r.cells == 0


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x1, x2 = rng.normal(size=200), rng.uniform(size=200)
    y = 0.3 + 1.5 * x1 - 2.0 * x2 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, a double, b double")
    got = {r.term: r for r in least_squares(df, "y", ["a", "b"]).collect()}
    design = np.column_stack([np.ones(200), x1, x2])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(["intercept", "a", "b"], beta):
        assert abs(got[term].coefficient - b) < 1e-8
        assert got[term].n == 200 and abs(got[term].r2 - r2) < 1e-8
    singular = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, 3.0, 6.0), (3.0, 5.0, 10.0), (4.0, 1.0, 2.0)],
                                     "y double, a double, b double")
    assert all(r.coefficient is None for r in least_squares(singular, "y", ["a", "b"]).collect())


def test_column_profile(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, None, "x")], "a int, b double, c string")
    got = [tuple(r) for r in column_profile(df).orderBy("position").collect()]
    assert got == [(0, "a", "int", 2, 2), (1, "b", "double", 1, 2), (2, "c", "string", 1, 2)]
    assert not math.isnan(0.0)
