"""Price lookups for more events than one machine should hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorgrid.operators.asof import exact_date_prices, horizon_prices
from factorgrid.plans.market import market_adjusted_returns
from factorgrid.plans.reports import asof_price_coverage
from factorgrid.plans.study import forward_returns

REPORTS = {
    "horizon_prices": horizon_prices,
    "exact_date_prices": exact_date_prices,
    "asof_price_coverage": lambda events, bars: asof_price_coverage(horizon_prices(events, bars, with_offsets=True)),
    "event_forward_returns": lambda events, bars: forward_returns(horizon_prices(events, bars)),
    "market_adjusted_returns": lambda events, bars: market_adjusted_returns(forward_returns(horizon_prices(events, bars)), bars),
}


@pytest.mark.parametrize("report", REPORTS)
def test_many_probes_are_not_sent_to_every_task(spark, tmp_path, capsys, report):
    # The stored keys are below the limit for sending a table to every task, the days they ask for above it.
    day = F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int"))
    spark.range(3000).select(F.lit("AAA").alias("ticker"), day.alias("report_date")).write.parquet(f"{tmp_path}/events")
    spark.range(9000).select(F.lit("AAA").alias("ticker"), day.alias("trade_date"), (F.rand(1) + 1).alias("adj_close"),
                             F.lit(dt.datetime(2026, 1, 1)).alias("fetched_at")) \
        .write.parquet(f"{tmp_path}/bars")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        result = REPORTS[report](spark.read.parquet(f"{tmp_path}/events"), spark.read.parquet(f"{tmp_path}/bars"))
        result.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [ticker" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def compressed(spark, tmp_path_factory):
    """600 companies with the same 100 days: a small file, but a million days to look up. The prices are made up."""
    folder = tmp_path_factory.mktemp("compressed")
    keys = [F.format_string("T%03d", F.floor(F.col("id") / 100)).alias("ticker"),
            F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 100).cast("int"))]
    spark.range(0, 60000, 1, 1).select(keys[0], keys[1].alias("report_date")).write.parquet(f"{folder}/events")
    spark.range(2000000).select(keys[0], keys[1].alias("trade_date"), F.rand(1).alias("adj_close"),
                                F.lit(dt.datetime(2026, 1, 1)).alias("fetched_at")).write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/events"), spark.read.parquet(f"{folder}/bars")


@pytest.mark.parametrize("report", REPORTS)
def test_events_that_compress_well_are_not_taken_for_few(compressed, capsys, report):
    REPORTS[report](*compressed).explain()
    assert "BroadcastHashJoin [ticker" not in capsys.readouterr().out
