"""Streams must end in the same rows as the batch jobs, in any batching and after a stop."""

import pytest
from pyspark.sql import functions as F

from factorgrid.plans import jobs
from factorgrid.sources.tables import read_table
from factorgrid.streaming import jobs as stream_jobs
from factorgrid.streaming.batches import append_batch, follow, read_batches

from helpers import close_rows, rows_of

STREAMS = {
    "price_bars": (stream_jobs.price_stream_upsert, jobs.price_history_upsert),
    "earnings": (stream_jobs.earnings_stream_growth, jobs.earnings_growth_events),
    "statement_pages": (stream_jobs.statement_stream_shares, jobs.statement_shares_extract),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_goes_on_where_it_stopped(spark, odd, tmp_path, name):
    stream, batch = STREAMS[name]
    rows = read_table(spark, odd, name)
    late = F.abs(F.hash(*[c for c in rows.columns if c != "html"])) % 3 == 0
    table = f"{tmp_path}/{name}.parquet"
    rows.filter(~late).coalesce(2).write.parquet(table)
    stream(spark, str(tmp_path), f"{tmp_path}/work", files_per_batch=1)
    rows.filter(late).coalesce(1).write.mode("append").parquet(table)
    stream(spark, str(tmp_path), f"{tmp_path}/work", files_per_batch=1)
    # Nothing has arrived since, so nothing may change.
    got = rows_of(stream(spark, str(tmp_path), f"{tmp_path}/work"))
    assert close_rows(got, rows_of(batch(spark, odd))) and got


def test_a_replayed_batch_replaces_itself(spark, tmp_path):
    log = f"{tmp_path}/log"
    append_batch(spark.createDataFrame([(1,)], "a int"), log, 0)
    for rows in ([(2,)], [(2,), (3,)]):
        append_batch(spark.createDataFrame(rows, "a int"), log, 1)
    assert sorted(r.a for r in read_batches(spark, log).collect()) == [1, 2, 3]


def test_a_failed_batch_is_read_again(spark, tmp_path):
    source, work = f"{tmp_path}/in", f"{tmp_path}/work"
    spark.range(10).write.parquet(source)

    def fail(batch):
        return batch.select(F.when(F.col("id") == 7, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("id")).alias("id"))

    with pytest.raises(Exception, match="lost"):
        follow(spark, source, work, fail)
    assert sorted(r.id for r in follow(spark, source, work, lambda b: b).collect()) == list(range(10))


def test_unusable_pages_are_reported(spark, odd, tmp_path):
    stream_jobs.statement_stream_shares(spark, odd, f"{tmp_path}/work")
    problems = read_batches(spark, f"{tmp_path}/work/batches").filter("problem is not null")
    pages = read_table(spark, odd, "statement_pages")
    assert {r.problem for r in problems.collect()} <= {"http_status", "no_payload", "bad_json"}
    assert problems.filter("problem = 'http_status'").count() == pages.filter("http_status <> 200").count() > 0


def test_readers_see_the_last_complete_event_table(spark, odd, tmp_path):
    store = str(tmp_path)
    before = stream_jobs.event_study_table_refresh(spark, odd, store=store).count()
    # A newer build that stopped before its report.
    spark.range(3).write.parquet(f"{store}/build=b99999999999999999999/events")
    assert stream_jobs.read_newest_events(spark, store).count() == before
