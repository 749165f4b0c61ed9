"""Streams give the batch results; the outbox fans out once per run."""

import datetime as dt
import tempfile

import pytest

from adpulse.operators.ads import ADS_COLUMNS, flatten_pages
from adpulse.operators.history import latest_delivery
from adpulse.sources.tables import FB
from adpulse.streaming.ads import ads_stream
from adpulse.streaming.history import history_stream

TS = dt.datetime(2025, 3, 3, 7, 0)
SCHEMA = ("export_id bigint, exported_at timestamp, account_id bigint, date date, "
          "campaign_name string, ad_name string, cost bigint, impressions bigint, "
          "landing_page_views bigint, website_adds_to_cart bigint, region string, "
          "url string, dmc3 string")


def rows_of(export_id, account, day, cost):
    d = dt.date(2025, 3, day) if day else None
    return (export_id, TS, account, d, "c", "a", cost, 1, 1, 0, "HN", "u", "Tivi")


def test_history_stream_matches_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, state = f"{root}/landing", f"{root}/state"
    first = [rows_of(1, 7, 1, 10), rows_of(1, 7, 2, 20), rows_of(3, 7, 2, 25),
             rows_of(3, 7, 2, 25), rows_of(3, 7, None, 5)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    got = history_stream(spark, landing, FB, state)
    expected = latest_delivery(spark.createDataFrame(first, SCHEMA))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    # An older export of the account lands after a newer one; the stream is
    # restarted from its checkpoint and must neither lose nor repeat rows.
    late = [rows_of(2, 7, 2, 99), rows_of(2, 7, 3, 30)]
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    got = history_stream(spark, landing, FB, state)
    expected = latest_delivery(spark.createDataFrame(first + late, SCHEMA))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = history_stream(spark, landing, FB, state)
    assert again.count() == expected.count()


def test_history_stream_one_file_per_batch_matches_one_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-batches-")
    # Three exports land newest first; one file per batch applies them in
    # three batches against the same rows applied at once.
    files = [[rows_of(5, 8, 1, 50), rows_of(5, 8, 2, 52)],
             [rows_of(4, 8, 2, 40), rows_of(4, 8, 3, 43), rows_of(4, 9, 3, 7)],
             [rows_of(3, 8, 1, 30), rows_of(3, 9, 3, 8), rows_of(3, 9, None, 1)]]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{root}/landing")
    got = history_stream(spark, f"{root}/landing", FB, f"{root}/state", files_per_batch=1)
    expected = latest_delivery(spark.createDataFrame(sum(files, []), SCHEMA))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{root}/state/loads").select("load").distinct().count() == 3


def test_export_that_lands_in_two_files(spark):
    root = tempfile.mkdtemp(prefix="stream-split-")
    parts = [[rows_of(5, 8, 1, 50), rows_of(5, 8, 2, 52)], [rows_of(5, 8, 1, 51), rows_of(4, 8, 2, 1)]]
    for rows in parts:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = history_stream(spark, f"{root}/landing", FB, f"{root}/state", files_per_batch=1)
    assert sorted((r.export_id, r.cost) for r in got.collect()) == [(5, 50), (5, 51), (5, 52)]


def test_daily_cost_follows_revisions_and_a_stop(spark, monkeypatch):
    import adpulse.streaming.history as streams
    root = tempfile.mkdtemp(prefix="daily-cost-")
    land = lambda rows: spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
    run = lambda: streams.start_daily_cost_stream(
        spark, f"{root}/in", FB, f"{root}/state", f"{root}/daily").awaitTermination()
    land([rows_of(1, 7, 1, 10), rows_of(1, 7, 2, 20)])
    run()
    land([rows_of(2, 7, 2, 25), rows_of(2, 7, 2, None)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # after history is written, before the result is
        m.setattr(streams, "catch_up", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert sorted((str(r.date), r.dmc3, r.cost, r.rows) for r in spark.read.parquet(f"{root}/daily").collect()) == [
        ("2025-03-01", "Tivi", 10.0, 1), ("2025-03-02", "Tivi", 25.0, 2)]


def test_ads_stream_flattens_each_page_once(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="ads-stream-")
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet")
    halves = pages.randomSplit([0.5, 0.5], seed=1)
    halves[0].coalesce(1).write.mode("append").parquet(f"{root}/landing")
    ads_stream(spark, f"{root}/landing", f"{root}/ads", f"{root}/ckpt")
    halves[1].coalesce(1).write.mode("append").parquet(f"{root}/landing")
    got = ads_stream(spark, f"{root}/landing", f"{root}/ads", f"{root}/ckpt")
    expected = flatten_pages(pages).select("page_id", "src_page_id", "file_no", "fetched_at",
                                           *ADS_COLUMNS[1:])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
