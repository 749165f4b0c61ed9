"""Monitors over several days, after a stop and with odd receivers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from adpulse.functions.dates import epoch_text_date
from adpulse.plans.cpc import published_fb
from adpulse.plans.exports import compare_histories
from adpulse.plans.forecast import expectation, outliers
from adpulse.operators.history import latest_delivery
from adpulse.plans.spend import cpc_alert_drivers
from adpulse.sources.tables import FB
from tests.test_streams_outbox import SCHEMA, rows_of


@pytest.fixture
def base(spark, tmp_path):
    """A folder with one social-ads export and made-up receivers."""
    folder = str(tmp_path)
    spark.createDataFrame([("cpc", "r1"), ("cpc", "r2")], "job string, receiver_id string") \
        .write.parquet(f"{folder}/chat_receivers.parquet")
    land(spark, folder, [rows_of(1, 7, 1, 100), rows_of(1, 7, 2, 200)])
    return folder


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/fb_ad_daily.parquet")


def assert_tables_are_whole(spark, folder, root):
    exports = spark.read.parquet(f"{folder}/fb_ad_daily.parquet")
    for path, want in (("state/history", latest_delivery(exports)), ("published", published_fb(latest_delivery(exports)))):
        got = spark.read.parquet(f"{root}/{path}").select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_expected_cost_of_the_next_date(spark):
    days = [(dt.date(2025, 3, d), "A", 100 + d % 2) for d in range(1, 10)] + [(dt.date(2025, 3, 10), "A", 900)]
    got = outliers(expectation(spark.createDataFrame(days, "date date, dmc3 string, cost long"), ["dmc3"])).collect()
    assert [(r.date.day, r.cost) for r in sorted(got, key=lambda r: r.date)] == [(10, 900.0), (11, None)]
    assert abs(max(got, key=lambda r: r.date).expected_cost - (3 * 100 + 3 * 101 + 900) / 7) < 1e-9


def test_a_planted_difference_between_histories_is_found(spark):
    rows = [rows_of(1, 7, 1, 10), rows_of(1, 7, 2, 20), rows_of(1, 7, 2, 20)]
    a, b = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:2], SCHEMA)
    assert [(r.account_id, str(r.date)) for r in compare_histories(a, b, list(FB.columns)).collect()] == [(7, "2025-03-02")]
    assert compare_histories(a, a, list(FB.columns)).isEmpty()


def test_dates_with_too_many_digits_are_missing(spark):
    texts = [("0",), ("1735689600",), ("253402300799",), ("253402300800",), ("9" * 18,), ("9" * 30,), ("x",), (None,)]
    got = spark.createDataFrame(texts, "t string").select(epoch_text_date(F.col("t"))).collect()
    assert [r[0] for r in got] == ["1970-01-01", "2025-01-01", "9999-12-31", None, None, None, None, None]


def test_campaigns_behind_an_alert(spark, base):
    land(spark, base, [rows_of(1, 7, 2, 60)])
    got = {r.dmc3: r for r in cpc_alert_drivers(spark, base, platforms=(FB,)).collect()}
    assert set(got) == {"Tivi", "TOTAL"}
    assert all((r.cost, r.prev_cost, r.cost_change, r.change_points) == (260, 100, 160, 160) for r in got.values())
