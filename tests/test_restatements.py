"""Published tables of every load day against tables built from that day's exports alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_date
from adpulse.operators.history import latest_delivery
from adpulse.operators.versions import make_current
from adpulse.plans.cpc import published_fb, published_gg
from adpulse.plans.restatements import keep_versions, published_version, restated_rows
from adpulse.sources.tables import FB, GG
from tests.compare import assert_same_rows

# Made-up exports: (load day, export, account, spend day, cost, clicks, category, channel).
ROWS = [
    (1, 1, 7, 1, 10.0, 5, "Tivi", "Search"), (1, 1, 7, 1, 4.0, None, None, "Video"), (1, 2, 8, 1, 6.0, 2, "Loa", "Search"),
    (2, 3, 7, 1, 12.0, 5, "Tivi", "Search"), (2, 3, 7, 2, 1.0, 0, "Quạt", "Search"),  # a category and a channel leave the 1st
    (3, 4, 8, 1, 6.0, 2, "Loa", "Search"), (3, 4, 8, 2, None, None, "Loa", "Search"),  # nothing changes on the 1st
    (4, 5, 7, 2, 2.0, 1, "Tivi", "Video"), (4, 5, 7, None, 9.0, 1, "Tivi", "Video"),
    (5, 6, 8, 1, 3.0, 3, "Quạt", "Search"), (5, 6, 8, 1, 3.0, 3, "Quạt", "Search"),
    (6, 2, 8, 1, 50.0, 2, "Loa", "Search"),  # rows of an old export come late
    (7, 7, 9, 2, 5.0, 1, "Loa", "Video"), (7, 7, 9, 1, 0.0, 1, "Loa", "Video"),
]


def exports(spark, platform):
    rows = [(e, dt.datetime(2025, 4, load, 3), a, d and dt.date(2025, 3, d), cost, n, cat, ch) for load, e, a, d, cost, n, cat, ch in ROWS]
    df = spark.createDataFrame(rows, "export_id long, exported_at timestamp, account_id long, date date, cost double, "
                                     f"{platform.denominator} long, dmc3 string, channel string")
    return df.withColumn("cost", F.col("cost").cast(platform.cost_type))


def figures(published, keys):
    return {tuple(r[k] for k in keys): (None if r.cost is None else float(r.cost), r.cpc) for r in published.collect()}


@pytest.mark.parametrize("platform, published", [(FB, published_fb), (GG, published_gg)])
def test_restated_rows_are_the_differences_of_successive_tables(spark, tmp_path, platform, published):
    table, root, keys = exports(spark, platform), str(tmp_path), ["date", *platform.keys]
    slices = keep_versions(table, platform, root)
    want, before = [], None
    for load in range(1, 8):
        day = dt.date(2025, 4, load)
        now = figures(published(latest_delivery(table.where(utc_date("exported_at") <= F.lit(day)))), keys)
        kept = figures(published_version(spark, root, platform, day), keys)
        flat = lambda rows: [(*key, *values) for key, values in rows.items()]
        assert_same_rows(flat(kept), flat(now), range(len(keys), len(keys) + 2))
        for key in (before or {}).keys() & now.keys():
            if before[key] != now[key]:
                want.append((day, *key, *before[key], *now[key]))
        before = now
    got = [tuple(r) for r in restated_rows(slices, platform).select(
        "load_day", *keys, "old_cost", "old_cpc", "new_cost", "new_cpc").collect()]
    assert len(want) > 5
    assert_same_rows(got, want, range(len(keys) + 1, len(keys) + 5))


def test_an_earlier_version_is_made_current_again(spark, tmp_path):
    root = str(tmp_path)
    keep_versions(exports(spark, FB), FB, root)
    total = lambda: {r.date.day: r.cost for r in published_version(spark, root, FB).where("dmc3 = 'TOTAL'").collect()}
    last = total()
    make_current(spark, root, "2025-04-01")
    assert total() == {1: 20}
    make_current(spark, root, "2025-04-07")
    assert total() == last and last.keys() == {1, 2}
