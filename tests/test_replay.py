"""The replay of past alerts against the monitor's own tables of single days."""

import pytest
from pyspark.sql import functions as F

from adpulse.operators.history import latest_delivery
from adpulse.plans.cpc import latest_alerts, published_fb, published_gg
from adpulse.plans.replay import cpc_alert_replay
from adpulse.sources.tables import PLATFORMS, read_exports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def replay(spark, odd_dir):
    return cpc_alert_replay(spark, odd_dir).cache()


@pytest.mark.parametrize("code, published", [("fb", published_fb), ("gg", published_gg)])
def test_each_day_has_the_alerts_of_its_own_run(spark, odd_dir, replay, code, published):
    exports = read_exports(spark, odd_dir, PLATFORMS[code])
    day = F.to_date("exported_at")
    days = sorted(r[0] for r in exports.select(day).distinct().collect() if r[0])
    columns = ["date", *PLATFORMS[code].keys, "cost", "cpc", "cost_pct", "cpc_pct"]
    for run in (days[0], days[len(days) // 2], days[-1]):
        want = latest_alerts(published(latest_delivery(exports.where(day <= run))))
        got = replay.where((F.col("platform") == code) & (F.col("run_day") == run))
        rows = [[tuple(r) for r in x.withColumn("cost", F.col("cost").cast("double")).select(*columns).collect()] for x in (got, want)]
        assert_same_rows(*rows, range(len(columns) - 4, len(columns)))
    # On the last day nothing has been revised yet.
    last = replay.where((F.col("platform") == code) & (F.col("run_day") == days[-1]))
    assert last.where("NOT stands OR abs(cost - final_cost) > 1e-6").isEmpty()
