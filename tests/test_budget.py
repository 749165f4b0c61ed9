"""The best split of search budget against a plain search."""

import datetime as dt
import math

import numpy as np
import pytest

from adpulse.plans.budget import best_split, response_curves


def test_curves_are_fitted_on_dates_with_cost_and_conversions(spark):
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(i)
    rows = [("Tivi", "Search", day(i), 100.0 + i, 3 * (100.0 + i) ** 0.5) for i in range(30)]
    rows += [("Tivi", "Search", day(40), 50.0, None), ("Tivi", "Search", day(41), None, 5.0)]
    rows += [(None, "Video", day(i), 10.0 + i, 2.0 + i) for i in range(29)]  # too few dates
    rows += [("Loa", None, day(i), 10.0, 1.0 + i) for i in range(40)]  # the same cost every day
    rows += [("Quạt", "Video", day(0), 0.0, 3.0)]
    hist = spark.createDataFrame(rows, "dmc3 string, channel string, date date, cost double, conversions double")
    got = {(r.dmc3, r.channel): r for r in best_split(response_curves(hist)).collect()}
    assert got.keys() == {("Tivi", "Search"), ("KHÁC", "Video"), ("Loa", "KHÁC")}
    tivi = got["Tivi", "Search"]
    assert tivi.elasticity == pytest.approx(0.5) and tivi.daily_cost == pytest.approx((sum(range(100, 130)) + 50) / 31)
    assert tivi.conversions == pytest.approx(3 * tivi.daily_cost ** 0.5) and tivi.best_cost == pytest.approx(tivi.daily_cost)
    for other in (got["KHÁC", "Video"], got["Loa", "KHÁC"]):
        assert other.elasticity is None and other.conversions is None and other.best_conversions is None
        assert other.best_cost == other.daily_cost


def test_split_is_the_best_within_its_bounds(spark):
    rng = np.random.default_rng(5)
    curves = [(f"c{i}", "Search", float(c), float(b), float(a)) for i, (c, b, a) in enumerate(
        zip(rng.lognormal(12, 2, 40), np.r_[0.999999, 0.00001, rng.uniform(0.05, 0.95, 38)], rng.normal(-3, 2, 40)))]
    schema = "dmc3 string, channel string, daily_cost double, elasticity double, a double"
    got = best_split(spark.createDataFrame(curves, schema)).collect()
    budget = sum(c[2] for c in curves)
    assert sum(r.best_cost for r in got) == pytest.approx(budget, rel=1e-9)
    assert all(0.4999999 * r.daily_cost <= r.best_cost <= 2.0000001 * r.daily_cost for r in got)
    # Plain search: hand out the budget in small portions, each where it brings most.
    cost = {c[0]: c[2] / 2 for c in curves}
    left, worth = budget / 2, lambda a, b, x: math.exp(a + b * math.log(x))
    gains = []
    for name, _, c, b, a in curves:
        grid = np.linspace(c / 2, 2 * c, 2001)
        gains += [((worth(a, b, y) - worth(a, b, x)) / (y - x), y - x, name) for x, y in zip(grid, grid[1:])]
    for _, portion, name in sorted(gains, reverse=True):
        cost[name] += min(portion, left)
        left -= min(portion, left)
    best = sum(worth(a, b, cost[name]) for name, _, _, b, a in curves)
    assert sum(r.best_conversions for r in got) >= 0.99999 * best


def test_no_segments_give_no_rows(spark):
    empty = spark.createDataFrame([], "dmc3 string, channel string, date date, cost double, conversions double")
    assert best_split(response_curves(empty)).isEmpty()
