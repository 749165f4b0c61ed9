"""Where to move search budget: response of conversions to spend, and the best split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.labels import label
from adpulse.plans.history import history
from adpulse.session import ensure_checkpoint_dir
from adpulse.sources.tables import GG

# Dates with cost and conversions that a response curve needs.
LEAST_DATES = 30
# A segment's cost may move between these multiples of what it is.
LEAST_CHANGE, MOST_CHANGE = 0.5, 2.0
LEVELS = 64


def response_curves(hist: DataFrame) -> DataFrame:
    """Per category and channel the mean daily cost and the curve ``exp(a) * cost ** elasticity``.

    ``elasticity`` is NULL where there are too few dates or the fit is no curve
    of falling returns.
    """
    daily = (hist.groupBy(label("dmc3").alias("dmc3"), label("channel").alias("channel"), "date")
             .agg(F.sum("cost").alias("x"), F.sum("conversions").alias("y")).where("x > 0"))
    fits = F.col("y") > 0
    ln_x, ln_y = F.when(fits, F.ln("x")), F.when(fits, F.ln("y"))
    slope = F.col("slope")
    usable = (F.col("n") >= LEAST_DATES) & (slope > 0) & (slope < 1)
    return (daily.groupBy("dmc3", "channel")
            .agg(F.avg("x").alias("daily_cost"), F.count_if(fits).alias("n"),
                 F.regr_slope(ln_y, ln_x).alias("slope"), F.regr_intercept(ln_y, ln_x).alias("a"))
            .select("dmc3", "channel", "daily_cost", F.when(usable, slope).alias("elasticity"), F.when(usable, F.col("a")).alias("a")))


def _cost_at(ln_return: Column) -> Column:
    """Cost at which one more unit brings ``exp(ln_return)`` conversions, within the segment's bounds."""
    b, ln_cost = F.col("elasticity"), F.ln("daily_cost")
    free = (F.col("a") + F.ln(b) - ln_return) / (1 - b)
    return F.exp(F.least(F.greatest(free, ln_cost + F.log(F.lit(LEAST_CHANGE))), ln_cost + F.log(F.lit(MOST_CHANGE))))


def best_split(curves: DataFrame, rounds: int = 4) -> DataFrame:
    """Split the summed cost of all segments with a curve for the most conversions.

    At the best split one more unit of cost brings the same everywhere, except where
    a bound holds. Each round sums the costs at ``LEVELS`` such returns and goes on
    between the two around the budget; only these sums reach the driver. Costs are
    then interpolated between the last two, so that they add up to the budget.
    """
    live = curves.where("elasticity IS NOT NULL")
    b = F.col("elasticity")
    at = lambda change: F.col("a") + F.ln(b) + (b - 1) * (F.ln("daily_cost") + F.log(F.lit(change)))
    low, high, budget = live.agg(F.min(at(MOST_CHANGE)), F.max(at(LEAST_CHANGE)), F.sum("daily_cost")).first()
    share, best = 0.0, F.col("daily_cost")
    if budget is not None:
        for _ in range(rounds):
            width = (high - low) / LEVELS
            sums = [r[1] for r in live.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
                    .groupBy("level").agg(F.sum(_cost_at(F.lit(low) + F.col("level") * width))).sort("level").collect()]
            # Costs fall as the return rises.
            level = max((i for i in range(LEVELS) if sums[i] >= budget), default=0)
            low, high = low + level * width, low + (level + 1) * width
            gap = sums[level] - sums[level + 1]
            share = min(max((sums[level] - budget) / gap, 0.0), 1.0) if gap > 0 else 0.0
        best = (1 - share) * _cost_at(F.lit(low)) + share * _cost_at(F.lit(high))
    expected = lambda cost: F.exp(F.col("a") + b * F.ln(cost))
    return (curves.withColumn("best_cost", F.when(b.isNull(), F.col("daily_cost")).otherwise(best))
            .select("dmc3", "channel", "daily_cost", "elasticity", expected("daily_cost").alias("conversions"),
                    "best_cost", expected("best_cost").alias("best_conversions")))


def search_budget_shift(spark: SparkSession, base: str) -> DataFrame:
    """What each category and channel of search ads should cost a day for the most conversions."""
    ensure_checkpoint_dir(spark)
    # One row per category and channel, read in every round.
    return best_split(response_curves(history(spark, base, GG)).checkpoint())
