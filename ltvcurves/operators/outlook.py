"""Forecast revenue of existing subscriptions by calendar month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SOURCE_DIMS, Periodicity, periodicity
from ..functions.periods import month_code, period_month
from .joins import join_on
from .scoring import blended_curves, first_payment, unique_rows


def revenue_outlook(rows: DataFrame, model: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                    cutoff: dt.date) -> DataFrame:
    """Revenue that the subscriptions are forecast to bring in each month after the cut-off's, per country.

    ``rows`` are subscriptions in the internal form; exact repeats count once, ids on
    differing rows are left out. ``subscriptions`` counts those with a billing period in
    the month, zero forecasts included; a NULL country is a group of its own.

    A forecast is the first payment times a curve that subscriptions of one join day and
    combination of dimensions share. So first payments are summed per day and combination,
    and only these sums are spread over months; no row is made per subscription and period.
    """
    g = periodicity(g)
    cell = ["joined_date", *SOURCE_DIMS]
    sums = unique_rows(rows).groupBy(*cell).agg(F.sum(first_payment()).alias("first"), F.count("*").alias("subscriptions"))
    curves = blended_curves(sums, model, priors, g).select(*SOURCE_DIMS, "rates")
    # The months of a join day, and which periods fall in each, are the same for all its cells.
    periods = sums.select("joined_date").distinct().withColumn("period", F.explode(F.sequence(F.lit(2), F.lit(g.horizon))))
    months = (periods.withColumn("billing_month", period_month("joined_date", "period", g.unit))
              .where(F.col("billing_month") > month_code(F.lit(cutoff)))
              .groupBy("joined_date", "billing_month").agg(F.min("period").alias("first_period"), F.count("*").alias("periods")))
    spread = join_on(sums, curves, SOURCE_DIMS, "left", null_safe=True).join(months, "joined_date")
    rate = F.expr("aggregate(slice(rates, first_period - 1, int(periods)), 0.0D, (total, rate) -> total + rate)")
    return (spread.groupBy("country", "billing_month")
            .agg(F.sum("subscriptions").alias("subscriptions"), F.sum(F.col("first") * rate).alias("revenue"))
            .select(F.lit(g.unit).alias("periodicity"), "country", "billing_month", "subscriptions", "revenue"))
