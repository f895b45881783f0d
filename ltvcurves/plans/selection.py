"""Compare ways of learning weekly curves on what the ledger held at past cut-offs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import WEEK, Periodicity, periodicity
from ..functions.periods import billing_period, period_code
from ..operators import scoring as sc
from ..operators import training as tr
from ..operators.joins import stored_lookup
from ..session import materialize
from .jobs import CUTOFF, SPACING_DAYS

BY = [CUTOFF]


def ledger_parts(signups: DataFrame, billings: DataFrame, g: Periodicity | str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Sign-ups with ``parts``: their revenue per period, split by the cut-offs at which it became known.

    A part has ``oldest``, the number (0 for the newest) of the first of the cut-offs, 28
    days apart, by which its bills had been received, -1 for those received after all of
    them, and ``series``, a sum for each period. Copies of a bill count once, bills without
    a sign-up not at all. There are at most as many parts as cut-offs, and one.
    """
    g = periodicity(g)
    top = F.lit(max(cutoffs))
    subs = signups.where(F.col("periodicity") == g.unit).withColumn("joined_date", F.to_date("joined_at")).drop("joined_at")
    bills = billings.select("tracking_id", "billing_id", F.to_date("billed_at").alias("billed"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
                            F.greatest(F.lit(-1), F.least(F.lit(len(cutoffs) - 1), F.floor(F.datediff(top, F.to_date("received_at")) / SPACING_DAYS))).cast("int").alias("oldest"))
    one = (subs.select("tracking_id", "joined_date").join(bills, "tracking_id").groupBy("tracking_id", "billing_id")
           .agg(*[F.first(c).alias(c) for c in ("joined_date", "billed", "amount", "oldest")])
           .withColumn("period", billing_period("joined_date", "billed", g.unit)))
    sums = [F.expr(f"sum(CASE WHEN period = {p} THEN amount END)").alias(f"p{p}") for p in range(1, g.horizon + 1)]
    series = F.expr("array(" + ", ".join(f"coalesce(p{p}, 0.0D)" for p in range(1, g.horizon + 1)) + ")")
    parts = (one.groupBy("tracking_id", "oldest").agg(*sums).groupBy("tracking_id")
             .agg(F.collect_list(F.struct("oldest", series.alias("series"))).alias("parts")))
    return subs.join(parts, "tracking_id", "left").withColumn(g.joined_col, period_code("joined_date", g))


def total(parts: str, condition: str, g: Periodicity) -> Column:
    """Revenue per period over the parts that meet a condition on ``p``."""
    return F.expr(f"aggregate(filter(coalesce({parts}, array()), p -> {condition}), array_repeat(0.0D, {g.horizon}), "
                  "(sums, p) -> zip_with(sums, p.series, (a, b) -> a + b))")


def known_series(parts: DataFrame, g: Periodicity | str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Revenue series as known at each cut-off, for the sign-ups made by then, keyed by ``cut_off``."""
    g = periodicity(g)
    top = F.lit(max(cutoffs))
    last = F.least(F.lit(len(cutoffs) - 1), F.floor(F.datediff(top, F.col("joined_date")) / SPACING_DAYS)).cast("int")
    rows = parts.where(F.col("joined_date") <= top).withColumn("number", F.explode(F.sequence(F.lit(0), last)))
    return rows.withColumn(CUTOFF, F.date_sub(top, F.col("number") * SPACING_DAYS)).withColumn("amounts", total("parts", "p.oldest >= number", g))


def variant_models(series: DataFrame, g: Periodicity | str) -> dict[str, DataFrame]:
    """Models of all cut-offs, learned in four ways from the same series."""
    g = periodicity(g)
    cohorts = materialize(tr.cohort_stats(series, g, BY))
    live = materialize(tr.train_from_cohorts(cohorts, g, BY))
    shifted = series.withColumn("amounts", tr.shift_late_bills("amounts", g.horizon))
    return {"live": live, "late_bill": tr.train(shifted, g, BY), "direct": tr.train_from_cohorts(cohorts, g, BY, "direct"),
            "damped": tr.damp_small_cohorts(live, by=BY)}


def forecast_errors(pred: DataFrame, observed_until: dt.date) -> DataFrame:
    """Forecasts against outcomes per cut-off, over the periods 2..N whose ISO week has ended."""
    monday = F.to_date(F.date_trunc("week", "joined_date"))
    ended = F.floor((F.datediff(F.lit(observed_until), monday) + 1) / 7)
    pairs = F.greatest(F.lit(0), F.least(F.lit(WEEK.horizon), ended) - 1).cast("int")

    def add_up(expression: str) -> Column:
        return F.expr(f"aggregate(zip_with(slice(forecast, 2, pairs), slice(outcome, 2, pairs), (f, o) -> {expression}), 0.0D, (a, b) -> a + b)")

    sums = pred.withColumn("pairs", pairs).where("pairs > 0").groupBy(CUTOFF).agg(
        F.sum("pairs").cast("long").alias("pairs"), F.sum(add_up("o")).alias("actual"), F.sum(add_up("f")).alias("forecast"),
        F.sum(add_up("(f - o) * (f - o)")).alias("squares"))
    return sums.select(CUTOFF, "pairs", "actual", "forecast", F.expr("CASE WHEN actual <> 0 THEN forecast / actual END").alias("ratio"),
                       F.sqrt(F.col("squares") / F.col("pairs")).alias("rmse"))


def compare_variants(signups: DataFrame, billings: DataFrame, priors: DataFrame | None, cutoffs: Sequence[dt.date],
                     observed_until: dt.date) -> DataFrame:
    """Errors of four ways of learning weekly curves at past cut-offs, 28 days apart.

    The ways: as in production (``live``), with gaps of late bills closed (``late_bill``),
    without the break after an unpaid week (``direct``) and with small groups damped
    (``damped``). Each learns from the sign-ups and bills known at the end of a cut-off day
    and forecasts the sign-ups of the four weeks to it; outcomes come from all bills.

    The ledger is read once. What each cut-off knew is put together from the parts of a
    sign-up's row, and summed up into cohorts before anything is shuffled.
    """
    parts = stored_lookup(ledger_parts(signups, billings, WEEK, cutoffs))
    series = known_series(parts, WEEK, cutoffs)
    scored = stored_lookup(series.where(F.datediff(CUTOFF, "joined_date") < SPACING_DAYS).withColumn("outcome", total("parts", "true", WEEK)).drop("parts", "number"))
    errors = []
    for variant, model in variant_models(series.drop("parts", "number"), WEEK).items():
        curves = stored_lookup(sc.blended_curves(scored, model, priors, WEEK, BY))
        errors.append(forecast_errors(sc.apply_blend(scored, curves, WEEK, BY), observed_until).withColumn("variant", F.lit(variant)))
    return reduce(DataFrame.unionByName, errors).select(CUTOFF, "variant", "pairs", "actual", "forecast", "ratio", "rmse")
