"""End-to-end runs: a periodic refresh, backtests over many cut-offs, and a history replay.

A refresh trains, scores the last four weeks of joins, writes every report
and publishes the weighted curves. A backtest does the same for many past
cut-offs in a single Spark plan: the cut-off date is an extra grouping key
of training and scoring, so the subscription table is scanned once however
many cut-offs there are. Subscription rows are first reduced to finest
cohorts per newest cut-off they reach; each of those small rows names the
cut-offs it belongs to, so no result can see rows joined after its cut-off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import Periodicity, periodicity
from ..functions.periods import backtest_cutoffs
from ..operators import publish as pb
from ..operators import reports as rp
from ..operators import scoring as sc
from ..operators import training as tr
from ..operators.cutoff_curves import cutoff_curves
from ..operators.prepare import known_at, ledger_series, validate_subscriptions
from ..session import run_dir
from ..sources.files import load_model, save_model, write_report
from .common import training_rows, window_rows

CUTOFF = "cut_off"
SPACING_DAYS = 28


def _cutoff_index(top: dt.date) -> Column:
    """Index ``i`` of the cut-off ``top - 28 i`` whose four-week window holds the join date."""
    return F.floor(F.datediff(F.lit(top), F.col("joined_date")) / SPACING_DAYS).cast("int")


def backtest_cohorts(subs: DataFrame, g: Periodicity | str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Cohorts with their means, each with the cut-offs it serves: places ``first_run`` to ``last_run``, newest first.

    A row feeds every cut-off on or after its join date: the newest
    ``k + 1`` cut-offs, where ``k`` (its bucket) follows from the join date.
    Rows are summed per level cohort and bucket; a cohort's table for
    cut-off ``i`` is the sum over its buckets ``>= i``, taken as a running
    sum over the cohort's few buckets (newest first). Each such version is
    turned into means once, however many cut-offs it serves.
    """
    g = periodicity(g)
    top, n = max(cutoffs), len(cutoffs)
    rows = subs.where(F.col("joined_date") <= F.lit(top)).withColumn(
        "_last", F.least(F.lit(n - 1), _cutoff_index(top)))
    sums = tr.level_sums(tr.finest_sums(rows, g, by=["_last"]), g, by=["_last"])
    cohort = Window.partitionBy("level", *tr.KEYS, g.joined_col).orderBy(F.col("_last").desc())
    running = cohort.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = ["n", *tr.sum_columns(g)]
    versions = sums.select(
        "level", *tr.KEYS, g.joined_col, F.col("_last").alias("last_run"),
        (F.coalesce(F.lead("_last").over(cohort), F.lit(-1)) + 1).alias("first_run"),
        *[F.sum(c).over(running).alias(c) for c in cols])
    return tr.with_means(versions, g, by=["first_run", "last_run"])


def backtest_windows(subs: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Rows to score, each tagged with the one cut-off whose four-week window holds its join date."""
    top, n = max(cutoffs), len(cutoffs)
    i = _cutoff_index(top)
    ok = (F.datediff(F.lit(top), F.col("joined_date")) >= 0) & (i < n)
    return subs.where(ok).withColumn(CUTOFF, F.date_sub(F.lit(top), i * SPACING_DAYS))


def backtest_forecasts(subs: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                       cutoffs: Sequence[dt.date]) -> DataFrame:
    """Forecasts of every cut-off's scoring window, each from the model of its own cut-off."""
    g = periodicity(g)
    newest_first = [max(cutoffs) - dt.timedelta(days=SPACING_DAYS * i) for i in range(len(cutoffs))]
    model = cutoff_curves(backtest_cohorts(subs, g, cutoffs), g, newest_first, CUTOFF)
    return sc.predict(backtest_windows(subs, cutoffs), model, priors, g, by=[CUTOFF])


def backtest(subs: DataFrame, priors: DataFrame | None, g: Periodicity | str, top_day: dt.date | str,
             weeks: int, output: str | None = None) -> DataFrame:
    """Forecast revenue per cut-off, cohort cell and period, for cut-offs 28 days apart.

    ``(weeks + 1) // 4`` cut-offs go back from ``top_day``. With ``output``
    the result is written by cut-off, replacing only the cut-offs of this run, those
    without rows included, and what was written is returned.
    """
    g = periodicity(g)
    cutoffs = backtest_cutoffs(top_day, weeks)
    pred = backtest_forecasts(subs, priors, g, cutoffs)
    out = rp.period_forecast(pred, g, by=[CUTOFF]).drop("model_version")
    return write_report(out, output, partition_by=CUTOFF, covers=cutoffs) if output else out


def backtest_accuracy(pred: DataFrame, g: Periodicity | str) -> DataFrame:
    """Forecast against observed revenue per cut-off and country, periods 2..N.

    Only (subscription, period) pairs whose observed amount is non-NULL are
    compared; ``ratio`` is forecast over actual, NULL when actual is 0.
    """
    g = periodicity(g)
    # Forecasts are an argument of zip_with, so each row's are computed once and not once per period.
    later = f"slice(amounts, 2, {g.horizon - 1})"
    compared = f"zip_with({later}, slice(forecast, 2, {g.horizon - 1}), (a, f) -> CASE WHEN a IS NOT NULL THEN f END)"
    per_row = pred.select(
        CUTOFF, "country",
        F.expr(f"size(array_compact({later}))").alias("pairs"),
        F.expr(f"aggregate({later}, 0.0D, (acc, a) -> acc + coalesce(a, 0.0D))").alias("actual"),
        F.expr(f"aggregate({compared}, 0.0D, (acc, f) -> acc + coalesce(f, 0.0D))").alias("forecast"),
    )
    out = per_row.groupBy(CUTOFF, "country").agg(
        F.sum("pairs").cast("long").alias("pairs"), F.sum("actual").alias("actual"),
        F.sum("forecast").alias("forecast"))
    return out.withColumn("ratio", F.when(F.col("actual") != 0, F.try_divide(F.col("forecast"), F.col("actual"))))


def backtest_error_by_period(pred: DataFrame, g: Periodicity | str) -> DataFrame:
    """Forecast against observed revenue per cut-off and period 2..N, over pairs with an observed amount."""
    pairs = pred.select(CUTOFF, F.posexplode(F.arrays_zip("amounts", "forecast")).alias("i", "pair")).where(
        (F.col("i") > 0) & F.col("pair.amounts").isNotNull())
    sums = pairs.groupBy(CUTOFF, (F.col("i") + 1).cast("int").alias("period")).agg(
        F.count("*").alias("pairs"), F.sum("pair.amounts").alias("actual"), F.sum("pair.forecast").alias("forecast"))
    error = F.col("forecast") - F.col("actual")
    return sums.withColumns({"absolute_error": F.abs(error),
                             "relative_error": F.when(F.col("actual") != 0, F.try_divide(error, F.col("actual")))})


def backtest_curves(subs: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                    cutoffs: Sequence[dt.date]) -> DataFrame:
    """The distinct curves each cut-off's run would publish, keyed by ``cut_off``, one row per curve."""
    g = periodicity(g)
    pred = backtest_forecasts(subs, priors, g, cutoffs)
    return rp.distinct_curves(rp.final_curves(pred, g, by=[CUTOFF]), g, by=[CUTOFF])


def history_replay(spark: SparkSession, subs: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                   cutoffs: Sequence[dt.date], root: str) -> DataFrame:
    """Publish each cut-off's curves in date order into one current table and history.

    All cut-offs' curves are computed in one plan and stored by cut-off; then each
    run reads its own and publishes in turn (history first, then the current table), so the
    published state ends as the newest run's curves and the history holds
    every distinct published row.
    """
    g = periodicity(g)
    curves = write_report(backtest_curves(subs, priors, g, cutoffs), run_dir(spark, "replayed-curves"), partition_by=CUTOFF)
    for cut in sorted(cutoffs):
        run = rp.weighted_curves(curves.where(F.col(CUTOFF) == F.lit(cut)).drop(CUTOFF), g)
        pb.publish_snapshot(spark, run, root, cut.isoformat(), g.joined_col)
    return pb.read_history(spark, root, g.joined_col)


def flat_predictions(pred: DataFrame, g: Periodicity | str) -> DataFrame:
    """Per-subscription forecasts in the flat layout: ``<unit>NN`` amounts then ``rateNNfinal``."""
    g = periodicity(g)
    amounts = [F.expr(f"forecast[{i}]").alias(c) for i, c in enumerate(g.period_cols())]
    rates = [F.expr(f"final_rates[{i - 2}]").alias(f"rate{i:02d}final") for i in range(2, g.horizon + 1)]
    return pred.select("tracking_id", *amounts, *rates)


def flat_curves(finals: DataFrame, g: Periodicity | str) -> DataFrame:
    """Final curves with one ``rateNNfinal`` column per period, for delimited text."""
    g = periodicity(g)
    rates = [F.expr(f"rates[{i - 2}]").alias(f"rate{i:02d}final") for i in range(2, g.horizon + 1)]
    keep = [c for c in finals.columns if c not in ("rates", "lifetime", "order_key")]
    return finals.select(*keep, *rates, "lifetime")


def train_and_save(rows: DataFrame, g: Periodicity | str, cutoff: dt.date, root: str) -> DataFrame:
    """Train on a run's rows, save the model and a report of rows that break the input rules; returns the saved model."""
    g = periodicity(g)
    models = f"{root}/models/cutoff={cutoff.isoformat()}"
    write_report(validate_subscriptions(rows, g), f"{root}/{g.unit}/validation")
    save_model(tr.train(rows, g), models, g)
    return load_model(rows.sparkSession, models, g)


def score_and_report(window: DataFrame, model: DataFrame, priors: DataFrame | None, costs: DataFrame,
                     g: Periodicity | str, root: str) -> tuple[DataFrame, DataFrame]:
    """Forecast a scoring window and write every report under ``root``; returns the forecasts and final curves.

    Forecasts are stored once, and each report reads only the columns it needs.
    """
    g = periodicity(g)
    write_report(sc.conflicting_ids(window), f"{root}/rejected_ids")
    pred = write_report(sc.predict(window, model, priors, g), f"{root}/forecasts")
    write_report(flat_predictions(pred, g), f"{root}/predictions", sep=";")
    finals = write_report(rp.final_curves(pred, g), f"{root}/final_curve_arrays")
    write_report(flat_curves(finals, g), f"{root}/final_curves", sep=";")
    write_report(rp.period_forecast(pred, g), f"{root}/period_forecast", sep=",")
    cube = rp.payout_fallback(rp.ltv_cube(pred, g), rp.payout_by_level(costs))
    write_report(rp.format_cube(cube, g), f"{root}/cube", sep=",")
    return pred, finals


def run_once(subs: DataFrame, priors: DataFrame | None, costs: DataFrame, g: Periodicity | str, cutoff: dt.date, root: str) -> DataFrame:
    """Train, score, report and publish for one periodicity and cut-off; returns the forecasts."""
    g = periodicity(g)
    model = train_and_save(training_rows(subs, cutoff), g, cutoff, root)
    pred, finals = score_and_report(window_rows(subs, cutoff), model, priors, costs, g, f"{root}/{g.unit}")
    weighted = rp.weighted_curves(rp.distinct_curves(finals, g), g)
    pb.publish_snapshot(subs.sparkSession, weighted, f"{root}/published/{g.unit}", cutoff.isoformat(), g.joined_col)
    return pred


def ledger_run(signups: DataFrame, billings: DataFrame, priors: dict[str, DataFrame], costs: DataFrame,
               cutoff: dt.date, root: str) -> DataFrame:
    """A full run of both periodicities from the raw ledger, using only what was known at the cut-off.

    Each periodicity's revenue series is built once and staged as the run's extract;
    training, scoring, reports and publishing read that. ``priors`` are by periodicity.
    Returns first payment, lifetime value and lifetime of every scored subscription.
    """
    known_signups, known_bills = known_at(signups, billings, cutoff)
    scored = []
    for unit in ("week", "month"):
        series = write_report(ledger_series(known_signups, known_bills, unit), f"{root}/{unit}/extract")
        pred = run_once(series, priors.get(unit), costs, unit, cutoff, root)
        scored.append(pred.select("tracking_id", F.lit(unit).alias("periodicity"), "first_amount", "ltv", "lifetime"))
    return scored[0].unionByName(scored[1])


def corrected_rerun(signups: DataFrame, billings: DataFrame, priors: DataFrame | None, cutoff: dt.date, root: str) -> DataFrame:
    """Publish a past cut-off's weekly curves again with the bills that arrived late, and compare.

    The first run uses the bills received by the end of the cut-off day, the second all
    bills charged by then. Returns every curve point that either run published, with both
    rates. The current table ends with the second run's curves, the history has both.
    """
    g, spark = periodicity("week"), signups.sparkSession
    known_signups, known_bills = known_at(signups, billings, cutoff)
    charged = billings.where(F.to_date("billed_at") <= F.lit(cutoff))
    published = []
    for bills in (known_bills, charged):
        series = write_report(ledger_series(known_signups, bills, g), f"{root}/extract")
        pred = sc.predict(window_rows(series, cutoff), tr.train_curves(series, g), priors, g)
        pb.publish_snapshot(spark, rp.weighted_curves(rp.distinct_curves(rp.final_curves(pred, g), g), g), root, cutoff.isoformat())
        published.append(pb.read_current(spark, root).select(*pb.curve_key(), *[
            (F.col("rates") if len(published) == place else F.lit(None).cast("double")).alias(name) for place, name in enumerate(("old_rate", "new_rate"))]))
    return published[0].unionByName(published[1]).groupBy(*pb.curve_key()).agg(F.max("old_rate").alias("old_rate"), F.max("new_rate").alias("new_rate"))


def refresh(spark: SparkSession, subs: DataFrame, priors: DataFrame | None, costs: DataFrame,
            g: Periodicity | str, cutoff: dt.date, root: str) -> DataFrame:
    """One full run for a cut-off; returns the published current curve table.

    Writes the model and all reports under ``root``, then publishes the weighted
    curves (history before the current table) and appends the cost rows.
    Re-running with the same inputs, also after a stop, leaves the same
    published tables.
    """
    g = periodicity(g)
    run_once(subs, priors, costs, g, cutoff, root)
    pb.publish_costs(spark, costs, f"{root}/published/costs")
    return pb.read_current(spark, f"{root}/published/{g.unit}", g.joined_col)
