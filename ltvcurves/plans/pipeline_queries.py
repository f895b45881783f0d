"""Runnable end-to-end queries: refreshes, backtests and the history replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import MONTH, WEEK, Periodicity
from ..functions.periods import as_date, backtest_cutoffs
from ..session import run_dir
from . import jobs
from .common import DEFAULT_RUN_DATE, cutoff_of, priors, subscriptions, table
from .incremental import update_models
from .report_queries import costs
from .selection import compare_variants

# Default backtest span: 51 weeks back from the cut-off of the default run.
BACKTEST_TOP_DAY = "2021-12-26"
BACKTEST_WEEKS = 51


def _refresh(spark: SparkSession, data_dir: str, g: Periodicity, run_date, output) -> DataFrame:
    root = output or run_dir(spark, "refresh")
    return jobs.refresh(spark, subscriptions(spark, data_dir, g), priors(spark, data_dir, g),
                        costs(spark, data_dir), g, cutoff_of(run_date), root)


def weekly_refresh(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                   output: str | None = None) -> DataFrame:
    """One weekly run end to end; returns the published current weekly curves."""
    return _refresh(spark, data_dir, WEEK, run_date, output)


def monthly_refresh(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                    output: str | None = None) -> DataFrame:
    """One monthly run end to end; returns the published current monthly curves."""
    return _refresh(spark, data_dir, MONTH, run_date, output)


def ledger_ltv_run(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None) -> DataFrame:
    """One run from sign-ups and the raw billing ledger to lifetime values and published curves, for both periodicities."""
    return jobs.ledger_run(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"),
                           {g.unit: priors(spark, data_dir, g) for g in (WEEK, MONTH)}, costs(spark, data_dir),
                           cutoff_of(run_date), output or run_dir(spark, "ledger-run"))


def corrected_rerun(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None) -> DataFrame:
    """How each weekly curve of a past cut-off changes once late bills have arrived."""
    return jobs.corrected_rerun(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"), priors(spark, data_dir, WEEK),
                                cutoff_of(run_date), output or run_dir(spark, "corrected-rerun"))


def incremental_training(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, weeks: int = 4, output: str | None = None) -> DataFrame:
    """Weekly and monthly models brought up to date once a week from what arrived since."""
    root, last = output or run_dir(spark, "incremental"), cutoff_of(run_date)
    for back in range(weeks, -1, -1):
        models = update_models(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"), last - dt.timedelta(weeks=back), root)
    return models


def model_selection(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY, weeks: int = BACKTEST_WEEKS,
                    observed_until: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Forecast errors of four ways of learning weekly curves, at past cut-offs of the billing ledger."""
    return compare_variants(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"), priors(spark, data_dir, WEEK),
                            backtest_cutoffs(top_day, weeks), as_date(observed_until))


def weekly_backtest(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY, weeks: int = BACKTEST_WEEKS,
                    output: str | None = None) -> DataFrame:
    """Forecast revenue per cut-off, weekly cohort cell and week, cut-offs 28 days apart."""
    return jobs.backtest(subscriptions(spark, data_dir, WEEK), priors(spark, data_dir, WEEK), WEEK,
                         top_day, weeks, output or run_dir(spark, "backtest"))


def monthly_backtest(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY, weeks: int = BACKTEST_WEEKS,
                     output: str | None = None) -> DataFrame:
    """Forecast revenue per cut-off, monthly cohort cell and month, cut-offs 28 days apart."""
    return jobs.backtest(subscriptions(spark, data_dir, MONTH), priors(spark, data_dir, MONTH), MONTH,
                         top_day, weeks, output or run_dir(spark, "backtest"))


def backtest_accuracy(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY,
                      weeks: int = BACKTEST_WEEKS) -> DataFrame:
    """Each weekly backtest cut-off's forecasts against the revenue observed later, per country."""
    cutoffs = backtest_cutoffs(top_day, weeks)
    pred = jobs.backtest_forecasts(subscriptions(spark, data_dir, WEEK), priors(spark, data_dir, WEEK),
                                   WEEK, cutoffs)
    return jobs.backtest_accuracy(pred, WEEK)


def backtest_error_by_period(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY,
                             weeks: int = BACKTEST_WEEKS) -> DataFrame:
    """Each weekly backtest cut-off's forecasts against the revenue observed later, per week of the horizon."""
    pred = jobs.backtest_forecasts(subscriptions(spark, data_dir, WEEK), priors(spark, data_dir, WEEK),
                                   WEEK, backtest_cutoffs(top_day, weeks))
    return jobs.backtest_error_by_period(pred, WEEK)


def history_replay(spark: SparkSession, data_dir: str, top_day=BACKTEST_TOP_DAY, weeks: int = BACKTEST_WEEKS,
                   output: str | None = None) -> DataFrame:
    """Weekly refreshes replayed over the backtest cut-offs; returns the resulting history."""
    root = output or run_dir(spark, "history-replay")
    return jobs.history_replay(spark, subscriptions(spark, data_dir, WEEK), priors(spark, data_dir, WEEK), WEEK,
                               backtest_cutoffs(top_day, weeks), root)
