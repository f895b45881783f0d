"""Shared inputs of the runnable queries: table loading and run-date windows.

The query functions in :mod:`ltvcurves.plans` take ``(spark, data_dir)``
where ``data_dir`` holds one Parquet file per table (``weekly_subs``,
``monthly_subs``, ``region_priors``, ``payout_costs``, ``join_counts``,
``signups``, ``billings``, ``curve_loads``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Periodicity, periodicity
from ..functions.periods import run_cutoff, scoring_window
from ..sources.files import read_priors, read_subscriptions, read_table

# Day the extracts were taken; a run on this day uses joins up to the Sunday before.
DEFAULT_RUN_DATE = "2022-01-02"

SUBSCRIPTION_TABLES = {"week": "weekly_subs", "month": "monthly_subs"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def subscriptions(spark: SparkSession, data_dir: str, g: Periodicity | str, whole_rows: bool = False) -> DataFrame:
    g = periodicity(g)
    return read_subscriptions(spark, f"{data_dir.rstrip('/')}/{SUBSCRIPTION_TABLES[g.unit]}.parquet", g, whole_rows)


def priors(spark: SparkSession, data_dir: str, g: Periodicity | str) -> DataFrame:
    return read_priors(spark, f"{data_dir.rstrip('/')}/region_priors.parquet", g)


def cutoff_of(run_date: str | dt.date = DEFAULT_RUN_DATE) -> dt.date:
    return run_cutoff(run_date)


def training_rows(subs: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows joined on or before the cut-off; rows without a join date are in no set."""
    return subs.where(F.col("joined_date") <= F.lit(cutoff))


def window_rows(subs: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows joined in the four weeks ending at the cut-off."""
    start, end = scoring_window(cutoff)
    return subs.where(F.col("joined_date").between(F.lit(start), F.lit(end)))
