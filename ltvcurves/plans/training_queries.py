"""Runnable training queries: the model and each intermediate table behind it.

Every function takes ``(spark, data_dir)`` plus optional run parameters and
returns a DataFrame. Training uses the rows joined on or before the run's
cut-off (the last Sunday before the run date), repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LEVEL_KEYS, MONTH, WEEK, Periodicity, periodicity
from ..operators import training as tr
from ..session import run_dir
from ..sources.files import write_levels
from .common import DEFAULT_RUN_DATE, cutoff_of, subscriptions, training_rows
from .jobs import train_and_save

KEYS = list(LEVEL_KEYS)


def _train_rows(spark: SparkSession, data_dir: str, g: Periodicity, run_date) -> DataFrame:
    return training_rows(subscriptions(spark, data_dir, g), cutoff_of(run_date))


def _cohorts(spark, data_dir, g, run_date) -> DataFrame:
    return tr.cohort_stats(_train_rows(spark, data_dir, g, run_date), g)


def _aged(spark, data_dir, g, run_date, method="chain") -> DataFrame:
    return tr.aged_cohorts(_cohorts(spark, data_dir, g, run_date), g, method=method)


def _per_period(df: DataFrame, g: Periodicity, array_col: str, name: str) -> DataFrame:
    """One row per cohort and period 1..N from a per-period array."""
    return df.select("level", *KEYS, g.joined_col,
                     F.posexplode_outer(array_col).alias("i", name)).select(
        "level", *KEYS, g.joined_col, (F.col("i") + 1).cast("int").alias("period"), name)


def cohort_stats(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Size and mean revenue of every weekly cohort and period at the three levels."""
    g = WEEK
    c = _cohorts(spark, data_dir, g, run_date)
    return c.select("level", *KEYS, g.joined_col, F.col("n").alias("cohort_size"),
                    F.posexplode_outer("means").alias("i", "mean_amount")).select(
        "level", *KEYS, g.joined_col, (F.col("i") + 1).cast("int").alias("period"),
        "cohort_size", "mean_amount")


def level_stats(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Newest cohort week and mean first-week revenue of each level."""
    g = WEEK
    return tr.level_stats(_cohorts(spark, data_dir, g, run_date), g).select(
        "level", F.col("newest").alias("newest_week"), "mean_first")


def cohort_age(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Age in weeks of every weekly cohort, counted back from its level's newest cohort."""
    g = WEEK
    return _aged(spark, data_dir, g, run_date).select("level", *KEYS, g.joined_col, "age")


def first_period_imputation(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Week-1 mean per cohort after replacing a zero mean by the level-wide mean."""
    g = WEEK
    return _aged(spark, data_dir, g, run_date).select(
        "level", *KEYS, g.joined_col, F.col("first_mean").alias("mean_first"), "imputed")


def retention_ratio(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Week-over-week ratio of each cohort's mean revenue."""
    g = WEEK
    a = _aged(spark, data_dir, g, run_date)
    return _per_period(a.withColumn("ratios", tr.retention_ratios("adjusted", g.horizon)), g, "ratios", "ratio")


def survival_chain(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Cumulative revenue survival of every weekly cohort, broken after a missing or zero step."""
    g = WEEK
    return _per_period(_aged(spark, data_dir, g, run_date), g, "survival", "survival")


def direct_survival(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Mean revenue of each week over the week-1 mean, with no break rule."""
    g = WEEK
    return _per_period(_aged(spark, data_dir, g, run_date, "direct"), g, "survival", "survival")


def eligible_cohorts(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The (cohort, period) pairs allowed to feed a curve under the recency rule."""
    g = WEEK
    a = _aged(spark, data_dir, g, run_date)
    x = a.select("level", *KEYS, g.joined_col, "age",
                 F.explode_outer(F.sequence(F.lit(2), F.lit(g.horizon))).alias("period"))
    return x.where(tr.eligible(F.col("age"), F.col("period"), g)).select(
        "level", *KEYS, g.joined_col, "period")


def level_curve_candidates(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rate and weight of every key and period, before dropping keys absent at the first period."""
    g = WEEK
    return tr.level_curve_candidates(_aged(spark, data_dir, g, run_date), g)


def train_model(spark: SparkSession, data_dir: str, g: Periodicity | str,
                run_date=DEFAULT_RUN_DATE, method: str = "chain") -> DataFrame:
    """The long model of one periodicity for a run date."""
    g = periodicity(g)
    return tr.train(_train_rows(spark, data_dir, g, run_date), g, method=method)


def _train_job(spark: SparkSession, data_dir: str, g: Periodicity, run_date, output: str | None) -> DataFrame:
    return train_and_save(_train_rows(spark, data_dir, g, run_date), g, cutoff_of(run_date), output or run_dir(spark, "train"))


def weekly_train_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None) -> DataFrame:
    """Weekly retention curves and weights per country, +operator, +advertiser, saved with a validation report."""
    return _train_job(spark, data_dir, WEEK, run_date, output)


def monthly_train_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None) -> DataFrame:
    """Monthly retention curves and weights at the three cohort levels, saved with a validation report."""
    return _train_job(spark, data_dir, MONTH, run_date, output)


def monthly_model_wide(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       output: str | None = None) -> DataFrame:
    """The monthly model in its wide stored layout, written one folder per level."""
    wide = tr.model_wide(train_model(spark, data_dir, MONTH, run_date), MONTH)
    return write_levels(wide, output or run_dir(spark, "model-wide"))


def late_bill_model(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly model trained after moving paid weeks to the front of each row."""
    g = WEEK
    rows = _train_rows(spark, data_dir, g, run_date)
    rows = rows.withColumn("amounts", tr.shift_late_bills("amounts", g.horizon))
    return tr.train(rows, g)


def direct_survival_model(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly model whose cohort survival has no break after a zero week."""
    return train_model(spark, data_dir, WEEK, run_date, method="direct")


def damp_small_cohorts(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       share: float = 0.1, factor: float = 100.0) -> DataFrame:
    """Weekly model with the weight of small operator and advertiser keys cut."""
    return tr.damp_small_cohorts(train_model(spark, data_dir, WEEK, run_date), share, factor)


def shift_late_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly row with its paid weeks moved to the front, zeros after."""
    g = WEEK
    subs = subscriptions(spark, data_dir, g)
    return subs.select("tracking_id", g.joined_col, tr.shift_late_bills("amounts", g.horizon).alias("amounts"))
