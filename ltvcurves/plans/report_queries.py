"""Runnable report queries over a weekly scoring run: curves, cube, payouts, pMax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CELL_DIMS, CURVE_DIMS, WEEK, Periodicity, periodicity
from ..operators import economics as ec
from ..operators import reports as rp
from ..operators.joins import stored_lookup
from ..session import run_dir
from ..sources.files import read_costs, write_levels, write_report
from .common import DEFAULT_RUN_DATE, table
from .scoring_queries import forecasts


def costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_costs(spark, f"{data_dir.rstrip('/')}/payout_costs.parquet")


def final_curves(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One forecast curve per distinct eight-dimension cell of scored weekly subscriptions."""
    g = WEEK
    return rp.final_curves(forecasts(spark, data_dir, g, run_date), g).select(
        g.joined_col, *CURVE_DIMS, "rates", "lifetime")


def _distinct(spark, data_dir, g: Periodicity, run_date) -> DataFrame:
    return rp.distinct_curves(rp.final_curves(forecasts(spark, data_dir, g, run_date), g), g)


def distinct_curves(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Final curves alive in week 2, one per six-dimension cell."""
    g = WEEK
    return _distinct(spark, data_dir, g, run_date).select(g.joined_col, *CELL_DIMS, "rates")


def curves_for_publishing(spark: SparkSession, data_dir: str, g: Periodicity | str,
                          run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The long weighted curves of one run and periodicity."""
    g = periodicity(g)
    return rp.weighted_curves(_distinct(spark, data_dir, g, run_date), g)


def weighted_curves(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publishable long weekly curves with the running expected lifetime."""
    return curves_for_publishing(spark, data_dir, WEEK, run_date)


def latest_curves(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per country and operator, the curve of the newest published cohort."""
    g = WEEK
    return rp.latest_curves(_distinct(spark, data_dir, g, run_date), g)


def period_forecast(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Summed weekly forecast per cohort cell and week."""
    g = WEEK
    return rp.period_forecast(forecasts(spark, data_dir, g, run_date), g)


def ltv_cube(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Total forecast LTV and subscriber count per weekly cohort cell."""
    return rp.ltv_cube(forecasts(spark, data_dir, WEEK, run_date), WEEK)


def approx_cube_volume(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The LTV cube with a sketch-based subscriber count per cell."""
    return rp.approx_ltv_cube(forecasts(spark, data_dir, WEEK, run_date), WEEK)


def payout_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payout of the raw cost rows at each of the three fallback keys."""
    return rp.payout_by_level(costs(spark, data_dir))


def _cube_payouts(spark, data_dir, run_date) -> DataFrame:
    cube = rp.ltv_cube(forecasts(spark, data_dir, WEEK, run_date), WEEK)
    return rp.payout_fallback(cube, rp.payout_by_level(costs(spark, data_dir)))


def payout_fallback(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every cube cell with the payout of its most specific cost key, and which key matched."""
    g = WEEK
    return _cube_payouts(spark, data_dir, run_date).select(
        g.joined_col, *CELL_DIMS, "model_version", "payout", "matched")


def cube_with_payout(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                     output: str | None = None) -> DataFrame:
    """The consolidated cube in published column order, written as comma-separated text with a header."""
    cube = rp.format_cube(_cube_payouts(spark, data_dir, run_date), WEEK)
    return write_report(cube, output or run_dir(spark, "cube"), sep=",")


def payout_coverage(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Share of forecast value priced at each payout fallback level per join week."""
    return rp.payout_coverage(_cube_payouts(spark, data_dir, run_date), WEEK)


def _pmax_cube(spark, data_dir, run_date) -> DataFrame:
    return _cube_payouts(spark, data_dir, run_date).withColumn(
        "payout", F.coalesce(F.col("payout"), F.lit(0.0)))


def cascade_rollup(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The cube rolled up from five keys to two, payouts averaged level by level."""
    return ec.cascade_rollup(_pmax_cube(spark, data_dir, run_date))


def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up totals at each pMax level."""
    return ec.join_totals(table(spark, data_dir, "join_counts"))


def pmax_report(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                output: str | None = None) -> DataFrame:
    """LTV and acquisition-cost ceilings at four nested levels, written one folder per level."""
    out = ec.pmax_report(_pmax_cube(spark, data_dir, run_date), table(spark, data_dir, "join_counts"))
    return write_levels(out, output or run_dir(spark, "pmax"))


def campaign_payback(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weeks until each campaign's subscribers have brought in the most that acquiring them may cost."""
    pred = stored_lookup(forecasts(spark, data_dir, WEEK, run_date))
    cube = rp.payout_fallback(rp.ltv_cube(pred, WEEK), rp.payout_by_level(costs(spark, data_dir))).fillna(0.0, ["payout"])
    return ec.campaign_payback(ec.pmax_report(cube, table(spark, data_dir, "join_counts")), rp.period_forecast(pred, WEEK))
