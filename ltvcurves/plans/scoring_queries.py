"""Runnable scoring queries: forecasts of the subscriptions joined in a run's window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import MODEL_VERSION, MONTH, SOURCE_DIMS, SUBSCRIPTION_DIMS, WEEK, Periodicity, periodicity
from ..operators import outlook, ranges
from ..operators import scoring as sc
from ..operators import training as tr
from ..operators.joins import stored_lookup
from ..session import run_dir
from ..sources.files import load_model, read_costs, write_report
from .common import DEFAULT_RUN_DATE, cutoff_of, priors, subscriptions, training_rows, window_rows
from .jobs import flat_predictions, score_and_report, train_and_save


def scored_window(spark: SparkSession, data_dir: str, g: Periodicity, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return window_rows(subscriptions(spark, data_dir, g), cutoff_of(run_date))


def model_for(spark: SparkSession, data_dir: str, g: Periodicity, run_date=DEFAULT_RUN_DATE,
              model_path: str | None = None) -> DataFrame:
    """The model saved under ``model_path``, or else one trained for the run date."""
    if model_path:
        return load_model(spark, model_path, g)
    return tr.train_curves(training_rows(subscriptions(spark, data_dir, g), cutoff_of(run_date)), g)


def forecasts(spark: SparkSession, data_dir: str, g: Periodicity | str, run_date=DEFAULT_RUN_DATE,
              model_path: str | None = None) -> DataFrame:
    """Every scored subscription with its dimensions, forecast, final rates, LTV and lifetime."""
    g = periodicity(g)
    return sc.predict(scored_window(spark, data_dir, g, run_date), model_for(spark, data_dir, g, run_date, model_path),
                      priors(spark, data_dir, g), g)


_JOB_COLUMNS = ["tracking_id", "first_amount", "forecast", "ltv", "lifetime"]


def _scoring_job(spark: SparkSession, data_dir: str, g: Periodicity, run_date, output: str | None,
                 model_path: str | None) -> DataFrame:
    pred, _ = score_and_report(scored_window(spark, data_dir, g, run_date), model_for(spark, data_dir, g, run_date, model_path),
                               priors(spark, data_dir, g), read_costs(spark, f"{data_dir.rstrip('/')}/payout_costs.parquet"),
                               g, f"{output or run_dir(spark, 'scoring')}/{g.unit}/cutoff={cutoff_of(run_date).isoformat()}")
    return pred.select(*_JOB_COLUMNS)


def weekly_scoring_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None,
                       model_path: str | None = None) -> DataFrame:
    """52-week forecasts of the weekly subscriptions joined in the four weeks to the cut-off, with all reports written."""
    return _scoring_job(spark, data_dir, WEEK, run_date, output, model_path)


def monthly_scoring_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, output: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """12-month forecasts of the monthly subscriptions joined in the four weeks to the cut-off, with all reports written."""
    return _scoring_job(spark, data_dir, MONTH, run_date, output, model_path)


def saved_model_scoring(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, trained_on="2021-12-05",
                        output: str | None = None) -> DataFrame:
    """Forecasts of the newest sign-ups from models that a run four weeks earlier trained and saved."""
    root, cutoff = output or run_dir(spark, "saved-model"), cutoff_of(trained_on)
    scored = []
    for g in (WEEK, MONTH):
        train_and_save(training_rows(subscriptions(spark, data_dir, g), cutoff), g, cutoff, root)
        pred = forecasts(spark, data_dir, g, run_date, f"{root}/models/cutoff={cutoff.isoformat()}").select(*_JOB_COLUMNS)
        scored.append(write_report(pred, f"{root}/{g.unit}/predictions").select(F.lit(g.unit).alias("periodicity"), *_JOB_COLUMNS))
    return scored[0].unionByName(scored[1])


def curve_matches(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Which curve sources apply to each scored weekly subscription."""
    return forecasts(spark, data_dir, WEEK, run_date).select(
        "tracking_id", F.col("has_0").alias("prior"), F.col("has_1").alias("level1"),
        F.col("has_2").alias("level2"), F.col("has_3").alias("level3"))


def level_contributions(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """First payment x rate x weight per scored subscription, source and week, before blending."""
    g = WEEK
    window = scored_window(spark, data_dir, g, run_date)
    scored = sc.unique_rows(window)
    combos = window.select(*SOURCE_DIMS).distinct()
    sources = stored_lookup(sc.curve_sources(combos, model_for(spark, data_dir, g, run_date),
                                              priors(spark, data_dir, g), g))
    return sc.level_contributions(scored, sources, g)


def blended_rates(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Blended weekly rate per distinct dimension combination among scored subscriptions."""
    g = WEEK
    scored = sc.unique_rows(scored_window(spark, data_dir, g, run_date))
    b = sc.blended_curves(scored, model_for(spark, data_dir, g, run_date), priors(spark, data_dir, g), g)
    x = b.select(*SOURCE_DIMS, F.posexplode_outer(F.arrays_zip("rates", "total_weights")).alias("i", "z"))
    return x.select(*SOURCE_DIMS, (F.col("i") + 2).cast("int").alias("period"),
                    F.col("z.rates").alias("rate"), F.col("z.total_weights").alias("total_weight"))


def unforecastable_rows(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Scored weekly subscriptions whose forecast is only their first payment, with the reason."""
    f = forecasts(spark, data_dir, WEEK, run_date)
    first = F.col("amounts")[0]
    reason = (F.when(first.isNull() | (first == 0), F.lit("no_first_payment"))
              .when(~(F.col("has_0") | F.col("has_1") | F.col("has_2") | F.col("has_3")), F.lit("no_source")))
    return f.select("tracking_id", reason.alias("reason"), "ltv").where(F.col("reason").isNotNull())


def country_ltv_recent(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Twelve-month forecast LTV by country of the monthly subscriptions joined in the last four weeks."""
    f = forecasts(spark, data_dir, MONTH, run_date)
    return f.groupBy("country").agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("ltv").alias("total_ltv"))


def prior_weight_sensitivity(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                             factors: tuple[float, ...] = (0.0, 0.5, 1.0, 2.0, 10.0)) -> DataFrame:
    """Forecast LTV per country when the weight of the regional prior is scaled, against its value unscaled."""
    g = WEEK
    window, model = scored_window(spark, data_dir, g, run_date), sc.level_curves(model_for(spark, data_dir, g, run_date), g)
    prior = priors(spark, data_dir, g)
    totals = [
        sc.predict(window, model, prior.withColumn("weight", F.col("weight") * factor), g)
        .groupBy("country").agg(F.count("*").alias("subscriptions"), F.sum("ltv").alias("total_ltv"))
        .select(F.lit(factor).alias("factor"), "country", "subscriptions", "total_ltv") for factor in factors]
    x = reduce(DataFrame.unionByName, totals)
    unscaled = F.max(F.when(F.col("factor") == 1.0, F.col("total_ltv"))).over(Window.partitionBy("country"))
    return x.withColumn("ratio", F.when(unscaled != 0, F.col("total_ltv") / unscaled))


def revenue_outlook(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Revenue that all existing subscriptions are forecast to bring in each coming month, per country."""
    parts = [outlook.revenue_outlook(training_rows(subscriptions(spark, data_dir, g), cutoff_of(run_date)), model_for(spark, data_dir, g, run_date),
                                     priors(spark, data_dir, g), g, cutoff_of(run_date)) for g in (WEEK, MONTH)]
    return parts[0].unionByName(parts[1])


def forecast_ranges(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, replicas: int = ranges.REPLICAS,
                    draws: ranges.Draws = ranges.poisson_draws) -> DataFrame:
    """Each country's forecast lifetime value with a range, wide where few subscriptions stand behind the curves."""
    training = training_rows(subscriptions(spark, data_dir, WEEK), cutoff_of(run_date))
    return ranges.forecast_ranges(training, scored_window(spark, data_dir, WEEK, run_date), forecasts(spark, data_dir, WEEK, run_date),
                                  priors(spark, data_dir, WEEK), WEEK, replicas=replicas, draws=draws)


def monthly_prediction_export(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                              output: str | None = None) -> DataFrame:
    """Monthly forecasts in the flat layout, written as semicolon-separated text with a header."""
    flat = flat_predictions(forecasts(spark, data_dir, MONTH, run_date), MONTH)
    return write_report(flat, output or run_dir(spark, "predictions"), sep=";")


def forecast_long(f: DataFrame, g: Periodicity | str, model_version: str = MODEL_VERSION) -> DataFrame:
    """One row per scored subscription and period with its dimensions and the model version."""
    g = periodicity(g)
    dims = [g.joined_col, *SUBSCRIPTION_DIMS]
    x = f.select("tracking_id", *dims, F.posexplode_outer("forecast").alias("i", "amount"))
    return x.select("tracking_id", *dims, (F.col("i") + 1).cast("int").alias("period"), "amount",
                    F.lit(model_version).alias("model_version"))


def subscription_forecast_long(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly forecasts in long form, one row per scored subscription and week."""
    return forecast_long(forecasts(spark, data_dir, WEEK, run_date), WEEK)
