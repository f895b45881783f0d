"""Jobs on the raw billing ledger against runs made the plain way."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from ltvcurves.config import MONTH, WEEK
from ltvcurves.operators import scoring as sc
from ltvcurves.operators import training as tr
from ltvcurves.operators.prepare import known_at, ledger_series
from ltvcurves.plans import common, pipeline_queries
from ltvcurves.plans.incremental import update_models
from ltvcurves.streaming import billing_stream as bs

CUTOFF = dt.date(2021, 12, 26)


@pytest.fixture(scope="module")
def ledger(spark):
    folder = data_dir("sf0.001")
    return common.table(spark, folder, "signups"), common.table(spark, folder, "billings")


def test_incremental_models_equal_full_training(spark, ledger, scratch_dir):
    got = pipeline_queries.incremental_training(spark, data_dir("sf0.001"), weeks=1, output=scratch_dir)
    again = update_models(*ledger, CUTOFF, scratch_dir)
    plain = [tr.train(ledger_series(*known_at(*ledger, CUTOFF), g), g).select(F.lit(g.unit).alias("periodicity"), "*").toPandas() for g in (WEEK, MONTH)]
    assert_same(got, pd.concat(plain))
    assert_same(again, pd.concat(plain))


def test_variants_equal_single_runs(spark, ledger):
    folder = data_dir("sf0.001")
    got = pipeline_queries.model_selection(spark, folder, weeks=7).toPandas().set_index(["cut_off", "variant"])
    assert len(got) == 8
    outcomes = {r["tracking_id"]: r["amounts"] for r in ledger_series(*ledger, WEEK).select("tracking_id", "amounts").collect()}
    cutoff = CUTOFF - dt.timedelta(days=28)
    series = ledger_series(*known_at(*ledger, cutoff), WEEK).cache()
    shifted = series.withColumn("amounts", tr.shift_late_bills("amounts", 52))
    for variant, model in (("damped", tr.damp_small_cohorts(tr.train(series, WEEK))), ("late_bill", tr.train(shifted, WEEK))):
        pred = sc.predict(common.window_rows(series, cutoff), model, common.priors(spark, folder, WEEK), WEEK)
        pairs = []
        for r in pred.select("tracking_id", "joined_date", "forecast").collect():
            monday = r["joined_date"] - dt.timedelta(days=r["joined_date"].weekday())
            pairs += [(outcomes[r["tracking_id"]][p - 1], r["forecast"][p - 1]) for p in range(2, 53)
                      if monday + dt.timedelta(days=7 * p - 1) <= dt.date(2022, 1, 2)]
        actual, forecast = map(sum, zip(*pairs, strict=True))
        rmse = (sum((a - f) ** 2 for a, f in pairs) / len(pairs)) ** 0.5
        assert got.loc[(cutoff, variant), ["pairs", "actual", "forecast", "ratio", "rmse"]].tolist() == pytest.approx(
            [len(pairs), actual, forecast, forecast / actual, rmse])


def test_campaign_values_survive_stops_in_any_order(spark, ledger, scratch_dir):
    # Made-up curves: every subscriber is worth three first payments.
    signups, billings = ledger
    subscribers = signups.where("periodicity = 'week'").selectExpr(
        "tracking_id", "to_date(joined_at) AS joined_date", "country", "network_operator", "advertiser", "3.0D AS factor")
    subscribers.write.parquet(f"{scratch_dir}/subscribers")
    subscribers = spark.read.parquet(f"{scratch_dir}/subscribers")
    results = []
    for run, order in (("a", (0, 1, 2)), ("b", (2, 0, 1))):
        for part in order:
            billings.where(f"pmod(hash(received_at), 3) = {part}").write.mode("append").parquet(f"{scratch_dir}/{run}/bills")
            bs.run_campaign_value(bs.read_billing_stream(spark, f"{scratch_dir}/{run}/bills"), subscribers, f"{scratch_dir}/{run}/updates", f"{scratch_dir}/{run}/state")
        results.append(bs.current_values(spark, f"{scratch_dir}/{run}/updates", ["country", "network_operator", "advertiser"]).toPandas())
    assert_same(spark.createDataFrame(results[0]), results[1])
    assert results[0]["ltv"].sum() == pytest.approx(3 * results[0]["first_revenue"].sum())
    bills = billings.dropDuplicates(["billing_id"]).join(subscribers, "tracking_id").where("date_trunc('week', joined_date) = date_trunc('week', billed_at)")
    assert results[0]["subscriptions"].sum() == bills.select("tracking_id").distinct().count()
