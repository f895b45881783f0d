"""Properties that must hold whatever the data: scaling, cut-off isolation, sketches, restarts, plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from ltvcurves.config import MONTH, WEEK
from ltvcurves.functions.periods import backtest_cutoffs, run_cutoff
from ltvcurves.operators import reports as rp
from ltvcurves.operators import scoring as sc
from ltvcurves.operators import training as tr
from ltvcurves.plans import common, jobs, report_queries, scoring_queries
from ltvcurves.sources.files import read_subscriptions
from ltvcurves.streaming import billing_stream as bs


def _monthly_inputs(spark, folder):
    subs = common.subscriptions(spark, folder, MONTH)
    return subs, common.priors(spark, folder, MONTH)


def test_scaling_revenue_scales_ltv_not_rates(spark):
    folder = data_dir("sf0.001")
    subs, priors = _monthly_inputs(spark, folder)
    cut = run_cutoff("2022-01-02")
    scaled = subs.withColumn("amounts", F.transform("amounts", lambda x: x * 3.0))

    def run(rows):
        model = tr.train(common.training_rows(rows, cut), MONTH)
        return sc.predict(common.window_rows(rows, cut), model, priors, MONTH).select(
            "tracking_id", "ltv", "final_rates")

    base = {r["tracking_id"]: r for r in run(subs).collect()}
    triple = {r["tracking_id"]: r for r in run(scaled).collect()}
    assert base.keys() == triple.keys() and base
    for k, r in base.items():
        assert triple[k]["ltv"] == pytest.approx(3 * r["ltv"], rel=1e-9, abs=1e-9)
        assert triple[k]["final_rates"] == pytest.approx(r["final_rates"], rel=1e-9, abs=1e-12)


def test_cube_total_equals_summed_ltv(spark):
    folder = data_dir("sf0.001")
    pred = scoring_queries.forecasts(spark, folder, WEEK)
    complete = rp.complete_cells(pred, WEEK)
    total = complete.agg(F.sum("ltv")).collect()[0][0]
    assert rp.ltv_cube(pred, WEEK).agg(F.sum("amount")).collect()[0][0] == pytest.approx(total)
    forecast_total = rp.period_forecast(pred, WEEK).agg(F.sum("prediction")).collect()[0][0]
    assert forecast_total == pytest.approx(total)


def test_backtest_cutoff_equals_single_run(spark):
    folder = data_dir("sf0.001")
    subs, priors = _monthly_inputs(spark, folder)
    cutoffs = backtest_cutoffs("2021-12-26", 11)
    bt = jobs.backtest(subs, priors, MONTH, "2021-12-26", 11)
    for cut in (cutoffs[0], cutoffs[-1]):
        model = tr.train(common.training_rows(subs, cut), MONTH)
        single = rp.period_forecast(sc.predict(common.window_rows(subs, cut), model, priors, MONTH), MONTH)
        assert_same(bt.where(F.col("cut_off") == F.lit(cut)).drop("cut_off"), single.drop("model_version").toPandas())


def test_backtest_ignores_rows_after_cutoff(spark):
    folder = data_dir("sf0.001")
    subs, priors = _monthly_inputs(spark, folder)
    cutoffs = backtest_cutoffs("2021-12-26", 11)
    oldest = min(cutoffs)
    late = subs.where(F.col("joined_date") > F.lit(oldest)).withColumn(
        "amounts", F.transform("amounts", lambda x: x * 7.0))
    altered = subs.where(~(F.col("joined_date") > F.lit(oldest)) | F.col("joined_date").isNull()).unionByName(late)
    a = jobs.backtest(subs, priors, MONTH, "2021-12-26", 11).where(F.col("cut_off") == F.lit(oldest))
    b = jobs.backtest(altered, priors, MONTH, "2021-12-26", 11).where(F.col("cut_off") == F.lit(oldest))
    assert_same(a, b.toPandas())


def test_approx_volume_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {tuple(r[:7]): r["volume"] for r in report_queries.ltv_cube(spark, folder).collect()}
    approx = {tuple(r[:7]): r["approx_volume"] for r in report_queries.approx_cube_volume(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v <= 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.1 * v


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    folder = data_dir("sf0.001")
    bills = spark.read.parquet(f"{folder}/billings.parquet")
    landing = f"{scratch_dir}/landing"
    cutoff = bills.select(F.expr("percentile_approx(received_at, 0.5)")).collect()[0][0]
    bills.where(F.col("received_at") <= F.lit(cutoff)).write.parquet(f"{landing}/part1")
    signups = spark.read.parquet(f"{folder}/signups.parquet")
    glob = f"{landing}/*/*.parquet"

    def run():
        stream = bs.read_billing_stream(spark, glob)
        bs.write_distinct_bills(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck_dedup")
        bs.run_series(bs.read_billing_stream(spark, glob), signups, f"{scratch_dir}/series", f"{scratch_dir}/ck_s")

    run()
    bills.where(F.col("received_at") > F.lit(cutoff)).write.parquet(f"{landing}/part2")
    run()
    run()
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert got.count() == bills.select("billing_id").distinct().count()
    assert got.select("billing_id").distinct().count() == got.count()
    series = bs.current_values(spark, f"{scratch_dir}/series", ["tracking_id", "period"])
    expected = bs.series_updates(bills, signups)
    assert_same(series.select("tracking_id", "period", "revenue", "bills"), expected.toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_broadcast_lookups(spark):
    folder = data_dir("sf0.001")
    pred = scoring_queries.forecasts(spark, folder, WEEK)
    plan = _plan(pred)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    folder = data_dir("sf0.001")
    subs = read_subscriptions(spark, f"{folder}/weekly_subs.parquet", WEEK)
    window = common.window_rows(subs, run_cutoff("2022-01-02")).select("region", "country")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(joined_date)" in plan
    assert "week05" not in plan.split("ReadSchema:")[1].split("\n")[0]
