"""Ranges of forecast value against models trained one by one on the same draws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ltvcurves.config import WEEK
from ltvcurves.operators import ranges
from ltvcurves.operators import scoring as sc
from ltvcurves.operators import training as tr
from ltvcurves.plans import common, scoring_queries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_range_closes_when_every_row_counts_once(spark, scale):
    every_row_once = lambda ids, copies, replicas: np.repeat(copies.astype(float)[:, None], replicas, axis=1)
    got = scoring_queries.forecast_ranges(spark, data_dir(scale), replicas=3, draws=every_row_once).toPandas()
    assert len(got) > 0
    assert got["low"].to_numpy() == pytest.approx(got["total_ltv"].to_numpy(), rel=1e-5, nan_ok=True)
    assert got["high"].to_numpy() == pytest.approx(got["total_ltv"].to_numpy(), rel=1e-5, nan_ok=True)


def test_replicas_equal_training_on_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(ranges, "HOT_SERIES", 5)  # so that most keys are summed up per join week
    folder, cutoff = data_dir("sf0.001"), common.cutoff_of()
    subs, priors = common.subscriptions(spark, folder, WEEK), common.priors(spark, folder, WEEK)
    rows, window = common.training_rows(subs, cutoff), common.window_rows(subs, cutoff)
    got = ranges.redrawn_totals(rows, sc.unique_rows(window), priors, WEEK, 2).toPandas().set_index(["country", "replica"])["total"]
    keys = ["country", "network_operator", "advertiser"]
    series = (rows.where("country IS NOT NULL").withColumn("joined", F.col("joined_week").cast("long")).groupBy(*keys, "joined_week", "joined", "amounts")
              .agg(F.count("*").alias("copies")).withColumn("id", F.xxhash64(F.struct(*keys, "joined", "amounts").cast("string"))).toPandas())
    draws = ranges.poisson_draws(series["id"].to_numpy(), series["copies"].to_numpy(), 2)
    for replica in range(2):
        drawn = spark.createDataFrame([(int(i), int(k)) for i, k in zip(series["id"], draws[:, replica], strict=True)], "id long, k long")
        again = (rows.groupBy(*keys, "joined_week", "amounts").count()
                 .withColumn("id", F.xxhash64(F.struct(*keys, F.col("joined_week").cast("long").alias("joined"), "amounts").cast("string")))
                 .join(drawn, "id").withColumn("copy", F.explode(F.expr("if(k > 0, sequence(1, k), array())"))))
        plain = sc.predict(window, tr.train_curves(again, WEEK), priors, WEEK).groupBy("country").agg(F.sum("ltv").alias("ltv"))
        for row in plain.where("country IS NOT NULL").collect():
            assert got[(row["country"], replica)] == pytest.approx(row["ltv"], rel=1e-5)


def test_draws_are_poisson():
    ids = np.random.default_rng(3).integers(-2 ** 62, 2 ** 62, 4_000)
    for mean in (1, 7, 400):
        drawn = ranges.poisson_draws(ids, np.full(len(ids), mean), 50)
        assert drawn.mean() == pytest.approx(mean, rel=0.01) and drawn.var() == pytest.approx(mean, rel=0.03)
        assert abs(np.corrcoef(drawn[:, 0], drawn[:, 1])[0, 1]) < 0.06


def test_cohorts_of_one_series_are_summed_at_once():
    amounts = np.full((3, WEEK.horizon), 1.0)  # made-up revenue: one series unbroken, one with a gap, one without a first payment
    amounts[:, 0], amounts[1, 4] = (2.0, 4.0, np.nan), np.nan
    rows = pd.DataFrame({"id": [0, 1, 2], "copies": 1, "joined": [202101, 202110, 202120], "amounts": list(amounts)})
    drawn, newest = np.array([[1, 0], [2, 1], [3, 1]]), np.array([202130, 202112])
    facts = pd.Series({"newest": newest, "first_period": np.array([0, 0])})
    (survival, number, volume), kept = ranges.single_series_sums(rows, facts, WEEK, lambda ids, copies, replicas: drawn, 2)
    for replica in range(2):
        feeds = np.array([ranges.eligible_periods(np.int64(j), newest[replica], WEEK) for j in rows["joined"]]) & (drawn[:, [replica]] > 0)
        known = feeds & np.array([[True] * 51, [True] * 3 + [False] * 48, [False] * 51])
        assert survival[replica] == pytest.approx(known[0] * 0.5 + known[1] * 0.25)
        assert number[replica] == pytest.approx(known.sum(axis=0))
        assert volume[replica] == pytest.approx(feeds[0] * drawn[0, replica] + feeds[1] * drawn[1, replica])
        assert kept[replica] == feeds[:, 0].any()
