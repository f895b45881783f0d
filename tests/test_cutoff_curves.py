"""Curves of many cut-offs at once against training each cut-off by itself."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ltvcurves.config import WEEK
from ltvcurves.operators import training as tr
from ltvcurves.operators.cutoff_curves import cutoff_curves
from ltvcurves.plans import jobs

CUTOFFS = [dt.date(2021, 12, 26) - dt.timedelta(days=28 * i) for i in range(13)]


def test_backtest_keeps_each_cohort_once(spark):
    row = (dt.date(2020, 3, 2), 202010, "DE", "op", "ad", [2.0] * 52)
    subs = spark.createDataFrame([row], "joined_date date, joined_week int, country string, network_operator string, advertiser string, amounts array<double>")
    cohorts = jobs.backtest_cohorts(subs, WEEK, CUTOFFS).select("level", "first_run", "last_run").collect()
    assert sorted(map(tuple, cohorts)) == [(1, 0, 12), (2, 0, 12), (3, 0, 12)]


def test_curves_equal_those_of_single_cutoffs(spark):
    pick = random.Random(5)
    weeks = [year * 100 + week for year, last in ((2019, 52), (2020, 53), (2021, 51)) for week in range(1, last + 1)]
    rows = []
    for level, country, operator, advertiser in [(1, "DE", None, None), (1, "NA", None, None), (2, "DE", "", None), (3, "DE", "", "a"), (3, "DE", "", "b")]:
        for week in pick.sample(weeks, 60):
            means = [pick.choice([3.0, 2.0, 2.0, 1.5, 1.0, 0.5]) for _ in range(52)]
            for _ in range(pick.randrange(3)):
                means[pick.choice([0, pick.randrange(52)])] = pick.choice([0.0, None])
            split = pick.randrange(13)  # late rows change the cohort from this cut-off on
            rows += [(level, country, operator, advertiser, week, 4, means, split, 12), (level, country, operator, advertiser, week, 9, means[::-1], 0, split - 1)][:1 + (split > 0)]
    versions = spark.createDataFrame(rows, "level int, country string, network_operator string, advertiser string, joined_week int, n long, "
                                           "means array<double>, first_run int, last_run int")
    runs = versions.select("*", F.explode(F.sequence("first_run", "last_run")).alias("run")).drop("first_run", "last_run")
    single = tr.train_curves_from_cohorts(runs, WEEK, by=["run"]).collect()
    expected = {(CUTOFFS[r["run"]], *r[1:5]): (r["rates"], r["weights"]) for r in single}
    found = {tuple(r[:5]): (r["rates"], r["weights"]) for r in cutoff_curves(versions, WEEK, CUTOFFS, "cut_off").collect()}
    assert found.keys() == expected.keys() and len(found) > 40
    for key, (rates, weights) in expected.items():
        assert found[key][1] == weights
        assert max(abs(a - b) for a, b in zip(found[key][0], rates, strict=True)) < 1e-9
