"""Small worked cases with hand-checked expected values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvcurves.config import MONTH, WEEK
from ltvcurves.functions.periods import (backtest_cutoffs, cohort_age, iso_week_code, last_sunday_before,
                                         parse_period, run_cutoff, weeks_between)
from ltvcurves.operators import economics as ec
from ltvcurves.operators import reports as rp
from ltvcurves.operators import scoring as sc
from ltvcurves.operators import training as tr
from ltvcurves.sources.files import to_subscriptions

SUB_SCHEMA = T.StructType([
    T.StructField("tracking_id", T.StringType()),
    T.StructField("joined_date", T.DateType()),
    T.StructField("joined_month", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("network_operator", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("advertiser", T.StringType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("periodicity", T.StringType()),
    T.StructField("price_point", T.DoubleType()),
    T.StructField("amounts", T.ArrayType(T.DoubleType())),
])


def monthly(spark, rows):
    """Monthly subscriptions from (id, region, country, operator, advertiser, joined, first four amounts)."""
    out = []
    for tid, region, country, op, adv, joined, first4 in rows:
        amounts = [float(x) if x is not None else None for x in first4]
        amounts += [0.0] * (12 - len(amounts))
        day = dt.date(joined // 100, joined % 100, 1)
        out.append((tid, day, joined, region, country, op, 1, adv, 1, "month", 1.0, amounts))
    return spark.createDataFrame(out, SUB_SCHEMA)


TRAINING_ROWS = [
    ("t1", "EU", "DE", "o1", "a1", 202101, [10, 8, 4, 2]),
    ("t2", "EU", "DE", "o1", "a1", 202101, [10, 4, 4, 0]),
    ("t3", "EU", "DE", "o1", "a1", 202102, [10, 5, 2, 0]),
    ("t4", "EU", "DE", "o2", "a1", 202102, [10, 0, 6, 0]),   # broken chain
    ("t5", "EU", "DE", "o1", "a1", 202103, [10, 7, 0, 0]),
    ("t6", "EU", "FR", "o3", "a1", 202101, [26, 13, 13, 13]),  # cohort too old for period 2
    ("t7", "EU", "DE", "o1", "a1", 202105, [10, 0, 0, 0]),   # newest cohort
    ("t8", "EU", "ES", "o4", "a1", 202103, [0, 3, 0, 0]),    # imputed first period
]


@pytest.fixture(scope="module")
def small_model(spark):
    model = tr.train(monthly(spark, TRAINING_ROWS), MONTH).cache()
    return model


def _curve(model, level, country, op=None):
    cond = (F.col("level") == level) & (F.col("country") == country)
    if op:
        cond = cond & (F.col("network_operator") == op)
    rows = model.where(cond).orderBy("period").collect()
    return {r["period"]: (round(r["rate"], 6), r["weight"]) for r in rows}


def test_training_small_case(small_model):
    de = _curve(small_model, 1, "DE")
    assert de[2] == (0.475, 30.0) and de[3] == (0.4, 40.0) and de[4] == (0.1, 20.0)
    assert all(de[p] == (0.0, 0.0) for p in range(5, 13))
    es = _curve(small_model, 1, "ES")
    assert es[2] == (0.272727, 10.0) and es[3] == (0.0, 0.0)
    assert _curve(small_model, 2, "DE", "o1")[2] == (0.6, 200.0)
    assert _curve(small_model, 2, "DE", "o1")[3] == (0.3, 300.0)
    assert _curve(small_model, 2, "DE", "o1")[4] == (0.1, 200.0)
    assert _curve(small_model, 2, "DE", "o2")[2] == (0.0, 100.0)
    assert _curve(small_model, 2, "DE", "o2")[4] == (0.0, 0.0)
    assert _curve(small_model, 2, "ES", "o4")[2] == (0.276316, 100.0)
    assert _curve(small_model, 3, "DE", "o1")[3] == (0.3, 3000.0)
    assert small_model.where("country = 'FR'").count() == 0


def test_scoring_small_case(spark, small_model):
    prior = spark.createDataFrame([("EU", 2, 0.5, 10.0), ("EU", 3, 0.25, 10.0), ("EU", 4, 0.125, 10.0)],
                                  "region string, period int, rate double, weight double")
    rows = [("s1", "EU", "DE", "o1", "a1", 202112, [10]), ("s2", "EU", "DE", "o2", "a1", 202112, [10]),
            ("s3", "EU", "FR", "o3", "a1", 202112, [20]), ("s4", "EU", "DE", "o1", "a1", 202112, [0]),
            ("s5", "XX", "ZZ", "o9", "a9", 202112, [5])]
    pred = sc.predict(monthly(spark, rows), small_model, prior, MONTH)
    got = {r["tracking_id"]: r for r in pred.collect()}
    assert [round(x, 6) for x in got["s1"]["forecast"][:4]] == [10.0, 5.978795, 3.010448, 1.001121]
    assert round(got["s1"]["ltv"], 6) == 19.990363
    assert [round(x, 6) for x in got["s2"]["forecast"][1:4]] == [0.16886, 0.16087, 1.083333]
    assert round(got["s2"]["ltv"], 6) == 11.413063
    assert got["s3"]["forecast"][1:4] == [10.0, 5.0, 2.5] and got["s3"]["ltv"] == 37.5
    assert got["s4"]["ltv"] == 0.0 and got["s4"]["lifetime"] == 1.0
    assert got["s5"]["ltv"] == 5.0 and not any([got["s5"][f"has_{s}"] for s in range(4)])


def test_blended_rate_between_sources(spark, small_model):
    prior = spark.createDataFrame([("EU", p, 0.5, 10.0) for p in range(2, 13)],
                                  "region string, period int, rate double, weight double")
    combos = spark.createDataFrame([("EU", "DE", "o1", "a1")],
                                   "region string, country string, network_operator string, advertiser string")
    src = sc.curve_sources(combos, small_model, prior, MONTH).collect()[0]
    blended = sc.blend(spark.createDataFrame([src]), MONTH).collect()[0]["rates"]
    for i, rate in enumerate(blended):
        vals = [src[f"rates_{s}"][i] for s in range(4) if src[f"rates_{s}"] and src[f"weights_{s}"][i] > 0]
        if vals:
            assert min(vals) - 1e-12 <= rate <= max(vals) + 1e-12


def test_payout_fallback_case(spark):
    costs = spark.createDataFrame([("o1", "a1", "DE", 0.5), ("o1", "a1", "DE", 0.7), ("o2", "a1", "DE", 0.9),
                                   ("o2", "a2", "DE", 0.1)],
                                  "network_operator string, advertiser string, country string, payout double")
    cells = spark.createDataFrame([("o1", "a1", "DE"), ("o9", "a1", "DE"), ("o2", "a9", "DE"), ("o3", "a1", "FR")],
                                  "network_operator string, advertiser string, country string")
    got = {(r[0], r[1], r[2]): (r["payout"], r["matched"])
           for r in rp.payout_fallback(cells, rp.payout_by_level(costs)).collect()}
    assert got[("o1", "a1", "DE")] == (pytest.approx(0.6), "operator")
    assert got[("o9", "a1", "DE")] == (pytest.approx(0.7), "advertiser")
    assert got[("o2", "a9", "DE")] == (pytest.approx(0.55), "country")
    assert got[("o3", "a1", "FR")] == (None, "none")


def test_pmax_mean_of_means(spark):
    cube = spark.createDataFrame(
        [(202101, "DE", "o1", "a1", "week", 100.0, 10, 0.2), (202101, "DE", "o1", "a2", "week", 50.0, 5, 0.4),
         (202101, "DE", "o2", "a1", "week", 30.0, 5, 0.9)],
        "joined_week int, country string, network_operator string, advertiser string, periodicity string, "
        "amount double, volume bigint, payout double")
    joins = spark.createDataFrame([(202101, "DE", "o1", "a1", "week", 40), (202101, "DE", "o1", "a2", "week", 10)],
                                  "joined_week int, country string, network_operator string, advertiser string, "
                                  "periodicity string, joins bigint")
    rows = {(r["level"], r["network_operator"]): r for r in ec.pmax_report(cube, joins).collect()}
    o1 = rows[("network_operator", "o1")]
    assert (o1["amount"], o1["volume"], o1["joins"]) == (150.0, 15, 50)
    assert o1["payout"] == pytest.approx(0.3) and o1["bltv"] == 10 and o1["maxcpa"] == pytest.approx(3)
    assert o1["jltv"] == 3 and o1["maxcpo"] == pytest.approx(0.9)
    o2 = rows[("network_operator", "o2")]
    assert o2["joins"] is None and o2["jltv"] == 0 and o2["maxcpo"] == 0 and o2["maxcpa"] == pytest.approx(5.4)
    country = rows[("country", None)]
    assert country["payout"] == pytest.approx(0.6) and country["maxcpo"] == pytest.approx(2.16)


def test_calendar_rules(spark):
    df = spark.createDataFrame([(202052,), (202053,), (202101,)], "c int")
    ages = [r[0] for r in df.select(cohort_age(F.col("c"), F.lit(202102), 52)).collect()]
    assert ages == [2, 1, 1]
    days = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),), (dt.date(2021, 3, 7),),
                                  (dt.date(2021, 3, 8),)], "d date")
    got = days.select(iso_week_code("d").alias("w"), last_sunday_before("d").alias("s")).collect()
    assert [r["w"] for r in got[:2]] == [202053, 202501]
    assert [r["s"] for r in got[2:]] == [dt.date(2021, 2, 28), dt.date(2021, 3, 7)]
    assert run_cutoff("2021-03-07") == dt.date(2021, 2, 28) and run_cutoff("2022-01-02") == dt.date(2021, 12, 26)
    assert backtest_cutoffs("2021-03-07", 11) == [dt.date(2021, 3, 7), dt.date(2021, 2, 7), dt.date(2021, 1, 10)]


def test_period_numbers_and_whole_weeks(spark):
    labels = spark.createDataFrame([("week07",), ("rate12final",), (None,)], "label string")
    assert [r[0] for r in labels.select(parse_period("label")).collect()] == [7, 12, None]
    days = [(dt.date(2021, 1, 15), dt.date(2021, 1, 1)), (dt.date(2021, 1, 1), dt.date(2021, 1, 14)), (None, dt.date(2021, 1, 1))]
    frame = spark.createDataFrame(days, "later date, earlier date")
    assert [r[0] for r in frame.select(weeks_between("later", "earlier")).collect()] == [2, -1, None]


def test_first_eligible_period_matches_rule(spark):
    ages = spark.range(0, 70).select(F.col("id").cast("int").alias("age"))
    for g in (WEEK, MONTH):
        got = {r[0]: r[1] for r in ages.select("age", tr.first_eligible_period(F.col("age"), g)).collect()}
        for age, first in got.items():
            allowed = [p for p in range(2, g.horizon + 1)
                       if age >= p and (p > g.near or age <= p + g.recency)]
            assert first == (min(allowed) if allowed else None)


def test_recency_window(spark):
    ages = spark.range(20, 40).select(F.col("id").cast("int").alias("age"))
    for period, expected in ((26, list(range(26, 31))), (27, list(range(27, 40)))):
        got = sorted(r[0] for r in ages.where(tr.eligible(F.col("age"), F.lit(period), WEEK)).collect())
        assert got == expected


def test_shift_late_bills(spark):
    df = spark.createDataFrame([([0.0, 5.0, None, 3.0, 0.0, 2.0],)], "a array<double>")
    assert df.select(tr.shift_late_bills("a", 6)).collect()[0][0] == [5.0, 3.0, 2.0, 0.0, 0.0, 0.0]


def test_chain_against_direct(spark):
    df = spark.createDataFrame([([10.0, 0.0, 6.0],)], "m array<double>")
    df = df.withColumn("bad", tr.first_bad_period("m", 3))
    chain = df.select(tr.survival_chain("m", "m[0]", "bad", 3)).collect()[0][0]
    direct = df.select(tr.direct_survival("m", "m[0]", 3)).collect()[0][0]
    assert chain == [1.0, 0.0, None] and direct == [1.0, 0.0, 0.6]


def test_cohort_size_counts_zeros_not_nulls(spark):
    subs = monthly(spark, [("a", "EU", "DE", "o1", "a1", 202101, [10]), ("b", "EU", "DE", "o1", "a1", 202101, [0]),
                           ("c", "EU", "DE", "o1", "a1", 202101, [None])])
    row = tr.cohort_stats(subs, MONTH).where("level = 1").collect()[0]
    assert row["n"] == 2 and row["means"][0] == 5.0


def test_null_advertiser_trains_two_levels_and_leaves_cube(spark):
    rows = [("a", "EU", "DE", "o1", None, 202101, [10, 5]), ("b", "EU", "DE", "o1", "a1", 202101, [10, 5])]
    cohorts = tr.cohort_stats(monthly(spark, rows), MONTH)
    assert sorted(r["n"] for r in cohorts.collect()) == [1, 2, 2]
    pred = monthly(spark, rows).withColumn("ltv", F.lit(1.0))
    assert rp.ltv_cube(pred, MONTH).collect()[0]["volume"] == 1


def test_duplicate_and_conflicting_ids(spark):
    rows = [("d", "EU", "DE", "o1", "a1", 202101, [1]), ("d", "EU", "DE", "o1", "a1", 202101, [1]),
            ("c", "EU", "DE", "o1", "a1", 202101, [1]), ("c", "EU", "DE", "o1", "a1", 202101, [2])]
    subs = monthly(spark, rows)
    assert [r["tracking_id"] for r in sc.unique_rows(subs).collect()] == ["d"]
    assert [(r["tracking_id"], r["rows"]) for r in sc.conflicting_ids(subs).collect()] == [("c", 2)]


def test_first_curve_in_id_order(spark):
    base = dict(joined_month=202101, region="EU", country="DE", network_operator="o1", pid=1, advertiser="a1",
                advertiser_id=1, periodicity="month")
    pred = spark.createDataFrame([Row(tracking_id="10", final_rates=[0.5], **base),
                                  Row(tracking_id="9", final_rates=[0.0], **base),
                                  Row(tracking_id="x", final_rates=[0.7], **base)])
    finals = rp.final_curves(pred, MONTH)
    assert finals.collect()[0]["rates"] == [0.0]
    assert rp.distinct_curves(finals, MONTH).count() == 0


def test_whole_rows_equal_single_periods_in_shorter_code(spark, tmp_path, capsys):
    columns = ", ".join(f"week{p:02d} double" for p in range(1, 52))  # the last week is missing
    rows = [("a", *[float(p) for p in range(51)]), ("b", float("nan"), None, -0.0, *[1.5] * 48), ("c", *[None] * 51)]
    spark.createDataFrame(rows, f"tracking_id string, {columns}").write.parquet(str(tmp_path / "wide"))
    wide, lengths = spark.read.parquet(str(tmp_path / "wide")), []
    forms = [to_subscriptions(wide, WEEK), to_subscriptions(wide, WEEK, whole_rows=True)]
    for form in forms:
        form.explain("codegen")
        lengths.append(int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1]))
    assert forms[0].schema == forms[1].schema
    assert sorted(map(repr, forms[0].collect())) == sorted(map(repr, forms[1].collect()))
    assert lengths[1] < 0.75 * lengths[0]
