"""What the jobs write, and results that have no reference SQL."""

from __future__ import annotations

import csv
import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from ltvcurves.config import MONTH, WEEK
from ltvcurves.operators import reports as rp
from ltvcurves.plans import data_queries, jobs, pipeline_queries, report_queries, scoring_queries, training_queries
from ltvcurves.sources import files
from ltvcurves.sources.versions import read_latest


def test_text_extract_keeps_every_value(spark, scratch_dir):
    # Made-up rows with the characters that delimited text finds hard.
    rows = [("t1", "", 1.5), ("t2", None, None), ("t3", "a\nb", 2.0), ("t4", 'say "x"; y', 0.0), ("t5", "NA", -1.0), ("t6", " b ", 3.0),
            ("t7", "back\\slash\\", 1.0)]
    wide = spark.createDataFrame(rows, "tracking_id string, country string, month01 double")
    files.write_extract(wide, scratch_dir)
    got = {r["tracking_id"]: (r["country"], r["amounts"][0]) for r in files.read_extract(spark, scratch_dir, MONTH).collect()}
    assert got == {i: (country, amount) for i, country, amount in rows}


def test_wrongly_typed_fields_are_reported_and_set_aside(spark, scratch_dir):
    # Deliberately wrong values, made up for the test.
    rows = [("a", "1,99", "2021-02-01", "5"), ("b", "1.5", "2021-02-30", "5"), ("c", "1.5", "2021-02-01", "12.5"), ("d", None, "2021-02-01", "7")]
    files.write_extract(spark.createDataFrame(rows, "tracking_id string, month01 string, joined_date string, pid string"), scratch_dir)
    text = files.read_extract_text(spark, scratch_dir, MONTH)
    report = sorted(tuple(r) for r in files.bad_field_report(text).collect())
    assert report == [("a", "month01", "1,99", 1), ("b", "joined_date", "2021-02-30", 1), ("c", "pid", "12.5", 1)]
    assert [(r["tracking_id"], r["pid"]) for r in files.read_extract(spark, scratch_dir, MONTH).collect()] == [("d", 7)]


def test_saved_model_gives_the_same_forecasts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    for _ in range(2):  # training again replaces the model
        training_queries.monthly_train_job(spark, folder, output=scratch_dir)
    saved = scoring_queries.monthly_scoring_job(spark, folder, output=f"{scratch_dir}/out", model_path=f"{scratch_dir}/models/cutoff=2021-12-26")
    assert_same(saved, scoring_queries.forecasts(spark, folder, MONTH).select(*saved.columns).toPandas())
    validation = read_latest(spark, f"{scratch_dir}/month/validation", saved.sparkSession.createDataFrame(
        [], "tracking_id string, reason string, rows long").schema)
    assert validation.count() > 0
    cube = files.read_report(spark, f"{scratch_dir}/out/month/cutoff=2021-12-26/cube", rp.format_cube(
        rp.payout_fallback(rp.ltv_cube(scoring_queries.forecasts(spark, folder, MONTH), MONTH),
                           report_queries.payout_by_level(spark, folder)), MONTH).schema, sep=",")
    assert cube.count() > 0


def test_backtest_rerun_replaces_only_its_cutoffs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    full = pipeline_queries.weekly_backtest(spark, folder, weeks=7, output=scratch_dir)
    expected = full.toPandas()
    assert expected["cut_off"].nunique() == 2
    pipeline_queries.weekly_backtest(spark, folder, weeks=3, output=scratch_dir)
    assert_same(files.read_report(spark, scratch_dir, full.schema, partition_by="cut_off"), expected)


def test_backtest_rerun_empties_a_cutoff(spark, scratch_dir):
    rows = spark.createDataFrame([("2021-12-26", 1), ("2021-11-28", 2)], "cut_off string, prediction int")
    files.write_report(rows, scratch_dir, partition_by="cut_off")
    files.write_report(rows.where("prediction = 3"), scratch_dir, partition_by="cut_off", covers=["2021-12-26"])
    left = files.read_report(spark, scratch_dir, rows.schema, partition_by="cut_off")
    assert [tuple(r) for r in left.collect()] == [("2021-11-28", 2)]


def test_extracts_of_other_systems_are_read(spark, scratch_dir):
    # Made-up extracts: a plain file, a compressed one with other column order, and a folder with CRLF line ends.
    os.makedirs(f"{scratch_dir}/folder")
    with open(f"{scratch_dir}/plain.csv", "w", newline="") as f:
        f.write('TRACKING_ID;COUNTRY;MONTH01\nt1;NA;1.5\nt2;"a;""b""\nc";\n')
    with gzip.open(f"{scratch_dir}/other.csv.gz", "wt", newline="") as f:
        f.write("month01;country;tracking_id\n2.5; DE ;t3\n")
    for i in range(2):
        with gzip.open(f"{scratch_dir}/folder/{i}.csv.gz", "wt", newline="") as f:
            f.write(f'tracking_id;country;month01\r\nf{i};"x\r\ny";{i}\r\n')
    read = lambda name: sorted((r["tracking_id"], r["country"], r["amounts"][0]) for r in files.read_extract(spark, f"{scratch_dir}/{name}", MONTH).collect())
    assert read("plain.csv") == [("t1", "NA", 1.5), ("t2", 'a;"b"\nc', None)]
    assert read("other.csv.gz") == [("t3", " DE ", 2.5)]
    assert read("folder") == [("f0", "x\ny", 0.0), ("f1", "x\ny", 1.0)]


def test_backtest_accuracy_against_pandas(spark):
    folder = data_dir("sf0.001")
    got = pipeline_queries.backtest_accuracy(spark, folder, weeks=3)
    rows = scoring_queries.forecasts(spark, folder, WEEK).select("country", "amounts", "forecast").collect()
    pairs = [(r["country"], a, f) for r in rows for a, f in zip(r["amounts"][1:], r["forecast"][1:], strict=True) if a is not None]
    sums = pd.DataFrame(pairs, columns=["country", "actual", "forecast"]).groupby("country", dropna=False).agg(
        pairs=("actual", "size"), actual=("actual", "sum"), forecast=("forecast", "sum"))
    found = got.toPandas().set_index("country")
    for country, row in sums.iterrows():
        assert found.loc[country, "pairs"] == row["pairs"]
        assert found.loc[country, "actual"] == pytest.approx(row["actual"]) and found.loc[country, "forecast"] == pytest.approx(row["forecast"])


def test_backtest_error_sums_to_accuracy(spark):
    folder = data_dir("sf0.001")
    by_period = pipeline_queries.backtest_error_by_period(spark, folder, weeks=7).toPandas()
    by_country = pipeline_queries.backtest_accuracy(spark, folder, weeks=7).toPandas()
    columns = ["pairs", "actual", "forecast"]
    a, b = (x.groupby("cut_off")[columns].sum() for x in (by_period, by_country))
    pd.testing.assert_frame_equal(a, b, check_exact=False)
    assert by_period["period"].min() >= 2 and (by_period["absolute_error"] >= 0).all()


def test_warehouse_extract_stages_both_sets(spark):
    folder = data_dir("sf0.001")
    got = {(r["extract"], r["unit"]): r["count"] for r in data_queries.warehouse_extract(spark, folder).groupBy("extract", "unit").count().collect()}
    for g, name in ((WEEK, "weekly_subs"), (MONTH, "monthly_subs")):
        days = F.col("joined_date")
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        assert got["train", g.unit] == table.where(days <= "2021-12-26").count()
        assert got["score", g.unit] == table.where(days.between("2021-11-29", "2021-12-26")).count()


def test_payout_coverage_adds_up(spark):
    folder = data_dir("sf0.001")
    got = report_queries.payout_coverage(spark, folder).toPandas()
    cube = report_queries.ltv_cube(spark, folder).toPandas()
    assert (got.groupby("joined_week").size() == 4).all()
    assert got["amount"].sum() == pytest.approx(cube["amount"].sum()) and got["cells"].sum() == len(cube)
    assert got.groupby("joined_week")["share"].sum().tolist() == pytest.approx([1.0] * got["joined_week"].nunique())


def test_prior_weight_moves_forecasts_between_sources(spark):
    folder = data_dir("sf0.001")
    got = scoring_queries.prior_weight_sensitivity(spark, folder).toPandas()
    plain = scoring_queries.forecasts(spark, folder, WEEK).groupBy("country").agg(F.sum("ltv").alias("ltv")).toPandas()
    same = got[got["factor"] == 1.0]
    assert same["total_ltv"].sum() == pytest.approx(plain["ltv"].sum()) and len(same) == len(plain)
    assert same["ratio"].dropna().tolist() == pytest.approx([1.0] * same["ratio"].notna().sum())
    assert sorted(got["factor"].unique()) == [0.0, 0.5, 1.0, 2.0, 10.0]


@pytest.mark.parametrize("text", ["plain", "line\nbreak; \"quoted\""])
def test_one_compressed_file_is_read_in_many_tasks(spark, scratch_dir, text):
    rows = [(f"t{i}", text, float(i)) for i in range(2_000)]  # made up for the test
    path = f"{scratch_dir}/extract.csv.gz"
    with gzip.open(path, "wt", newline="") as out:
        csv.writer(out, delimiter=";", lineterminator="\n").writerows([("tracking_id", "country", "month01"), *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = files.read_extract_text(spark, path, MONTH).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["tracking_id"], r["country"], r["month01"]) for r in got) == sorted(rows)
    assert len({r["task"] for r in got}) > 1


def test_accuracy_computes_each_forecast_once(spark):
    """A forecast inside the loop over periods would be computed again for each of them."""
    pred = spark.createDataFrame([("2021-01-03", "IT", [1.0, None, 3.0, 4.0])], "cut_off string, country string, amounts array<double>")
    got = jobs.backtest_accuracy(pred.withColumn("forecast", F.transform("amounts", lambda x: F.coalesce(x, F.lit(9.0)) * 2)), WEEK)
    assert "+ transform(" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r)[2:] for r in got.collect()] == [(2, 7.0, 14.0, 2.0)]
