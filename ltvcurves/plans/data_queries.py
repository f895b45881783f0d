"""Runnable data-handling queries: extracts and checks, ledger series, publishing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MONTH, WEEK, Periodicity, periodicity
from ..operators import prepare as pp
from ..operators import publish as pb
from ..session import run_dir
from ..sources.files import (
    bad_field_report,
    column_profile,
    read_extract,
    read_extract_text,
    read_table,
    to_subscriptions,
    to_wide,
    write_extract,
    write_report,
)
from .common import DEFAULT_RUN_DATE, cutoff_of, subscriptions, table, training_rows, window_rows
from .jobs import train_and_save


def as_of_split(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Weekly rows per join week in the training set and in the four-week scoring set."""
    return pp.as_of_split(subscriptions(spark, data_dir, WEEK), cutoff_of(run_date), WEEK)


def week_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows whose join-week label disagrees with the ISO week of their join date."""
    return pp.week_code_mismatches(table(spark, data_dir, "weekly_subs"))


def extract_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weekly extract rows that break the input rules, per id and reason; the other rows are stored for training."""
    root = output or run_dir(spark, "validation")
    subs = subscriptions(spark, data_dir, WEEK, whole_rows=True)
    report = write_report(pp.validate_subscriptions(subs, WEEK), f"{root}/report")
    write_report(pp.valid_subscriptions(subs, report), f"{root}/valid")
    return report


def extract_csv_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stage the weekly extract as gzip semicolon text and read it back with declared types."""
    path = output or run_dir(spark, "weekly-extract")
    write_extract(table(spark, data_dir, "weekly_subs"), path)
    return read_extract(spark, path, WEEK)


def load_checked_extract(spark: SparkSession, path: str, g: Periodicity | str, output: str) -> DataFrame:
    """Load a staged extract, set rows with wrongly typed fields aside, and report those fields.

    The rejected rows and the rows fit for training become tables of their own
    under ``output``. Returns one row per tracking_id, column and text found.
    """
    text = read_extract_text(spark, path, g)
    write_report(text.where("size(bad_fields) > 0"), f"{output}/rejected")
    write_report(text.where("size(bad_fields) = 0").drop("bad_fields"), f"{output}/accepted")
    return write_report(bad_field_report(text), f"{output}/report")


def load_deliveries(spark: SparkSession, paths: dict[str, str], g: Periodicity | str, run_date: str | dt.date, output: str) -> DataFrame:
    """Load extracts as other systems deliver them, train on all their rows, and report what arrived.

    ``paths`` names each delivery's file or folder. Columns go by name, in any order and
    case. The rows, the model trained on them and the report are stored under ``output``.
    Returns one row per delivery and column with its rows, values and their total.
    """
    loaded = [read_extract_text(spark, path, g).drop("bad_fields").withColumn("delivery", F.lit(name)) for name, path in paths.items()]
    accepted = write_report(reduce(DataFrame.unionByName, loaded), f"{output}/accepted", partition_by="delivery")
    rows = accepted.drop("delivery")
    train_and_save(training_rows(to_subscriptions(rows, g), cutoff_of(run_date)), periodicity(g), cutoff_of(run_date), output)
    reports = [column_profile(accepted.where(F.col("delivery") == name).drop("delivery")).select(F.lit(name).alias("delivery"), "*") for name in paths]
    return write_report(reduce(DataFrame.unionByName, reports), f"{output}/report")


def stage_extracts(source: DataFrame, g: Periodicity | str, cutoff: dt.date, out_dir: str) -> dict[str, str]:
    """Write a run's training and scoring extracts as gzip semicolon text with lower-case names.

    ``source`` is the warehouse table (or the rows a warehouse query
    returned) in its flat layout. Returns the two staged paths.
    """
    g = periodicity(g)
    subs = source
    train = training_rows(subs, cutoff)
    score = window_rows(subs, cutoff)
    paths = {"train": f"{out_dir}/train-{g.unit}", "score": f"{out_dir}/score-{g.unit}"}
    write_extract(train, paths["train"])
    write_extract(score, paths["score"])
    return paths


def warehouse_extract(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                      output: str | None = None) -> DataFrame:
    """Stage both periodicities' training and scoring extracts and read them back.

    Here the warehouse tables are the Parquet tables of ``data_dir``; with a
    live warehouse, :func:`ltvcurves.sources.warehouse.read_query` supplies
    ``source`` instead. Returns the staged rows with the extract they belong to.
    """
    root = output or run_dir(spark, "warehouse-extract")
    cutoff = cutoff_of(run_date)
    frames = []
    for g, name in ((WEEK, "weekly_subs"), (MONTH, "monthly_subs")):
        paths = stage_extracts(read_table(spark, data_dir, name), g, cutoff, root)
        for kind, path in paths.items():
            staged = to_wide(read_extract(spark, path, g), g)
            frames.append(staged.select(F.lit(kind).alias("extract"), F.lit(g.unit).alias("unit"),
                                        "tracking_id", "joined_date", "country", "periodicity"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def weekly_ledger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """52-week revenue series of every weekly sign-up, built from the billing ledger."""
    return pp.ledger_series(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"), WEEK)


def monthly_ledger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month revenue series of every monthly sign-up, built from the billing ledger."""
    return pp.ledger_series(table(spark, data_dir, "signups"), table(spark, data_dir, "billings"), MONTH)


def late_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills that reached the ledger more than three days after they were charged."""
    return pp.late_billings(table(spark, data_dir, "billings"))


def curve_publish(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the delivered curve batches as upserts; returns the published current table."""
    root = output or run_dir(spark, "curve-publish")
    pb.publish_curve_loads(spark, table(spark, data_dir, "curve_loads"), root)
    return pb.read_current(spark, root)


def curve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct published version of every curve point."""
    return pb.curve_versions(table(spark, data_dir, "curve_loads"))


def curve_snapshot_as_of(spark: SparkSession, data_dir: str,
                         moment: dt.datetime = dt.datetime(2021, 6, 30)) -> DataFrame:
    """The published curve table as it stood at a past moment."""
    return pb.snapshot_as_of(table(spark, data_dir, "curve_loads"), moment)


def cost_publish(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append uploaded payout rows to the published cost table without identical rows."""
    path = output or run_dir(spark, "payout-costs")
    pb.publish_costs(spark, table(spark, data_dir, "payout_costs"), path)
    return spark.read.parquet(path)


def publish_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published curve versions that may be deleted, given how long readers may still hold them."""
    return pb.deletable_versions(table(spark, data_dir, "curve_loads"), table(spark, data_dir, "version_leases"))


def publish_by_join_week(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the delivered curve loads by join week; returns what each load changed."""
    return pb.publish_by_join_week(spark, table(spark, data_dir, "curve_loads"), output or run_dir(spark, "curves-by-week"))
