"""Keep models up to date from newly arrived sign-ups and bills, through stored cohort totals.

The revenue of a cohort and period is a plain sum over bills, so an update only adds
what became known since the last one. Its state lies in a folder of its own day: the
totals, and the bills whose sign-up is not known yet. A state counts once its totals are
complete; an update that stopped before that is made anew from the state before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LEVEL_KEYS, Periodicity, periodicity
from ..functions.periods import billing_period, period_code
from ..operators import training as tr
from ..sources.files import load_model, save_model
from ..sources.versions import folders, latest_version, next_version, read_latest

UNITS = ("week", "month")
COHORT = ["periodicity", "joined", *LEVEL_KEYS]
# Revenue of a cohort per period; period 0 holds its number of sign-ups.
TOTALS = T.StructType([T.StructField("periodicity", T.StringType()), T.StructField("joined", T.IntegerType()),
                       *[T.StructField(key, T.StringType()) for key in LEVEL_KEYS],
                       T.StructField("period", T.IntegerType()), T.StructField("total", T.DoubleType())])
PENDING = T.StructType([T.StructField("billing_id", T.LongType()), T.StructField("tracking_id", T.StringType()),
                        T.StructField("billed_at", T.TimestampNTZType()), T.StructField("amount", T.DoubleType())])


def updates(spark: SparkSession, root: str) -> list[dt.date]:
    """Days of all complete updates."""
    days = [dt.date.fromisoformat(folder.rsplit("=", 1)[1]) for folder in folders(spark, f"{root}/update=*")]
    return sorted(day for day in days if latest_version(spark, f"{root}/update={day}/totals"))


def arrived(rows: DataFrame, column: str, since: dt.date | None, until: dt.date) -> DataFrame:
    """Rows whose time lies after the end of one day and before the end of another, as stored in any time zone."""
    midnight = lambda day: F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    rows = rows.where(F.col(column) < midnight(until))
    return rows.where(F.col(column) >= midnight(since)) if since else rows


def period_of(unit: str, what) -> Column:
    """A value that depends on the periodicity of the row."""
    return F.when(F.col("periodicity") == unit, what)


def update_totals(signups: DataFrame, billings: DataFrame, until: dt.date, root: str) -> None:
    """Add to the cohort totals what became known after the last update, up to the end of ``until``.

    An update that was made before, or whose day lies before a later one's, changes nothing.
    """
    spark = signups.sparkSession
    done = updates(spark, root)
    if done and done[-1] >= until:
        return
    since = done[-1] if done else None
    before = f"{root}/update={since}"
    joined = F.to_date("joined_at")
    known = arrived(signups, "joined_at", None, until).where(F.col("periodicity").isin(*UNITS)).select(
        "tracking_id", "joined_at", "periodicity", *LEVEL_KEYS, joined.alias("joined_date"),
        F.coalesce(*[period_of(unit, period_code(joined, periodicity(unit))) for unit in UNITS]).alias("joined"))
    new_bills = arrived(billings, "received_at", since, until).dropDuplicates(["billing_id"]).select(*PENDING.names)
    bills = new_bills.unionByName(read_latest(spark, f"{before}/pending", PENDING))
    bills.join(known, "tracking_id", "left_anti").write.parquet(next_version(spark, f"{root}/update={until}/pending"))
    period = F.coalesce(*[period_of(unit, billing_period("joined_date", F.to_date("billed_at"), unit)) for unit in UNITS])
    horizon = F.coalesce(*[period_of(unit, F.lit(periodicity(unit).horizon)) for unit in UNITS])
    revenue = (bills.join(known, "tracking_id").withColumn("period", period).where(F.col("period").between(1, horizon))
               .select(*COHORT, "period", F.coalesce("amount", F.lit(0.0)).alias("total")))
    people = arrived(known, "joined_at", since, until).select(*COHORT, F.lit(0).alias("period"), F.lit(1.0).alias("total"))
    parts = [read_latest(spark, f"{before}/totals", TOTALS), revenue, people]
    (reduce(DataFrame.unionByName, parts).groupBy(*COHORT, "period").agg(F.sum("total").alias("total"))
     .write.parquet(next_version(spark, f"{root}/update={until}/totals")))


def train_from_totals(totals: DataFrame, g: Periodicity | str) -> DataFrame:
    """The model of one periodicity; every sign-up counts in every period, with 0 where it has no bill."""
    g = periodicity(g)
    people = F.expr("CAST(sum(CASE WHEN period = 0 THEN total END) AS BIGINT)")
    finest = totals.where(F.col("periodicity") == g.unit).groupBy(F.col("joined").alias(g.joined_col), *LEVEL_KEYS).agg(
        people.alias("n"), *[F.expr(f"coalesce(sum(CASE WHEN period = {i + 1} THEN total END), 0.0D)").alias(f"s{i}") for i in range(g.horizon)])
    counted = finest.select("*", *[F.col("n").alias(f"c{i}") for i in range(g.horizon)])
    return tr.train_from_cohorts(tr.level_rollup(counted, g), g)


def update_models(signups: DataFrame, billings: DataFrame, until: dt.date, root: str) -> DataFrame:
    """Bring the totals up to a day and save the models learned from them; returns these, with their periodicity."""
    spark = signups.sparkSession
    update_totals(signups, billings, until, root)
    models = f"{root}/models/cutoff={until}"
    for unit in UNITS:
        if not latest_version(spark, f"{models}/periodicity={unit}"):
            save_model(train_from_totals(read_latest(spark, f"{root}/update={until}/totals", TOTALS), unit), models, unit)
    return reduce(DataFrame.unionByName, [load_model(spark, models, unit).select(F.lit(unit).alias("periodicity"), "*") for unit in UNITS])
