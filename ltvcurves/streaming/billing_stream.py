"""Streaming billing ledger: exactly-once de-duplication and running revenue aggregates.

Bills arrive as files in a landing folder. Each job keeps its offsets and
state in a checkpoint folder, so a stopped job resumes where it left off:

* de-duplication keeps the seen billing ids in the state store and appends
  each new bill once to a Parquet file sink (exactly-once through the
  sink's own commit log);
* running aggregates are emitted in update mode; every micro-batch's
  updated rows are written to a folder named after the batch id, replacing
  that folder if the batch is replayed after a failure, so nothing is
  counted twice. The current value of a key is its row from the newest
  batch.

Late bills need no special rule: a bill updates the aggregate of the period
it was billed in, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import LEVEL_KEYS, SOURCE_DIMS, WEEK, periodicity
from ..functions.periods import billing_period, iso_week_code
from ..operators.joins import join_on, stored_lookup
from ..operators.publish import latest_versions
from ..operators.scoring import blended_curves

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BILLING_SCHEMA = T.StructType([
    T.StructField("billing_id", T.LongType()),
    T.StructField("tracking_id", T.StringType()),
    T.StructField("billed_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def read_billing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing rows from Parquet files landing under ``path`` (a folder or a glob)."""
    r = spark.readStream.schema(BILLING_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def distinct_bills(stream: DataFrame) -> DataFrame:
    """Pass each billing_id on once; re-delivered copies carry identical values."""
    return stream.dropDuplicates(["billing_id"])


def _run(query_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB: every bill id stays, more than fits in memory.

    With ``once`` it takes what has arrived and ends; else it goes on until its caller stops it.
    """
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = w.start()
    finally:
        conf.set(STATE_STORE, before)
    if once:
        q.awaitTermination()
    return q


def write_distinct_bills(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append de-duplicated bills to a Parquet folder, exactly once across restarts."""
    return _run(distinct_bills(stream).writeStream.format("parquet").outputMode("append").option("path", output),
         checkpoint, once)


def _write_updates(updates: DataFrame, output: str, checkpoint: str, once: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    return _run(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def current_values(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """The newest value of every key across the written update batches."""
    changes = spark.read.option("basePath", output).parquet(f"{output}/batch=*")
    rest = [c for c in changes.columns if c not in (*key, "batch")]
    return latest_versions(changes, key, ["batch"]).select(*key, *rest)


def series_updates(stream: DataFrame, signups: DataFrame) -> DataFrame:
    """Running revenue and bill count per subscription and billing period.

    Periods are ISO weeks for weekly sign-ups (1..52) and calendar months
    for monthly ones (1..12), counted from the sign-up's period. Orphan
    bills and bills outside the periods are ignored.
    """
    subs = signups.select("tracking_id", F.to_date("joined_at").alias("joined_date"), "periodicity")
    week, month = periodicity("week"), periodicity("month")
    j = distinct_bills(stream).join(subs, "tracking_id", "inner")
    period = (F.when(F.col("periodicity") == "week", billing_period("joined_date", F.to_date("billed_at"), "week"))
              .when(F.col("periodicity") == "month", billing_period("joined_date", F.to_date("billed_at"), "month")))
    horizon = F.when(F.col("periodicity") == "week", week.horizon).otherwise(month.horizon)
    j = j.withColumn("period", period).where((F.col("period") >= 1) & (F.col("period") <= horizon))
    return j.groupBy("tracking_id", "period").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("bills"))


def cohort_revenue_updates(stream: DataFrame, signups: DataFrame) -> DataFrame:
    """Running revenue and bill count per sign-up week, country and billing week."""
    subs = signups.select("tracking_id", iso_week_code(F.to_date("joined_at")).alias("joined_week"), "country")
    j = distinct_bills(stream).join(subs, "tracking_id", "inner")
    j = j.withColumn("billed_week", iso_week_code(F.to_date("billed_at")))
    return j.groupBy("joined_week", "country", "billed_week").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("bills"))


def run_series(stream: DataFrame, signups: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per-subscription period revenue up to date as bills arrive."""
    return _write_updates(series_updates(stream, signups), output, checkpoint, once)


def run_cohort_revenue(stream: DataFrame, signups: DataFrame, output: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Keep revenue per sign-up week, country and billing week up to date as bills arrive."""
    return _write_updates(cohort_revenue_updates(stream, signups), output, checkpoint, once)


def expected_lifetimes(signups: DataFrame, model: DataFrame, priors: DataFrame | None) -> DataFrame:
    """Weekly sign-ups with their campaign and ``factor``, lifetime value over first payment under a saved model."""
    subs = signups.where(F.col("periodicity") == WEEK.unit)
    curves = blended_curves(subs, model, priors, WEEK)
    factor = F.lit(1.0) + F.aggregate("rates", F.lit(0.0), lambda total, rate: total + rate)
    return stored_lookup(join_on(subs, curves.select(*SOURCE_DIMS, factor.alias("factor")), SOURCE_DIMS, "left", null_safe=True)
                         .select("tracking_id", F.to_date("joined_at").alias("joined_date"), *LEVEL_KEYS, "factor"))


def campaign_value_updates(stream: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Running subscriptions, first payments and forecast lifetime value per campaign.

    ``subscribers`` comes from :func:`expected_lifetimes`. A forecast is the first payment
    times the subscriber's factor, so each first-week bill adds to its campaign's value
    whenever it arrives, and nothing has to be taken back. A subscriber counts with the
    first such bill. A NULL dimension is a value of its own.
    """
    week = billing_period("joined_date", F.to_date("billed_at"), WEEK.unit)
    bills = stream.join(subscribers, "tracking_id").where(week == 1)
    amount = F.coalesce("amount", F.lit(0.0))
    money = distinct_bills(bills).select(*LEVEL_KEYS, F.lit(0).alias("subscriber"), amount.alias("first"), (amount * F.col("factor")).alias("value"))
    people = bills.dropDuplicates(["tracking_id"]).select(*LEVEL_KEYS, F.lit(1).alias("subscriber"), F.lit(0.0).alias("first"), F.lit(0.0).alias("value"))
    return money.unionByName(people).groupBy(*LEVEL_KEYS).agg(
        F.sum("subscriber").alias("subscriptions"), F.sum("first").alias("first_revenue"), F.sum("value").alias("ltv"))


def run_campaign_value(stream: DataFrame, subscribers: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each campaign's forecast lifetime value up to date as first bills arrive."""
    return _write_updates(campaign_value_updates(stream, subscribers), output, checkpoint, once)
