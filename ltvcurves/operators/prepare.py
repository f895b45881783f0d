"""Input preparation: run splits, extract checks and ledger-built revenue series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import Periodicity, periodicity
from ..functions.fingerprints import row_fingerprint
from ..functions.periods import billing_period, iso_week_code, month_code, scoring_window


def as_of_split(subs: DataFrame, cutoff: dt.date, g: Periodicity | str) -> DataFrame:
    """Row counts per set (``train``/``score``) and join period for a run's cut-off.

    Training rows joined on or before the cut-off; scoring rows in the four
    weeks ending there. Rows without a join date are in neither set; every
    row counts, repeats included. One pass: each row is tagged with the sets
    it belongs to, then counted.
    """
    g = periodicity(g)
    start, end = scoring_window(cutoff)
    d = F.col("joined_date")
    sets = F.array(F.when(d <= F.lit(end), F.lit("train")),
                   F.when(d.between(F.lit(start), F.lit(end)), F.lit("score")))
    tagged = subs.select(g.joined_col, F.explode_outer(F.filter(sets, lambda s: s.isNotNull())).alias("split"))
    return (tagged.where(F.col("split").isNotNull())
            .groupBy("split", g.joined_col).agg(F.count(F.lit(1)).alias("rows")))


def week_code_mismatches(subs: DataFrame) -> DataFrame:
    """Rows whose join-week label differs from the ISO week of their join date, per (label, ISO week)."""
    iso = iso_week_code("joined_date")
    x = subs.where(F.col("joined_date").isNotNull() & F.col("joined_week").isNotNull()) \
        .select("joined_week", iso.alias("iso"))
    return x.where(F.col("joined_week") != F.col("iso")).groupBy("joined_week", "iso") \
        .agg(F.count(F.lit(1)).alias("rows"))


def validate_subscriptions(subs: DataFrame, g: Periodicity | str, id_col: str = "tracking_id") -> DataFrame:
    """Rows that break the input rules, per id and reason, instead of failing the run.

    Reasons: ``duplicate_id`` (an id on two or more identical rows),
    ``conflicting_id`` (an id on rows that differ, NULL equal to NULL),
    ``missing_key`` (join period or country is NULL) and, for weekly data,
    ``week_mismatch`` (the join-week label is not the ISO week of the join
    date). ``rows`` counts the id's rows showing the reason (all its rows for
    the id reasons). One shuffle by id of counts and row fingerprints, not of rows.
    """
    g = periodicity(g)
    mark = row_fingerprint(subs, [c for c in subs.columns if c != id_col])
    missing = F.col(g.joined_col).isNull() | F.col("country").isNull()
    checks = [F.count(F.lit(1)).alias("n"), F.min(mark).alias("lo"), F.max(mark).alias("hi"),
              F.count_if(missing).alias("missing")]
    if g.unit == "week":
        bad_week = F.col("joined_date").isNotNull() & (F.col("joined_week") != iso_week_code("joined_date"))
        checks.append(F.count_if(F.coalesce(bad_week, F.lit(False))).alias("week"))
    else:
        checks.append(F.lit(0).cast("long").alias("week"))
    s = subs.groupBy(id_col).agg(*checks)
    same = F.col("lo").eqNullSafe(F.col("hi"))
    reasons = F.array(
        F.struct(F.lit("duplicate_id").alias("reason"), F.when((F.col("n") > 1) & same, F.col("n")).alias("rows")),
        F.struct(F.lit("conflicting_id").alias("reason"), F.when(~same, F.col("n")).alias("rows")),
        F.struct(F.lit("missing_key").alias("reason"), F.when(F.col("missing") > 0, F.col("missing")).alias("rows")),
        F.struct(F.lit("week_mismatch").alias("reason"), F.when(F.col("week") > 0, F.col("week")).alias("rows")),
    )
    x = s.select(id_col, F.explode_outer(reasons).alias("r"))
    return x.where(F.col("r.rows").isNotNull()).select(id_col, "r.reason", F.col("r.rows").cast("long").alias("rows"))


def valid_subscriptions(subs: DataFrame, report: DataFrame, id_col: str = "tracking_id") -> DataFrame:
    """Rows fit for training: those of ids that the validation report names for nothing but exact repeats."""
    return subs.join(report.where("reason <> 'duplicate_id'").select(id_col).distinct(), id_col, "left_anti")


def distinct_billings(billings: DataFrame) -> DataFrame:
    """One row per billing_id: re-delivered copies carry identical values."""
    return billings.dropDuplicates(["billing_id"])


def ledger_series(signups: DataFrame, billings: DataFrame, g: Periodicity | str) -> DataFrame:
    """Per-subscription revenue series built from sign-ups and the raw billing ledger.

    A bill falls in period ``1 + whole weeks (ISO, Monday to Sunday)`` or
    ``1 + calendar months`` from the sign-up's period to the bill's; bills
    outside 1..N, orphan bills and re-delivered copies are ignored, and a
    NULL amount counts 0. Every sign-up of the periodicity gets a row,
    ``amounts`` holding N sums (0 where no bill fell).

    Both inputs are shuffled once by tracking_id: the join, the
    de-duplication of copies (which share their tracking_id) and the
    per-subscription sums all reuse that partitioning.
    """
    g = periodicity(g)
    subs = signups.where(F.col("periodicity") == g.unit).select(
        "tracking_id", F.to_date("joined_at").alias("joined_date"),
        "region", "country", "network_operator", "pid", "advertiser", "advertiser_id", "periodicity",
        "price_point")
    bills = billings.select("tracking_id", "billing_id", "billed_at", F.coalesce("amount", F.lit(0.0)).alias("amount"))
    j = subs.join(bills, "tracking_id", "left")
    one = j.groupBy("tracking_id", "billing_id").agg(
        F.first("billed_at").alias("billed_at"), F.first("amount").alias("amount"),
        *[F.first(c).alias(c) for c in subs.columns if c != "tracking_id"])
    p = billing_period(F.col("joined_date"), F.to_date("billed_at"), g.unit)
    one = one.withColumn("period", F.when(F.col("billing_id").isNotNull(), p))
    sums = [F.expr(f"sum(CASE WHEN period = {i + 1} THEN amount END)").alias(f"p{i}") for i in range(g.horizon)]
    per_sub = one.groupBy("tracking_id").agg(
        *[F.first(c).alias(c) for c in subs.columns if c != "tracking_id"], *sums)
    code = iso_week_code("joined_date") if g.unit == "week" else month_code("joined_date")
    amounts = F.expr("array(" + ", ".join(f"coalesce(p{i}, 0.0D)" for i in range(g.horizon)) + ")")
    return per_sub.select("tracking_id", "joined_date", code.alias(g.joined_col), "region", "country",
                          "network_operator", "pid", "advertiser", "advertiser_id", "periodicity", "price_point",
                          amounts.alias("amounts"))


def known_at(signups: DataFrame, billings: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """What the ledger held at the end of the cut-off day: sign-ups made and bills received by then.

    Times are compared as stored, whatever the session's time zone.
    """
    midnight = F.lit((cutoff + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return signups.where(F.col("joined_at") < midnight), billings.where(F.col("received_at") < midnight)


def late_billings(billings: DataFrame, hours: int = 72) -> DataFrame:
    """Bills that reached the ledger more than ``hours`` after they were charged, once per billing_id."""
    b = distinct_billings(billings)
    delay = F.timestamp_diff("MICROSECOND", F.col("billed_at"), F.col("received_at")) / F.lit(3.6e9)
    return b.select("billing_id", "tracking_id", "billed_at", "received_at", delay.alias("delay_hours")) \
        .where(F.col("delay_hours") > hours)

