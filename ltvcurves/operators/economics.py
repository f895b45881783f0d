"""Unit economics ("pMax"): LTV and acquisition-cost ceilings at nested levels.

The cube is rolled up along the key list (join week, country, operator,
advertiser, periodicity) cut to 5, 4, 3 and 2 columns. Each level groups the
previous level's rows, so the payout of a level is the plain mean of the
previous level's payouts (a mean of means), not a flat or volume-weighted
mean. Every step reads cube-sized data: one row per cell, far smaller than
the subscriptions behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PMAX_KEYS: tuple[str, ...] = ("joined_week", "country", "network_operator", "advertiser", "periodicity")


def pmax_levels(keys: Sequence[str] = PMAX_KEYS) -> list[tuple[str, list[str]]]:
    """(level name, grouping columns) from the full key list down to two columns.

    A level is named after the last column it keeps.
    """
    keys = list(keys)
    return [(keys[n - 1], keys[:n]) for n in range(len(keys), 1, -1)]


def _pad(df: DataFrame, name: str, cols: list[str], keys: Sequence[str], rest: list[Column],
         types: dict) -> DataFrame:
    nulls = [F.lit(None).cast(types[k]).alias(k) for k in keys if k not in cols]
    return df.select(F.lit(name).alias("level"), *cols, *nulls, *rest)


def cascade_rollup(cube: DataFrame, keys: Sequence[str] = PMAX_KEYS) -> DataFrame:
    """Chained roll-up of ``amount``, ``volume`` and ``payout`` from the full key to two columns.

    ``amount`` and ``volume`` are summed; ``payout`` is the mean of the rows
    grouped, which from the second level on are the previous level's rows.
    Key columns beyond a level are NULL.
    """
    keys = list(keys)
    out, prev = [], cube
    for name, cols in pmax_levels(keys):
        prev = prev.groupBy(*cols).agg(F.sum("amount").alias("amount"), F.sum("volume").alias("volume"),
                                       F.avg("payout").alias("payout"))
        out.append(prev)
    types = {f.name: f.dataType for f in cube.schema.fields}
    frames = [_pad(df, name, cols, keys, [F.col("amount").cast("double").alias("amount"),
                                          F.col("volume").cast("long").alias("volume"), "payout"], types)
              for df, (name, cols) in zip(out, pmax_levels(keys))]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select("level", *keys, "amount", "volume", "payout")


def join_totals(join_counts: DataFrame, keys: Sequence[str] = PMAX_KEYS) -> DataFrame:
    """Summed sign-ups at each pMax level, rows with a NULL level key left out.

    One rollup pass with partial aggregation; the grouping id tells a
    rolled-up column from a real NULL.
    """
    keys = list(keys)
    levels = pmax_levels(keys)
    r = join_counts.rollup(*keys).agg(F.sum("joins").alias("joins"), F.grouping_id().alias("gid"))
    frames = []
    for name, cols in levels:
        gid = (1 << (len(keys) - len(cols))) - 1
        cond = F.col("gid") == gid
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        frames.append(r.where(cond).select(F.lit(name).alias("level"), *keys, F.col("joins").cast("long").alias("joins")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unit_economics(df: DataFrame) -> DataFrame:
    """Per-subscriber and per-sign-up value and cost ceilings; 0 when a divisor is 0 or NULL.

    bltv = amount / volume, maxcpa = amount * payout / volume,
    jltv = amount / joins, maxcpo = amount * payout / joins.
    """
    def ratio(num: Column, den: str) -> Column:
        return F.coalesce(F.try_divide(num, F.col(den).cast("double")), F.lit(0.0))

    spend = F.col("amount") * F.col("payout")
    return df.select("*", ratio(F.col("amount"), "volume").alias("bltv"), ratio(spend, "volume").alias("maxcpa"),
                     ratio(F.col("amount"), "joins").alias("jltv"), ratio(spend, "joins").alias("maxcpo"))


def campaign_payback(pmax: DataFrame, forecast: DataFrame) -> DataFrame:
    """First week by which a campaign's subscribers have brought in the most that each may cost.

    ``pmax`` is :func:`pmax_report`, of which the rows per advertiser are used, and
    ``forecast`` the period forecast of the same run. Revenue short of the cost by less
    than a billionth of it is enough. ``payback_week`` is NULL if no week suffices.
    """
    campaign = ["joined_week", "country", "network_operator", "advertiser"]
    so_far = Window.partitionBy(*campaign).orderBy("period")
    earned = (forecast.groupBy(*campaign, "period").agg(F.sum("prediction").alias("revenue"))
              .withColumn("revenue", F.sum("revenue").over(so_far)))
    costs = pmax.where("level = 'advertiser'").select(*campaign, "volume", F.col("maxcpa").alias("max_cost"))
    enough = F.col("revenue") / F.col("volume") >= F.col("max_cost") - 1e-9 * F.abs("max_cost")
    return (costs.join(earned, campaign).groupBy(*campaign, "volume", "max_cost")
            .agg(F.min(F.when(enough, F.col("period"))).cast("int").alias("payback_week")))


def pmax_report(cube: DataFrame, join_counts: DataFrame, keys: Sequence[str] = PMAX_KEYS) -> DataFrame:
    """LTV and cost ceilings per sign-up and per subscriber at the four pMax levels.

    ``joins`` is the sign-up total of the level's group, NULL when there is none.
    """
    keys = list(keys)
    rolled = cascade_rollup(cube, keys)
    totals = join_totals(join_counts, keys)
    cond = [rolled["level"] == totals["level"]] + [rolled[k].eqNullSafe(totals[k]) for k in keys]
    j = rolled.join(totals, cond, "left").select(rolled["*"], totals["joins"])
    return unit_economics(j).select("level", *keys, "amount", "volume", "payout", "joins",
                                    "bltv", "maxcpa", "jltv", "maxcpo")
