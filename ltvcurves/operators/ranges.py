"""Ranges of forecast value, from models trained on redrawn data.

In a replica every training row counts as often as a Poisson draw of mean 1 says. All
replicas are trained together, as one more dimension of the cohort sums. Rows alike in
cohort and revenue are drawn as one, since their draws add up to a Poisson draw too, so
what is shuffled is each distinct series of a cohort. Draws come from a hash of the series
and the replica's number: every level and every repeated task sees the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ..config import LEVEL_KEYS, LEVELS, SOURCE_DIMS, WEIGHT_BASE, Periodicity, periodicity
from ..session import materialize
from .joins import join_on, stored_lookup
from .scoring import _curve_arrays, first_payment, unique_rows

REPLICAS = 500  # leaves a bound's share of replicas about 1.3 points from the share asked for
HOT_SERIES = 50_000  # a key with more series than this is summed up per join period
CHUNK = 10_000  # series drawn at once

Draws = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def poisson_draws(ids: np.ndarray, copies: np.ndarray, replicas: int) -> np.ndarray:
    """How often each series counts in each replica: Poisson draws with the number of its rows as mean."""
    x = (ids.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, replicas + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53
    drawn = np.empty(uniform.shape)
    for mean in np.unique(copies):
        k = np.arange(int(mean + 12 * mean ** 0.5) + 12)
        chance = np.exp(k * np.log(mean) - mean - np.cumsum(np.log(np.maximum(k, 1))))
        rows = copies == mean
        drawn[rows] = np.searchsorted(np.cumsum(chance), uniform[rows])
    return drawn


def redrawn_sums(rows: pd.DataFrame, group: np.ndarray, values: np.ndarray, draws: Draws, replicas: int) -> np.ndarray:
    """Sums of ``values`` per group and replica, each series counted as drawn."""
    order = np.argsort(group, kind="stable")
    sums = np.zeros((int(group.max(initial=-1)) + 1, replicas, values.shape[1]))
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    for a in range(0, len(order), CHUNK):
        part = order[a:a + CHUNK]
        weights, groups = draws(ids[part], copies[part], replicas), group[part]
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(part)], strict=True):
            sums[groups[i]] += weights[i:j].T @ values[part[i:j]]
    return sums


def sums_and_counts(amounts: np.ndarray) -> np.ndarray:
    """Columns to add up: a 1 for the row, then its amounts, then a 1 for each that is not NULL."""
    seen = ~np.isnan(amounts)
    return np.hstack([np.ones((len(amounts), 1)), np.where(seen, amounts, 0.0), seen])


def eligible_periods(joined: np.ndarray, newest: np.ndarray, g: Periodicity) -> np.ndarray:
    """Whether cohorts may feed each period 2..N (last axis); see :func:`ltvcurves.operators.training.eligible`."""
    age = ((newest // 100 - joined // 100) * g.per_year + newest % 100 - joined % 100)[..., None]
    period = np.arange(2, g.horizon + 1)
    return (age >= period) & ((period > g.near) | (age <= period + g.recency))


def single_series_sums(rows: pd.DataFrame, facts: pd.Series, g: Periodicity, draws: Draws, replicas: int) -> tuple[np.ndarray, np.ndarray]:
    """Survival, number and volume summed over cohorts of one series each, and which replicas keep the key.

    Such a cohort has the same means in every replica that draws it, so all cohorts are summed
    at once. The first amount must not be 0, since what replaces it differs between replicas.
    """
    newest, first_period = (np.asarray(facts[c]) for c in ("newest", "first_period"))
    sums, kept = np.zeros((3, replicas, g.horizon - 1)), np.zeros(replicas, bool)
    for a in range(0, len(rows), CHUNK):
        part = rows.iloc[a:a + CHUNK]
        means, joined = np.stack(part["amounts"]).astype(np.float64), part["joined"].to_numpy(np.int64)
        drawn = draws(part["id"].to_numpy(), part["copies"].to_numpy(), replicas)
        unbroken = np.logical_and.accumulate(~np.isnan(means) & (means != 0), axis=1)[:, :-1] & ~np.isnan(means[:, 1:])
        survival = np.divide(means[:, 1:], means[:, :1], out=np.zeros(unbroken.shape), where=unbroken)
        for label in np.unique(newest):
            own = np.flatnonzero(newest == label)
            may_feed = eligible_periods(joined, label, g)
            times = drawn[:, own].T
            there = (times > 0).astype(np.float64)
            sums[0, own] += there @ (survival * may_feed)
            sums[1, own] += there @ (unbroken & may_feed).astype(np.float64)
            sums[2, own] += (times * ~np.isnan(means[:, 0])) @ may_feed.astype(np.float64)
            fed = there @ may_feed.astype(np.float64) > 0
            kept[own] |= fed[np.arange(len(own)), first_period[own]] & (first_period[own] >= 0)
    return sums, kept


def pack(values: np.ndarray) -> bytes:
    return values.astype(np.float32).tobytes()


def unpack(data: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(data, np.float32).reshape(shape).astype(np.float64)


def level_key(level: int) -> Column:
    """The keys of a level as one text, NULL when one of them is."""
    keys = [F.col(k) for k in LEVEL_KEYS[:level]]
    return F.when(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in LEVEL_KEYS[:level])), F.to_json(F.array(*keys)))


def spread(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows by keys in as many tasks as the session's shuffles have.

    A few bytes of a series mean work for every replica, so tasks must not be merged by their size in bytes.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).groupBy(*keys)


def level_facts(series: DataFrame, g: Periodicity, draws: Draws, replicas: int) -> dict[int, pd.Series]:
    """Per level, for each replica: newest join period, mean of first means, first period that any cohort may feed.

    Summed up per country and join period first; what reaches the driver is three rows.
    """
    def first_means(rows: pd.DataFrame) -> pd.DataFrame:
        out, first = [], rows["first"].to_numpy(np.float64)
        for level in LEVELS:
            part = rows[f"key_{level}"].notna().to_numpy()
            if part.any():
                group = pd.factorize(rows.loc[part, f"key_{level}"])[0]
                n, total, seen = np.moveaxis(redrawn_sums(rows[part], group, sums_and_counts(first[part, None]), draws, replicas), 2, 0)
                means = np.divide(total, seen, out=np.zeros_like(total), where=seen > 0)
                out.append((level, rows["joined"].iloc[0], *(x.sum(axis=0).astype(np.float64) for x in (means, seen > 0, n > 0))))
        return pd.DataFrame(out, columns=["level", "joined", "means", "seen", "cohorts"])

    def facts(rows: pd.DataFrame) -> pd.DataFrame:
        means, seen, cohorts = (np.stack(rows[c]) for c in ("means", "seen", "cohorts"))
        joined = rows["joined"].to_numpy(np.int64)[:, None]
        newest = np.where(cohorts > 0, joined, 0).max(axis=0)
        any_cohort = (eligible_periods(joined, newest[None, :], g) & (cohorts > 0)[..., None]).any(axis=0)
        first_period = np.where(any_cohort.any(axis=1), any_cohort.argmax(axis=1), -1)
        total = seen.sum(axis=0)
        mean_first = np.divide(means.sum(axis=0), total, out=np.full(replicas, np.nan), where=total > 0)
        return pd.DataFrame({"level": rows["level"].iloc[:1], "newest": [newest], "mean_first": [mean_first], "first_period": [first_period]})

    narrow = series.select("country", "joined", "id", "copies", F.col("amounts")[0].alias("first"), *[level_key(n).alias(f"key_{n}") for n in LEVELS])
    sums = spread(narrow, "country", "joined").applyInPandas(first_means, "level int, joined long, means array<double>, seen array<double>, cohorts array<double>")
    found = sums.groupBy("level").applyInPandas(facts, "level int, newest array<long>, mean_first array<double>, first_period array<long>")
    return {row["level"]: row for _, row in found.toPandas().iterrows()}


def redrawn_curves(series: DataFrame, scored: DataFrame, g: Periodicity, draws: Draws, replicas: int) -> DataFrame:
    """Curves of all replicas for each level key among the scored rows: key, rates and weights (packed, replica by period).

    A key's cohorts are summed up in one task, those of a very frequent key in a task for each join period.
    """
    facts, shape = level_facts(series, g, draws, replicas), (replicas, g.horizon - 1)
    rows = None
    for level in LEVELS:
        keyed = series.select(F.lit(level).alias("level"), level_key(level).alias("key"), "joined", "id", "copies", "amounts")
        keyed = keyed.join(scored.select(level_key(level).alias("key")).distinct(), "key", "left_semi")
        rows = keyed if rows is None else rows.unionByName(keyed)
    hot = rows.groupBy("key").count().where(F.col("count") > HOT_SERIES).select("key", F.lit(True).alias("hot"))
    rows = rows.join(hot, "key", "left").withColumn("part", F.when(F.col("hot"), F.col("joined")).otherwise(0)).drop("hot")

    def add_cohorts(rows: pd.DataFrame) -> pd.DataFrame:
        level = int(rows["level"].iloc[0])
        newest, mean_first, first_period = (np.asarray(facts[level][c]) for c in ("newest", "mean_first", "first_period"))
        alone = ~rows["joined"].duplicated(keep=False).to_numpy() & (np.array([a[0] for a in rows["amounts"]], np.float64) != 0)
        (survival, number, volume), kept = single_series_sums(rows[alone], facts[level], g, draws, replicas)
        rows, key = rows[~alone], rows["key"].iloc[0]
        group, joined = pd.factorize(rows["joined"])
        for cohort, label in enumerate(joined):
            own = rows[group == cohort]
            sums = redrawn_sums(own, np.zeros(len(own), np.int64), sums_and_counts(np.stack(own["amounts"]).astype(np.float64)), draws, replicas)[0]
            there, total, seen = sums[:, 0] > 0, sums[:, 1:g.horizon + 1], sums[:, g.horizon + 1:]
            means = np.divide(total, seen, out=np.full(total.shape, np.nan), where=seen > 0)
            means[:, 0] = np.where(means[:, 0] == 0, mean_first, means[:, 0])
            unbroken = np.logical_and.accumulate(~np.isnan(means) & (means != 0), axis=1)[:, :-1]
            may_feed = eligible_periods(np.int64(label), newest, g) & there[:, None]
            known = may_feed & unbroken & ~np.isnan(means[:, 1:])
            survival += np.divide(means[:, 1:], means[:, :1], out=np.zeros(shape), where=known)
            number += known
            volume += may_feed * seen[:, :1]
            kept |= may_feed[np.arange(replicas), first_period] & (first_period >= 0)
        return pd.DataFrame({"level": [level], "key": [key], "sums": [pack(np.stack([survival, number, volume]))], "kept": [pack(kept)]})

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        survival, number, volume = sum(unpack(s, 3, *shape) for s in parts["sums"])
        kept = sum(unpack(k, replicas) for k in parts["kept"]) > 0
        rates = np.divide(survival, number, out=np.zeros(shape), where=number > 0)
        weights = float(WEIGHT_BASE) ** int(parts["level"].iloc[0]) * volume * kept[:, None]
        return pd.DataFrame({"key": parts["key"].iloc[:1], "curve_rates": [pack(rates)], "curve_weights": [pack(weights)]})

    parts = spread(rows, "level", "key", "part").applyInPandas(add_cohorts, "level int, key string, sums binary, kept binary")
    return spread(parts, "level", "key").applyInPandas(finish, "key string, curve_rates binary, curve_weights binary")


def redrawn_totals(training: DataFrame, scored: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                   replicas: int = REPLICAS, draws: Draws = poisson_draws) -> DataFrame:
    """Forecast value of all scored rows per country (NULL its own) and replica: country, replica, total.

    ``training`` and ``scored`` are in the internal subscription form, ``scored`` with one
    row per id. First payments and priors are the same in all replicas.
    """
    g = periodicity(g)
    cohort = [F.col("country"), F.col("network_operator"), F.col("advertiser"), F.col(g.joined_col).cast("long").alias("joined"), F.col("amounts")]
    series = materialize(training.where(F.col("country").isNotNull() & F.col(g.joined_col).isNotNull()).select(*cohort)
                         .groupBy(*LEVEL_KEYS, "joined", "amounts").agg(F.count("*").alias("copies"))
                         .withColumn("id", F.xxhash64(F.struct(*LEVEL_KEYS, "joined", "amounts").cast("string"))))
    sums = stored_lookup(scored.groupBy(*SOURCE_DIMS).agg(F.sum(first_payment()).alias("first")).withColumn("combination", F.monotonically_increasing_id()))
    curves = redrawn_curves(series, sums, g, draws, replicas)
    keys = F.array(F.lit(None).cast("string"), *map(level_key, LEVELS))
    rows = sums.withColumn("key", F.explode(keys)).join(curves, "key", "left")
    if priors is not None:
        rows = join_on(rows, _curve_arrays(priors.select("region", "period", "rate", "weight"), ["region"], g.horizon), ["region"], "left")
    else:
        rows = rows.withColumns({c: F.lit(None).cast("array<double>") for c in ("rates", "weights")})

    def value(rows: pd.DataFrame) -> pd.DataFrame:
        shape, row = (replicas, g.horizon - 1), rows.iloc[0]
        top, total = np.zeros(shape), np.zeros(shape)
        if row["rates"] is not None:
            weights = np.nan_to_num(np.asarray(row["weights"], np.float64))
            top, total = top + np.nan_to_num(np.asarray(row["rates"], np.float64)) * weights, total + weights
        for r, w in rows.loc[rows["curve_rates"].notna(), ["curve_rates", "curve_weights"]].itertuples(index=False):
            weights = unpack(w, *shape)
            top, total = top + unpack(r, *shape) * weights, total + weights
        factor = 1 + np.divide(top, total, out=np.zeros(shape), where=total != 0).sum(axis=1)
        return pd.DataFrame({"country": [row["country"]], "totals": [row["first"] * factor]})

    values = spread(rows, "combination").applyInPandas(value, "country string, totals array<double>")
    return (values.select("country", F.posexplode("totals").alias("replica", "total"))
            .groupBy("country", "replica").agg(F.sum("total").alias("total")))


def forecast_ranges(training: DataFrame, window: DataFrame, forecasts: DataFrame, priors: DataFrame | None, g: Periodicity | str,
                    outside: float = 0.1, replicas: int = REPLICAS, draws: Draws = poisson_draws) -> DataFrame:
    """Forecast value per country with the bounds that leave out a share of the replicas at either end.

    ``forecasts`` are those of ``window`` by the model of all training rows. A wide range
    shows that a country's forecast rests on few subscriptions.
    """
    totals = redrawn_totals(training, unique_rows(window), priors, g, replicas, draws)
    bounds = totals.groupBy("country").agg(F.percentile("total", F.lit(outside)).alias("low"), F.percentile("total", F.lit(1 - outside)).alias("high"))
    sums = forecasts.groupBy("country").agg(F.count("*").alias("subscriptions"), F.sum("ltv").alias("total_ltv"))
    return join_on(sums, bounds, ["country"], "left", null_safe=True).select("country", "subscriptions", "total_ltv", "low", "high")
