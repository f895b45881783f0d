"""Retention curves of many cut-offs at once, from cohorts that are kept once.

A cohort feeds the models of many cut-offs with the same means; only its age differs.
So cohorts are not copied to the cut-offs: each key's cohorts meet in one task, which
adds them up for one cut-off after the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LEVEL_KEYS, WEIGHT_BASE, Periodicity, periodicity
from ..session import materialize

KEY = ("level", *LEVEL_KEYS)


def eligible(age: np.ndarray, g: Periodicity) -> np.ndarray:
    """Which cohorts (rows) may feed the curve at periods 2..N (columns)."""
    periods, age = np.arange(2, g.horizon + 1), age[:, None]
    return (age >= periods) & ((periods > g.near) | (age <= periods + g.recency))


def period_number(joined: np.ndarray, g: Periodicity) -> np.ndarray:
    """Join labels ``YYYYPP`` as running numbers, whose differences are cohort ages."""
    return joined // 100 * g.per_year + joined % 100


def level_facts(versions: DataFrame, g: Periodicity) -> dict[tuple[int, int], tuple[int, float, int]]:
    """Per cut-off and level: newest join period (as a number), mean first-period mean, place of the first eligible period.

    The driver gets one row per cut-off, level and join period, whatever the number of cohorts.
    """
    runs = F.explode(F.sequence("first_run", "last_run")).alias("run")
    rows = (versions.select("level", F.col(g.joined_col).alias("joined"), F.col("means")[0].alias("first"), runs)
            .groupBy("run", "level", "joined").agg(F.sum("first").alias("total"), F.count("first").alias("cohorts")).toPandas())
    facts = {}
    for (run, level), x in rows.groupby(["run", "level"]):
        number = period_number(x["joined"].to_numpy(np.int64), g)
        cohorts = x["cohorts"].sum()
        seen = eligible(number.max() - number, g).any(axis=0)
        facts[int(run), int(level)] = (int(number.max()), x["total"].sum() / cohorts if cohorts else np.nan, int(seen.argmax()))
    return facts


def key_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Rows at which another key begins."""
    changed = np.zeros(batch.num_rows, bool)
    changed[0] = True
    for name in KEY:
        column = batch.column(name)
        changed[1:] |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that do not cut a key; a key has few rows for each join period."""
    held = None
    for batch in batches:
        if batch.num_rows:
            joined = batch if held is None else pa.concat_batches([held, batch])
            last = key_starts(joined)[-1]
            if last:
                yield joined.slice(0, last)
            held = joined.slice(last)
    if held is not None:
        yield held


def cutoff_curves(versions: DataFrame, g: Periodicity | str, cutoffs: Sequence[dt.date], name: str) -> DataFrame:
    """The model of every cut-off: one row per cut-off (column ``name``) and kept key, with ``rates`` and ``weights``.

    ``versions`` holds cohorts with ``n`` and ``means``, each with the range ``first_run`` to
    ``last_run`` of the places in ``cutoffs`` that it serves. Every cut-off's curves are those of
    :func:`ltvcurves.operators.training.train_curves_from_cohorts` for its cohorts.
    """
    g = periodicity(g)
    versions = materialize(versions)
    facts, width = level_facts(versions, g), g.horizon - 1

    def curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_keys(batches):
            starts = key_starts(batch)
            key = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, batch.num_rows]))
            level, joined, n, first_run, last_run = (batch.column(c).to_numpy() for c in ("level", "joined", "n", "first_run", "last_run"))
            means = batch.column("means").flatten().to_numpy(zero_copy_only=False).reshape(-1, g.horizon)
            first, later, number = means[:, 0], means[:, 1:], period_number(joined, g)
            # A NULL or zero mean ends a cohort's survival; the zero itself still counts.
            ended = np.logical_or.accumulate(np.isnan(later) | (later == 0), axis=1)
            known = ~np.isnan(later) & ~np.c_[np.zeros(len(later), bool), ended[:, :-1]]
            for run, cutoff in enumerate(cutoffs):
                rows = np.flatnonzero((first_run <= run) & (run <= last_run))
                if not len(rows):
                    continue
                levels, place = np.unique(level[rows], return_inverse=True)
                newest, mean_first, first_period = (np.array(x)[place] for x in zip(*[facts[run, x] for x in levels.tolist()], strict=True))
                divisor = np.where(first[rows] == 0, mean_first, first[rows])
                feeds = eligible(newest - number[rows], g)
                counted = feeds & known[rows] & (~np.isnan(divisor) & (divisor != 0))[:, None]
                survival = np.divide(later[rows], divisor[:, None], out=np.zeros(feeds.shape), where=counted)
                begin = np.flatnonzero(np.diff(key[rows], prepend=-1))
                sums, counts, volume = (np.add.reduceat(x, begin, axis=0, dtype=t) for x, t in (
                    (survival, np.float64), (counted, np.int64), (feeds * n[rows, None], np.int64)))
                kept = np.flatnonzero(np.logical_or.reduceat(feeds[np.arange(len(rows)), first_period], begin))
                rates = sums[kept] / np.maximum(counts[kept], 1)
                weights = float(WEIGHT_BASE) ** level[rows][begin][kept][:, None] * volume[kept]
                ends = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * width)
                keys = batch.select(KEY).take(pa.array(rows[begin][kept]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cutoff] * len(kept), pa.date32()), *keys.columns,
                     *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (rates, weights))], [name, *KEY, "rates", "weights"])

    rows = versions.select(*KEY, F.col(g.joined_col).cast("long").alias("joined"), "n", "means", "first_run", "last_run")
    texts = ", ".join(f"{key} string" for key in LEVEL_KEYS)
    return rows.repartition(*KEY).sortWithinPartitions(*KEY).mapInArrow(
        curves, f"{name} date, level int, {texts}, rates array<double>, weights array<double>")
