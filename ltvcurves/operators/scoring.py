"""Scoring: forecast each new subscription's revenue curve.

A forecast is the subscription's first payment times a blended curve, and
the blended curve depends only on four dimensions (region, country,
operator, advertiser). So the blend is computed once per distinct
combination of those dimensions, which is a small table whatever the number
of subscriptions, stored, and joined back to the subscription rows, by
broadcast where its size allows.

The four curve sources are the regional prior (source 0) and the three
cohort levels (sources 1..3). A source applies when its key equals the
row's dimensions exactly; a NULL dimension never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LEVEL_KEYS, LEVELS, SOURCE_DIMS, Periodicity, periodicity
from ..functions.fingerprints import row_fingerprint
from .joins import join_on, stored_lookup

SOURCES = (0, *LEVELS)


def unique_rows(rows: DataFrame, by: Sequence[str] = (), id_col: str = "tracking_id") -> DataFrame:
    """Keep one row per id: exact repeats count once, an id on differing rows is left out.

    One shuffle by id of one full row each; the smallest and largest fingerprint of
    an id's rows tell "all copies identical" apart from "conflicting".
    """
    by = list(by)
    others = [c for c in rows.columns if c not in (*by, id_col)]
    mark = row_fingerprint(rows, others)
    grouped = rows.groupBy(*by, id_col).agg(F.first(F.struct(*others)).alias("row"), F.min(mark).alias("lo"), F.max(mark).alias("hi"))
    return grouped.where("lo = hi").select(*by, id_col, "row.*")


def conflicting_ids(rows: DataFrame, by: Sequence[str] = (), id_col: str = "tracking_id") -> DataFrame:
    """Ids left out by :func:`unique_rows`, with the number of rows they had."""
    by = list(by)
    mark = row_fingerprint(rows, [c for c in rows.columns if c not in (*by, id_col)])
    grouped = rows.groupBy(*by, id_col).agg(F.min(mark).alias("lo"), F.max(mark).alias("hi"), F.count(F.lit(1)).alias("rows"))
    return grouped.where("lo <> hi").select(*by, id_col, "rows")


def _curve_arrays(long: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """One row per key with ``rates``/``weights`` arrays aligned to periods 2..N.

    Periods missing from the input become NULL entries. The per-key list is
    bounded by the horizon.
    """
    keys = list(keys)
    m = F.map_from_entries(F.collect_list(F.struct("period", F.struct("rate", "weight"))))
    periods = F.sequence(F.lit(2), F.lit(horizon))
    return (long.groupBy(*keys).agg(m.alias("m"))
            .select(*keys,
                    F.transform(periods, lambda p: F.col("m")[p]["rate"]).alias("rates"),
                    F.transform(periods, lambda p: F.col("m")[p]["weight"]).alias("weights")))


def level_curves(model: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """The model as a lookup table: one row per level key with ``rates``/``weights`` arrays.

    ``model`` is either the long model or already one row per key with the
    arrays (:func:`ltvcurves.operators.training.train_curves`).

    Stored (see :func:`stored_lookup`), so the training behind it runs once
    however many levels read it.
    """
    g = periodicity(g)
    if "rates" in model.columns:
        return stored_lookup(model.select(*by, "level", *LEVEL_KEYS, "rates", "weights"))
    return stored_lookup(_curve_arrays(model, [*by, "level", *LEVEL_KEYS], g.horizon))


def curve_sources(combos: DataFrame, model: DataFrame, priors: DataFrame | None,
                  g: Periodicity | str, by: Sequence[str] = (), curves: DataFrame | None = None) -> DataFrame:
    """Attach every source's curve to each dimension combination.

    Adds ``rates_<s>``/``weights_<s>`` arrays (NULL when source ``s`` does not
    apply) and ``has_<s>`` flags. ``priors`` may be None: then only the
    levels apply. ``curves`` is :func:`level_curves` of the model, when the
    caller already has it.
    """
    g = periodicity(g)
    by = list(by)
    out = combos
    if priors is not None:
        prior = _curve_arrays(priors.select("region", "period", "rate", "weight"), ["region"], g.horizon)
        out = join_on(out, prior.select("region", F.col("rates").alias("rates_0"), F.col("weights").alias("weights_0")),
                      ["region"], "left")
    else:
        out = out.select("*", F.lit(None).cast("array<double>").alias("rates_0"),
                         F.lit(None).cast("array<double>").alias("weights_0"))
    curves = level_curves(model, g, by) if curves is None else curves
    for level in LEVELS:
        keys = list(LEVEL_KEYS[:level])
        lk = curves.where(F.col("level") == level).select(
            *by, *keys, F.col("rates").alias(f"rates_{level}"), F.col("weights").alias(f"weights_{level}"))
        out = join_on(out, lk, [*by, *keys], "left")
    return out.select("*", *[F.col(f"rates_{s}").isNotNull().alias(f"has_{s}") for s in SOURCES])


def blend(sources: DataFrame, g: Periodicity | str) -> DataFrame:
    """Weighted mean of the applicable source curves per period 2..N.

    ``rates[p]`` is ``sum(rate * weight) / sum(weight)`` over the applicable
    sources, or 0 when their weights sum to 0; ``total_weights`` holds the
    weight sums.
    """
    g = periodicity(g)
    total = " + ".join(f"coalesce(get(weights_{s}, i), 0.0D)" for s in SOURCES)
    weighted = " + ".join(f"coalesce(get(rates_{s}, i) * get(weights_{s}, i), 0.0D)" for s in SOURCES)
    idx = f"sequence(0, {g.horizon - 2})"
    keep = [c for c in sources.columns if not c.startswith(("rates_", "weights_"))]
    return sources.select(
        *keep,
        F.expr(f"transform({idx}, i -> CASE WHEN ({total}) = 0 THEN 0.0D "
               f"ELSE try_divide({weighted}, {total}) END)").alias("rates"),
        F.expr(f"transform({idx}, i -> {total})").alias("total_weights"),
    )


def first_payment(amounts: Column | str = "amounts") -> Column:
    """The first period's amount, NULL read as 0."""
    a = F.col(amounts) if isinstance(amounts, str) else amounts
    return F.coalesce(a[0], F.lit(0.0))


def apply_blend(scored: DataFrame, blended: DataFrame, g: Periodicity | str,
                by: Sequence[str] = ()) -> DataFrame:
    """Forecast each scored row from its combination's blended curve.

    Adds ``first_amount``, ``forecast`` (first payment, then the amount of each
    later period), ``final_rates`` (amount over first payment, 0 when the
    first payment is 0), ``ltv``, ``lifetime`` and the ``has_<s>`` flags.
    NULL dimensions match NULL dimensions of the combination table.
    """
    g = periodicity(g)
    by = list(by)
    j = join_on(scored, blended.drop("total_weights"), [*by, *SOURCE_DIMS], "left", null_safe=True)
    first = F.col("first_amount")
    zeros = F.array_repeat(F.lit(0.0), g.horizon - 1)
    amounts = F.transform(F.coalesce(F.col("rates"), zeros), lambda r: first * r)
    j = j.withColumn("first_amount", first_payment()).withColumn("_amt", amounts)
    finals = F.transform(F.col("_amt"), lambda a: F.when(first == 0, F.lit(0.0))
                         .otherwise(F.coalesce(F.try_divide(a, first), F.lit(0.0))))
    total = F.aggregate(F.col("_amt"), F.lit(0.0), lambda acc, x: acc + x)
    return (j.withColumn("final_rates", finals)
            .withColumn("forecast", F.concat(F.array(first), F.col("_amt")))
            .withColumn("ltv", first + total)
            .withColumn("lifetime", F.lit(1.0) + F.aggregate(F.col("final_rates"), F.lit(0.0),
                                                              lambda acc, x: acc + x))
            .drop("_amt", "rates"))


def blended_curves(rows: DataFrame, model: DataFrame, priors: DataFrame | None,
                   g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Blended curve per distinct (``by``, region, country, operator, advertiser) of ``rows``."""
    combos = rows.select(*by, *SOURCE_DIMS).distinct()
    return blend(curve_sources(combos, model, priors, g, by), g)


def predict(window_rows: DataFrame, model: DataFrame, priors: DataFrame | None,
            g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Forecast every subscription of a scoring window.

    ``window_rows`` are the raw rows to score, in the internal subscription
    form. They are de-duplicated (:func:`unique_rows`); the blended curves
    are built from the combinations of the raw rows and stored.
    """
    by = list(by)
    scored = unique_rows(window_rows, by)
    curves = stored_lookup(blended_curves(window_rows, model, priors, g, by))
    return apply_blend(scored, curves, g, by)


def level_contributions(scored: DataFrame, sources: DataFrame, g: Periodicity | str,
                        by: Sequence[str] = ()) -> DataFrame:
    """Per scored row, source and period 2..N: first payment x rate x weight, and the weight.

    A source that does not apply contributes 0 to both.
    """
    g = periodicity(g)
    by = list(by)
    j = join_on(scored.select(*by, "tracking_id", *SOURCE_DIMS, first_payment().alias("first")),
                sources.drop(*[f"has_{s}" for s in SOURCES]), [*by, *SOURCE_DIMS], "left", null_safe=True)
    per_source = F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(f"rates_{s}").alias("r"), F.col(f"weights_{s}").alias("w"))
        for s in SOURCES])
    x = j.select(*by, "tracking_id", "first", F.explode_outer(per_source).alias("src"))
    x = x.select(*by, "tracking_id", "first", "src.source", "src.r", "src.w",
                 F.posexplode_outer(F.array_repeat(F.lit(0), g.horizon - 1)).alias("i", "_z"))
    r = F.get(F.col("r"), F.col("i"))
    w = F.get(F.col("w"), F.col("i"))
    return x.select(
        *by, "tracking_id", F.col("source").cast("int").alias("source"), (F.col("i") + 2).alias("period"),
        F.coalesce(F.col("first") * r * w, F.lit(0.0)).alias("contribution"),
        F.coalesce(w, F.lit(0.0)).alias("weight"),
    )
