"""Training: from subscription rows to revenue-retention curves and weights.

The plan has one expensive step, the scan of the extract, which is reduced
map-side to one row per finest cohort (join period x country x operator x
advertiser) holding per-period sums and counts. Everything after that runs on
cohort-sized data: the three levels are rolled up from the finest cohorts,
level-wide values are broadcast back (a handful of rows), and the curve of a
key is an ordinary ``groupBy(level, key, period)``.

Every function takes ``by``, extra grouping columns carried through every
aggregate and join (a backtest passes its cut-off date), so several models
are trained in one pass without mixing.

Vocabulary: a cohort is a level key plus a join period; ``n`` is its size (the
count of non-NULL first-period amounts, zeros included) and ``means`` holds its
mean non-NULL revenue per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LEVEL_KEYS, LEVELS, WEIGHT_BASE, Periodicity, periodicity
from ..functions.periods import cohort_age
from ..session import materialize

KEYS = list(LEVEL_KEYS)


def _null_str() -> Column:
    return F.lit(None).cast("string")


def shift_late_bills(amounts: Column | str, horizon: int) -> Column:
    """Paid periods moved to the front in their order, zeros after; NULL counts as unpaid.

    ``[0, 5, NULL, 3, 0, 2]`` becomes ``[5, 3, 2, 0, 0, 0]``. Negative amounts
    (refunds) count as paid.
    """
    a = F.col(amounts) if isinstance(amounts, str) else amounts
    paid = F.filter(a, lambda x: x.isNotNull() & (x != 0))
    return F.concat(paid, F.array_repeat(F.lit(0.0), F.lit(horizon) - F.size(paid)))


def finest_sums(subs: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Per-period sums and counts of revenue per finest cohort (``by``, join period, all three keys).

    This is the only step that reads subscription rows; with map-side
    partial aggregation it shuffles one row per finest cohort and task.
    """
    g = periodicity(g)
    by, joined = list(by), g.joined_col
    return subs.groupBy(*by, joined, *KEYS).agg(
        F.expr("count(get(amounts, 0))").alias("n"),
        *[F.expr(f"sum(get(amounts, {i}))").alias(f"s{i}") for i in range(g.horizon)],
        *[F.expr(f"count(get(amounts, {i}))").alias(f"c{i}") for i in range(g.horizon)],
    )


def level_sums(finest: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Finest-cohort sums rolled up to the three levels: ``n``, ``s0..``, ``c0..`` per level cohort.

    A row feeds a level only when the level's keys and its join period are
    non-NULL; key columns beyond the level are NULL. Finest cohorts are the third
    level as they stand; each lower level sums up the rows of the one above it,
    those with missing keys included.
    """
    g = periodicity(g)
    by, joined, sums = list(by), g.joined_col, sum_columns(g)
    rows = materialize(finest.where(F.col(joined).isNotNull() & F.col("country").isNotNull()))
    levels = None
    for level in reversed(LEVELS):
        keys = KEYS[:level]
        if level < len(KEYS):
            rows = rows.groupBy(*by, joined, *keys).agg(F.sum("n").alias("n"), *[F.expr(f"sum({c})").alias(c) for c in sums])
        complete = rows.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).select(
            *by, F.lit(level).alias("level"), *keys, *[_null_str().alias(k) for k in KEYS[level:]], joined, "n", *sums)
        levels = complete if levels is None else levels.unionByName(complete)
    return levels


def sum_columns(g: Periodicity) -> list[str]:
    return [f"s{i}" for i in range(g.horizon)] + [f"c{i}" for i in range(g.horizon)]


def with_means(sums: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Cohort rows with ``n`` and the per-period ``means`` array from their sums and counts."""
    g = periodicity(g)
    means = F.expr("array(" + ", ".join(f"try_divide(s{i}, c{i})" for i in range(g.horizon)) + ")")
    return sums.select(*by, "level", *KEYS, g.joined_col, F.col("n").cast("long").alias("n"), means.alias("means"))


def level_rollup(finest: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Cohorts of the three levels rolled up from finest-cohort sums (see :func:`cohort_stats`)."""
    return with_means(level_sums(finest, g, by), g, by)


def cohort_stats(subs: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Size and per-period mean revenue of every cohort at every level.

    One row per ``by``, level, key and join period, with ``n`` and ``means``
    (one mean per period, NULL where no amount was seen). A row feeds a
    level only when the level's keys and its join period are non-NULL; key
    columns beyond the level are NULL. Keys are compared exactly as given.
    """
    return level_rollup(finest_sums(subs, g, by), g, by)


def level_stats(cohorts: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Per level: the newest join period, and the plain mean of the cohorts' first-period means.

    Each cohort counts once in ``mean_first`` whatever its size; cohorts
    whose first-period mean is NULL are skipped, zeros are included.
    """
    g = periodicity(g)
    return cohorts.groupBy(*by, "level").agg(
        F.max(g.joined_col).alias("newest"),
        F.avg(F.col("means")[0]).alias("mean_first"),
    )


def eligible(age: Column, period: Column, g: Periodicity) -> Column:
    """Recency rule: a cohort of this age may feed this period's curve.

    It must be old enough (``age >= p``); up to the near horizon it must
    also be recent (``age <= p + recency``).
    """
    return (age >= period) & ((period > F.lit(g.near)) | (age <= period + F.lit(g.recency)))


def first_eligible_period(age: Column, g: Periodicity) -> Column:
    """The smallest period 2..N at which a cohort of this age is eligible, or NULL.

    Up to the near horizon the eligible periods are ``max(2, age - R)`` to
    ``min(age, H)``; beyond it, ``H + 1`` to ``min(age, N)``. Closed form, so
    it costs a few arithmetic operations per cohort.
    """
    near_first = F.greatest(F.lit(2), age - F.lit(g.recency))
    near_ok = near_first <= F.least(age, F.lit(g.near))
    far_ok = (age >= F.lit(g.near + 1)) & F.lit(g.near + 1 <= g.horizon)
    return F.when(near_ok, near_first).when(far_ok, F.lit(g.near + 1)).cast("int")


def first_bad_period(adjusted: str, horizon: int) -> Column:
    """1-based position of the first NULL or zero among the ``horizon`` means in ``adjusted``, 0 when there is none."""
    return F.expr(f"CAST(array_position(transform(slice({adjusted}, 1, {horizon}), _mean -> coalesce(_mean = 0, true)), true) AS INT)")


def survival_chain(adjusted: str, first: str, bad: str, horizon: int) -> Column:
    """Running product of period-over-period ratios, broken for good by a NULL or zero mean.

    ``adjusted`` names the means with the first one imputed and ``bad`` its
    :func:`first_bad_period`. The product telescopes to ``mean(p) / mean(1)``
    while every earlier mean is non-NULL and non-zero; after the first bad
    mean every survival is NULL. A zero mean itself still gives survival 0.
    Only the means up to the first bad one are divided. One expression per period
    would make a method too long for the JVM to compile.
    """
    # The first mean is a divisor only when it is not the bad one, so the division cannot fail.
    unbroken = f"slice({adjusted}, 2, CASE WHEN {bad} = 0 THEN {horizon - 1} ELSE {bad} - 1 END)"
    broken = f"array_repeat(CAST(NULL AS DOUBLE), CASE WHEN {bad} = 0 THEN 0 ELSE {horizon} - {bad} END)"
    return F.expr(f"concat(array(1.0D), transform({unbroken}, _mean -> _mean / {first}), {broken})")


def direct_survival(adjusted: str, first: str, horizon: int) -> Column:
    """Mean revenue over the first-period mean, with no break rule."""
    return F.expr("array(" + ", ".join(f"try_divide({adjusted}[{i}], {first})" for i in range(horizon)) + ")")


def retention_ratios(adjusted: str, horizon: int) -> Column:
    """Mean revenue over the previous period's mean; 1 for the first period."""
    items = ["1.0D"] + [f"try_divide({adjusted}[{i}], {adjusted}[{i - 1}])" for i in range(1, horizon)]
    return F.expr(f"array({', '.join(items)})")


def aged_cohorts(cohorts: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
                 method: str = "chain") -> DataFrame:
    """Cohorts with age, imputed first-period mean, and survival per period.

    A first-period mean of exactly 0 is replaced by the level's
    ``mean_first`` (``imputed`` is then true); a NULL one stays NULL.
    ``method`` is ``'chain'`` (break after a NULL or zero mean) or
    ``'direct'`` (mean over first mean, no break).
    """
    g = periodicity(g)
    by = list(by)
    stats = level_stats(cohorts, g, by)  # one row per level and run: broadcast is bounded
    c = cohorts.join(F.broadcast(stats), [*by, "level"])
    raw_first = F.col("means")[0]
    imputed = F.coalesce(raw_first == 0, F.lit(False))
    first = F.when(imputed, F.col("mean_first")).otherwise(raw_first)
    c = c.select(
        *cohorts.columns, "newest", "mean_first",
        cohort_age(F.col(g.joined_col), F.col("newest"), g.per_year).alias("age"),
        imputed.alias("imputed"), first.alias("first_mean"),
    )
    c = c.withColumn("adjusted", F.concat(F.array(F.col("first_mean")), F.slice(F.col("means"), 2, g.horizon - 1)))
    if method == "chain":
        c = c.withColumn("bad", first_bad_period("adjusted", g.horizon))
        surv = survival_chain("adjusted", "first_mean", "bad", g.horizon)
    else:
        surv = direct_survival("adjusted", "first_mean", g.horizon)
    return c.select(*[x for x in c.columns if x != "bad"], surv.alias("survival"),
                    first_eligible_period(F.col("age"), g).alias("first_eligible"))


def _eligible_sql(p: int, g: Periodicity) -> str:
    return f"age >= {p}" if p > g.near else f"age BETWEEN {p} AND {p + g.recency}"


def key_curves(aged: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``by``, level and key: ``rates`` and ``weights`` arrays for periods 2..N and ``kept``.

    ``rates[p]`` is the plain mean of the non-NULL survivals of the key's
    cohorts eligible at ``p`` (0 when there is none); ``weights[p]`` is
    ``WEIGHT_BASE ** level`` times their summed size. A key appears when at
    least one of its cohorts is eligible at some period; it is ``kept`` when
    one is eligible at the smallest period where any cohort of its level is.

    One aggregate over cohort rows: each cohort adds to every period it is
    eligible for through conditional sums, so no row is exploded per period.
    """
    g = periodicity(g)
    by = list(by)
    first_period = aged.groupBy(*by, "level").agg(F.min("first_eligible").alias("first_period"))
    x = aged.join(F.broadcast(first_period), [*by, "level"])
    aggs = []
    for p in range(2, g.horizon + 1):
        e = _eligible_sql(p, g)
        aggs.append(F.expr(f"avg(CASE WHEN {e} THEN survival[{p - 1}] END)").alias(f"r{p}"))
        aggs.append(F.expr(f"sum(CASE WHEN {e} THEN n END)").alias(f"v{p}"))
    grouped = x.groupBy(*by, "level", *KEYS).agg(
        F.max(eligible(F.col("age"), F.col("first_period"), g)).alias("kept"),
        F.max(F.col("first_eligible").isNotNull()).alias("any_eligible"),
        *aggs,
    ).where("any_eligible")
    base = f"pow({float(WEIGHT_BASE)}, level)"
    rates = F.expr("array(" + ", ".join(f"coalesce(r{p}, 0.0D)" for p in range(2, g.horizon + 1)) + ")")
    weights = F.expr("array(" + ", ".join(f"{base} * coalesce(v{p}, 0)" for p in range(2, g.horizon + 1)) + ")")
    return grouped.select(*by, "level", *KEYS, rates.alias("rates"), weights.alias("weights"),
                          F.coalesce(F.col("kept"), F.lit(False)).alias("kept"))


def curves_to_long(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per key and period 2..N from per-key ``rates``/``weights`` arrays."""
    by = list(by)
    extra = [c for c in curves.columns if c not in (*by, "level", *KEYS, "rates", "weights")]
    x = curves.select(*by, "level", *KEYS, *extra, F.posexplode_outer(F.arrays_zip("rates", "weights")).alias("i", "z"))
    return x.select(*by, "level", *KEYS, (F.col("i") + 2).cast("int").alias("period"),
                    F.col("z.rates").alias("rate"), F.col("z.weights").alias("weight"), *extra)


def level_curve_candidates(aged: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Rate and weight of every key and period 2..N, with the ``kept`` flag (see :func:`key_curves`)."""
    return curves_to_long(key_curves(aged, g, by), by)


def train_curves(subs: DataFrame, g: Periodicity | str, by: Sequence[str] = (), method: str = "chain") -> DataFrame:
    """The model as one row per kept key with ``rates``/``weights`` arrays (see :func:`train`)."""
    return train_curves_from_cohorts(cohort_stats(subs, g, by), g, by, method)


def train_curves_from_cohorts(cohorts: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
                              method: str = "chain") -> DataFrame:
    cohorts = materialize(cohorts)
    aged = aged_cohorts(cohorts, g, by, method)
    return key_curves(aged, g, by).where("kept").drop("kept")


def train_from_cohorts(cohorts: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
                       method: str = "chain") -> DataFrame:
    """The long model from a cohort table (see :func:`train`)."""
    return curves_to_long(train_curves_from_cohorts(cohorts, g, by, method), by)


def train(subs: DataFrame, g: Periodicity | str, by: Sequence[str] = (), method: str = "chain") -> DataFrame:
    """Fit curves and weights for all levels.

    Returns the long model: one row per ``by``, level, key and period 2..N
    with ``rate`` and ``weight``. Keys without a cohort at their level's
    first eligible period are dropped.

    The cohort table is checkpointed: it is small whatever the input size
    (bounded by join periods x level keys), and every later step reads it
    several times, so the scan of the subscriptions runs exactly once.
    """
    return train_from_cohorts(cohort_stats(subs, g, by), g, by, method)


def damp_small_cohorts(model: DataFrame, share: float = 0.1, factor: float = 100.0,
                       by: Sequence[str] = ()) -> DataFrame:
    """Cut the weight of level-2 and level-3 keys holding a small share of their country.

    For a key's period, its eligible volume ``weight / base**level`` is
    compared with the volume of its country's level-1 curve at that period;
    below ``share`` of it, the weight is divided by ``factor``. Rates and
    level-1 rows are unchanged, as are rows whose country volume is 0 or
    missing.
    """
    by = list(by)
    base = float(WEIGHT_BASE)
    country = model.where(F.col("level") == 1).select(
        *by, "country", "period", (F.col("weight") / base).alias("country_volume"))
    m = model.join(country, [*by, "country", "period"], "left")
    own = F.col("weight") / F.pow(F.lit(base), F.col("level"))
    damp = (F.col("level") > 1) & (F.col("country_volume") > 0) & \
        (F.try_divide(own, F.col("country_volume")) < share)
    return m.select(
        *by, "level", *KEYS, "period", "rate",
        F.when(F.coalesce(damp, F.lit(False)), F.col("weight") / factor).otherwise(F.col("weight")).alias("weight"),
    )


def model_curves(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per level key with ``rates`` and ``weights`` arrays for periods 2..N.

    The per-key list is bounded by the forecast horizon.
    """
    by = list(by)
    pts = F.sort_array(F.collect_list(F.struct("period", "rate", "weight")))
    return (model.groupBy(*by, "level", *KEYS).agg(pts.alias("pts"))
            .select(*by, "level", *KEYS,
                    F.transform("pts", lambda x: x["rate"]).alias("rates"),
                    F.transform("pts", lambda x: x["weight"]).alias("weights")))


def model_wide(model: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """The stored wide layout: ``weightNN`` and ``rate_<unit>NN_cum`` columns per level key."""
    g = periodicity(g)
    by = list(by)
    curves = model_curves(model, by)
    n = g.horizon
    weights = [F.expr(f"coalesce(get(weights, {p - 2}), 0.0D)").alias(f"weight{p:02d}") for p in range(2, n + 1)]
    rates = [F.lit(1.0).alias(f"rate_{g.unit}01_cum")] + [
        F.expr(f"coalesce(get(rates, {p - 2}), 0.0D)").alias(f"rate_{g.unit}{p:02d}_cum") for p in range(2, n + 1)]
    return curves.select(*by, "level", *KEYS, *weights, *rates)
