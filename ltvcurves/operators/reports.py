"""Reports built from forecasts: curves, period forecasts, the LTV cube and payouts.

Forecast rows carry their curve as arrays, so per-cell reports are one
``groupBy`` with map-side partial aggregation, and per-period reports sum
array elements inside that aggregate before unpivoting the (small) result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CELL_DIMS, CURVE_DIMS, MODEL_VERSION, Periodicity, periodicity
from ..functions.periods import period_label
from .joins import join_on


def id_order(id_col: str = "tracking_id") -> Column:
    """Sort key for "first row in id order": whole-number ids first by value, then the rest as text."""
    as_num = F.col(id_col).try_cast("bigint")
    return F.struct(as_num.isNull().alias("text"), as_num.alias("num"), F.col(id_col).alias("id"))


def final_curves(pred: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """One curve per distinct cell of the eight curve dimensions (NULL equals NULL).

    The curve is the ``final_rates`` of the cell's first row in id order;
    ``lifetime`` is 1 plus their sum. ``order_key`` is kept so that later
    de-duplication can follow the same order.
    """
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CURVE_DIMS]
    pick = F.min_by(F.struct(id_order().alias("order_key"), F.col("final_rates").alias("rates")), id_order())
    out = pred.groupBy(*by, *dims).agg(pick.alias("c"))
    return out.select(*by, *dims, F.col("c.rates").alias("rates"),
                      (F.lit(1.0) + F.aggregate("c.rates", F.lit(0.0), lambda a, x: a + x)).alias("lifetime"),
                      F.col("c.order_key").alias("order_key"))


def distinct_curves(finals: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Curves alive in period 2, one per six-dimension cell, the first in id order."""
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CELL_DIMS]
    alive = finals.where(F.col("rates")[0] != 0)
    out = alive.groupBy(*by, *dims).agg(F.min_by("rates", "order_key").alias("rates"))
    return out


def weighted_curves(curves: DataFrame, g: Periodicity | str, by: Sequence[str] = ()) -> DataFrame:
    """Long publishable curves: one row per cell and period label ``rateNNfinal``.

    ``rates`` is 1 for period 1 and the curve's value after; ``lifetime`` is
    the running sum of ``rates`` from period 1.
    """
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CELL_DIMS]
    full = F.concat(F.array(F.lit(1.0)), F.col("rates"))
    start = F.struct(F.array().cast("array<double>").alias("sums"), F.lit(0.0).alias("total"))
    running = F.aggregate(full, start, lambda a, r: F.struct(
        F.concat(a["sums"], F.array(a["total"] + r)).alias("sums"), (a["total"] + r).alias("total")))["sums"]
    x = curves.select(*by, *dims, F.arrays_zip(full.alias("r"), running.alias("l")).alias("z"))
    x = x.select(*by, *dims, F.posexplode_outer("z").alias("i", "p"))
    return x.select(*by, *dims, period_label(F.col("i") + 1, "rate", "final").alias("period"),
                    F.col("p.r").alias("rates"), F.col("p.l").alias("lifetime"))


def latest_curves(curves: DataFrame, g: Periodicity | str) -> DataFrame:
    """Per country and operator, the curve of the newest cohort: data behind the curve chart.

    Among cells of the newest join period, the first by region, advertiser
    and periodicity (text order, NULL first) is taken.
    """
    g = periodicity(g)
    order = F.struct((-F.col(g.joined_col)).alias("newest"), "region", "advertiser", "periodicity")
    cell = F.struct(g.joined_col, "region", "advertiser", "periodicity", "rates")
    pick = curves.groupBy("country", "network_operator").agg(F.min_by(cell, order).alias("c"))
    full = F.concat(F.array(F.lit(1.0)), F.col("c.rates"))
    x = pick.select("country", "network_operator", F.col(f"c.{g.joined_col}").alias(g.joined_col),
                    F.col("c.region").alias("region"), F.col("c.advertiser").alias("advertiser"),
                    F.col("c.periodicity").alias("periodicity"), F.posexplode_outer(full).alias("i", "rates"))
    return x.select("country", "network_operator", g.joined_col, "region", "advertiser", "periodicity",
                    period_label(F.col("i") + 1, "rate", "final").alias("period"), "rates")


def complete_cells(pred: DataFrame, g: Periodicity | str) -> DataFrame:
    """Forecast rows whose six cell dimensions are all non-NULL (the rest cannot be reported)."""
    g = periodicity(g)
    cond = F.lit(True)
    for c in [g.joined_col, *CELL_DIMS]:
        cond = cond & F.col(c).isNotNull()
    return pred.where(cond)


def period_forecast(pred: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
                    model_version: str = MODEL_VERSION) -> DataFrame:
    """Summed forecast per cell and period, the backtest output of a scoring run.

    The per-period sums are taken inside one aggregate over the forecast
    arrays, then the small per-cell result is unpivoted.
    """
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CELL_DIMS]
    sums = [F.expr(f"sum(forecast[{i}])").alias(f"p{i}") for i in range(g.horizon)]
    cells = complete_cells(pred, g).groupBy(*by, *dims).agg(*sums)
    x = cells.select(*by, *dims, F.posexplode_outer(F.expr("array(" + ", ".join(f"p{i}" for i in range(g.horizon)) + ")")).alias("i", "prediction"))
    return x.select(*by, *dims, F.lit(model_version).alias("model_version"),
                    (F.col("i") + 1).cast("int").alias("period"), "prediction")


def ltv_cube(pred: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
             model_version: str = MODEL_VERSION) -> DataFrame:
    """Total forecast LTV and number of subscribers per cohort cell.

    Scored rows hold each tracking_id once, so the row count is the exact
    distinct count and needs no second aggregation.
    """
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CELL_DIMS]
    return (complete_cells(pred, g).groupBy(*by, *dims)
            .agg(F.sum("ltv").alias("amount"), F.count(F.lit(1)).alias("volume"))
            .select(*by, *dims, F.lit(model_version).alias("model_version"), "amount", "volume"))


def approx_ltv_cube(pred: DataFrame, g: Periodicity | str, by: Sequence[str] = (),
                    model_version: str = MODEL_VERSION, lg_k: int = 12) -> DataFrame:
    """The LTV cube with a sketch-based subscriber count.

    Uses mergeable HLL sketches; small cells (a few hundred ids with
    ``lg_k=12``) are counted from the sketch's exact coupon list, and larger
    ones carry about 1.6% relative error.
    """
    g = periodicity(g)
    by = list(by)
    dims = [g.joined_col, *CELL_DIMS]
    return (complete_cells(pred, g).groupBy(*by, *dims)
            .agg(F.sum("ltv").alias("amount"), F.hll_sketch_agg("tracking_id", lg_k).alias("sk"))
            .select(*by, *dims, F.lit(model_version).alias("model_version"), "amount",
                    F.hll_sketch_estimate("sk").cast("double").alias("approx_volume")))


COST_LEVELS = (
    ("operator", ("network_operator", "advertiser", "country")),
    ("advertiser", ("advertiser", "country")),
    ("country", ("country",)),
)


def payout_by_level(costs: DataFrame) -> DataFrame:
    """Mean payout of the raw cost rows at each fallback key.

    One rollup pass over the cost rows; a row joins a key only when all the
    key's columns are non-NULL, and a group whose payouts are all NULL gets
    a NULL mean.
    """
    r = costs.rollup("country", "advertiser", "network_operator").agg(
        F.avg("payout").alias("payout"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "operator").when(F.col("gid") == 1, "advertiser")
             .when(F.col("gid") == 3, "country"))
    r = r.withColumn("level", level).where(F.col("level").isNotNull())
    complete = (F.col("country").isNotNull()
                & ((F.col("gid") >= 3) | F.col("advertiser").isNotNull())
                & ((F.col("gid") >= 1) | F.col("network_operator").isNotNull()))
    return r.where(complete).select("level", "network_operator", "advertiser", "country", "payout")


def payout_fallback(cube: DataFrame, payouts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Attach the payout of the most specific cost key available.

    Tries (operator, advertiser, country), then (advertiser, country), then
    country; ``matched`` names the level used, or ``'none'``.
    """
    out = cube
    for name, cols in COST_LEVELS:
        lk = payouts.where(F.col("level") == name).select(*cols, F.col("payout").alias(f"payout_{name}"))
        out = join_on(out, lk, list(cols), "left")
    choice = F.coalesce(*[
        F.when(F.col(f"payout_{n}").isNotNull(), F.struct(F.col(f"payout_{n}").alias("payout"), F.lit(n).alias("matched")))
        for n, _ in COST_LEVELS])
    out = out.withColumn("_c", choice)
    return out.select(*cube.columns, F.col("_c.payout").alias("payout"),
                      F.coalesce(F.col("_c.matched"), F.lit("none")).alias("matched"))


def payout_coverage(cube_with_payout: DataFrame, g: Periodicity | str) -> DataFrame:
    """Cells, amount and share of amount per join period and payout level; levels without cells count 0."""
    g = periodicity(g)
    names = [n for n, _ in COST_LEVELS] + ["none"]
    sums = cube_with_payout.groupBy(g.joined_col).agg(F.sum("amount").alias("total"), *[
        F.struct(F.lit(n).alias("matched"), F.count_if(F.col("matched") == n).alias("cells"),
                 F.coalesce(F.sum(F.when(F.col("matched") == n, F.col("amount"))), F.lit(0.0)).alias("amount")).alias(n) for n in names])
    x = sums.select(g.joined_col, "total", F.explode(F.array(*names)).alias("level"))
    return x.select(
        g.joined_col, "level.matched", "level.cells", "level.amount",
        F.when(F.col("total") != 0, F.col("level.amount") / F.col("total")).alias("share"))


def format_cube(cube_with_payout: DataFrame, g: Periodicity | str) -> DataFrame:
    """The published cube: ten columns in order, the join period as text, missing payout 0."""
    g = periodicity(g)
    return cube_with_payout.select(
        F.col(g.joined_col).cast("string").alias(g.joined_col), "region", "country", "network_operator",
        "advertiser", "periodicity", F.col("amount").cast("double").alias("amount"), "model_version",
        F.col("volume").cast("long").alias("volume"),
        F.coalesce(F.col("payout"), F.lit(0.0)).alias("payout"))
