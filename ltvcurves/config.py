"""Model settings per billing periodicity.

A subscription is billed weekly or monthly. Every setting of the retention
model that depends on that choice lives in :class:`Periodicity`, so the
operators take one object instead of a handful of loose numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Cohort levels, from the broadest to the most specific. A level's curve is
# keyed on the first ``level`` columns of this list.
LEVEL_KEYS: tuple[str, ...] = ("country", "network_operator", "advertiser")
LEVELS: tuple[int, ...] = (1, 2, 3)

# A level's weight is WEIGHT_BASE ** level times its eligible volume, so a
# more specific curve outweighs a broader one built on the same volume.
WEIGHT_BASE = 10

# Label stamped on forecasts, cubes and curves produced by this model.
MODEL_VERSION = "final-curves"

# Dimensions of a cohort cell in the reports, and of a final curve.
CELL_DIMS: tuple[str, ...] = ("region", "country", "network_operator", "advertiser", "periodicity")
CURVE_DIMS: tuple[str, ...] = (
    "region", "country", "network_operator", "pid", "advertiser", "advertiser_id", "periodicity",
)
# Columns that choose which curve sources apply to a subscription.
SOURCE_DIMS: tuple[str, ...] = ("region", "country", "network_operator", "advertiser")
# Descriptive columns of a subscription row (everything but id, dates and revenue).
SUBSCRIPTION_DIMS: tuple[str, ...] = (
    "region", "country", "network_operator", "pid", "advertiser", "advertiser_id",
    "periodicity", "price_point",
)


@dataclass(frozen=True)
class Periodicity:
    """Calendar and model constants for one billing periodicity.

    unit     -- name of the billing period, also the prefix of revenue columns
    horizon  -- number of billing periods forecast (N)
    per_year -- periods per year used when measuring cohort age (Y)
    near     -- last period whose curve uses only recent cohorts (H)
    recency  -- how many periods older than ``p`` a cohort may be to feed
                period ``p`` while ``p <= near`` (R)
    """

    unit: str
    horizon: int
    per_year: int
    near: int
    recency: int

    @property
    def joined_col(self) -> str:
        return f"joined_{self.unit}"

    def period_cols(self) -> list[str]:
        return [f"{self.unit}{p:02d}" for p in range(1, self.horizon + 1)]


WEEK = Periodicity(unit="week", horizon=52, per_year=52, near=26, recency=4)
MONTH = Periodicity(unit="month", horizon=12, per_year=12, near=6, recency=1)


def periodicity(name: str | Periodicity) -> Periodicity:
    """Look up the settings for ``'week'`` or ``'month'``.

    Daily billing has a horizon but no age rule or prior curve, so it is
    rejected rather than half supported.
    """
    if isinstance(name, Periodicity):
        return name
    table = {"week": WEEK, "month": MONTH}
    if name not in table:
        raise ValueError(f"periodicity must be 'week' or 'month', not {name!r}")
    return table[name]
