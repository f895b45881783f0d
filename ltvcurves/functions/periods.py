"""Calendar and period-label expressions.

Everything here is either a ``Column`` expression (evaluated JVM-side inside
whole-stage code generation) or a tiny scalar helper that turns a run date
into the literal dates a job filters on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Periodicity


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(period: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Zero-padded period label such as ``week02`` or ``rate02final``."""
    fmt = prefix.replace("%", "%%") + "%02d" + suffix.replace("%", "%%")
    return F.format_string(fmt, _col(period))


def parse_period(label: Column | str) -> Column:
    """The period number inside a label: ``week07`` -> 7, ``rate12final`` -> 12."""
    return F.regexp_extract(_col(label), r"(\d+)", 1).cast("int")


def iso_week_code(day: Column | str) -> Column:
    """ISO year * 100 + ISO week of a date, e.g. 2021-01-03 -> 202053."""
    d = _col(day)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def month_code(day: Column | str) -> Column:
    """Calendar year * 100 + month of a date, e.g. 2021-12-26 -> 202112."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def period_code(day: Column | str, g: Periodicity) -> Column:
    """The join-period label a subscription of periodicity ``g`` carries."""
    return iso_week_code(day) if g.unit == "week" else month_code(day)


def last_sunday_before(day: Column | str) -> Column:
    """The last Sunday strictly before a date (a Sunday maps to the one before)."""
    return F.next_day(F.date_sub(_col(day), 8), "Sun")


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks between two dates, truncated toward zero."""
    days = F.datediff(_col(later), _col(earlier))
    return F.when(days >= 0, F.floor(days / 7)).otherwise(-F.floor(-days / 7)).cast("int")


def cohort_age(joined: Column | str, newest: Column | str, per_year: int) -> Column:
    """Periods from a cohort's join label to the newest label of its level.

    Labels are ``YYYYPP``. Every year counts ``per_year`` periods, so week 53
    of one year and week 1 of the next can get the same age.
    """
    j, n = _col(joined), _col(newest)
    years = F.floor(n / 100) - F.floor(j / 100)
    return (years * per_year + (n % 100 - j % 100)).cast("int")


def iso_weeks_apart(start: Column | str, end: Column | str) -> Column:
    """Whole Monday-to-Sunday weeks from the week holding ``start`` to the one holding ``end``."""
    s = F.to_date(F.date_trunc("week", _col(start)))
    e = F.to_date(F.date_trunc("week", _col(end)))
    return (F.datediff(e, s) / 7).cast("int")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Calendar months from the month holding ``start`` to the month holding ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def billing_period(joined: Column | str, billed: Column | str, unit: str) -> Column:
    """1-based billing period of a bill: 1 is the week or month of sign-up."""
    if unit == "week":
        return iso_weeks_apart(joined, billed) + 1
    return months_apart(joined, billed) + 1


def period_month(joined: Column | str, period: Column | str, unit: str) -> Column:
    """Calendar month (YYYYMM) that a billing period belongs to, by the day on which a weekly period begins."""
    d, p = _col(joined), _col(period)
    return month_code(F.date_add(d, (p - 1) * 7) if unit == "week" else F.add_months(F.trunc(d, "month"), p - 1))


# Scalar helpers for run parameters --------------------------------------------------------


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def run_cutoff(run_date: str | dt.date) -> dt.date:
    """The last Sunday strictly before the run date: the newest join day a run uses."""
    d = as_date(run_date)
    back = (d.weekday() + 1) % 7 or 7  # Monday=0 .. Sunday=6
    return d - dt.timedelta(days=back)


def scoring_window(cutoff: str | dt.date) -> tuple[dt.date, dt.date]:
    """The four weeks of joins ending at the cut-off, both ends included."""
    c = as_date(cutoff)
    return c - dt.timedelta(days=27), c


def backtest_cutoffs(top_day: str | dt.date, weeks: int) -> list[dt.date]:
    """``(weeks + 1) // 4`` cut-offs, 28 days apart, going back from ``top_day``."""
    top = as_date(top_day)
    return [top - dt.timedelta(days=28 * i) for i in range((weeks + 1) // 4)]
