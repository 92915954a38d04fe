"""Calendar helpers that do not depend on the session time zone.

All observation dates are instants at midnight UTC.  Parsing goes through DATE values
(which carry no zone) and turns them into instants with ``utc_midnight``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def utc_midnight(day: Column) -> Column:
    """Instant of midnight UTC on a DATE."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _DAY_SECONDS)


def utc_date(ts: Column) -> Column:
    """Calendar DATE of an instant, read in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def add_days(ts: Column, days: int) -> Column:
    """Instant shifted by whole days of 24 hours."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * _DAY_SECONDS * 1_000_000))


def days_between(earlier: Column, later: Column) -> Column:
    """Whole calendar days (UTC) from ``earlier`` to ``later``."""
    return F.datediff(utc_date(later), utc_date(earlier))


def iso_day(text: Column) -> Column:
    """Midnight UTC of a real calendar date written YYYY-MM-DD, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        utc_midnight(F.try_to_date(text, "yyyy-MM-dd")),
    )


def bound_start(text: Column) -> Column:
    """First instant of a bound written YYYY-MM-DD, YYYY-MM or YYYY (after trimming), else NULL."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^[0-9]{4}$"), utc_midnight(F.try_to_date(t, "yyyy")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), utc_midnight(F.try_to_date(t, "yyyy-MM")))
        .otherwise(iso_day(t))
    )


def period_start(label: Column) -> Column:
    """First instant of a provider period label.

    Accepted forms: YYYY (January 1), YYYY-MM (first of the month), YYYY-Qn with n in
    1..4 (first day of the quarter) and a real YYYY-MM-DD date.  Weeks, semesters,
    impossible dates and anything else give NULL.
    """
    quarter_month = (F.substring(label, 7, 1).cast("int") - 1) * 3 + 1
    quarter_day = F.make_date(F.substring(label, 1, 4).cast("int"), quarter_month, F.lit(1))
    return (
        F.when(label.rlike(r"^[0-9]{4}$"), utc_midnight(F.try_to_date(label, "yyyy")))
        .when(label.rlike(r"^[0-9]{4}-[0-9]{2}$"), utc_midnight(F.try_to_date(label, "yyyy-MM")))
        .when(label.rlike(r"^[0-9]{4}-Q[1-4]$"), utc_midnight(quarter_day))
        .otherwise(iso_day(label))
    )
