"""Date parsing and ingest-time buckets.  All bucket arithmetic is on epoch seconds, so it is
UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("6h", "day", "week")
_SIX_HOURS = 6 * 3600
_DAY = 86400


def iso_date(col: Column) -> Column:
    """Date written by an ISO 8601 calendar date text, else null.

    Accepted in full: ``yyyy-mm-dd``, ``yyyymmdd`` and the week date ``yyyy-Www-d``
    (ISO weeks, Monday = 1), with a valid day and a year from 1 to 9999.  Datetimes,
    epochs, surrounding white space and impossible dates give null.
    """
    year = F.substring(col, 1, 4).try_cast("int")
    extended = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    basic = col.rlike(r"^[0-9]{8}\z")
    week = col.rlike(r"^[0-9]{4}-W[0-9]{2}-[1-7]\z")
    week_no = F.when(week, F.substring(col, 7, 2).try_cast("int"))
    day_no = F.when(week, F.substring(col, 10, 1).try_cast("int"))
    week_year = F.when(week & (year >= 1), year)
    jan4 = F.make_date(week_year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    weeks_in_year = F.when(F.weekofyear(F.make_date(week_year, F.lit(12), F.lit(28))) == 53, 53).otherwise(52)
    week_date = F.date_add(week1_monday, (week_no - 1) * 7 + (day_no - 1))
    return (
        F.when(year < 1, F.lit(None).cast("date"))
        .when(extended, F.try_to_date(col, "yyyy-MM-dd"))
        .when(basic, F.try_to_date(col, "yyyyMMdd"))
        .when(week & (week_no >= 1) & (week_no <= weeks_in_year) & (F.year(week_date) <= 9999), week_date)
        .otherwise(F.lit(None).cast("date"))
    )


def posted_date(col: Column, lenient: bool = False) -> Column:
    """The posting date of a board's text: ``iso_date``, or with ``lenient`` also the UTC day of
    an ISO datetime (``yyyy-mm-ddThh:mm[:ss[.f]]`` with an optional ``Z`` or ``+hh:mm`` offset; UTC
    without one) or of epoch seconds (nine or ten digits).  Lenient dates change fingerprints, so a store
    should keep to one mode; ``redate_job_store`` takes a store from strict to lenient dates.
    """
    strict = iso_date(col)
    if not lenient:
        return strict
    datetime_text = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
    offset = F.when(col.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), "").otherwise("Z")
    # Spark reads an offset after seconds only.
    with_seconds = F.regexp_replace(col, r"^(.{16})(?!:)", "$1:00")
    stamp = F.when(datetime_text, F.try_to_timestamp(F.concat(with_seconds, offset)))
    epoch = F.timestamp_seconds(F.when(col.rlike(r"^[0-9]{9,10}\z"), col.try_cast("long")))

    def utc_day(ts: Column) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

    return F.coalesce(strict, utc_day(stamp), utc_day(epoch))


def _floor_seconds(ts: Column, step: int) -> Column:
    sec = F.unix_seconds(ts)
    return F.timestamp_seconds(sec - F.pmod(sec, F.lit(step)))


def bucket_6h(ts: Column) -> Column:
    """Start of the six-hour slot (00, 06, 12, 18 UTC)."""
    return _floor_seconds(ts, _SIX_HOURS)


def bucket_day(ts: Column) -> Column:
    return _floor_seconds(ts, _DAY)


def bucket_week(ts: Column) -> Column:
    """00:00 UTC of the Monday on or before the day (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(ts) / _DAY)
    return F.timestamp_seconds((days - F.pmod(days + 3, F.lit(7))) * _DAY)


def bucket(ts: Column, grain: str) -> Column:
    if grain == "6h":
        return bucket_6h(ts)
    if grain == "day":
        return bucket_day(ts)
    if grain == "week":
        return bucket_week(ts)
    raise ValueError(f"unknown granularity {grain!r}; use one of {GRAINS}")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def resolve_grain(granularity: str, date_from: dt.date | None, date_to: dt.date | None) -> str:
    """'auto' picks 6h for spans up to a week or an open range, day up to 60 days, else week."""
    if granularity in GRAINS:
        return granularity
    if granularity != "auto":
        raise ValueError(f"unknown granularity {granularity!r}; use 'auto' or one of {GRAINS}")
    if date_from is None or date_to is None:
        return "6h"
    span = (date_to - date_from).days
    if span <= 7:
        return "6h"
    if span <= 60:
        return "day"
    return "week"


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
