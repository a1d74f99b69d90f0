"""Time helpers that never go through the session time zone.

Timestamps are TIMESTAMP_NTZ holding UTC; every helper here works on their fields directly, so
results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def to_day(value=None) -> dt.date:
    """A date, datetime or ISO text as a date; the current UTC day for None."""
    if value is None:
        return utc_now().date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(start, end, days: int) -> tuple[dt.date, dt.date]:
    """Both ends as dates. Without an end it is today, without a start ``days`` before the end."""
    last = to_day(end)
    return (last - dt.timedelta(days=days) if start is None else to_day(start)), last


def to_instant(value=None) -> dt.datetime:
    """A date, datetime or ISO text as a datetime; the current UTC time for None."""
    if value is None:
        return utc_now()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(to_day(value).isoformat()).cast("date")


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal; constant-folded, so comparisons push down to Parquet."""
    return F.lit(to_instant(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value) -> Column:
    return ntz_lit(to_day(value))


def next_day_start(value) -> Column:
    return ntz_lit(to_day(value) + dt.timedelta(days=1))


def hour_of(ts: Column) -> Column:
    """Timestamp truncated to the hour, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_bounds(month: str | None) -> tuple[dt.date, dt.date]:
    """First and last day of a ``YYYY-MM`` month; of the current one for None."""
    first = dt.date.fromisoformat(f"{month}-01") if month else to_day().replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read from its fields.

    Used as a numeric sort key (``-epoch_micros`` sorts newest first inside a struct), so
    "latest row per group" can be a hash aggregate instead of a sort.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    secs_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    micros_of_minute = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("bigint")
    return day * 86400000000 + secs_of_day.cast("bigint") * 1000000 + micros_of_minute


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp, without a fraction when the microseconds are zero."""
    text = ts.cast("string")
    whole, fraction = F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T")), F.substring(text, 21, 6)
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0")))


def minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a TIMESTAMP_NTZ, from its own fields in any session time zone."""
    return F.substring(ts.cast("string"), 1, 16)


def run_time_fields(ts: Column) -> tuple[Column, Column]:
    """(UTC day, ISO text) of a run's start_time."""
    return F.to_date(ts), iso_text(ts)
