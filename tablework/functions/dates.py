"""Date and time expressions that do not depend on any session or machine time zone.

Epoch values are turned into dates and wall-clock times with integer arithmetic and
``TIMESTAMP_NTZ`` values, so the session time zone never enters a result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The Unix epoch as a timestamp without time zone.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Client offsets in minutes outside this range are impossible (UTC-14:00 .. UTC+14:00).
MIN_OFFSET_MIN = -840
MAX_OFFSET_MIN = 840


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date) -> _dt.date:
    """A date, or text of the one form ``yyyy-MM-dd``; anything else raises."""
    if isinstance(value, _dt.date):
        return value
    day = _dt.datetime.strptime(value, "%Y-%m-%d").date()
    if day.isoformat() != value:
        raise ValueError(f"{value!r} isn't a date of the form yyyy-MM-dd")
    return day


def ms_to_ntz(ms: str | Column) -> Column:
    """Epoch milliseconds (UTC) as a ``TIMESTAMP_NTZ`` wall-clock time in UTC."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), F.expr(EPOCH_NTZ))


def ntz_to_micros(c: str | Column) -> Column:
    """Epoch microseconds of a ``TIMESTAMP_NTZ`` taken as UTC, whatever the session's zone."""
    col = _col(c)
    seconds = F.unix_date(col.cast("date")).cast("bigint") * 86_400 + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")


def utc_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: str | Column) -> Column:
    """Start of the UTC hour containing epoch milliseconds, as ``TIMESTAMP_NTZ``."""
    hours = F.floor(_col(ms) / F.lit(MS_PER_HOUR))
    return F.timestamp_add("HOUR", hours, F.expr(EPOCH_NTZ))


# Offset column name that means "no offset column": every row is taken as UTC.
NO_OFFSET = "NA"


def local_ntz(ms: str | Column, offset_min: str | Column) -> Column:
    """Local wall-clock time of epoch milliseconds: UTC minus the offset in minutes.

    +480 is UTC-8 and -330 is UTC+5:30. A NULL offset counts as 0, and so does the
    offset column name ``"NA"``.
    """
    offset = F.lit(0) if isinstance(offset_min, str) and offset_min == NO_OFFSET else _col(offset_min)
    shift = F.coalesce(offset.cast("bigint"), F.lit(0)) * F.lit(MS_PER_MINUTE)
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint") - shift, F.expr(EPOCH_NTZ))


def to_local_time(ms: str | Column, offset_min: str | Column,
                  fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds as local time (UTC minus ``offset_min`` minutes).

    Fractions of a second are dropped, not rounded; offsets outside the real range are
    applied as they are.
    """
    return F.date_format(local_ntz(ms, offset_min), fmt)


def valid_offset(offset_min: str | Column) -> Column:
    """True when the offset is non-NULL and within -840..840 minutes."""
    c = _col(offset_min)
    return c.isNotNull() & c.between(MIN_OFFSET_MIN, MAX_OFFSET_MIN)


def date_range(spark: SparkSession, start: str | _dt.date, end: str | _dt.date,
               name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Bounds are ``yyyy-MM-dd``; a malformed bound raises; reversed bounds give no rows.
    """
    a, b = as_date(start), as_date(end)
    seq = F.when(F.lit(a) <= F.lit(b), F.sequence(F.lit(a), F.lit(b)))
    return spark.range(1).select(F.explode(seq).alias(name))


def filter_trailing_months(df: DataFrame, date_col: str, as_of: str | _dt.date,
                           months: int = 6) -> DataFrame:
    """Keep rows whose date is strictly after ``as_of`` minus ``months`` calendar months."""
    cutoff = F.add_months(F.lit(as_date(as_of)), -months)
    return df.where(_col(date_col) > cutoff)


def week_cutoff(as_of: str | _dt.date, days_back: int = 2) -> _dt.date:
    """Monday of ``as_of``'s week minus ``days_back`` days (2 gives the Saturday before)."""
    d = as_date(as_of)
    return d - _dt.timedelta(days=d.weekday() + days_back)


def filter_since_week_cutoff(df: DataFrame, date_col: str, as_of: str | _dt.date,
                             days_back: int = 2) -> DataFrame:
    """Keep rows dated on or after the Monday of ``as_of``'s week minus ``days_back`` days."""
    return df.where(_col(date_col) >= F.lit(week_cutoff(as_of, days_back)))


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    c = _col(d)
    return F.date_sub(c, F.weekday(c))


HM_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"


def hm_to_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an ``H:MM`` or ``HH:MM`` text after trimming white space.

    NULL when the text is NULL or unreadable (hours above 23 or minutes above 59).
    """
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    ok = t.rlike(HM_PATTERN)
    h = F.regexp_extract(t, HM_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, HM_PATTERN, 2).try_cast("int")
    return F.when(ok & (h <= 23) & (m <= 59), h * 60 + m)


def minutes_to_hm(c: str | Column) -> Column:
    """``HH:MM`` text of minutes after midnight."""
    col = _col(c)
    return F.when(col.isNotNull(),
                  F.format_string("%02d:%02d", F.floor(col / 60).cast("int"), (col % 60).cast("int")))
