"""Strict event-time parsing.

A valid event time is text of exactly the form ``yyyy-MM-dd HH:mm:ss`` that
names a real calendar second, read as UTC.  Anything else (empty text, other
layouts, surrounding spaces, 31 June, month 13, second 60) is not a time and
yields null; the row itself is kept.

Wall-clock values are carried as ``TIMESTAMP_NTZ`` so calendar fields and
durations never depend on the session time zone; :func:`as_utc_instant`
turns them into ``TIMESTAMP`` values for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: four-digit year, two-digit month, day, hour, minute, second.
TIME_LAYOUT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parts(text: Column) -> list[Column]:
    return [F.substring(text, start, length).cast("int")
            for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]


def _is_layout(text: Column) -> Column:
    # make_timestamp rolls second 60 into the next minute, so it is rejected here
    return text.rlike(TIME_LAYOUT_REGEX) & (F.substring(text, 18, 2).cast("int") < 60)


def valid_time_ntz(text: Column | str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of a valid event-time text, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_is_layout(text), F.try_make_timestamp_ntz(*_parts(text)))


def valid_time(text: Column | str) -> Column:
    """``TIMESTAMP`` instant of a valid event-time text read as UTC, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_is_layout(text), F.try_make_timestamp(*_parts(text), timezone=F.lit("UTC")))


def as_utc_instant(ntz: Column | str) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall clock as UTC and return the ``TIMESTAMP`` instant."""
    ntz = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz),
                            F.minute(ntz), F.second(ntz), timezone=F.lit("UTC"))


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("SECOND", start, end).cast("double")


# DuckDB form of the same rule, used by the SQL statements that check the jobs.
VALID_TS_SQL = ("CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} "
                "[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END")
