"""Parsing creation dates and bucketing instants into UTC months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportpulse.functions.text import col_of

# ISO 8601 forms accepted as creation dates: a date, optionally followed by 'T' or one space
# and hh:mm, optional :ss with an optional fraction, then an optional 'Z' or +hh:mm / -hh:mm.
ISO_CREATED = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?"
               r"(Z|[+-]\d{2}:\d{2})?)?\z")


def parse_created(text: str | Column, extra_formats: Iterable[str] = ()) -> Column:
    """Creation-date text -> UTC timestamp; anything else -> NULL.

    The text is rewritten to a full ``yyyy-mm-ddThh:mm:ss[.f]<zone>`` form (midnight for a
    bare date, ``:00`` for missing seconds, ``Z`` for a missing zone) and cast; impossible
    calendar dates cast to NULL. Because the zone is always explicit the result does not
    depend on the session time zone. ``extra_formats`` are datetime patterns tried after
    ISO (for example ``dd/MM/yyyy``), read as UTC.
    """
    t = col_of(text)
    ok = t.rlike(ISO_CREATED)
    day = F.regexp_extract(t, ISO_CREATED, 1)
    hm = F.regexp_extract(t, ISO_CREATED, 2)
    sec = F.regexp_extract(t, ISO_CREATED, 3)
    zone = F.regexp_extract(t, ISO_CREATED, 4)
    full = F.concat(day, F.lit("T"),
                    F.when(hm == "", F.lit("00:00")).otherwise(hm),
                    F.when(sec == "", F.lit(":00")).otherwise(sec),
                    F.when(zone == "", F.lit("Z")).otherwise(zone))
    parsed = F.when(ok, _try_timestamp(full))
    for fmt in extra_formats:
        parsed = F.coalesce(parsed, F.try_to_timestamp(F.concat(t, F.lit(" +0000")),
                                                       F.lit(fmt + " Z")))
    return parsed


def _try_timestamp(c: Column) -> Column:
    return c.try_cast("timestamp")


def utc_month_end(ts: str | Column) -> Column:
    """Last day of the UTC calendar month holding an instant (independent of session zone)."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))
    return F.last_day(utc_day)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))
