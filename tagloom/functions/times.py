"""Time and date expressions that give the same answer in every session time zone.

Tags are defined on UTC calendar dates and UTC wall-clock text.  Spark's
``from_unixtime``, ``to_date`` and ``hour`` follow the session zone, so these
helpers work from epoch arithmetic and zone-free ``TIMESTAMP_NTZ`` values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """Epoch seconds as a zone-free timestamp holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_text(epoch_seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC; null stays null."""
    return F.date_format(utc_wall_clock(epoch_seconds), DATETIME_TEXT)


def utc_hour(epoch_seconds: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds instant."""
    return F.hour(utc_wall_clock(epoch_seconds))


def utc_date_of_epoch(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, the fraction of a second dropped."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def timestamp_of_epoch(epoch_seconds_col: Column) -> Column:
    """Epoch seconds as a timestamp (an instant); null stays null."""
    return F.timestamp_seconds(epoch_seconds_col)


def strict_date(text: Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` naming a real calendar date; otherwise null."""
    shaped = (F.length(text) == 10) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def as_date(value: str | _dt.date) -> Column:
    """A date literal from ISO text or a ``date``."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def utc_midnight(value: str | _dt.date) -> Column:
    """The instant at 00:00:00 UTC of a date, as a timestamp."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    day = _dt.date.fromisoformat(str(value)[:10])
    epoch = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(epoch))
