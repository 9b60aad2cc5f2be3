"""Time expressions: lookback windows and Java-style date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.config import DAY_MS

# Epoch milliseconds of the first instant of year 1 and the last of year 9999, and of 400 years.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
CYCLE_MS = 146_097 * DAY_MS


def window_start_ms(as_of_ms: int, days: int) -> int:
    """Exclusive lower bound of a ``days``-day lookback.

    Age is counted in whole days and compared with ``<=``, so an event is in the window while
    it is less than ``days + 1`` days old; events after ``as_of`` are in every window.
    """
    return as_of_ms - (days + 1) * DAY_MS


def in_window(ts_ms: Column, as_of_ms: int, days: int) -> Column:
    return ts_ms > F.lit(window_start_ms(as_of_ms, days))


def java_date_text(ts_ms: Column) -> Column:
    """Render epoch milliseconds like java.util.Date.toString in the session time zone.

    Example: ``Wed Jan 01 00:00:00 UTC 2025``. Any 64-bit number has a text: the calendar repeats
    every 400 years, weekdays included, so times outside the years 1 to 9999 are read from an equal
    year within them. Years before the first count backwards from 1. Today's leap-year rule holds for all years.
    """
    cycles = F.when(ts_ms.between(FIRST_MS, LAST_MS), F.lit(0)).otherwise(F.floor(ts_ms / F.lit(CYCLE_MS)))
    ts = F.timestamp_millis(F.when(ts_ms.between(FIRST_MS, LAST_MS), ts_ms).otherwise(F.pmod(ts_ms, F.lit(CYCLE_MS))))
    year = F.year(ts) + 400 * cycles
    return F.concat_ws(" ", F.date_format(ts, "EEE MMM dd HH:mm:ss"), F.date_format(ts, "zzz"),
                       F.when(cycles == 0, F.date_format(ts, "yyyy"))
                       .otherwise(F.when(year > 0, year).otherwise(1 - year).cast("string")))


def event_date(ts_ms: Column) -> Column:
    """UTC date of epoch milliseconds; null outside the years 1 to 9999, which dates can't hold safely."""
    return F.when(ts_ms.between(FIRST_MS, LAST_MS), F.date_from_unix_date(F.floor(ts_ms / F.lit(DAY_MS)).cast("int")))

