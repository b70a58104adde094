"""Clock columns: ``hhmm`` integers to hours, minutes, text and durations.

Flight files store local clock times as ``hhmm`` integers (930 is 09:30 and
midnight may be written 2400).  Everything here is a native Column
expression, so it stays inside whole-stage code generation.  Null in gives
null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(hhmm: ColumnLike) -> Column:
    """Hour of an ``hhmm`` clock, ``floor(hhmm / 100) mod 24``; 2400 is hour 0."""
    return F.pmod(F.floor(_col(hhmm) / 100), F.lit(24)).cast("int")


def clock_minute(hhmm: ColumnLike) -> Column:
    """Minute of an ``hhmm`` clock, ``hhmm mod 100 mod 60`` (no carry into the hour)."""
    return F.pmod(F.pmod(_col(hhmm), F.lit(100)), F.lit(60)).cast("int")


def hhmm_parts(hhmm: ColumnLike) -> tuple[Column, Column]:
    """Hour and minute of an ``hhmm`` clock."""
    return clock_hour(hhmm), clock_minute(hhmm)


def clock_minutes(hhmm: ColumnLike) -> Column:
    """Minutes since midnight on a 24-hour clock, ``60*hour + minute`` in [0, 1440)."""
    return (clock_hour(hhmm) * 60 + clock_minute(hhmm)).cast("int")


# Ways of turning an hhmm clock into "minutes since midnight".  Only "exact"
# is right; the other three are formulas met in older preparation code and
# are kept so their outputs can be reproduced and compared.
MINUTE_FORMULAS = ("exact", "scaled_hhmm", "hour_plus_minute", "fractional_hour_plus_minute")


def minutes_since_midnight(hhmm: ColumnLike, formula: str = "exact") -> Column:
    """Minutes since midnight of an ``hhmm`` clock under one of :data:`MINUTE_FORMULAS`.

    * ``exact``: ``(60*floor(t/100) + t mod 100) mod 1440`` (int)
    * ``scaled_hhmm``: ``floor(60*t/100) + t mod 100`` (int)
    * ``hour_plus_minute``: ``floor(t/100) + t mod 100`` (int)
    * ``fractional_hour_plus_minute``: ``t/100 + t mod 100`` (double)
    """
    t = _col(hhmm)
    if formula == "exact":
        return F.pmod(F.floor(t / 100) * 60 + F.pmod(t, F.lit(100)), F.lit(1440)).cast("int")
    if formula == "scaled_hhmm":
        return (F.floor(t * 60 / 100) + F.pmod(t, F.lit(100))).cast("int")
    if formula == "hour_plus_minute":
        return (F.floor(t / 100) + F.pmod(t, F.lit(100))).cast("int")
    if formula == "fractional_hour_plus_minute":
        return (t.cast("double") / 100 + F.pmod(t, F.lit(100))).cast("double")
    raise ValueError(f"unknown formula {formula!r}; expected one of {MINUTE_FORMULAS}")


def hhmm_to_clock(hhmm: ColumnLike) -> Column:
    """``HH:mm:ss`` text of an ``hhmm`` clock (hour mod 24, minute mod 60, seconds 00)."""
    return F.when(_col(hhmm).isNotNull(),
                  F.format_string("%02d:%02d:00", clock_hour(hhmm), clock_minute(hhmm)))


def parse_clock(text: ColumnLike) -> Column:
    """Timestamp on 1970-01-01 of ``HH:mm:ss`` text; unparsable text gives null."""
    return F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), _col(text)),
                              F.lit("yyyy-MM-dd HH:mm:ss"))


def clock_text(ts: ColumnLike) -> Column:
    """Eight-character ``HH:mm:ss`` text of a timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def seconds_since_midnight(ts: ColumnLike) -> Column:
    """Time of day of a timestamp in seconds."""
    c = _col(ts)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def wrap_minutes(diff: ColumnLike, low: int, span: int = 1440) -> Column:
    """Wrap a minute difference into ``[low, low + span)``."""
    return F.pmod(_col(diff) - F.lit(low), F.lit(span)) + F.lit(low)


def departure_delay(actual: ColumnLike, scheduled: ColumnLike, wrap: bool = True) -> Column:
    """Actual minus scheduled departure in minutes.

    With ``wrap`` the difference is taken across midnight into [-720, 720):
    a flight scheduled 23:50 that leaves 00:10 is 20 minutes late.
    """
    diff = clock_minutes(actual) - clock_minutes(scheduled)
    if wrap:
        diff = wrap_minutes(diff, -720)
    return diff.cast("double")


def flight_duration(departure: ColumnLike, arrival: ColumnLike, wrap: bool = True) -> Column:
    """Scheduled arrival minus scheduled departure in minutes, wrapped into [0, 1440).

    Clocks are local, so the value includes any time-zone offset between the
    airports; ``wrap=False`` keeps the raw difference (negative overnight).
    """
    diff = clock_minutes(arrival) - clock_minutes(departure)
    if wrap:
        diff = wrap_minutes(diff, 0)
    return diff.cast("double")
