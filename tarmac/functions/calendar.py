"""Calendar, day-part, haul and route columns used to explore delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.clock import ColumnLike, _col, clock_hour


def flight_date(year: ColumnLike = "Year", month: ColumnLike = "Month",
                day: ColumnLike = "DayofMonth") -> Column:
    """Date of a flight; an impossible date (e.g. 31 February) gives null."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def is_weekend(dow: ColumnLike = "DayOfWeek") -> Column:
    """1 for Saturday or Sunday (weekday 6 or 7, 1 = Monday), else 0."""
    return F.when(_col(dow).isNull(), F.lit(None)).otherwise(
        _col(dow).isin(6, 7).cast("tinyint")).cast("tinyint")


def season(month: ColumnLike = "Month") -> Column:
    """Season of a month: 12-2 Winter, 3-5 Spring, 6-8 Summer, 9-11 Fall; else null."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isin(9, 10, 11), "Fall"))


# Day parts by departure hour: [start, end) hours.
DAY_PARTS = [("morning", 0, 12), ("afternoon", 12, 18), ("evening", 18, 21), ("night", 21, 24)]


def day_part(hhmm: ColumnLike = "DepTime") -> Column:
    """Day-part label of an ``hhmm`` clock: morning, afternoon, evening or night."""
    hour = clock_hour(hhmm)
    expr = None
    for name, start, end in DAY_PARTS:
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def day_part_flags(hhmm: ColumnLike = "DepTime") -> dict[str, Column]:
    """Four 0/1 flags Morning, Afternoon, Evening and Night of an ``hhmm`` clock."""
    hour = clock_hour(hhmm)
    return {name.capitalize(): ((hour >= start) & (hour < end)).cast("tinyint")
            for name, start, end in DAY_PARTS}


def haul(duration: ColumnLike) -> Column:
    """'short' below 180 minutes, 'medium' from 180 to 360 inclusive, 'long' above."""
    d = _col(duration)
    return F.when(d < 180, "short").when(d <= 360, "medium").when(d > 360, "long")


def haul_flags(duration: ColumnLike) -> dict[str, Column]:
    """0/1 flags ShortHaul, MediumHaul and LongHaul of a duration in minutes."""
    d = _col(duration)
    return {
        "ShortHaul": (d < 180).cast("tinyint"),
        "MediumHaul": ((d >= 180) & (d <= 360)).cast("tinyint"),
        "LongHaul": (d > 360).cast("tinyint"),
    }


def route_key(origin: ColumnLike = "Origin", dest: ColumnLike = "Dest") -> Column:
    """Directed route text ``'<origin> - <dest>'``; null if either end is null."""
    return F.concat(_col(origin), F.lit(" - "), _col(dest))


def flight_speed(distance: ColumnLike, duration: ColumnLike) -> Column:
    """Distance per minute; null when either is null or the duration is 0."""
    d = _col(duration)
    return F.when(d != 0, _col(distance) / d).cast("double")


def plane_age(year: ColumnLike, built: ColumnLike) -> Column:
    """Flight year minus build year."""
    return (_col(year) - _col(built)).cast("int")
