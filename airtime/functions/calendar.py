"""Calendar features of an air time, as native Spark expressions.

All inputs are zoneless timestamps (``timestamp_ntz``) read as wall-clock
time; nothing is converted between zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart label for each hour 0..23: 1-5 overnight, 6-10 morning, 11-15 day,
# 16-18 fringe, 19-22 prime time, 23 and 0 late night.
DAYPART_BY_HOUR = (
    ["LATE"] + ["OVERNIGHT"] * 5 + ["MORNING"] * 5 + ["DAY"] * 5
    + ["FRINGE"] * 3 + ["PRIME"] * 4 + ["LATE"])

# Holidays on fixed dates: (month, day, label).
FIXED_HOLIDAYS = [
    (1, 1, "NEW YEAR"),
    (7, 4, "4th JULY"),
    (11, 11, "VETERANS DAY"),
    (12, 24, "CHRISTMAS EVE"),
    (12, 25, "CHRISTMAS"),
    (12, 31, "NEW YEAR EVE"),
]
# Holidays on the n-th weekday of a month: (month, weekday Monday=1, n, label);
# n = -1 means the last such weekday of the month.
WEEKDAY_HOLIDAYS = [
    (1, 1, 3, "MLK DAY"),
    (2, 1, 3, "PRESIDENTS DAY"),
    (5, 1, -1, "MEMORIAL DAY"),
    (9, 1, 1, "LABOUR DAY"),
    (10, 4, 4, "HALLOWEEN"),
    (11, 4, 4, "THANKSGIVING"),
]
NO_HOLIDAY = "NONE"


def day_of_week(ts: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(ts) + 1).cast("int")


def weekday_name(ts: Column) -> Column:
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return (F.weekday(ts) >= 5).cast("int")


def daypart(ts: Column) -> Column:
    labels = F.array(*[F.lit(x) for x in DAYPART_BY_HOUR])
    return F.when(ts.isNotNull(), F.element_at(labels, F.hour(ts) + 1))


def holiday(ts: Column, fixed=None, by_weekday=None) -> Column:
    """Holiday label of the day, ``NONE`` when it is no holiday."""
    fixed = FIXED_HOLIDAYS if fixed is None else fixed
    by_weekday = WEEKDAY_HOLIDAYS if by_weekday is None else by_weekday
    month, day, dow = F.month(ts), F.dayofmonth(ts), day_of_week(ts)
    expr = None
    for m, d, label in fixed:
        cond = (month == m) & (day == d)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    for m, wd, n, label in by_weekday:
        if n == -1:
            nth = F.dayofmonth(F.last_day(ts)) - day < 7
        else:
            nth = F.ceil(day / F.lit(7)) == n
        cond = (month == m) & (dow == wd) & nth
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(ts.isNull(), F.lit(None)).otherwise(expr.otherwise(NO_HOLIDAY))


def end_time(ts: Column, seconds: Column) -> Column:
    """Start plus a number of seconds; null when either is null or the seconds span over 3,000 years."""
    return F.timestamp_add("SECOND", F.when(F.abs(seconds) < 10 ** 11, seconds), ts)


def clock_time(ts: Column) -> Column:
    """``HH:mm``."""
    return F.date_format(ts, "HH:mm")


def date_from_int(n: Column) -> Column:
    """``yyyyMMdd`` integer to a date; invalid values become null."""
    return F.try_to_date(n.cast("string"), "yyyyMMdd")


def clock_text(seconds: Column) -> Column:
    """Seconds since midnight as unpadded ``H:m:s`` (3661 -> ``1:1:1``)."""
    s = seconds.cast("bigint")
    return F.concat_ws(":", F.floor(s / 3600).cast("string"),
                       F.floor((s % 3600) / 60).cast("string"), (s % 60).cast("string"))


def month_label(ts: Column) -> Column:
    """``MM-yyyy``."""
    return F.date_format(ts, "MM-yyyy")


def to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600.0


# Names and order of the calendar columns added by ``calendar_columns``.
CALENDAR_COLUMNS = [
    "hour", "day", "week_text", "week_encoded", "month", "vwp_days", "weekend",
    "daypart", "weekOfTheYear", "EVENT_END_DATE", "airStartDate", "airStartTime",
    "airEndDate", "airEndTime", "AirYear",
]


def calendar_columns(ts: Column, runtime: Column) -> dict[str, Column]:
    """All calendar features of an air time and its runtime in seconds."""
    end = end_time(ts, runtime)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week_text": weekday_name(ts),
        "week_encoded": day_of_week(ts),
        "month": F.month(ts),
        "vwp_days": holiday(ts),
        "weekend": is_weekend(ts),
        "daypart": daypart(ts),
        "weekOfTheYear": F.weekofyear(ts),
        "EVENT_END_DATE": end,
        "airStartDate": F.to_date(ts),
        "airStartTime": clock_time(ts),
        "airEndDate": F.to_date(end),
        "airEndTime": clock_time(end),
        "AirYear": F.year(ts),
    }
