"""Conversions between epoch seconds and local days, weeks and months.

Time zones are passed explicitly, so results do not depend on the session time zone.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta
from enum import Enum
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep.codes import DAY


def floor_to(epoch_seconds: Column, step: int) -> Column:
    """Round `epoch_seconds` down to a multiple of `step`, including for times before 1970."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(step))


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def to_local_epoch(epoch_seconds: Column, zone: str) -> Column:
    """Shift `epoch_seconds` so that interpreting it as UTC gives the local date and time."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )


def local_date(epoch_seconds: Column, zone: str) -> Column:
    return utc_date(to_local_epoch(epoch_seconds, zone))


def local_midnight(day: Column, zone: str) -> Column:
    """Return the start of `day` in epoch seconds. Local days are not always 24 hours long."""
    local_timestamp = F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)
    return F.unix_seconds(F.to_utc_timestamp(local_timestamp, zone))


def local_time(epoch_seconds: int, zone: str) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, ZoneInfo(zone))


def start_of_day(day: date, zone: str) -> int:
    return int(datetime.combine(day, time(), ZoneInfo(zone)).timestamp())


def subtract_months(epoch_seconds: int, months: int, zone: str) -> int:
    """Subtract `months`, preserving the local time and clamping the day to the end of the month."""
    local_dt = local_time(epoch_seconds, zone)
    month_start = Period.MONTH.shift(local_dt.date(), -months)
    day = min(local_dt.day, monthrange(month_start.year, month_start.month)[1])
    return int(
        local_dt.replace(
            year=month_start.year, month=month_start.month, day=day
        ).timestamp()
    )


class Period(Enum):
    """A calendar period that determines a partition's date range and name. Weeks start on Monday."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def first_day(self, day: Column) -> Column:
        return day if self is Period.DAY else F.trunc(day, self.value)

    def next_first_day(self, first_day: Column) -> Column:
        if self is Period.MONTH:
            return F.add_months(first_day, 1)
        return F.date_add(first_day, 7 if self is Period.WEEK else 1)

    def partition_name(self, first_day: Column) -> Column:
        """Format a partition name: `p2023_11_07` (day), `p2023_02` (month), `p2023_10_w44` (week).

        Week 44 starts on the 44th Monday of its year, which differs from ISO week numbering.
        """
        if self is Period.DAY:
            return F.date_format(first_day, "'p'yyyy_MM_dd")
        month = F.date_format(first_day, "'p'yyyy_MM")
        if self is Period.MONTH:
            return month
        week_number = F.ceil(F.dayofyear(first_day) / 7).cast("string")
        return F.concat(month, F.lit("_w"), F.lpad(week_number, 2, "0"))

    def shift(self, day: date, periods: int) -> date:
        """Shift the period containing `day` by `periods` and return its first day."""
        if self is Period.DAY:
            return day + timedelta(days=periods)
        if self is Period.WEEK:
            return day + timedelta(weeks=periods, days=-day.weekday())
        year, month = divmod(day.year * 12 + day.month - 1 + periods, 12)
        return date(year, month + 1, 1)


def partition_end(partition_name: str, zone: str) -> int:
    """Return the exclusive upper bound of the named partition in epoch seconds."""
    year, month, *rest = partition_name.removeprefix("p").split("_")
    if not rest:
        next_period_start = Period.MONTH.shift(date(int(year), int(month), 1), 1)
    elif rest[0].startswith("w"):
        # The first Monday of a year is in the week of January 7.
        next_period_start = Period.WEEK.shift(date(int(year), 1, 7), int(rest[0][1:]))
    else:
        next_period_start = Period.DAY.shift(
            date(int(year), int(month), int(rest[0])), 1
        )
    return start_of_day(next_period_start, zone)
