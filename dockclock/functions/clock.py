"""Arithmetic on wall-clock timestamps.

Log timestamps are timezone-naive. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` would
convert them through the session time zone and gain or lose an hour at DST transitions, so this
module avoids those functions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.functions.text import ColumnOrName, as_column

HOURS_PER_DAY = 24
WORKDAYS_PER_WEEK = 5
EPOCH_MONDAY = date(1900, 1, 1)


def midnight(day: date | ColumnOrName) -> Column:
    """Return the start of day (00:00) for a date, or for a date or timestamp column."""
    day = F.lit(day.isoformat()) if isinstance(day, date) else as_column(day)
    return day.cast("date").cast("timestamp_ntz")


def timestamp_ntz_literal(ts: datetime | None) -> Column:
    """Return a timezone-naive literal; ``lit`` would interpret it in the session time zone."""
    return F.lit(ts and ts.isoformat()).cast("timestamp_ntz")


def date_sequence(period: Period) -> Column:
    """Return an array of all dates in the period."""
    return F.sequence(F.lit(period.first_day), F.lit(period.last_day))


def add_hours(ts: ColumnOrName, hours: Column | int) -> Column:
    """Add hours to a timestamp."""
    return as_column(ts) + F.make_dt_interval(hours=F.lit(hours))


def add_days(ts: ColumnOrName, days: int) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return add_hours(ts, days * HOURS_PER_DAY)


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(midnight(ts), F.hour(ts))


def landed_at(
    created: ColumnOrName, modified: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> Column:
    """Infer a file's arrival time from its created and modified timestamps.

    A copy gets a new creation time but keeps its modified time, so a modified time shortly before
    creation is the better estimate. A much older one only reflects when the sender wrote the file.
    """
    is_recent = count_day_boundaries(modified, created) < rules.stale_modified_days
    return F.when(is_recent, F.least(created, modified)).otherwise(as_column(created))


def count_day_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries crossed from start to end."""
    return F.datediff(end, start)


def count_hour_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count hour boundaries crossed from start to end: 10:59 to 11:01 is 1, 10:01 to 10:59 is 0."""
    return (
        count_day_boundaries(start, end).cast("long") * HOURS_PER_DAY
        + F.hour(end)
        - F.hour(start)
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from start to end as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def day_bucket(ts: ColumnOrName, days: int) -> Column:
    """Return the index of the timestamp's ``days``-day bucket, to run range joins as equi-joins."""
    return F.floor(count_day_boundaries(F.lit(EPOCH_MONDAY), ts) / days)


def roll_forward_weekend(ts: ColumnOrName) -> Column:
    """Roll Saturday and Sunday timestamps forward to Monday 00:00; leave others unchanged."""
    is_weekend = F.weekday(ts) >= WORKDAYS_PER_WEEK
    return F.when(is_weekend, midnight(F.next_day(ts, "Mon"))).otherwise(as_column(ts))


def weekday_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count Monday-to-Friday hours from the start hour (inclusive) to the end hour (exclusive)."""
    return _weekday_hours_until(end) - _weekday_hours_until(start)


def _weekday_hours_until(ts: ColumnOrName) -> Column:
    hours_per_week = WORKDAYS_PER_WEEK * HOURS_PER_DAY
    hours_this_week = F.least(
        F.weekday(ts) * HOURS_PER_DAY + F.hour(ts), F.lit(hours_per_week)
    )
    return day_bucket(ts, 7) * hours_per_week + hours_this_week
