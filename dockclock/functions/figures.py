"""Report metrics and labels. All rounding is exact, so results are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.functions.clock import HOURS_PER_DAY
from dockclock.functions.text import ColumnOrName, as_column, normalize_text, is_blank

# The label for an unknown frequency, and the frequencies listed first in reports, in sort order.
UNKNOWN_FREQUENCY = "Adhoc"
LEADING_FREQUENCIES = ("Daily", "Weekly", "BiWeekly")


def weighted_count_if(condition: ColumnOrName) -> Column:
    """Compute ``count_if`` with each row weighted by its ``n`` column."""
    return F.sum(F.when(as_column(condition), F.col("n")).otherwise(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def whole_days(hours: ColumnOrName) -> Column:
    """Truncate hours to whole days, as SLA targets do: 47 hours counts as one day."""
    return integer_divide(hours, HOURS_PER_DAY)


def sla_breach_hours(target_days: Column | int) -> Column | int:
    """Return the minimum number of hours that breaches the SLA target."""
    return (target_days + 1) * HOURS_PER_DAY


def hours_to_days(hours: ColumnOrName) -> Column:
    """Convert whole hours to days with four decimal places."""
    return (as_column(hours).cast("decimal(18,0)") / HOURS_PER_DAY).cast(
        "decimal(18,4)"
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    part, total = as_column(part), as_column(total)
    return integer_divide(part * 20_000 + total, total * 2) / 100


def round_days(days: Column, divisor: Column | int = 1) -> Column:
    """Divide decimal days by a positive count, rounding half to even at two decimal places.

    Decimal division applies its own rounding and could turn a near tie into an exact one, so the
    remainder determines the rounding direction instead.
    """
    scaled = (days.cast("decimal(30,4)") * 10_000).cast("decimal(34,0)")
    scaled_divisor = F.lit(divisor) * 100
    remainder = F.pmod(scaled, scaled_divisor)
    quotient = integer_divide(scaled - remainder, scaled_divisor)
    round_up = remainder * 2 + F.pmod(quotient, F.lit(2)) > scaled_divisor
    return (quotient + round_up.cast("long")) / 100


def frequency_label(frequency: ColumnOrName) -> Column:
    """Return the frequency's display label, defaulting to ``Adhoc`` if null or blank."""
    return F.when(is_blank(frequency), UNKNOWN_FREQUENCY).otherwise(F.rtrim(frequency))


def frequency_key(frequency: ColumnOrName) -> Column:
    """Return the lowercased label, for comparing frequencies across tenants or months."""
    return F.lower(frequency_label(frequency))


def frequency_state(frequency: ColumnOrName) -> Column:
    """Classify the raw frequency value as ``missing``, ``blank`` or ``named``."""
    return (
        F.when(F.isnull(frequency), "missing")
        .when(is_blank(frequency), "blank")
        .otherwise("named")
    )


def frequency_order(frequency: ColumnOrName) -> Column:
    """Return the 1-based sort position in ``LEADING_FREQUENCIES``; all others tie for last."""
    leading = F.lit([name.lower() for name in LEADING_FREQUENCIES])
    position = F.nullifzero(F.array_position(leading, normalize_text(frequency)))
    return F.coalesce(position, F.lit(len(LEADING_FREQUENCIES) + 1)).cast("int")
