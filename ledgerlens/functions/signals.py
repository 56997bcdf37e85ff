"""Row-level fraud signals as column expressions.

Each flag is 0 whenever an input is null (a null comparison falls through to
the ELSE branch), never null itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import config


def sender_balance_diff(before: Column, after: Column) -> Column:
    """Sender balance before minus after; null if either side is null."""
    return before - after


def receiver_balance_diff(before: Column, after: Column) -> Column:
    """Receiver balance after minus before; null if either side is null."""
    return after - before


def sender_balance_zero(after: Column) -> Column:
    """1 when the sender's closing balance is exactly 0, else 0."""
    return F.when(after == 0, F.lit(1)).otherwise(F.lit(0))


def receiver_is_merchant(receiver_id: Column) -> Column:
    """1 when the receiver id starts with a capital M, else 0."""
    return F.when(receiver_id.startswith("M"), F.lit(1)).otherwise(F.lit(0))


def amount_category(amount: Column) -> Column:
    """Small / Medium / Large / Very Large by the rounded amount."""
    expr = None
    for bound, name in config.AMOUNT_CATEGORY_BOUNDS:
        cond = amount < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.AMOUNT_CATEGORY_TOP))


def time_of_day(hour: Column) -> Column:
    """Night / Morning / Afternoon / Evening from the hour counter.

    The remainder takes the sign of the hour (``%``, not ``pmod``), so a
    negative hour, like a null one, falls to Evening.
    """
    r = hour % 24
    expr = None
    for lo, hi, name in config.TIME_OF_DAY_RANGES:
        cond = r.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.TIME_OF_DAY_OTHER))


def balance_mismatch(sender_diff: Column, receiver_diff: Column) -> Column:
    """1 when both balance movements are known and differ; the amount plays no part."""
    return F.when(sender_diff != receiver_diff, F.lit(1)).otherwise(F.lit(0))


def customer_segment(total_spend: Column) -> Column:
    """Value segment of a sender by total spend."""
    expr = None
    for bound, name in config.SEGMENT_BOUNDS:
        cond = total_spend >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.SEGMENT_OTHER))


def day_of_span(hour: Column) -> Column:
    """Day 1..31 of the span from the hour counter 1..744."""
    return (F.floor((hour - 1) / 24) + 1).cast("int")


def week_of(hour: Column) -> Column:
    """Week 1..5 of the span from the hour counter; the last week ends with the span."""
    return (F.floor((hour - 1) / 168) + 1).cast("int")


def hour_end(step: Column) -> Column:
    """End of hour ``step`` as a timestamp: span start plus ``step`` hours."""
    return F.timestamp_seconds(F.lit(config.SPAN_START_EPOCH) + step * 3600)


def in_span(hour: Column) -> Column:
    return hour.between(1, config.SPAN_HOURS)
