"""Scores, predicted classes and risk bands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import config


def fixed_rule_score(zero: Column, ttype: Column, mismatch: Column, amount: Column) -> Column:
    """Stand-in rule score in [0, 1], a test input rather than a model.

    Points: 40 for a zero closing balance, 30 for TRANSFER or CASH_OUT, 20 for
    a balance mismatch, 10 for an amount of at least 10,000; added up as
    integers, then divided by 100.
    """
    points = (F.when(zero == 1, 40).otherwise(0)
              + F.when(ttype.isin("TRANSFER", "CASH_OUT"), 30).otherwise(0)
              + F.when(mismatch == 1, 20).otherwise(0)
              + F.when(amount >= 10000, 10).otherwise(0))
    return points.cast("double") / 100.0


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds the threshold; exactly the threshold is 0."""
    return F.when(probability > threshold, F.lit(1)).otherwise(F.lit(0))


def risk_category(probability: Column, include_lowest: bool = False) -> Column:
    """Risk band by intervals open on the left; a probability of 0 has no band.

    With ``include_lowest`` a probability of exactly 0 falls in the first band.
    """
    expr = None
    for i, (lo, hi, name) in enumerate(config.RISK_BANDS):
        lower_ok = probability >= lo if (include_lowest and i == 0) else probability > lo
        cond = lower_ok & (probability <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def band_names() -> list[str]:
    return [name for _, _, name in config.RISK_BANDS]
