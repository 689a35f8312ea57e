"""Derived Silver columns: value flags, amount buckets and risk bands."""

from pyspark.sql import Column, functions as F

from paysift import rules


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_high_value(amount="amount") -> Column:
    """Strictly above the high-value threshold; false (never null) otherwise."""
    return F.coalesce(_c(amount) > rules.HIGH_VALUE_AMOUNT, F.lit(False))


def amount_bucket(amount="amount") -> Column:
    """micro / small / medium / large by inclusive upper bounds, else high_value."""
    a = _c(amount)
    expr = None
    for bound, label in rules.AMOUNT_BUCKETS:
        expr = F.when(a <= bound, label) if expr is None else expr.when(a <= bound, label)
    return expr.otherwise("high_value")


def data_quality_flag(score="fraud_score") -> Column:
    """Risk band of the upstream score; a null score is low_risk."""
    s = _c(score)
    expr = None
    for bound, label in rules.RISK_BANDS:
        expr = F.when(s > bound, label) if expr is None else expr.when(s > bound, label)
    return expr.otherwise("low_risk")
