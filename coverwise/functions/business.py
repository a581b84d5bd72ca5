"""Business bands, ratios and calendar buckets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverwise.config import Rules


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """Midnight on the first day of the month, as a timestamp (session zone)."""
    return F.date_trunc("month", _c(col))


def risk_score(braking: Column | str, speeding: Column | str, miles: Column | str, rules: Rules) -> Column:
    """Events per ``risk_miles_unit`` miles; 0 when no positive distance is known."""
    m = _c(miles)
    return F.when(m > 0, (_c(braking) + _c(speeding)) / (m / F.lit(rules.risk_miles_unit))).otherwise(F.lit(0.0))


def risk_category(score: Column | str, rules: Rules) -> Column:
    s = _c(score)
    return (
        F.when(s <= rules.risk_low_max, F.lit("LOW"))
        .when(s <= rules.risk_medium_max, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def ratio_pct(numerator: Column, denominator: Column, otherwise: object = None) -> Column:
    """``numerator / denominator * 100`` when the denominator is above 0."""
    expr = F.when(denominator > 0, numerator / denominator * 100)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def loss_ratio_flag(ratio: Column | str, rules: Rules) -> Column:
    r = _c(ratio)
    return (
        F.when(r > rules.loss_ratio_extreme, F.lit("EXTREME"))
        .when(r > rules.loss_ratio_high, F.lit("HIGH"))
        .when(r.isNotNull(), F.lit("NORMAL"))
    )


def expected_premium(category: Column | str, rules: Rules) -> Column:
    c = _c(category)
    return (
        F.when(c == "LOW", F.lit(rules.midpoint_low))
        .when(c == "MEDIUM", F.lit(rules.midpoint_medium))
        .otherwise(F.lit(rules.midpoint_high))
    )


def pricing_recommendation(leakage: Column | str) -> Column:
    return F.when(_c(leakage) > 0, F.lit("Increase Premium on Renewal")).otherwise(F.lit("Review Policy"))


def credit_band(score: Column | str) -> Column:
    """Credit-score band: POOR below 580, FAIR to 669, GOOD to 739,
    VERY_GOOD to 799, EXCELLENT from 800, UNKNOWN when missing."""
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit("UNKNOWN"))
        .when(s < 580, F.lit("POOR"))
        .when(s < 670, F.lit("FAIR"))
        .when(s < 740, F.lit("GOOD"))
        .when(s < 800, F.lit("VERY_GOOD"))
        .otherwise(F.lit("EXCELLENT"))
    )
