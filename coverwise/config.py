"""Business constants and switches shared by every layer.

The values define what the published tables mean, so they live in one
frozen object that callers can copy with ``dataclasses.replace`` to run a
variant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Calendar date layouts accepted in the raw feeds, in order of precedence.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
)

# Incident dates also try month then day-of-year with dashes, third in line.
INCIDENT_DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM-DD-yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
)

# Incident dates read as month then day of month with dashes, for feeds that
# really mean MM-dd-yyyy.
INCIDENT_DATE_FORMATS_MONTH_DAY: tuple[str, ...] = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
)

# Customer update times, in order of precedence, before the ISO-8601 fallback.
UPDATE_TIME_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "dd-MM-yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "dd-MM-yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy/MM/dd HH:mm",
    "dd/MM/yyyy HH:mm",
)

# Telematics reading times, in order of precedence, before the ISO-8601 fallback.
READING_TIME_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds and options of the bronze, silver and gold layers."""

    # Customer dimension: credit scores outside this closed range become null.
    credit_score_min: int = 300
    credit_score_max: int = 850
    unknown: str = "UNKNOWN"

    # Telematics: a reading faster than this (mph) is a speeding event.
    speeding_mph: float = 80.0
    # Risk score = events per this many miles; bands are upper bounds.
    risk_miles_unit: float = 100.0
    risk_low_max: float = 2.0
    risk_medium_max: float = 5.0

    # Loss ratio bands (percent, strict lower bounds).
    loss_ratio_extreme: float = 300.0
    loss_ratio_high: float = 150.0

    # Claim processing lag buckets (days).
    lag_fast_days: int = 30
    lag_slow_days: int = 60

    # Premium leakage: midpoint premium per risk band and the pricing screen.
    midpoint_low: int = 400
    midpoint_medium: int = 650
    midpoint_high: int = 1150
    leakage_percentile: float = 0.25
    leakage_score_floor: float = 5.0
    leakage_premium_floor: float = 500.0
    # Day the "active policy" screen is evaluated on; None means today.
    as_of: dt.date | None = None
    # True uses the exact percentile instead of Spark's sketch.
    exact_percentiles: bool = False

    # Claim lifecycle: a CLOSED claim whose last payment is more than this many
    # days after filing is relabelled REOPENED; None switches the relabel off.
    reopen_after_days: int | None = 0

    # Keep months or groups that have claims but no premiums/new policies.
    keep_claim_only_months: bool = False

    date_formats: tuple[str, ...] = field(default=DATE_FORMATS)
    incident_date_formats: tuple[str, ...] = field(default=INCIDENT_DATE_FORMATS)
    update_time_formats: tuple[str, ...] = field(default=UPDATE_TIME_FORMATS)
    reading_time_formats: tuple[str, ...] = field(default=READING_TIME_FORMATS)


DEFAULT_RULES = Rules()

# Fixed evaluation day used by the reproducible report jobs.
REPORT_AS_OF = dt.date(2024, 6, 30)

# Last day that the feeds cover, used by reproducible reports on the whole book.
BOOK_AS_OF = dt.date(2025, 12, 31)
