"""coverwise: an insurance analytics engine on Apache Spark.

Raw policyholder, policy, claim, payout and telematics feeds are typed and
quality-flagged (bronze), conformed into a versioned customer dimension and
two fact tables (silver), and reported as loss-ratio, claim-lag, premium
leakage and frequency/severity KPIs (gold).  Every step is a function from
DataFrames to DataFrames built from Spark's own operators, so Catalyst plans
and distributes the work.
"""

from coverwise.config import Rules

__all__ = ["Rules"]
