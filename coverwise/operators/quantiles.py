"""Group quantiles: mergeable sketches by default, exact on request.

``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group and
merges sketches map-side, so a hot group never needs its values in one
place.  With ``SKETCH_ACCURACY`` the rank error is below n/100,000, which is
exact for groups up to that size.  ``percentile_disc`` is exact (the
ceil(n*q)-th smallest value) but holds each group's distinct values in memory,
so it is for values of few kinds, such as day counts; ``exact_quantiles`` gives
the same result for values of any number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverwise.operators.ranking import ranked_values

SKETCH_ACCURACY = 100_000


def quantile(col: str, q: float, exact: bool = False, accuracy: int = SKETCH_ACCURACY) -> Column:
    """The q-quantile of ``col`` as a member of the data (NULLs ignored)."""
    if exact:
        return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{col}`)")
    return F.percentile_approx(col, q, accuracy)


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, q: float, name: str) -> DataFrame:
    """The exact q-quantile (0 < q <= 1) of each group as column ``name``, from ranks that
    are spread over many tasks.  NULL values are ignored; groups of only NULLs are left out."""
    ranked = ranked_values(df.filter(F.col(value).isNotNull()), groups, value)
    return ranked.filter(F.col("lower_count") < F.lit(q) * F.col("group_size")).groupBy(*groups).agg(
        F.max(value).alias(name))
