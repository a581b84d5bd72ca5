"""Text normalisation used for matching and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: Column | str) -> Column:
    """Matching key of a person's name: outer spaces removed, lower case."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def title_case(col: Column | str) -> Column:
    """Outer spaces removed, each space-separated word capitalised."""
    return F.initcap(F.trim(F.col(col) if isinstance(col, str) else col))
