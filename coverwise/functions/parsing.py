"""Tolerant typing of raw text columns with built-in Spark expressions.

Every parser returns NULL instead of raising, so the results are the same with
ANSI mode on or off.  Each date layout is guarded by a regular expression that
demands the whole text match it exactly (two-digit day and month, four-digit
year), so Spark's own lenience never lets a near miss through.  All of it stays
inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Address JSON fields, all kept as text.
ADDRESS_SCHEMA = StructType(
    [
        StructField("street", StringType(), True),
        StructField("city", StringType(), True),
        StructField("state", StringType(), True),
        StructField("zip", StringType(), True),
    ]
)

# Optionally signed decimal or exponent number; no currency signs or commas.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# ISO-8601 date or date-time with optional fraction and Z or offset.
ISO_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)

# Text spellings of booleans, compared lower-cased and trimmed.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_FIELD_WIDTHS = {"yyyy": r"\d{4}", "DD": r"\d{2,3}", "SSS": r"\d{3}"}


def _literal(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)


def format_regex(fmt: str) -> str:
    """Anchored regular expression for the exact text shape of a datetime layout.

    Letter runs become digit runs of the same width (``yyyy`` four digits,
    day-of-year ``DD`` two or three), quoted literals stay literal.
    """
    out = []
    for token in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", fmt):
        text = token.group(0)
        if text.startswith("'"):
            out.append(_literal(text.strip("'")))
        elif text[0].isalpha():
            out.append(_FIELD_WIDTHS.get(text, r"\d{%d}" % len(text)))
        else:
            out.append(_literal(text))
    return "^" + "".join(out) + "$"


def parse_date(col: Column | str, formats: Sequence[str]) -> Column:
    """First layout whose exact shape matches and that names a real date, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        *[F.when(c.rlike(format_regex(f)), F.try_to_date(c, f)) for f in formats]
    )


def parse_timestamp(col: Column | str, formats: Sequence[str]) -> Column:
    """First matching layout, then any ISO-8601 date or date-time, else NULL.

    Times without a zone are read in the session time zone (UTC for the jobs).
    """
    c = F.col(col) if isinstance(col, str) else col
    attempts = [
        F.when(c.rlike(format_regex(f)), F.try_to_timestamp(c, F.lit(f)))
        for f in formats
    ]
    attempts.append(F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(c)))
    return F.coalesce(*attempts)


def parse_number(col: Column | str) -> Column:
    """Decimal or exponent text as double; outer spaces ignored, anything else NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_whole_number(col: Column | str) -> Column:
    """Number rule, truncated toward zero into an int; out of range gives NULL."""
    return parse_number(col).try_cast("int")


def parse_flag(col: Column | str) -> Column:
    """Boolean from its usual text spellings; anything else NULL."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isin(*TRUE_WORDS), F.lit(True)).when(
        c.isin(*FALSE_WORDS), F.lit(False)
    )


def parse_address(col: Column | str) -> Column:
    """Permissive JSON object parse: malformed text gives a struct of NULLs,
    empty or NULL text gives NULL; keys are case-sensitive."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, ADDRESS_SCHEMA)


def is_json_object(col: Column | str) -> Column:
    """True when the text is one complete, well-formed JSON object, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    well_formed = (
        t.startswith("{")
        & t.endswith("}")
        & F.json_object_keys(c).isNotNull()
        # the text is one value: as an array it has one element, and nothing follows the object
        & (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
        & F.from_json(
            c,
            StructType(
                ADDRESS_SCHEMA.fields + [StructField("_malformed", StringType(), True)]
            ),
            {"columnNameOfCorruptRecord": "_malformed"},
        )
        .getField("_malformed")
        .isNull()
    )
    return F.when(c.isNotNull(), F.coalesce(well_formed, F.lit(False)))


def strict_address(col: Column | str) -> Column:
    """Address struct only for well-formed JSON objects, otherwise NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_json_object(c), F.from_json(c, ADDRESS_SCHEMA))
