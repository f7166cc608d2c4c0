"""Strict integer parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (no spaces, no
# fractions, no line end, no other minus signs).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_long(field: Column) -> Column:
    """The field as BIGINT when it is a plain integer within 64 bits, else null.

    Spark's own cast accepts surrounding spaces; the pattern check comes
    first so ' 7' stays invalid.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def strict_int(field: Column) -> Column:
    """The field as INT when it is a plain integer within 32 bits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def is_strict_long(field: Column) -> Column:
    """True when ``strict_long`` would give a value (false for null)."""
    return F.coalesce(strict_long(field).isNotNull(), F.lit(False))


def is_strict_int(field: Column) -> Column:
    """True when ``strict_int`` would give a value (false for null)."""
    return F.coalesce(strict_int(field).isNotNull(), F.lit(False))
