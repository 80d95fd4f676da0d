"""Strict parsing of numeric text fields.

Spark's cast is more lenient than the text formats allow (it accepts ``1d``
and truncates ``1.0`` to an integer in some modes), so every field is first
checked against an explicit pattern; a field that fails makes the job fail
with an error naming it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit float field: plain or exponent decimal with optional sign, or NaN
# or Infinity (also written inf) in any case, with optional sign.
DECIMAL_FIELD = "[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"

# A 64-bit integer field: optional sign and ASCII digits (range checked apart).
INTEGER_FIELD = "[+-]?[0-9]+"


def _whole(pattern: str) -> str:
    return f"\\A(?:{pattern})\\z"


def is_decimal_field(field: Column) -> Column:
    return field.rlike(_whole(DECIMAL_FIELD))


def decimal_value(field: Column) -> Column:
    """The double a valid decimal field denotes; NaN and infinities by name."""
    lowered = F.lower(F.regexp_replace(field, "^[+]", ""))
    return (F.when(lowered.isin("nan", "-nan"), F.lit(float("nan")))
             .when(lowered.isin("inf", "infinity"), F.lit(float("inf")))
             .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
             .otherwise(field.cast("double")))


def first_bad_decimal(fields: Column) -> Column:
    """The first element of an array of fields that is not a decimal, else null."""
    return F.get(F.filter(fields, lambda f: ~is_decimal_field(f)), 0)
