"""The legacy lenient text-to-long cast.

Older Spark versions cast text to ``bigint`` without ANSI checks: surrounding
spaces were ignored, a fractional part was cut off toward zero and junk became
NULL.  Spark 4 runs in ANSI mode, where the same cast throws, and ``try_cast``
alone turns ``'12.7'`` into NULL.  ``lenient_long`` restores the old behaviour
with built-in expressions only, and it never goes through a double, so every
19-digit value stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from loglift.functions.columns import as_column

# Optional sign, digits, optional '.' and digits, with at least one digit in total.
LENIENT_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def lenient_long(c, source_type: DataType | None = None) -> Column:
    """Text (or a number) to ``bigint``: trim, cut the fraction toward zero, junk to NULL."""
    col = as_column(c)
    if isinstance(source_type, IntegralType):
        return col.cast("long")
    if isinstance(source_type, FractionalType):
        return col.try_cast("long")
    if source_type is not None and not isinstance(source_type, StringType):
        col = col.cast("string")
    t = F.trim(col)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(LENIENT_NUMBER_PATTERN), whole.try_cast("long"))
