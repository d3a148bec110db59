"""Missing-value tests that stay valid for every column type with ANSI mode on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True when the cell is missing; never null.

    Null is missing for every type. Floating-point NaN is missing for float and double columns,
    and text that reads as the number NaN (any case, surrounding blanks allowed) is missing for
    string columns. Empty strings are not missing. ``isnan`` is only applied where it is
    defined, so the test works on dates, timestamps, booleans and nested types too.
    """
    c = F.col(f"`{name}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.StringType):
        return c.isNull() | (F.lower(F.trim(c)) == F.lit("nan"))
    return c.isNull()
