"""Strict parsing of source strings into declared data types.

Spark's casts are lenient: ' 1', '1.005' and '2024-1-1' would all pass. Here a value must match
the expected format for its type and fit that type exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"[+-]?(?=\.?\d)\d*"


def parse_text(text: Column, dtype: DataType) -> Column:
    """Parse `text` as `dtype`, returning null for invalid values."""
    if isinstance(dtype, StringType):
        return text
    return F.when(text.rlike(rf"\A(?:{_pattern(dtype)})\z"), text.try_cast(dtype))


def _pattern(dtype: DataType) -> str:
    match dtype:
        case IntegralType():
            return r"[+-]?\d+"
        case DecimalType():
            return rf"{_NUMBER_PATTERN}(\.\d{{0,{dtype.scale}}}0*)?"
        case FractionalType():
            return rf"{_NUMBER_PATTERN}(\.\d*)?([eE][+-]?\d+)?"
        case BooleanType():
            return "(?i:true|false)"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType() | TimestampType():
            return rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"
    raise TypeError(f"{dtype.simpleString()} cannot be read from text")
