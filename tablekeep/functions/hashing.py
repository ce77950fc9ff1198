"""Hash ordered column lists using an unambiguous, null-safe serialization.

Each field is serialized as `N` if null, otherwise as `<length>:<text>`, and fields are joined with
`|`. The length prefix distinguishes ('a|b', 'c') from ('a', 'b|c'), and null from '' and 'N'.
Nested values are serialized recursively. Any engine with `length` and `md5` can reproduce the hash.
MD5 is used only as a fingerprint; it does not protect against deliberate collisions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from tablekeep.functions.quoting import identifier
from tablekeep.functions.schemas import get_column_type


def surrogate_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return the MD5 hash of `cols` as 32 hex digits, never null. Column types come from `df`."""
    return F.expr(f"md5({_fields(df, cols)})")


def serialize_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return the bytes that `surrogate_key` hashes: an equivalent key that compresses better."""
    return F.expr(f"binary({_fields(df, cols)})")


def to_comparable(df: DataFrame, col: str) -> Column:
    """Return `col`, or its hash if it contains maps or variants, which Spark cannot compare."""
    return (
        F.col(col)
        if is_orderable(get_column_type(df, col))
        else surrogate_key(df, [col]).alias(col)
    )


def is_orderable(dtype: DataType) -> bool:
    """Return whether Spark can sort and compare values of `dtype`."""
    match dtype:
        case StructType():
            return all(is_orderable(f.dataType) for f in dtype)
        case ArrayType():
            return is_orderable(dtype.elementType)
    return not isinstance(dtype, MapType | VariantType)


def _fields(df: DataFrame, cols: Sequence[str]) -> str:
    return _concat_fields_sql(
        _serialize_field_sql(identifier(col), get_column_type(df, col)) for col in cols
    )


def _serialize_field_sql(value_sql: str, dtype: DataType) -> str:
    text_sql = _serialize_value_sql(value_sql, dtype)
    return f"if({value_sql} IS NULL, 'N', concat(string(length({text_sql})), ':', {text_sql}))"


def _serialize_value_sql(value_sql: str, dtype: DataType) -> str:
    """Build SQL that serializes a non-null value to a string, independent of session settings."""
    match dtype:
        case StringType():
            return value_sql
        case BinaryType():
            return f"hex({value_sql})"
        case TimestampType():
            return f"string(unix_micros({value_sql}))"
        case FloatType() | DoubleType():
            return f"if({value_sql} = 0, '0.0', string({value_sql}))"
        case VariantType():
            return f"to_json({value_sql}, map('timeZone', 'UTC'))"
        case StructType():
            return _concat_fields_sql(
                _serialize_field_sql(f"{value_sql}.{identifier(f.name)}", f.dataType)
                for f in dtype
            )
        case ArrayType():
            return _concat_fields_sql(
                [_serialize_elements_sql(value_sql, dtype.elementType)]
            )
        case MapType():
            entry_type = (
                StructType().add("key", dtype.keyType).add("value", dtype.valueType)
            )
            return _concat_fields_sql(
                [
                    f"sort_array({_serialize_elements_sql(f'map_entries({value_sql})', entry_type)})"
                ]
            )
        case _:
            # Unlike `cast`, `try_cast` avoids scientific notation for decimals even with ANSI off.
            return f"try_cast({value_sql} AS string)"


def _serialize_elements_sql(array_sql: str, element_type: DataType) -> str:
    return f"transform({array_sql}, _element -> {_serialize_field_sql('_element', element_type)})"


def _concat_fields_sql(fields: Iterable[str]) -> str:
    arguments = ", ".join(["'|'", *fields])
    return f"concat_ws({arguments})"
