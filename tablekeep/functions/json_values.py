"""Type inspection and validation for parsed JSON values stored as Spark variants."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablekeep.functions.typed_text import parse_text


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or is JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return 'array', 'boolean', 'number', 'object' or 'string'; null if missing or JSON null."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(is_missing_or_null(value), None)
        .when(
            spark_type.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(spark_type)
        )
        .otherwise("number")
    )


def is_valid_field(value: Column, field: StructField) -> Column:
    """Return whether a JSON field has its declared type, or is nullable and missing or null."""
    return F.when(is_missing_or_null(value), field.nullable).otherwise(
        _has_type(value, field.dataType)
    )


def _has_type(value: Column, dtype: DataType) -> Column:
    """Check the type without coercion: "7" and 7.5 are not integers, and 7 is not a string."""
    spark_type = F.schema_of_variant(value)
    match dtype:
        case StringType() | BooleanType():
            return spark_type == dtype.simpleString().upper()
        case IntegralType():
            return (spark_type == "BIGINT") & value.try_cast(dtype).isNotNull()
        case NumericType():
            return (json_type(value) == "number") & _is_parsable_as(value, dtype)
        case MapType():
            return value.try_cast(dtype).isNotNull()
        case StructType():
            field_checks = [
                is_valid_field(F.try_variant_get(value, f'$["{f.name}"]', "variant"), f)
                for f in dtype
            ]
            return functools.reduce(
                operator.and_, field_checks, value.try_cast(dtype).isNotNull()
            )
        case ArrayType():
            is_nested = isinstance(dtype.elementType, StructType | MapType | ArrayType)
            element_field = StructField(
                "element", dtype.elementType, nullable=not is_nested
            )
            elements = value.try_cast("array<variant>")
            return F.coalesce(
                F.forall(elements, lambda e: is_valid_field(e, element_field)),
                F.lit(False),
            )
        case _:
            return (spark_type == "STRING") & _is_parsable_as(value, dtype)


def _is_parsable_as(value: Column, dtype: DataType) -> Column:
    return parse_text(value.try_cast("string"), dtype).isNotNull()
