"""Compare schemas by case-insensitive column name, matching Spark's column resolution."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def find_missing_names(required: Iterable[str], available: Iterable[str]) -> list[str]:
    """Return the names in `required` that are not in `available`, ignoring case."""
    available_lower = {name.lower() for name in available}
    return [name for name in required if name.lower() not in available_lower]


def get_column_type(df: DataFrame, col: str) -> DataType:
    """Return the data type of `col` in `df`."""
    for field in df.schema:
        if field.name.lower() == col.lower():
            return field.dataType
    raise ValueError(f"there is no column {col} in {df.columns}")


def get_added_fields(
    existing_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return the fields in `incoming_schema` that are not in `existing_schema`.

    Raises `ValueError` if a column's type differs: Spark would widen it silently, which can change
    every hash and leave older files unreadable.
    """
    existing_types = {
        f.name.lower(): f.dataType.simpleString().lower() for f in existing_schema
    }
    for field in incoming_schema:
        incoming_type = field.dataType.simpleString().lower()
        existing_type = existing_types.get(field.name.lower(), incoming_type)
        if existing_type != incoming_type:
            raise ValueError(
                f"{field.name} arrives as {incoming_type} but is stored as {existing_type}"
            )
    return [
        field for field in incoming_schema if field.name.lower() not in existing_types
    ]
