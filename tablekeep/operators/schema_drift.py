"""Detect day-over-day schema drift in JSON data: added fields, removed fields and type changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.json_values import json_type
from tablekeep.functions.times import day_of
from tablekeep.operators.joins import lookup
from tablekeep.operators.parsing import with_json_members


def observed_schemas(lines: DataFrame, ts_col: str) -> DataFrame:
    """Return the JSON `types` observed per `day` and top-level `field_name`, sorted alphabetically.

    `types` is null if no object has a non-null value for the field. These rows keep a day in the
    output even if all of its objects are empty.
    """
    parsed = with_json_members(
        lines.select(day_of(ts_col).alias("day"), "raw_line"), "_members"
    )
    fields = parsed.select(
        "day",
        F.col("_members").isNotNull().alias("_is_object"),
        F.explode_outer("_members").alias("field_name", "_value"),
    )
    # Filter out non-object lines after aggregating. Otherwise, Spark would push the predicate
    # below the parser and parse every line again to evaluate it.
    field_types = fields.groupBy(
        "day", "field_name", json_type(F.col("_value")).alias("_type")
    ).agg(F.max("_is_object").alias("_is_object"))
    types = F.nullif(F.array_join(F.sort_array(F.collect_set("_type")), ","), F.lit(""))
    return (
        field_types.where("_is_object")
        .groupBy("day", "field_name")
        .agg(types.alias("types"))
    )


def detect_schema_changes(schemas: DataFrame) -> DataFrame:
    """Compare each day in `observed_schemas` with the previous observed day."""
    calendar = schemas.agg(F.sort_array(F.collect_set("day")).alias("_days"))
    adjacent_days = calendar.select(
        "_days", F.posexplode("_days").alias("_position", "day")
    ).select(
        "day",
        (F.col("_position") > 0).alias("_has_previous"),
        F.get("_days", F.col("_position") + 1).alias("_next_day"),
    )
    fields = lookup(
        schemas.where(F.col("types").isNotNull()), adjacent_days, ["day"], "inner"
    )
    new = fields.where("_has_previous").select(
        "day", "field_name", F.col("types").alias("new_types")
    )
    old = fields.where(F.col("_next_day").isNotNull()).select(
        F.col("_next_day").alias("day"), "field_name", F.col("types").alias("old_types")
    )
    change = (
        F.when(F.col("old_types").isNull(), "added")
        .when(F.col("new_types").isNull(), "removed")
        .when(F.col("old_types") != F.col("new_types"), "type_changed")
    )
    compared = old.join(new, ["day", "field_name"], "full").withColumn("change", change)
    changed = compared.where(F.col("change").isNotNull())
    return changed.select("day", "field_name", "change", "old_types", "new_types")
