"""Column profiling and distribution drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.operators.joins import lookup
from tablekeep.sources.scratch import materialize


def value_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `column_name` and `value` (cast to string, including null) in one scan."""
    strings = df.select(
        *by, *[F.col(col).try_cast("string").alias(col) for col in cols]
    )
    unpivoted = strings.unpivot(list(by), list(cols), "column_name", "value")
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's null, empty-string and exact distinct counts, length range and mode."""
    value, n_rows = F.col("value"), F.col("n_rows")
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(cols))), F.lit(None).cast("string"), "id"
    )
    # Negate the count so that min picks the most frequent value, and the smallest string on a tie.
    mode = F.min(F.when(value.isNotNull(), F.struct((-n_rows).alias("negated"), value)))
    per_column = value_counts(df, cols).union(placeholders).groupBy("column_name")
    return per_column.agg(
        F.sum(n_rows).alias("n_rows"),
        rows_where(value.isNull()).alias("n_null"),
        rows_where(value == "").alias("n_empty"),
        F.count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        (-mode["negated"]).alias("top_count"),
    )


def rows_where(condition: Column) -> Column:
    """Sum `n_rows` over the `value_counts` rows that match `condition`."""
    return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))


def distribution_drift(
    df: DataFrame, period_col: str, cols: Sequence[str]
) -> DataFrame:
    """Compare each column's value distribution with that of the previous non-empty period.

    `distance` is the total variation distance, from 0 for identical distributions to 1 for disjoint
    ones. It equals one minus the overlap, so only values present in both periods need to be joined.
    The overlap is summed with integer arithmetic, so identical distributions give exactly 0.
    """
    counts = materialize(value_counts(df, cols, by=[period_col]))
    period_keys = [period_col, "column_name"]

    def with_previous(
        stats: DataFrame, by: Sequence[str], lag_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(period_col)
        lagged = stats.withColumns(
            {f"_previous_{c}": F.lag(c).over(window) for c in lag_cols}
        )
        return lagged.withColumn("_previous", F.lag(period_col).over(window))

    totals = counts.groupBy(*period_keys).agg(
        F.sum("n_rows").alias("total"), F.count("*").alias("size")
    )
    periods = with_previous(totals, ["column_name"], ["total", "size"])
    periods = materialize(periods.where(F.col("_previous").isNotNull()))
    lagged_counts = with_previous(counts, ["column_name", "value"], ["n_rows"])
    overlap = F.least(
        _decimal_product("n_rows", "_previous_total"),
        _decimal_product("_previous_n_rows", "total"),
    )
    overlap_stats = (
        lookup(lagged_counts, periods, [*period_keys, "_previous"], "inner")
        .groupBy(*period_keys)
        .agg(F.sum(overlap).alias("_overlap"), F.count("*").alias("_n_common"))
    )
    max_overlap = _decimal_product("total", "_previous_total")
    n_common = F.coalesce("_n_common", F.lit(0))
    distance = (max_overlap - F.coalesce("_overlap", F.lit(0))).cast(
        "double"
    ) / max_overlap.cast("double")
    return periods.join(overlap_stats, period_keys, "left").select(
        *period_keys,
        F.col("total").alias("n_rows"),
        distance.alias("distance"),
        (F.col("size") - n_common).alias("n_new_values"),
        (F.col("_previous_size") - n_common).alias("n_lost_values"),
    )


def _decimal_product(a: str, b: str) -> Column:
    return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
