"""Deduplicate rows by key and enforce key uniqueness.

Both functions use aggregations rather than windows to handle skew. With partial aggregation, even
a hot key with a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.hashing import to_comparable, is_orderable
from tablekeep.functions.schemas import find_missing_names


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return each key's latest row by `order_by`, with `aggregations` over all of its rows.

    Nulls sort lowest. The remaining columns break ties, so task retries are deterministic.
    """
    sort_cols = find_missing_names(
        [*order_by, *find_missing_names(df.columns, order_by)], key_cols
    )
    row = F.struct(*sort_cols)
    if is_orderable(df.schema):
        latest = F.max(row)
    else:
        latest = F.max_by(row, F.struct(*[to_comparable(df, col) for col in sort_cols]))
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    grouped_df = df.groupBy(*key_cols).agg(latest.alias("_latest"), *agg_exprs)
    return grouped_df.select(*key_cols, "_latest.*", *aggregations).select(
        *df.columns, *aggregations
    )


def require_unique_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    named_by: Sequence[str] = (),
    **aggregations: Column
) -> DataFrame:
    """Add a lazy assertion that fails on the first duplicate key, reporting its `named_by` values."""
    counted_df = get_latest_per_key(
        df, key_cols, (), _n_rows=F.count("*"), **aggregations
    )
    key_json = F.to_json(
        F.struct(*(named_by or key_cols)), {"ignoreNullFields": "false"}
    )
    error_message = F.format_string(
        "repeated key %s: %d rows and no version order", key_json, "_n_rows"
    )
    return counted_df.where(
        F.assert_true(F.col("_n_rows") == 1, error_message).isNull()
    ).drop("_n_rows")
