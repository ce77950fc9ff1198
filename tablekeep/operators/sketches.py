"""Approximate aggregates from bounded-size sketches, for tables too large to count exactly daily."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablekeep.functions.schemas import get_column_type
from tablekeep.functions.times import day_of
from tablekeep.operators.calendar import fill_missing_days
from tablekeep.operators.joins import join_on, lookup
from tablekeep.sources.scratch import materialize

# 2^15 registers: at most 32 KiB per sketch and a standard error of 0.6%.
_HLL_LOG_SIZE = 15
# A KLL sketch of this size has a rank error of about 1/2,000 and is exact below this many values.
_KLL_SIZE = 8000
_TASKS_PER_MERGE = 512


def _group_for_partial_merge(df: DataFrame, *by: Column | str) -> GroupedData:
    """Group by `by` and a bucket of partition IDs, as the first stage of a two-stage merge.

    Every task sends one sketch per group to that group's reducer. With one task per file split of
    a very large table, a single reducer would receive more sketches than it can merge.
    """
    return df.groupBy(
        *by, F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("_part")
    )


def build_distinct_sketches(
    df: DataFrame, ts_col: str, cols: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and a HyperLogLog `sketch` per `day` and `column_name`.

    Days without rows are included, with a null sketch.
    """

    def build_sketch(col: str) -> Column:
        # Hash first to support every data type and count empty strings, which sketches would skip.
        hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
        return F.hll_sketch_agg(hashed, _HLL_LOG_SIZE).alias(col)

    grouped = _group_for_partial_merge(
        df.dropna(subset=ts_col), day_of(ts_col).alias("day")
    )
    daily = grouped.agg(F.count("*").alias("n_rows"), *map(build_sketch, cols)).groupBy(
        "day"
    )
    merge_exprs = [F.hll_union_agg(col).alias(col) for col in cols]
    all_days = fill_missing_days(
        daily.agg(F.sum("n_rows").alias("n_rows"), *merge_exprs)
    )
    filled = all_days.fillna({"n_rows": 0})
    return filled.unpivot(["day", "n_rows"], list(cols), "column_name", "sketch")


def estimate_rolling_distinct(sketches: DataFrame, **window_days: int) -> DataFrame:
    """Estimate rolling distinct counts using only the output of `build_distinct_sketches`.

    `window_days` maps each output column to its trailing window length, including the current day.
    """
    window = Window.partitionBy("column_name").orderBy(F.unix_date("day"))

    def estimate(n_days: int) -> Column:
        union = F.hll_union_agg("sketch").over(window.rangeBetween(1 - n_days, 0))
        return F.hll_sketch_estimate(union)

    estimates = [estimate(n_days).alias(name) for name, n_days in window_days.items()]
    return sketches.select("day", "column_name", "n_rows", *estimates)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count, min and max and the approximate `quantiles` of `col` per group.

    Each estimate is an actual value from the group, up to double precision.
    """
    partials = _group_for_partial_merge(df.dropna(subset=col), *by).agg(
        F.count("*").alias("n_rows"),
        F.min(col).alias("_least"),
        F.max(col).alias("_greatest"),
        F.kll_sketch_agg_double(F.col(col).cast("double"), _KLL_SIZE).alias("_sketch"),
    )
    sketch = F.kll_merge_agg_double("_sketch", _KLL_SIZE)
    return partials.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("_least").alias(f"min_{col}"),
        F.max("_greatest").alias(f"max_{col}"),
        *[
            F.when(
                F.count("*") > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
            )
            .cast(get_column_type(df, col))
            .alias(name)
            for name, rank in quantiles.items()
        ],
    )


def find_frequent_values(
    df: DataFrame, cols: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find non-null values with a relative frequency of roughly `share` or more (heavy hitters).

    All `cols` must have the same type. Every value at or above `share` is reported, and none below
    `share / 2`. The count error is less than `share / 4` of the rows. The input is scanned once,
    and only the sketches and the items they track are shuffled.
    """
    # A sketch tracking m items has an error of at most 3.5 / m of the rows, and may omit items
    # with counts of up to twice that.
    value = F.col("value")
    n_tracked = F.lit(math.ceil(32 / share))
    top_k = F.call_function("approx_top_k", value, n_tracked, n_tracked)
    grouped = _group_for_partial_merge(
        df.unpivot([], list(cols), "column_name", "value"), "column_name"
    )
    candidates = (
        grouped.agg(top_k.alias("_top"), F.count("*").alias("_n_rows"))
        .withColumn("n_rows", F.sum("_n_rows").over(Window.partitionBy("column_name")))
        .select("column_name", F.inline("_top").alias("value", "_count"), "n_rows")
        .groupBy("column_name", "value")
        .agg(F.sum("_count").alias("estimated_count"), F.max("n_rows").alias("n_rows"))
    )
    is_frequent = F.col("estimated_count") >= F.col("n_rows") * (0.75 * share)
    return candidates.where(value.isNotNull() & is_frequent)


def estimate_new_keys(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    sketch_size: int = 30_000,
) -> DataFrame:
    """Estimate the distinct keys in each period of `source` and how many already exist in `target`.

    Each period is summarized by a theta sketch of roughly its `sketch_size` smallest key hashes,
    which are looked up in the full target. The error is therefore 1/sqrt(`sketch_size`) of the
    period's key count regardless of target size, which intersecting two sketches cannot guarantee.
    Counts for small periods are exact.
    """
    fields = [field for col in key_cols for field in (F.col(col).isNull(), F.col(col))]
    key_hash = F.shiftrightunsigned(F.xxhash64(*fields), 1).alias("_hash")
    hashes = source.select(period_col, key_hash)
    partials = _group_for_partial_merge(hashes, period_col).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("_hash").alias("_sketch")
    )
    n_keys = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    theta = F.least(F.lit(1.0), sketch_size / n_keys).alias("_theta")
    periods = materialize(
        partials.groupBy(period_col).agg(F.sum("n_rows").alias("n_rows"), theta)
    )
    is_sampled = F.col("_hash") / float(2**63) <= F.col("_theta")
    sampled = lookup(hashes, periods, [period_col], "inner").where(is_sampled)
    sketches = materialize(sampled.select(period_col, "_hash").distinct())
    matched = (
        target.select(key_hash)
        .join(sketches.select("_hash"), "_hash", "left_semi")
        .distinct()
    )
    counts = (
        sketches.join(matched.withColumn("_held", F.lit(True)), "_hash", "left")
        .groupBy(period_col)
        .agg(F.count("*").alias("_n_keys"), F.count("_held").alias("_n_held"))
    )
    n_total, n_existing = (
        F.floor(F.col(c) / F.col("_theta") + 0.5) for c in ("_n_keys", "_n_held")
    )
    return join_on(periods, counts, [period_col]).select(
        period_col,
        "n_rows",
        n_total.alias("estimated_keys"),
        n_existing.alias("estimated_stored"),
        (n_total - n_existing).alias("estimated_new"),
    )
