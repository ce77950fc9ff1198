"""Skew-tolerant window operations over the ordered rows of each key.

A window partitioned by key would send all rows of a hot key to one task, so hot keys are
range-partitioned into slices. Windows run within each slice and are combined with one summary row
per preceding or following slice. All other keys use a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.operators.joins import find_hot_keys, join_on
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.session import shuffle_partitions, task_slots
from tablekeep.sources.scratch import materialize

_SLICE_COL = "_slice"
_SLICES_PER_CORE = 2
_BLOCK_BITS = 13


@dataclass(frozen=True)
class RunningAggregate:
    """The max, min or sum of `value` over a key's preceding rows, or following rows if `later`."""

    kind: Literal["max", "min", "sum"]
    value: Column
    later: bool = False

    def of(self, values: Column) -> Column:
        """Apply the aggregate function to `values`."""
        return F.call_function(self.kind, values)

    def over(
        self, values: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate over the preceding or following rows, excluding the current row."""
        # Reverse the sort for following rows, because an unbounded following frame is quadratic.
        order = map(F.desc_nulls_last if self.later else F.asc_nulls_first, order_by)
        window = Window.partitionBy(*partition_by).orderBy(*order)
        return self.of(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combined(self, a: Column, b: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.kind == "sum":
            return F.coalesce(a + b, a, b)
        return F.greatest(a, b) if self.kind == "max" else F.least(a, b)


@dataclass(frozen=True)
class OrderedRows:
    """Rows split into non-skewed keys (`ordinary`) and hot keys (`sliced`); see `in_order`."""

    ordinary: DataFrame
    sliced: DataFrame
    key_cols: Sequence[str]
    order_by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and sliced rows."""
        return self.ordinary.unionByName(self.sliced.drop(_SLICE_COL))

    def where(self, condition: Column) -> Self:
        """Filter the rows, preserving their slice assignments."""
        ordinary = self.ordinary.where(condition)
        sliced = self.sliced.where(condition)
        return replace(self, ordinary=ordinary, sliced=sliced)

    def with_running(self, **aggregates: RunningAggregate) -> Self:
        """Add running aggregates that exclude the current row and are null for an empty frame."""
        slice_cols = [*self.key_cols, _SLICE_COL]
        slice_aggs = []
        carry_exprs = {}
        ordinary_exprs = {}
        sliced_exprs = {}
        for name, agg in aggregates.items():
            ordinary_exprs[name] = agg.over(agg.value, self.key_cols, self.order_by)
            slice_aggs.append(agg.of(agg.value).alias(name))
            carry_exprs[f"_beyond_{name}"] = agg.over(
                F.col(name), self.key_cols, [_SLICE_COL]
            )
            within_slice = agg.over(agg.value, slice_cols, self.order_by)
            sliced_exprs[name] = agg.combined(within_slice, F.col(f"_beyond_{name}"))
        # Each summary row starts a new slice or a new hot key, which bounds the broadcast size.
        summaries = (
            self.sliced.groupBy(*slice_cols)
            .agg(*slice_aggs)
            .withColumns(carry_exprs)
            .drop(*aggregates)
        )
        sliced = join_on(self.sliced, F.broadcast(summaries), slice_cols)
        return replace(
            self,
            ordinary=self.ordinary.withColumns(ordinary_exprs),
            sliced=sliced.withColumns(sliced_exprs).drop(*carry_exprs),
        )


def in_order(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] = (),
) -> OrderedRows:
    """Prepare `df` for running aggregates, deduplicating on `key_cols` and `order_by`.

    Rows that match on both must be exact duplicates unless `tie_break` is given, in which case the
    row with the greatest `tie_break` is kept. Non-skewed keys need a single shuffle. Hot keys are
    deduplicated and then range-partitioned; their slices are materialized because Spark may choose
    different range boundaries on each evaluation.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        if tie_break:
            return get_latest_per_key(rows, [*key_cols, *order_by], tie_break)
        return rows.distinct()

    spark = df.sparkSession
    n_slices = max(shuffle_partitions(spark), _SLICES_PER_CORE * task_slots(spark))
    hot_keys = F.broadcast(find_hot_keys(df, key_cols))
    ordinary = deduplicate(
        join_on(df, hot_keys, key_cols, "left_anti").repartition(*key_cols)
    )
    hot_rows = deduplicate(join_on(df, hot_keys, key_cols, "left_semi"))
    partitioned = hot_rows.repartitionByRange(n_slices, *key_cols, *order_by)
    sliced = materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
    return OrderedRows(ordinary, sliced, key_cols, order_by)


def pair_with_previous(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Pair each distinct non-null integer in a group (`current`) with its predecessor (`previous`).

    Integers are bucketed into blocks of 8,192 possible values, so the window over the group only
    processes each block's min and max.
    """
    values = df.select(*group_cols, value.alias("_number")).where(
        F.col("_number").isNotNull()
    )
    block = F.shiftright("_number", _BLOCK_BITS).alias("_block")
    blocks = values.groupBy(*group_cols, block).agg(
        F.sort_array(F.collect_set("_number")).alias("_numbers")
    )
    n_pairs = F.size("_numbers") - 1
    pairs = F.arrays_zip(
        F.slice("_numbers", 1, n_pairs), F.slice("_numbers", 2, n_pairs)
    )
    block_pairs = blocks.select(
        *group_cols, F.inline(pairs).alias("previous", "current")
    )
    bounds = blocks.select(
        *group_cols,
        F.array_min("_numbers").alias("current"),
        F.array_max("_numbers").alias("_end"),
    )
    previous_end = F.lag("_end").over(
        Window.partitionBy(*group_cols).orderBy("current")
    )
    return block_pairs.unionByName(
        bounds.select(*group_cols, previous_end.alias("previous"), "current")
    )
