"""Referential integrity checks for large parent and child tables, such as orders and line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType

from tablekeep.functions.schemas import get_column_type

PARENT, CHILD = "parent", "child"


def count_relationship_failures(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Return `n_rows` and `n_failed` per `side` and `finding` with one scan per table and one join.

    `parents` has two columns: key and date. `children` has three: parent key, line number and date.
    Parents are checked for 'key_unique' and 'has_children'. Children are checked for 'key_unique',
    'parent_known' and 'after_parent', which fails if the child predates its parent. Nulls pass.

    Both tables are pre-aggregated to at most one row per key and date, so hot keys do not skew
    the join.
    """
    per_parent = parents.toDF("parent_key", "date").groupBy("parent_key")
    parents = per_parent.agg(
        F.count("*").alias(PARENT), F.min("date").alias("parent_date")
    )
    # The join fans out each parent by child date, so count parents on a copy that never matches.
    parents = parents.withColumn("is_copy", F.explode(F.lit([False, True])))
    is_copy = F.col("is_copy")
    is_by_date = F.col("is_by_date")
    join_condition = (F.col("parent_key") == F.col("key")) & is_by_date & ~is_copy
    joined = parents.join(_count_child_rows(children), join_condition, "full")

    has_key = F.coalesce("parent_key", "key").isNotNull()
    is_counted = {PARENT: is_copy, CHILD: is_by_date}
    failure_conditions = {
        (PARENT, "key_unique"): is_copy & (F.col(PARENT) > 1),
        (PARENT, "has_children"): ~is_copy & F.col(CHILD).isNull(),
        (CHILD, "key_unique"): ~is_by_date,
        (CHILD, "parent_known"): is_by_date & F.col(PARENT).isNull(),
        (CHILD, "after_parent"): F.col("date") < F.col("parent_date"),
    }
    results = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(finding).alias("finding"),
            _total(F.when(is_counted[side], F.col(side))).alias("n_rows"),
            _total(F.when(has_key & is_failure, F.col(side))).alias("n_failed"),
        )
        for (side, finding), is_failure in failure_conditions.items()
    ]
    return joined.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _count_child_rows(children: DataFrame) -> DataFrame:
    """Count rows per key and date (flagged `is_by_date`) and per key and duplicate line number."""
    stack_expr = (
        "stack(2, true, NULL, date, false, number, NULL) AS (is_by_date, number, date)"
    )
    counts = (
        children.toDF("key", "number", "date")
        .selectExpr("key", stack_expr)
        .where("is_by_date OR key IS NOT NULL AND number IS NOT NULL")
        .groupBy("key", "number", "date")
        .agg(F.count("*").alias(CHILD))
        .withColumn("is_by_date", F.col("number").isNull())
        .where(F.col("is_by_date") | (F.col(CHILD) > 1))
    )
    join_key = F.when(F.col("is_by_date"), F.col("key")).otherwise(
        _synthetic_spread_key(get_column_type(counts, "key"))
    )
    return counts.withColumn("key", join_key).drop("number")


def _synthetic_spread_key(key_type: DataType) -> Column:
    """Build a salted join key that spreads a hot key's duplicate line numbers across tasks.

    Replacing the key is safe because these rows do not need to match a parent.
    """
    if not isinstance(key_type, AtomicType):
        return F.col("key")
    return F.coalesce(F.hash("key", "number").cast("string").try_cast(key_type), "key")


def _total(n: Column) -> Column:
    return F.coalesce(F.sum(n), F.lit(0))
