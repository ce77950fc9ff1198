"""Check referential integrity and resolve self-referencing foreign keys to any depth."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.schemas import find_missing_names
from tablekeep.operators.joins import lookup
from tablekeep.sources.scratch import CheckpointScope, materialize


def check_parent_references(
    children: DataFrame,
    parents: DataFrame,
    id_col: str,
    landed_col: str,
    unknown: str,
    mismatches: Mapping[str, Column],
) -> DataFrame:
    """Return the affected child row count and earliest arrival per finding and `parent_id`.

    `parents` must have one row per `id_col`. Orphaned rows are reported under the name given by
    `unknown`. `mismatches` are conditions on columns from both sides. Before the join, children
    are grouped by every column except `landed_col`, so pass only the columns the check needs.
    """
    child_counts = (
        children.where(F.col(id_col).isNotNull())
        .groupBy(*find_missing_names(children.columns, [landed_col]))
        .agg(F.count("*").alias("n_rows"), F.min(landed_col).alias("first_landed"))
    )
    joined = lookup(child_counts, parents.withColumn("_known", F.lit(True)), [id_col])
    conditions = {unknown: F.col("_known").isNull(), **mismatches}
    findings = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return (
        joined.withColumn("finding", F.explode(findings))
        .where(F.col("finding").isNotNull())
        .groupBy("finding", F.col(id_col).alias("parent_id"))
        .agg(
            F.sum("n_rows").alias("n_rows"), F.min("first_landed").alias("first_landed")
        )
    )


def resolve_chains(records: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """Follow each record's chain of links and return its `outcome`, `final_id` and `n_hops`.

    The outcome is 'ok' if the chain ends at a record with no link, 'dangling' if it ends at a
    missing ID, and 'cycle' if it never ends. Pointer jumping resolves a chain of depth d in log d
    iterations, processing only linked records. If an iteration resolves no chains, all remaining
    chains lead to a cycle.
    """
    nodes = materialize(
        records.select(F.col(id_col).alias("_id"), F.col(link_col).alias("_to"))
    )
    edges = nodes.where(F.col("_to").isNotNull()).withColumn(
        "_hops", F.lit(1).cast("long")
    )
    targets = nodes.select(
        F.col("_id").alias("_to"), F.col("_to").isNull().alias("_is_end")
    )
    outcome = F.when(F.col("_is_end"), "ok").when(F.col("_is_end").isNull(), "dangling")
    chains = lookup(edges, targets, ["_to"]).select(
        "_id", "_to", "_hops", outcome.alias("_end")
    )

    is_unresolved = F.col("_end").isNull()
    with CheckpointScope() as checkpoints:
        chains, counts = checkpoints.write_with(
            chains, open=F.count_if(is_unresolved), before=F.count("*")
        )
        n_unresolved, prev_n_unresolved = counts["open"], counts["before"]
        while 0 < n_unresolved < prev_n_unresolved:
            next_chains, counts = checkpoints.write_with(
                _jump_pointers(chains), open=F.count_if(is_unresolved)
            )
            checkpoints.release(chains)
            chains, n_unresolved, prev_n_unresolved = (
                next_chains,
                counts["open"],
                n_unresolved,
            )
        chains = checkpoints.result(chains)

    terminal_nodes = nodes.where(F.col("_to").isNull()).withColumns(
        {"_to": F.col("_id"), "_hops": F.lit(0).cast("long"), "_end": F.lit("ok")}
    )
    return chains.unionByName(terminal_nodes).select(
        F.col("_id").alias(id_col),
        F.coalesce("_end", F.lit("cycle")).alias("outcome"),
        F.when(~is_unresolved, F.col("_to")).alias("final_id"),
        F.when(~is_unresolved, F.col("_hops")).alias("n_hops"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    is_unresolved = F.col("_end").isNull()
    successors = chains.toDF("_to", "_next_to", "_next_hops", "_next_end")
    advanced = lookup(chains.where(is_unresolved), successors, ["_to"], "inner").select(
        "_id", "_next_to", F.col("_hops") + F.col("_next_hops"), "_next_end"
    )
    return chains.where(~is_unresolved).union(advanced)
