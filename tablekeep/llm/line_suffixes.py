"""A suffix array over sequences of line ids, by prefix doubling in built-in functions.

A sequence is a stretch of consecutive lines of one document. Each row is one line and the suffix
that begins there: `doc_id`, `line_no`, `line_id`, and the `length` up to the stretch's end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.llm.ordering import with_global_running_totals
from tablekeep.sources.scratch import CheckpointScope


def document_window():
    """The window over a document's lines."""
    return Window.partitionBy("doc_id").orderBy("line_no")


def assign_ordered_ids(distinct: DataFrame, name: str) -> DataFrame:
    """Give distinct rows numbers that ascend with their columns, by a distributed range sort."""
    order = distinct.columns
    in_order = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.withColumn(name, F.monotonically_increasing_id())


def build_suffix_array(suffixes: DataFrame, steps: CheckpointScope) -> DataFrame:
    """`suffixes` with their `place` in sorted order, and `lcp` lines shared with the one before.

    A suffix sorts before its extensions, and equal suffixes sort by document and line number.
    """
    line_id_before = F.when(
        F.lag("length").over(document_window()) > 1,
        F.lag("line_id").over(document_window()),
    )
    ranked = _rank_by_doubling(suffixes, steps).withColumn(
        "line_id_before", line_id_before
    )
    neighbour = F.struct("doc_id", "line_no", "length", "ranks", "line_id_before")
    in_order = with_global_running_totals(
        ranked,
        ["rank", "doc_id", "line_no"],
        steps,
        totals={"place": F.lit(1)},
        previous={"other": neighbour},
    )
    bounded = steps.write(in_order.select(*suffixes.columns, "place", *_lcp_bounds()))
    return _with_lcp(bounded, suffixes).select(*suffixes.columns, "place", "lcp")


def _rank_by_doubling(suffixes: DataFrame, steps: CheckpointScope) -> DataFrame:
    """Rank suffixes by 1, 2, 4, ... lines, keeping all `ranks`, until a round parts no more."""
    ranked = suffixes.withColumns(
        {"rank": F.col("line_id"), "ranks": F.array("line_id")}
    )
    n_ranks = suffixes.select("line_id").distinct().count()
    depth = 1
    last_round = ()
    while True:
        rank_further_on = F.lead("rank", depth).over(document_window())
        second_half = F.when(F.col("length") > depth, rank_further_on).otherwise(-1)
        paired = steps.write(ranked.withColumn("second_half", second_half))
        names, counted = steps.write_with(
            assign_ordered_ids(paired.select("rank", "second_half").distinct(), "name"),
            n=F.count("*"),
        )
        steps.release(*last_round)
        if counted["n"] == n_ranks:
            return paired.drop("second_half")
        ranked = paired.join(names, ["rank", "second_half"]).select(
            *suffixes.columns,
            F.col("name").alias("rank"),
            F.array_append("ranks", F.col("name")).alias("ranks"),
        )
        n_ranks = counted["n"]
        depth = 2 * depth
        last_round = (paired, names)


def _lcp_bounds() -> list[Column]:
    """Bounds on the common prefix: ranks that agree in k rounds mean 2^(k-1) to 2^k - 1 lines.

    If both suffixes also follow the same line, it is one less than that of the suffix before in the
    document, and the bounds are null. Comparing only the others takes O(n log n) steps in all
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array").
    """
    agreements = F.array_remove(
        F.zip_with("ranks", "other.ranks", lambda a, b: a == b), False
    )
    n_equal = F.coalesce(F.array_size(agreements), F.lit(0))
    is_same = n_equal == F.size("ranks")
    reach = F.call_function("shiftleft", F.lit(1), n_equal)
    follows_suit = F.col("line_id_before") == F.col("other.line_id_before")
    settled = F.when(is_same, F.col("length")).when(follows_suit, F.lit(None))
    return [
        settled.otherwise(F.shiftright(reach, 1)).alias("at_least"),
        settled.otherwise(F.least(reach - 1, "length", "other.length")).alias(
            "at_most"
        ),
        F.col("other.doc_id").alias("other_doc_id"),
        F.col("other.line_no").alias("other_line_no"),
    ]


def _with_lcp(bounded: DataFrame, suffixes: DataFrame) -> DataFrame:
    open_offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1))
    sides = [
        F.struct(
            F.col(doc).alias("at_doc"), (F.col(line) + F.col("offset")).alias("at_line")
        )
        for doc, line in (("doc_id", "line_no"), ("other_doc_id", "other_line_no"))
    ]
    probes = (
        bounded.where("at_least < at_most")
        .withColumn("offset", open_offsets)
        .select("doc_id", "line_no", "offset", F.inline(F.array(*sides)))
    )
    line_ids = suffixes.select("doc_id", "line_no", "line_id").toDF(
        "at_doc", "at_line", "line_id"
    )
    mismatches = (
        probes.join(line_ids, ["at_doc", "at_line"])
        .groupBy("doc_id", "line_no", "offset")
        .agg((F.min("line_id") != F.max("line_id")).alias("differs"))
        .where("differs")
        .groupBy("doc_id", "line_no")
        .agg(F.min("offset").alias("first_mismatch"))
    )
    compared_end = F.col("line_no") + F.coalesce("first_mismatch", "at_most")
    lcp = F.last(compared_end, ignorenulls=True).over(document_window()) - F.col(
        "line_no"
    )
    return bounded.join(mismatches, ["doc_id", "line_no"], "left").withColumn(
        "lcp", lcp
    )
