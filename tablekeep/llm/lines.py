"""Deleting runs of lines that occurred earlier in the corpus, with built-in functions only.

Lines that occur once cannot repeat, and cut the documents into stretches of line ids. In the suffix
array of those (`line_suffixes`), all occurrences of a run of d lines lie side by side, in an
interval whose longest common prefixes are at least d. The earliest one stays; the others go.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.llm.corpus import documents, deduplicate_by_id, hash_128
from tablekeep.llm.line_suffixes import (
    document_window,
    assign_ordered_ids,
    build_suffix_array,
)
from tablekeep.llm.ordering import with_global_running_totals
from tablekeep.sources.scratch import CheckpointScope

# The end of one word and the start of another. Ideographs need nothing between them.
_TWO_WORDS_PATTERN = (
    r"[\p{L}\p{M}\p{N}][^\p{L}\p{M}\p{N}]+[\p{L}\p{N}]|\p{IsIdeographic}\p{L}"
)


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """For each document `doc_id`, its remaining `text`, `n_lines`, `n_removed` and the `runs`.

    See `repeated_line_runs` for what goes. `original` is the whole input row, so that no column
    is lost and none can clash. Null and empty texts have no line and stay as they are. A document
    that loses all its lines has an empty text. Long texts are read whole, and an empty corpus gives
    no row. For null ids and repeated rows see `corpus`.
    """
    run = F.struct("first_line", "n_lines", "source_doc_id", "source_line")
    runs = repeated_line_runs(docs, min_lines, min_chars)
    per_document = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(run)).alias("runs")
    )
    rows = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("original")
    )
    joined = rows.join(per_document.hint("shuffle_hash"), "doc_id", "left").withColumns(
        {"runs": F.coalesce("runs", F.array()), "lines": F.split("original.text", "\n")}
    )
    n_lines = F.when(F.col("original.text") != "", F.size("lines")).otherwise(0)
    return joined.select(
        "doc_id",
        F.array_join(_remove_line_runs(F.col("runs"), F.col("lines")), "\n").alias(
            "text"
        ),
        n_lines.cast("long").alias("n_lines"),
        F.aggregate("runs.n_lines", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_removed"
        ),
        "runs",
        "original",
    )


def repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """The maximal runs of repeated lines: `doc_id`, `first_line` (from 0) and `n_lines`.

    A line is repeated if it lies in a run of at least `min_lines` lines and `min_chars` characters,
    line feeds included, that also starts earlier: in a document with a smaller id, or further up in
    the same one. `min_chars` only guards against chance repeats, such as "The.", so a run with a
    boilerplate line is exempt: a line of several words whose later copies add up to `min_chars`.

    Lines are compared exactly, by a 128-bit hash. `source_doc_id` and `source_line` say where a
    run's beginning first occurs.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    lines = documents(docs).select(
        "doc_id", F.posexplode(F.split(F.nullif("text", F.lit("")), "\n"))
    )
    hashed = lines.select(
        "doc_id",
        F.col("pos").alias("line_no"),
        (F.length("col") + 1).alias("n_chars"),
        ((F.length("col") < min_chars) & F.col("col").rlike(_TWO_WORDS_PATTERN)).alias(
            "is_short_phrase"
        ),
        hash_128("col").alias("hash"),
    )
    with CheckpointScope() as steps:
        hashed = steps.write(hashed.select("*", "hash.*").drop("hash"))
        line_ids = steps.write(
            assign_ordered_ids(_find_repeated_lines(hashed, min_chars), "line_id")
        )
        stretches = _build_candidate_suffixes(
            hashed.join(line_ids, ["low", "high"]), min_lines, min_chars
        )
        suffixes = steps.write(stretches)
        steps.release(hashed, line_ids)
        return steps.result(
            _merge_runs(
                _find_duplicate_runs(build_suffix_array(suffixes, steps), steps)
            )
        )


def _find_repeated_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    """The hashes of the lines that recur, and the `weight` that each counts towards `min_chars`."""
    counts = (
        lines.groupBy("low", "high", "n_chars", "is_short_phrase")
        .count()
        .where("count > 1")
    )
    copied_chars = (F.col("count") - 1) * F.col("n_chars")
    is_boilerplate = F.col("is_short_phrase") & (copied_chars >= min_chars)
    weight = F.when(is_boilerplate, min_chars).otherwise(F.col("n_chars"))
    return counts.select("low", "high", weight.alias("weight"))


def _build_candidate_suffixes(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """The suffixes of all stretches that are long enough, with the `depths` to look at.

    A repeated run is covered by its parts that would be too short without their last line, or
    without their first. So only those lengths need intervals, about two per line.
    """
    rest = Window.partitionBy("doc_id", "stretch").orderBy("offset")
    whole = Window.partitionBy("doc_id", "stretch")
    placed = lines.withColumns(
        {
            "stretch": F.col("line_no") - F.row_number().over(document_window()),
            "offset": F.sum("weight").over(document_window()) - F.col("weight"),
        }
    )
    length = F.max("line_no").over(whole) - F.col("line_no") + 1
    chars_left = F.max(F.col("offset") + F.col("weight")).over(whole) - F.col("offset")
    lines_for_chars = F.count("*").over(rest.rangeBetween(0, min_chars - 1)).cast("int")
    shortest = F.when(
        (length >= min_lines) & (chars_left >= min_chars),
        F.greatest(lines_for_chars, F.lit(min_lines)),
    )
    measured = placed.withColumns({"length": length, "shortest": shortest})
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(rest), "length")
    )
    return (
        measured.withColumns(
            {
                "depths": F.sequence("shortest", longest),
                "n_runs": F.count("shortest").over(whole),
            }
        )
        .where("n_runs > 0")
        .select("doc_id", "line_no", "line_id", "length", "depths")
    )


def _find_duplicate_runs(suffixes: DataFrame, steps: CheckpointScope) -> DataFrame:
    """The runs of `depth` lines that are not the first of their interval in the suffix array."""
    runs = suffixes.select(
        "doc_id", "line_no", "place", "lcp", F.explode("depths").alias("depth")
    )
    opens = (F.col("lcp") < F.col("depth")).cast("long")
    counted = with_global_running_totals(
        steps.write(runs), ["depth", "place"], steps, totals={"n_opened": opens}
    )
    position = F.struct("doc_id", "line_no")
    members = steps.write(
        counted.select(
            "doc_id",
            "line_no",
            "depth",
            (F.col("n_opened") + opens).alias("interval_no"),
        )
    )
    intervals = members.groupBy("interval_no").agg(
        F.min(position).alias("source"), F.count("*").alias("n_runs")
    )
    firsts = steps.write(intervals.where("n_runs > 1").drop("n_runs"))
    return members.join(firsts, "interval_no").where(position != F.col("source"))


def _merge_runs(runs: DataFrame) -> DataFrame:
    end = F.col("line_no") + F.col("depth")
    reached = F.max(end).over(
        document_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = runs.withColumn(
        "opens", F.coalesce(F.col("line_no") > reached, F.lit(True))
    )
    numbered = opened.withColumn("run_no", F.count_if("opens").over(document_window()))
    return (
        numbered.groupBy("doc_id", "run_no")
        .agg(
            F.min("line_no").alias("first_line"),
            (F.max(end) - F.min("line_no")).alias("n_lines"),
            F.min_by("source.doc_id", "line_no").alias("source_doc_id"),
            F.min_by("source.line_no", "line_no").alias("source_line"),
        )
        .drop("run_no")
    )


def _remove_line_runs(runs: Column, lines: Column) -> Column:
    starts = F.array_prepend(
        F.transform(runs, lambda run: run.first_line + run.n_lines), 0
    )
    ends = F.array_append(runs.first_line, F.array_size(lines))
    return F.flatten(
        F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
    )
