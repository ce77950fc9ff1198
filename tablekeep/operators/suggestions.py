"""Suggest an initial suite of data quality checks for tables that have none.

Follows Schelter et al., "Automating Large-Scale Data Quality Verification", PVLDB 11(12), 2018:
profile the columns, derive candidate checks using heuristics, then evaluate the candidates on all
rows. Real data is dirty, so a check may fail on a few rows and still be suggested.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

from tablekeep.functions.quoting import identifier
from tablekeep.operators import checks
from tablekeep.operators.checks import Check, ForeignKeyCheck, UniqueCheck
from tablekeep.operators.profile import rows_where, value_counts
from tablekeep.sources.scratch import materialize, temporarily

# An integer column with fewer distinct values is treated as a scale or code, not a foreign key.
_MIN_IDS = 25
# Minimum average number of rows per distinct value for a column to be considered categorical.
_MIN_ROWS_PER_VALUE = 20
# Larger sets of accepted values are stored in a lookup table and joined instead of being inlined.
_MAX_LITERALS = 1000

# Candidate regex patterns for string columns, ordered from most to least specific.
_PATTERNS = (
    r"[a-z]+",
    r"[A-Z]+",
    r"\d+",
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"[^@\s]+@[^@\s.]+\.[^@\s]+",
    r"[\w-]+\.(csv|json|jsonl|parquet)",
    r"\p{Ll}+",
    r"\S+",
)


@dataclass(frozen=True)
class Suggestion:
    """A ready-to-run check with a human-readable description."""

    table_name: str
    cols: Sequence[str]
    kind: str
    rule: str
    check: Check


@dataclass(frozen=True)
class _ColumnProfile:
    column_name: str
    dtype: DataType
    n_rows: int
    n_filled: int
    n_distinct: int
    n_repeated: int
    n_negative: int
    n_recurring: int
    n_matching: list[int]
    least: float | None
    middle: float | None
    greatest: float | None
    category_check: checks.RowCheck | ForeignKeyCheck | None = None


def suggest_checks(
    tables: Mapping[str, DataFrame], tolerated_percent: float = 6
) -> DataFrame:
    """Return the candidate checks within the failure threshold, with their exact failure counts."""
    candidates = generate_candidate_checks(tables, tolerated_percent)
    result_dfs = []
    for name, df in tables.items():
        suggestions = [s for s in candidates if s.table_name == name]
        check_names = F.lit([s.check.name for s in suggestions])
        metadata = F.map_from_arrays(
            check_names, F.array(*map(_suggestion_to_struct, suggestions))
        )[F.col("check_name")]
        counts_df = checks.count_failures(df, [s.check for s in suggestions])
        result_dfs.append(
            counts_df.select(F.inline(F.array(metadata)), *counts_df.columns)
        )
    results_df = functools.reduce(DataFrame.unionByName, result_dfs)
    return results_df.where(
        (F.col("n_rows") > 0) & ~checks.exceeds_failure_threshold(tolerated_percent)
    )


def generate_candidate_checks(
    tables: Mapping[str, DataFrame], tolerated_percent: float = 6
) -> list[Suggestion]:
    """Generate not-null, accepted-value, range, pattern, unique and foreign key candidates."""
    min_pass_rate = 1 - tolerated_percent / 100
    profiles = {name: _build_profiles(df, min_pass_rate) for name, df in tables.items()}
    candidates, keys = [], {}
    for name, df in tables.items():
        rules = [(col, "required", checks.not_null(col)) for col in df.columns]
        rules += [
            rule
            for p in profiles[name]
            for rule in _infer_value_rules(p, min_pass_rate)
        ]
        candidates += [
            Suggestion(name, [col], kind, _check_to_sql(check), check)
            for col, kind, check in rules
        ]
        keys[name] = _infer_keys(df, profiles[name], min_pass_rate)
        for key in keys[name]:
            check = UniqueCheck(f"{'_'.join(key)}_unique", key)
            candidates.append(
                Suggestion(name, key, "key", f"UNIQUE ({', '.join(key)})", check)
            )
    return candidates + list(_infer_foreign_keys(tables, profiles, keys))


def _build_profiles(df: DataFrame, min_pass_rate: float) -> list[_ColumnProfile]:
    """Collect summary statistics for each string, numeric and date column."""
    supported_types = StringType | NumericType | DateType
    types = {
        f.name: f.dataType for f in df.schema if isinstance(f.dataType, supported_types)
    }
    if not types:
        return []
    value, n_rows = F.col("value"), F.col("n_rows")
    numeric_cols = [name for name in types if isinstance(types[name], NumericType)]
    is_numeric = F.col("column_name").isin(numeric_cols)
    is_string = F.col("column_name").isin(
        [n for n in types if isinstance(types[n], StringType)]
    )
    number = F.when(is_numeric, value.try_cast("double"))
    matches = [is_string & value.rlike(rf"\A{pattern}\z") for pattern in _PATTERNS]
    stats = {
        "n_rows": F.sum(n_rows),
        "n_filled": rows_where(value.isNotNull()),
        "n_distinct": F.count(value),
        "n_repeated": rows_where(value.isNotNull() & (n_rows > 1)),
        "n_negative": rows_where(number < 0),
        "n_recurring": F.count_if(value.isNotNull() & (n_rows > 1)),
        "n_matching": F.array(*map(rows_where, matches)),
        "least": F.min(number),
        "middle": F.percentile_approx(number, 0.5, 100),
        "greatest": F.max(number),
    }
    with temporarily(value_counts(df, list(types))) as counts_df:
        per_column = counts_df.groupBy("column_name")
        rows = per_column.agg(
            *[expr.alias(name) for name, expr in stats.items()]
        ).collect()
        profiles = []
        for row in rows:
            profile = _ColumnProfile(dtype=types[row.column_name], **row.asDict())
            column_counts_df = counts_df.where(
                (F.col("column_name") == row.column_name) & value.isNotNull()
            )
            check = _infer_category_check(profile, column_counts_df, min_pass_rate)
            profiles.append(replace(profile, category_check=check))
    return sorted(profiles, key=lambda p: df.columns.index(p.column_name))


def _is_categorical(profile: _ColumnProfile, min_rows: float) -> bool:
    """Return whether a column has low cardinality, ignoring a tolerated share of singleton values.

    For small tables, the distinct count may be as high as the square root of the non-null count.
    """
    max_distinct = max(
        profile.n_filled / _MIN_ROWS_PER_VALUE, math.sqrt(profile.n_filled)
    )
    is_mostly_recurring = (
        profile.n_recurring <= max_distinct and profile.n_repeated >= min_rows
    )
    return 0 < profile.n_distinct <= max_distinct or is_mostly_recurring


def _infer_category_check(
    profile: _ColumnProfile, counts_df: DataFrame, min_pass_rate: float
) -> checks.RowCheck | ForeignKeyCheck | None:
    """Infer a range or accepted-values check from a categorical column's full value counts."""
    name = profile.column_name
    min_rows = max(profile.n_filled * min_pass_rate, 1)
    if not _is_categorical(profile, min_rows):
        return None
    if isinstance(profile.dtype, IntegralType):
        is_unsigned = profile.n_filled - profile.n_negative >= min_rows
        return checks.in_range(
            name, *_infer_contiguous_range(counts_df, is_unsigned, min_rows)
        )
    if not isinstance(profile.dtype, StringType):
        return None
    accepted_df = _infer_accepted_values(counts_df)
    if profile.n_distinct > _MAX_LITERALS and accepted_df.count() > _MAX_LITERALS:
        return ForeignKeyCheck(
            f"{name}_accepted", [name], materialize(accepted_df), ["value"]
        )
    return checks.accepted_values(
        name, sorted(row.value for row in accepted_df.collect())
    )


def _infer_value_rules(
    profile: _ColumnProfile, min_pass_rate: float
) -> Iterator[tuple[str, str, Check]]:
    name = profile.column_name
    min_rows = max(profile.n_filled * min_pass_rate, 1)
    is_unsigned = profile.n_filled - profile.n_negative >= min_rows
    if isinstance(profile.dtype, StringType):
        patterns = [p for p, n in zip(_PATTERNS, profile.n_matching) if n >= min_rows]
        if profile.category_check:
            yield name, "accepted_values", profile.category_check
        # Also suggest a pattern: counts cannot distinguish fixed sets from growing ones (file names).
        if patterns:
            yield name, "pattern", checks.matches(name, patterns[0])
    elif isinstance(profile.dtype, IntegralType):
        if profile.category_check:
            yield name, "range", profile.category_check
    elif isinstance(profile.dtype, NumericType) and is_unsigned:
        yield name, "range", checks.in_range(name, low=0)


def _check_to_sql(check: checks.RowCheck | ForeignKeyCheck) -> str:
    if isinstance(check, checks.RowCheck):
        return check.rule
    directory = check.parent.inputFiles()[0].rpartition("/")[0]
    return f"{identifier(check.cols[0])} IN (SELECT value FROM parquet.{identifier(directory)})"


def _infer_accepted_values(counts_df: DataFrame) -> DataFrame:
    """Return the most frequent case and whitespace variant of each value, however rare the value.

    Placeholders such as '#N/A' are excluded unless there are no other values.
    """
    normalized = F.lower(F.upper(F.regexp_replace("value", r"(?U)\A\s+|\s+\z", "")))
    most_frequent = F.max(F.struct("n_rows", "value"))["value"].alias("value")
    canonical_df = (
        counts_df.groupBy(normalized.alias("folded")).agg(most_frequent).select("value")
    )
    accepted_df = canonical_df.where(F.col("value").rlike(r"\A[\p{L}\p{N}]"))
    return canonical_df if accepted_df.isEmpty() else accepted_df


def _infer_contiguous_range(
    counts_df: DataFrame, is_unsigned: bool, min_rows: float
) -> tuple[int, int]:
    """Return the bounds of a contiguous range covering `min_rows` rows, or else the overall bounds.

    Sentinel values such as -1 and 99 are excluded based on gaps in the range, not on frequency.
    """
    numbers_df = counts_df.withColumn("number", F.col("value").cast("long"))
    if is_unsigned:
        numbers_df = numbers_df.where("number >= 0")
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("number"))
    ranges_df = (
        numbers_df.withColumn("run", F.col("number").cast("decimal(20)") - rank)
        .groupBy("run")
        .agg(F.min("number"), F.max("number"), F.sum("n_rows"))
        .toDF("run", "low", "high", "n_rows")
    )
    bounds = F.min(F.when(F.col("n_rows") >= min_rows, F.array("low", "high")))
    return tuple(
        ranges_df.select(
            F.coalesce(bounds, F.array(F.min("low"), F.max("high")))
        ).first()[0]
    )


def _infer_keys(
    df: DataFrame, profiles: Sequence[_ColumnProfile], min_pass_rate: float
) -> list[list[str]]:
    """Infer single-column keys from exact counts and two-column keys from HyperLogLog estimates."""
    key_types = IntegralType | StringType | DateType
    eligible = [
        p
        for p in profiles
        if isinstance(p.dtype, key_types) and p.n_filled >= p.n_rows * min_pass_rate
    ]
    single_keys = [
        p for p in eligible if p.n_filled - p.n_repeated >= p.n_rows * min_pass_rate
    ]
    pairs = [
        [a.column_name, b.column_name]
        for a, b in combinations([p for p in eligible if p not in single_keys], 2)
        if a.n_distinct * b.n_distinct >= a.n_rows * min_pass_rate
    ]
    if pairs:
        distinct_counts = [
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*pair))) for pair in pairs
        ]
        distinct_ratios = df.select(
            F.array(*[n / F.count("*") for n in distinct_counts])
        ).first()[0]
        pairs = [
            pair
            for pair, ratio in zip(pairs, distinct_ratios)
            if ratio >= min_pass_rate
        ]
    return [[p.column_name] for p in single_keys] + pairs


def _infer_foreign_keys(
    tables: Mapping[str, DataFrame],
    profiles: Mapping[str, Sequence[_ColumnProfile]],
    keys: Mapping[str, Sequence[Sequence[str]]],
) -> Iterator[Suggestion]:
    """Suggest foreign keys for columns that match a key column by name or by ID range."""
    columns = [(table, profile) for table in profiles for profile in profiles[table]]
    parents = [
        (t, p) for t, p in columns if any(p.column_name in key for key in keys[t])
    ]
    for table, child in columns:
        if [child.column_name] in keys[table]:
            continue
        for parent_table, parent in parents:
            if parent is not child and _may_reference(child, parent):
                col = child.column_name
                parent_col = parent.column_name
                name = f"{col}_in_{parent_table}_{parent_col}"
                check = ForeignKeyCheck(name, [col], tables[parent_table], [parent_col])
                rule = f"{col} IN {parent_table}.{parent_col}"
                yield Suggestion(table, [col], "foreign_key", rule, check)


def _may_reference(child: _ColumnProfile, parent: _ColumnProfile) -> bool:
    if child.dtype != parent.dtype or not child.n_filled:
        return False
    is_high_cardinality = child.n_distinct >= _MIN_IDS
    is_id_column = isinstance(child.dtype, IntegralType) and is_high_cardinality
    return child.column_name == parent.column_name or (
        is_id_column and parent.least <= child.middle <= parent.greatest
    )


def _suggestion_to_struct(suggestion: Suggestion) -> Column:
    return F.struct(
        F.lit(suggestion.table_name).alias("table_name"),
        F.lit(",".join(suggestion.cols)).alias("column_names"),
        F.lit(suggestion.kind).alias("kind"),
        F.lit(suggestion.rule).alias("rule"),
    )
