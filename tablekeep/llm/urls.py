"""Classify URLs against allowlists and blocklists of any size, using only built-in functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These lookup
expressions are equi-joined to the rules on the first four bytes of their SHA-256 digests. Candidate
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.corpus import deduplicate_by_id
from tablekeep.operators.joins import prefilter_by_key_bitmap, lookup
from tablekeep.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as `("block", "example.com/de/")`."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append(F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict)))
    rules_array = F.array(*rows).cast(
        "array<struct<host:string,path:string,verdict:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id"
) -> DataFrame:
    """Return each page's id, `host`, `path`, best matching `rule` (or null) and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    host length. A rule listed as both allow and block is treated as block. URLs that match no rule
    get the `default` verdict.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path continues
    to `?` or `#`. A null URL, or one without `://`, has an empty host and path and matches no rule.
    The number of lookup expressions per URL is bounded by the rules' distinct host label counts and
    path lengths, regardless of URL length. Rules without a host are ignored, a null path matches
    every path, and an unknown verdict raises `ValueError`. Pages with a null id are dropped,
    duplicate ids keep the greatest URL, and other columns are not read.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    hashed_rules, metrics = materialize_with_metrics(
        _hash_rules(rules),
        n_labels=F.collect_set("n_labels"),
        path_lengths=F.collect_set("path_length"),
        n_unknown=F.count_if("is_unknown"),
    )
    if metrics["n_unknown"]:
        raise ValueError(
            f"{metrics['n_unknown']} rules say neither {ALLOW} nor {BLOCK}"
        )
    url = F.coalesce("url", F.lit(""))
    parsed = deduplicate_by_id(
        pages.select(F.col(id_col).alias("id"), "url"), "id", "url"
    ).select(
        "id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _build_lookup_expressions(
        parsed, metrics["n_labels"], metrics["path_lengths"]
    )
    candidates = lookup(
        prefilter_by_key_bitmap(expressions, hashed_rules, ["prefix"]),
        hashed_rules,
        ["prefix"],
        "inner",
    )
    precedence = F.struct(F.length("rule"), -F.col("path_length"), "rule", "verdict")
    matches = candidates.where(F.col("digest") == F.col("rule_digest"))
    best_matches = matches.groupBy("id").agg(F.max(precedence).alias("winner"))
    return parsed.join(best_matches, "id", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    is_valid_verdict = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    distinct_rules = (
        rules.where(F.col("host") != "")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks"),
            F.bool_or(~is_valid_verdict).alias("is_unknown"),
        )
    )
    digest = _digest(F.col("host"), F.col("path"))
    return distinct_rules.select(
        _digest_prefix(digest).alias("prefix"),
        digest.alias("rule_digest"),
        F.concat("host", "path").alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        _count_host_labels(F.col("host")).alias("n_labels"),
        F.length("path").alias("path_length"),
        "is_unknown",
    )


def _build_lookup_expressions(
    parsed: DataFrame, n_labels: list[int], path_lengths: list[int]
) -> DataFrame:
    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    expanded = parsed.withColumn(
        "n_labels", explode_sizes(n_labels, _count_host_labels(F.col("host")))
    )
    expanded = expanded.withColumn(
        "length", explode_sizes(path_lengths, F.length("path"))
    )
    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
    )
    digests = expanded.select(
        "id", _digest(suffix, F.left("path", "length")).alias("digest")
    )
    return digests.withColumn("prefix", _digest_prefix(F.col("digest")))


def _digest(host: Column, path: Column) -> Column:
    # A host cannot contain `#`, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _digest_prefix(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long")


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
