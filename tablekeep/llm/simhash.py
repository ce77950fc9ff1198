"""SimHash fingerprints and their search by Hamming distance, with built-in functions only.

See Charikar, "Similarity estimation techniques from rounding algorithms", and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling".
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.corpus import deduplicate_by_id
from tablekeep.sources.scratch import CheckpointScope

BITS = 64
_TERM_SEPARATOR_PATTERN = r"[\s\p{Punct}]+"
_MAX_WEIGHTED_TERM_LENGTH = 12
# One sum counts the votes for two bits, one in each half. A text's weights stay below 2^31.
_HALF_BITS = BITS // 2
_LANE_LOW_BITS_MASK = 1 << _HALF_BITS | 1


def fingerprints(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`doc_id`, the columns named in `keep`, and the 64-bit `fingerprint` of each whole text.

    The terms are the words in lower case. Each bit of a term's hash votes for or against that bit
    of the fingerprint. A term weighs its length, up to 12, times 1 + ln(count): long words are the
    rare ones. No weight depends on the corpus, so fingerprints can be stored and compared later.

    A tied vote gives a 0, so null texts and texts without a word have the fingerprint 0. An empty
    corpus gives no row. For null ids, repeated rows and other columns see `corpus`.
    """
    kept = [f"kept_{i}" for i in range(len(keep))]
    rows = deduplicate_by_id(docs.select("doc_id", "text", *keep)).toDF(
        "doc_id", "text", *kept
    )
    codes = F.transform(F.split(F.lower("text"), _TERM_SEPARATOR_PATTERN), _encode_term)
    coded = rows.select("doc_id", *kept, F.sort_array(codes).alias("codes"))
    run_ends = F.filter(
        F.sequence(F.lit(1), F.array_size("codes")),
        lambda i: ~F.get("codes", i).eqNullSafe(F.get("codes", i - 1)),
    )
    terms = coded.withColumn("ends", run_ends).select(
        "*", F.posexplode_outer("ends").alias("i", "end")
    )
    code = F.get("codes", F.col("end") - 1)
    count = F.col("end") - F.coalesce(F.get("ends", F.col("i") - 1), F.lit(0))
    weight = F.floor(code.bitwiseAND(15) * (1 + F.log(count)))
    weighted = terms.select(
        "doc_id", *kept, F.xxhash64(code).alias("hash"), weight.alias("weight")
    )
    votes = weighted.groupBy("doc_id", *kept).agg(
        F.sum("weight").alias("total"),
        *[_sum_bit_votes(bit).alias(f"for_{bit}") for bit in range(_HALF_BITS)],
    )
    fingerprint = reduce(lambda a, b: a.bitwiseOR(b), map(_majority_bit, range(BITS)))
    elected = votes.select(F.col("doc_id").cast("long"), *kept, fingerprint)
    return elected.toDF("doc_id", *keep, "fingerprint")


def hamming_similarity(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree; about a half for unrelated texts."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_duplicates(
    prints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """For each `doc_id` and `fingerprint`, the `n_near` other documents within `radius` bits.

    `first_near_id` is the least id among them and the document itself. Equal fingerprints are
    searched once, however many documents have them. A null fingerprint is near nothing.
    """
    prints = deduplicate_by_id(
        prints.select("doc_id", "fingerprint"), content_col="fingerprint"
    )
    with CheckpointScope() as steps:
        classes = steps.write(
            prints.where("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
        )
        others = find_hamming_neighbours(classes, steps, radius, n_blocks).select(
            "fingerprint",
            F.aggregate("neighbours.n_docs", F.lit(0).cast("long"), lambda a, b: a + b),
            F.array_min("neighbours.first_id"),
        )
        totals = (
            classes.union(others)
            .groupBy("fingerprint")
            .agg(F.sum("n_docs").alias("n_docs"), F.min("first_id").alias("first_id"))
        )
        return steps.result(
            prints.join(steps.write(totals), "fingerprint", "left").select(
                "doc_id",
                "fingerprint",
                F.coalesce(F.col("n_docs") - 1, F.lit(0)).alias("n_near"),
                F.coalesce("first_id", "doc_id").alias("first_near_id"),
            )
        )


def find_hamming_neighbours(
    rows: DataFrame,
    steps: CheckpointScope,
    radius: int = 3,
    n_blocks: int = 6,
    page_size: int = 512,
) -> DataFrame:
    """Each distinct `fingerprint` of `rows` with all other rows within `radius`, as `neighbours`.

    The bits are cut into `n_blocks`, of which `radius` differences leave the rest intact. There is
    one table for each choice of that rest, keyed by those blocks as if they were permuted to the
    front. More blocks give longer keys and more tables. A crowded bucket is cut into pages of about
    `page_size`, so a fingerprint may have several rows; each neighbour is in exactly one of them.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"need 0 <= radius < n_blocks <= {BITS}")
    masks = F.lit(_table_masks(radius, n_blocks)).cast("array<long>")
    bucket = ["table", "key"]
    entries = rows.select(
        F.struct("*").alias("row"), F.posexplode(masks).alias("table", "mask")
    )
    entries = entries.select(
        "row", "table", F.col("row.fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = entries.groupBy(*bucket).count().where("count > 1")
    sizes = steps.write(
        sizes.select(*bucket, F.ceil(F.col("count") / page_size).alias("n_pages"))
    )
    crowded = steps.write(entries.join(sizes, bucket))
    own_page = F.pmod(F.xxhash64("row.fingerprint"), F.col("n_pages"))
    pages = crowded.groupBy(*bucket, own_page.alias("page")).agg(
        F.collect_list("row").alias("rows")
    )
    every_page = F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1))
    probes = crowded.select("row.fingerprint", *bucket, every_page.alias("page"))

    def is_new_neighbour(other: Column) -> Column:
        differences = other.fingerprint.bitwiseXOR(F.col("fingerprint"))
        earlier_tables = F.slice(masks, 1, F.col("table"))
        was_found = F.exists(
            earlier_tables, lambda mask: differences.bitwiseAND(mask) == 0
        )
        return F.bit_count(differences).between(1, radius) & ~was_found

    found = probes.join(pages, [*bucket, "page"]).select(
        "fingerprint",
        F.explode(F.array(F.filter("rows", is_new_neighbour))).alias("neighbours"),
    )
    return found.where(F.size("neighbours") > 0)


def _encode_term(term: Column) -> Column:
    """A term's hash with its length in the low bits, so that terms can be counted as numbers."""
    return F.shiftleft(F.xxhash64(term), 4) + F.least(
        F.length(term), F.lit(_MAX_WEIGHTED_TERM_LENGTH)
    )


def _sum_bit_votes(bit: int) -> Column:
    return F.sum(
        F.col("weight")
        * F.shiftrightunsigned("hash", bit).bitwiseAND(_LANE_LOW_BITS_MASK)
    )


def _majority_bit(bit: int) -> Column:
    half, lane = divmod(bit, _HALF_BITS)
    votes = F.shiftrightunsigned(f"for_{lane}", half * _HALF_BITS).bitwiseAND(
        (1 << _HALF_BITS) - 1
    )
    return (
        F.when(2 * votes > F.col("total"), _to_signed(1 << bit))
        .otherwise(0)
        .cast("long")
    )


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    return [
        _to_signed(sum(intact)) for intact in combinations(blocks, n_blocks - radius)
    ]


def _to_signed(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)
