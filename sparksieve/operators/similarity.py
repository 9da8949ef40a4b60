"""Exact set similarity join using prefix filtering (Xiao et al., WWW 2008).

When items are sorted by ascending frequency, sufficiently similar sets must share an item in their
prefixes. Only prefixes are joined, so a frequent item, such as one in a third of all sets, sorts last and
generates no candidate pairs. MinHash LSH lacks this property: such an item skews entire bands.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.operators.relational import with_group_aggregates
from sparksieve.storage.scratch import save

_OWNERS_PER_SALT = 1000
_MAX_SALTS = 256
_MAX_RANKED = 100_000


def _ceil_share_sql(ratio: Fraction, value_sql: str) -> str:
    """Build SQL for ``ceil(ratio * value_sql)``, using integer arithmetic to avoid rounding errors."""
    return f"(({ratio.numerator} * ({value_sql}) + {ratio.denominator - 1}) div {ratio.denominator})"


def _ranked_items(
    members: DataFrame, threshold: Fraction, min_size: int, max_ranked: int
) -> DataFrame:
    """Rank the shared items of each set that could match. ``rest`` is the suffix length, including the item.

    Sets with more than ``max_ranked`` items are not sorted in a single task. Instead, each of their items
    is treated as the first in its set, which can only add candidates.
    """
    with_counts = with_group_aggregates(members, ["item"], owners=F.count("*"))
    with_sizes = with_group_aggregates(
        with_counts,
        ["owner"],
        size=F.count("*"),
        shared=F.count_if(F.col("owners") > 1),
    )
    is_oversized = F.col("size") > max_ranked
    set_window = Window.partitionBy("owner", F.when(is_oversized, F.col("item")))
    suffix_length = F.row_number().over(
        set_window.orderBy(F.desc("owners"), F.desc("item"))
    )
    return (
        with_sizes.filter(
            f"owners > 1 AND size >= {min_size} AND shared >= {_ceil_share_sql(threshold, 'size')}"
        )
        .withColumn(
            "rest", F.when(is_oversized, F.col("shared")).otherwise(suffix_length)
        )
        .drop("shared")
    )


def _generate_candidate_pairs(
    items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the (smaller, larger) set pairs that share a prefix item and can still reach the threshold."""
    overlap_ratio = threshold / (1 + threshold)
    salt_count = f"least(owners div {_OWNERS_PER_SALT} + 1, {_MAX_SALTS})"
    min_other_size = f"greatest({min_size}, {_ceil_share_sql(threshold, 'size')})"

    def select_prefix(side: str, other_size: str, salt: str) -> DataFrame:
        prefix_items = items.filter(
            f"rest >= {_ceil_share_sql(overlap_ratio, f'size + {other_size}')}"
        )
        renames = {"owner": side, "size": f"{side}_size", "rest": f"{side}_rest"}
        return prefix_items.selectExpr(
            "item", f"{salt} AS salt", *renames
        ).withColumnsRenamed(renames)

    small_prefixes = select_prefix(
        "small", "size", f"explode(sequence(0, {salt_count} - 1))"
    )
    large_prefixes = select_prefix(
        "large", min_other_size, f"pmod(xxhash64(owner), {salt_count})"
    )
    return (
        large_prefixes.join(small_prefixes, ["item", "salt"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"least(small_rest, large_rest) >= {_ceil_share_sql(overlap_ratio, 'small_size + large_size')}"
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )


def find_similar_sets(
    members: DataFrame,
    id_col: str,
    item_col: str,
    threshold: float,
    min_size: int = 1,
    max_ranked: int = _MAX_RANKED,
) -> DataFrame:
    """Return all set pairs ``low_id < high_id`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``members`` must contain distinct, non-null (set ID, item) pairs. Sets smaller than ``min_size`` are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    items = save(
        _ranked_items(
            members.select(id_col, item_col).toDF("owner", "item"),
            ratio,
            min_size,
            max_ranked,
        )
    )
    set_items = items.select("owner", "item")
    return (
        _generate_candidate_pairs(items, ratio, min_size)
        .join(set_items.toDF("small", "item"), "small")
        .join(set_items.toDF("large", "item"), ["large", "item"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("common"))
        .filter(f"common >= {_ceil_share_sql(ratio, 'sizes - common')}")
        .selectExpr(
            "least(small, large) AS low_id",
            "greatest(small, large) AS high_id",
            "common / (sizes - common) AS similarity",
        )
    )
