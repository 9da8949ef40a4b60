"""Mix sources to target weights on a low-discrepancy schedule, using only built-in DataFrame functions.

Each source's documents are reshuffled every epoch, concatenated, and split into blocks with a fixed word count.
The mix has one slot per block. Slot ``i`` maps to the point ``i`` times the golden ratio, modulo 1, and is
assigned to the source whose cumulative weight interval contains that point. A source's n-th slot holds its
n-th block. The target proportions therefore hold within any contiguous range of the mix as well as overall.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.llm.corpus import WORD_PATTERN, make_temp_column_names, text_or_empty
from sparksieve.operators.ordering import (
    with_running_total,
    with_range_partitioned_running_total,
)
from sparksieve.operators.relational import join_null_safe
from sparksieve.storage.scratch import save, save_with_metric

Weights = Mapping[str | None, float] | Sequence[float]

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_POINTS_PER_BUCKET = 1024
_SLOTS_PER_SECTION = 65_536


@dataclass(frozen=True)
class MixPlan:
    """Metadata tables that describe a planned mix. They contain no document text.

    ``sizes``
        The word count (``size``) of each ``doc_id`` and ``source``.
    ``sources``
        The ``source_size``, ``weight`` and ``target`` of each ``source``.
    ``spans``
        The document spans in the mix, whose reading order is given by ``slot`` and ``offset`` within the block.
        Each covers ``words`` words of ``doc_id`` and ``source``, starting at ``first_word``, in one ``epoch``.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``source_size``, ``target`` and ``taken``, the words sampled across all epochs."""
        sampled_words = self.spans.groupBy("doc_id", "source").agg(
            F.sum("words").alias("taken")
        )
        targets = join_null_safe(
            self.sizes,
            self.sources.select("source", "source_size", "target"),
            ["source"],
        )
        return join_null_safe(
            targets, sampled_words, ["doc_id", "source"], "left"
        ).fillna({"taken": 0})

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, untruncated and with all columns, once per occurrence in the mix.

        When a source reaches its target partway through a copy of a document, that copy is included if at
        least half of it was sampled. Documents with no words are excluded.
        """
        key_col, copies_col = make_temp_column_names(docs, "key", "copies")
        counts = self.usage().filter("taken > 0 AND 2 * taken >= size")
        counts = counts.select(
            F.struct("doc_id", "source"),
            F.expr("int((2 * taken + size) div (2 * size))"),
        )
        sampled_docs = docs.withColumn(key_col, F.struct("doc_id", "source")).join(
            counts.toDF(key_col, copies_col), key_col
        )
        return sampled_docs.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(key_col, copies_col)


def _lookup_source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("number") % len(weights)
        ]
    matches = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*matches, F.lit(0.0))


def _with_prefix_sum(sources: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, with sources in code point order and nulls last."""
    flagged = sources.withColumn("is_unnamed", F.col("source").isNull())
    running_totals = with_range_partitioned_running_total(
        flagged, [], ["is_unnamed", "source"], value, output_col
    )
    return running_totals.withColumn(output_col, F.col(output_col) - value).drop(
        "is_unnamed"
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, word_budget: float
) -> float:
    """Return the words allocated per unit of weight, redistributing any excess over ``cap`` until convergence."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _allocate_source_quotas(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute each source's target and schedule interval. Sources may be high-cardinality, such as web hosts."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, total_words = save_with_metric(sources, F.sum("source_size"))
    sources = save(
        _with_prefix_sum(sources, F.lit(1), "number").withColumn(
            "weight", _lookup_source_weight(weights)
        )
    )
    cap = F.col("source_size") * max_epochs
    words_per_weight = _solve_words_per_weight(sources, cap, (total_words or 0) * share)
    quotas = (
        sources.withColumn(
            "target", F.least(cap.cast("double"), words_per_weight * F.col("weight"))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    return _with_prefix_sum(quotas, F.col("blocks"), "first_point")


def compute_golden_ratio_stride(num_slots: int) -> int:
    """Return a stride such that ``stride / num_slots`` approximates the fractional part of the golden ratio.

    The stride is coprime with ``num_slots``, so every point is visited once and each source gets exactly its
    allocated slots. Among nearby candidates, the one with the smallest sum of continued fraction terms is
    chosen, because those terms bound the discrepancy.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        dividend, total = num_slots, 0
        while stride:
            dividend, stride, total = (
                stride,
                dividend % stride,
                total + dividend // stride,
            )
        return total

    nearest = round(num_slots * _GOLDEN_FRACTION)
    candidates = [
        stride
        for stride in range(max(nearest - 100, 1), nearest + 100)
        if math.gcd(stride, num_slots) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - nearest),
        ),
    )


def _build_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block``, its zero-based rank among that source's slots."""
    point_expr = f"bigint(CAST(id AS DECIMAL(19)) * {compute_golden_ratio_stride(num_slots)} % {max(num_slots, 1)}) AS point"
    points = sources.sparkSession.range(num_slots).selectExpr("id AS slot", point_expr)
    points = points.withColumn("bucket", F.expr(f"point div {_POINTS_PER_BUCKET}"))
    intervals = sources.filter("blocks > 0").selectExpr(
        "number",
        "first_point",
        "first_point + blocks - 1 AS last_point",
    )
    buckets = F.expr(
        f"sequence(first_point div {_POINTS_PER_BUCKET}, last_point div {_POINTS_PER_BUCKET})"
    )
    # Avoid a broadcast join: the exploded buckets grow with the mix, but Spark estimates size from the few input rows.
    intervals = intervals.withColumn("bucket", F.explode(buckets)).hint("shuffle_hash")
    assigned_slots = (
        points.join(intervals, "bucket")
        .filter("point BETWEEN first_point AND last_point")
        .select("number", "slot")
    )
    section = F.expr(f"slot div {_SLOTS_PER_SECTION}")
    ranked = with_running_total(
        assigned_slots, ["number"], ["slot"], section, F.lit(1), "rank"
    )
    return ranked.selectExpr("number", "rank - 1 AS block", "slot")


def _compute_block_spans(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    eligible_docs = join_null_safe(
        sizes.filter("size > 0"), sources.filter("quota > 0"), ["source"]
    )
    epochs = F.explode(F.expr("sequence(0, int((quota - 1) div source_size))")).alias(
        "epoch"
    )
    copies = eligible_docs.select("number", "quota", "doc_id", "source", "size", epochs)
    copies = copies.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    doc_ranges = with_range_partitioned_running_total(
        copies, ["number"], ["epoch", "lot", "doc_id"], F.col("size"), "stop"
    )
    doc_ranges = doc_ranges.withColumns(
        {"start": F.expr("stop - size"), "stop": F.least("stop", "quota")}
    ).filter("start < stop")

    doc_blocks = doc_ranges.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    span_stop = F.least("stop", block_start + block_words)
    return doc_blocks.select(
        "number",
        "block",
        (span_start - block_start).alias("offset"),
        "doc_id",
        "source",
        "epoch",
        (span_start - F.col("start")).alias("first_word"),
        (span_stop - span_start).alias("words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``text``, allocated to each ``source`` by weight.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order. Each target is capped at ``max_epochs`` times the source's size, and the excess
    is redistributed by weight. Targets are met to the nearest word, and the mix is deterministic for a ``seed``.

    Null text has no words, and a null source is a separate source that sorts last. Rows with the same ``doc_id``
    and source, including nulls, are treated as one document with their combined word count. Empty input
    returns an empty mix, and other columns are ignored.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or not all(0 <= value < math.inf for value in [*values, share])
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and share must be finite and not negative, and max_epochs and block_words positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    sizes = save(docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size")))
    sources, num_slots = save_with_metric(
        _allocate_source_quotas(sizes, weights, share, max_epochs, block_words),
        F.sum("blocks"),
    )
    spans = _build_schedule(sources, num_slots or 0).join(
        _compute_block_spans(sizes, sources, block_words, seed), ["number", "block"]
    )
    return MixPlan(
        sizes,
        sources.select("source", "source_size", "weight", "target"),
        spans.drop("number", "block"),
    )
