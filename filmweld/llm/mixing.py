"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled once per epoch and packed into blocks with a fixed word count.
The slots of the mix are numbered, and bit-reversing a slot number gives a van der Corput point.
Looking up that point in the sources' cumulative targets assigns the slot to a source, and the slot's
rank within that source selects the block. The points are evenly distributed, so every contiguous
range of slots matches the target proportions to within a few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.llm.documents import (
    DOC_KEY,
    key_columns,
    rows_by_key,
    text_or_empty,
    with_join_key,
)
from filmweld.operators.ranking import with_row_number, with_running_total
from filmweld.operators.rows import total
from filmweld.operators.salting import salted_join
from filmweld.session import estimate_parallelism
from filmweld.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources. All sizes are word counts.

    ``sources``
        One row per source: ``source``, ``weight``, ``source_size`` and ``target``.
    ``spans``
        The contents of each ``slot``: ``n_words`` words of a document, starting at ``first_word`` and placed at
        ``position`` in the slot. Sorting by slot gives the mix order; slot numbers are not contiguous.
    ``documents``
        One row per input row: its key, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
    """

    sources: DataFrame
    spans: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    most_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix whose size is ``share`` times the total word count of ``docs``.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence that is cycled over
    the sources in code point order. Each target is capped at ``most_epochs`` times the source size, and
    the excess is redistributed to the other sources by weight. Targets are met to the nearest word, so
    a source's last document may be truncated. The result is deterministic for the same rows and ``seed``.

    A null source is treated as its own source and sorts last. Null or blank texts have size 0 and are
    never sampled; long texts span multiple blocks. Duplicate rows and rows with a null or duplicate
    ``doc_id`` are treated as ordinary documents. Other columns are ignored. Empty input gives an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select(
            *key_columns(),
            _source_column(),
            word_count,
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    sources = _plan_sources(doc_sizes, weights, share, most_epochs, block_words)

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("named")
    quotas = sources.select(join_key, "source_no", "source_size", "target", "quota")
    docs_with_quota = salted_join(
        doc_sizes.select("*", join_key), quotas, ["named"]
    ).drop("named")
    spans = _pack_blocks(docs_with_quota, block_words, seed).join(
        _schedule_blocks(sources), ["source_no", "block"]
    )
    spans = materialize(spans.drop("source_no", "block"))

    sampled_counts = spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_quota.join(sampled_counts, "row_id", "left").fillna(
        0, ["taken"]
    )
    return Mix(
        sources.select("source", "weight", "source_size", "target"),
        spans,
        documents.select(*DOC_KEY, "source", "size", "source_size", "target", "taken"),
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of ``docs`` in mix order, with all columns, once for each time they are sampled.

    Texts are never truncated: a partially sampled document is included if at least half of it is sampled.
    """
    occurrences = mix.spans.groupBy("row_id", "epoch", *DOC_KEY, "source", "size").agg(
        F.sum("n_words").alias("taken"),
        F.min(F.struct("slot", "position")).alias("turn"),
    )
    selected = with_join_key(
        occurrences.filter(2 * F.col("taken") >= F.col("size")), ["source"]
    )
    return (
        rows_by_key(docs, [_source_column()], once=True)
        .join(selected, "key")
        .orderBy("turn")
        .select("row.*")
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    most_epochs: float,
    block_words: int,
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_number(
        sources, [], [F.asc_nulls_last("source")], few_groups=True
    )
    sources = materialize(
        sources.withColumnRenamed("row_no", "source_no").withColumn(
            "weight", _weight_column(weights)
        )
    )
    max_words = F.col("source_size") * float(most_epochs)
    target = F.least(
        max_words, F.col("weight") * _solve_words_per_weight(sources, max_words, share)
    )
    quota = F.least(F.round(target), F.floor(max_words)).cast("bigint")
    return sources.withColumns(
        {"target": target, "quota": quota, "blocks": F.ceil(quota / block_words)}
    )


def _weight_column(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("A mix needs weights, each of them finite and not negative")
    if not isinstance(weights, Mapping):
        return F.lit(values)[((F.col("source_no") - 1) % len(values)).cast("int")]
    weight_map = F.create_map(
        *(
            F.lit(item)
            for pair in zip(weights, values)
            if pair[0] is not None
            for item in pair
        )
    )
    source_weight = F.coalesce(
        weight_map.cast("map<string,double>")[F.col("source")], F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for words per unit of weight by water-filling, so uncapped sources absorb the excess of capped ones."""
    rate = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * rate >= max_words)
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_capped, max_words)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source.

    Bit reversal permutes the integers below 2^num_bits. Each source is allocated one point per block,
    so it gets exactly that many slots. Points beyond the last source's range are unused.
    """
    spark = sources.sparkSession
    sources = sources.filter(F.col("blocks") > 0).select("source_no", "blocks")
    num_sources, num_points = sources.agg(F.count("*"), total("blocks")).first()
    num_bits = max(num_points - 1, 1).bit_length()
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("bigint")
    slots = (
        spark.range(1 << num_bits, numPartitions=estimate_parallelism(spark))
        .select("id", point)
        .toDF("slot", "point")
    )

    # Equal-width bins turn the range join of points to sources into an equi-join, with about two sources per bin.
    bin_width = max(1, num_points // max(num_sources, estimate_parallelism(spark)))
    source_ranges = with_running_total(
        sources, [], "source_no", "blocks", distinct_values=num_sources
    )
    first = F.col("below")
    last = F.col("below") + F.col("blocks") - 1
    bins = source_ranges.withColumn(
        "cell",
        F.explode(
            F.sequence(
                _integer_divide(first, bin_width), _integer_divide(last, bin_width)
            )
        ),
    )
    slots = slots.filter(F.col("point") < num_points).withColumn(
        "cell", _integer_divide(F.col("point"), bin_width)
    )
    assigned_slots = (
        slots.join(bins, "cell")
        .filter(F.col("point").between(first, last))
        .select("source_no", "slot")
    )
    ranked = with_row_number(assigned_slots, ["source_no"], ["slot"])
    return ranked.select("source_no", (F.col("row_no") - 1).alias("block"), "slot")


def _pack_blocks(docs_with_quota: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled documents up to its quota and split them at block boundaries."""
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)
    occurrences = docs_with_quota.filter(
        (F.col("size") > 0) & (F.col("quota") > 0)
    ).withColumn("epoch", F.explode(epochs))
    occurrences = occurrences.withColumn(
        "turn",
        F.struct(
            F.xxhash64(*DOC_KEY, "epoch", F.lit(seed)).alias("draw"), *DOC_KEY, "row_id"
        ),
    )
    doc_offsets = with_running_total(
        occurrences, ["source_no", "epoch"], "turn", "size"
    )

    start = F.col("epoch") * F.col("source_size") + F.col("below")
    end = F.least(start + F.col("size"), "quota")
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + block_words)
    spans = doc_offsets.filter(start < F.col("quota")).withColumn(
        "block", F.explode(blocks)
    )
    return spans.select(
        *("source_no", "block", "row_id", *DOC_KEY, "source", "size", "epoch"),
        (span_start - block_start).alias("position"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
