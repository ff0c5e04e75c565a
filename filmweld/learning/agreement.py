"""Unsupervised estimation of match probabilities for title-only matches (Fellegi and Sunter, 1969)."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.values import leading_digits
from filmweld.operators.rows import with_pushdown_barrier, named_struct, union_by_name
from filmweld.plans.inputs import load_catalog_versions, load_ratings

FIELDS = ("year", "runtime", "title")
PATTERNS = list(product((False, True), repeat=len(FIELDS)))
ITERATIONS = 20


def unsupervised_match_weights(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Count pairs sharing a title key by their agreement on year, runtime and raw title, and score each pattern.

    ``match_probability`` is the probability that a pair with that pattern is the same film. No labels are
    required, so it estimates the reliability of title-only matches before any manual review.
    """
    films = _select_comparison_fields(load_catalog_versions(spark, data_dir), "title")
    entries = (
        _select_comparison_fields(load_ratings(spark, data_dir), "name", "entry_id")
        .distinct()
        .drop("entry_id")
    )
    pair_counts = count_patterns(films, entries)
    rows = [
        named_struct(
            **{f"same_{field}": agrees for field, agrees in zip(FIELDS, pattern)},
            pairs=F.lit(count).cast("bigint"),
            match_probability=float(probability),
        )
        for pattern, count, probability in zip(
            PATTERNS, pair_counts, match_probabilities(pair_counts, iterations)
        )
    ]
    return spark.range(1).select(F.inline(F.array(*rows))).filter(F.col("pairs") > 0)


def _select_comparison_fields(
    df: DataFrame, title_col: str, *extra_cols: str
) -> DataFrame:
    """Select the fields to compare. A 64-bit title hash suffices because titles are only compared within a key."""
    runtime = leading_digits(F.col("runtime")).alias("runtime")
    title_hash = F.xxhash64(title_col).alias("title")
    return with_pushdown_barrier(
        df.select(*extra_cols, "title_clean", "year", runtime, title_hash)
    )


def count_patterns(films: DataFrame, entries: DataFrame) -> list[int]:
    """Count the pairs sharing a title key for each of ``PATTERNS``, without materializing the pairs.

    The number of pairs agreeing on at least a given set of fields is a sum of products of group sizes.
    Counts for exact patterns are then derived by inclusion-exclusion.
    """
    count_aggs = [F.sum(side).alias(side) for side in ("films", "entries")]
    combined = union_by_name(
        [films.withColumn("films", F.lit(1)), entries.withColumn("entries", F.lit(1))]
    )
    variants = (
        combined.filter(F.col("title_clean").isNotNull())
        .groupBy("title_clean", *FIELDS)
        .agg(*count_aggs)
    )
    groupings = [
        ["title_clean", *(field for field, used in zip(FIELDS, pattern) if used)]
        for pattern in PATTERNS
    ]
    compared = F.array(*(F.grouping(field) == 0 for field in FIELDS)).alias("compared")
    groups = variants.groupingSets(groupings, "title_clean", *FIELDS).agg(
        compared, *count_aggs
    )
    non_null_groups = groups.filter(
        F.col("compared") == F.array(*(F.col(field).isNotNull() for field in FIELDS))
    )
    totals = (
        non_null_groups.groupBy("compared")
        .agg(F.sum(F.col("films") * F.col("entries")))
        .collect()
    )
    inclusive_counts = {tuple(flags): count or 0 for flags, count in totals}
    return [
        sum(
            (-1) ** (sum(superset) - sum(pattern)) * count
            for superset, count in inclusive_counts.items()
            if all(
                in_superset for agrees, in_superset in zip(pattern, superset) if agrees
            )
        )
        for pattern in PATTERNS
    ]


def match_probabilities(pair_counts: list[int], iterations: int) -> np.ndarray:
    """Estimate each pattern's match probability by expectation-maximization, assuming conditional independence."""
    flags = np.array(PATTERNS)
    counts = np.array(pair_counts, dtype=float)
    priors, agreement_probs = np.array([0.5, 0.5]), np.array([[0.9], [0.1]])

    def compute_posteriors() -> np.ndarray:
        joint = priors[:, None] * np.where(
            flags, agreement_probs[:, None], 1 - agreement_probs[:, None]
        ).prod(axis=2)
        return joint / joint.sum(axis=0)

    for _ in range(iterations):
        expected_counts = compute_posteriors() * counts
        priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        agreement_probs = (expected_counts @ flags + 1) / (
            expected_counts.sum(axis=1, keepdims=True) + 2
        )
    return compute_posteriors()[0]
