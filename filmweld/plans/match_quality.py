"""Evaluate the main job's match key against reviewed labels, and measure the impact of deduplicating by title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.operators.cleaning import (
    MATCH_KEY,
    select_funded_films,
    select_rated_entries,
)
from filmweld.operators.matching import join_on_key
from filmweld.operators.rows import named_struct, total
from filmweld.operators.salting import salted_join
from filmweld.plans.inputs import (
    load_catalog,
    load_ratings,
    load_reviewed_catalog,
    load_reviewed_ratings,
)
from filmweld.plans.key_matches import YEAR_TOLERANCE
from filmweld.sources.tables import MATCH_LABELS
from filmweld.sources.workspace import materialize


def key_rule_accuracy(
    spark: SparkSession, data_dir: str, tolerance: int = YEAR_TOLERANCE
) -> DataFrame:
    """Compare the precision and recall of three match rules on labelled pairs.

    Each rule requires an equal title key, and the year must be equal (``title_year``, as in the main job),
    be within ``tolerance`` (``nearby_year``) or is ignored (``title``). A rule predicts a match if any row
    of the film satisfies it. Every label counts once, and pending reviews are excluded.
    """
    labels = MATCH_LABELS.read(spark, data_dir).filter(F.col("is_match").isNotNull())
    pairs = labels.groupBy("film_id", "entry_id").agg(
        F.count_if("is_match").alias("yes"), F.count_if(~F.col("is_match")).alias("no")
    )
    catalog = load_reviewed_catalog(spark, data_dir, labels)
    ratings = load_reviewed_ratings(spark, data_dir, labels)
    entries = ratings.select("entry_id", *MATCH_KEY).distinct()
    pairs_with_entries = materialize(
        salted_join(pairs, entries, ["entry_id"], "left", sample_from=labels)
    )
    films = catalog.select("film_id", *MATCH_KEY).distinct()
    films = films.select(
        "film_id",
        "title_clean",
        F.col("year").alias("film_year"),
        F.lit(True).alias("same_key"),
    )
    comparisons = (
        salted_join(pairs_with_entries, films, ["film_id", "title_clean"], "left")
        .groupBy(*pairs.columns)
        .agg(
            F.bool_or("same_key").alias("same_key"),
            F.min(F.abs(F.col("year") - F.col("film_year"))).alias("apart"),
        )
    )

    rules = {
        "title_year": F.col("apart") == 0,
        "nearby_year": F.col("apart") <= tolerance,
        "title": F.col("same_key"),
    }
    metrics = []
    for rule_name, condition in rules.items():
        true_positives, false_positives = (
            total(F.when(condition, F.col(label))) for label in ("yes", "no")
        )
        metrics.append(
            named_struct(
                match_on=rule_name,
                true_matches=true_positives,
                false_matches=false_positives,
                missed_matches=total("yes") - true_positives,
                precision=F.try_divide(
                    true_positives, true_positives + false_positives
                ),
                recall=F.try_divide(true_positives, total("yes")),
            )
        )
    return comparisons.agg(F.array(*metrics).alias("measures")).select(
        F.inline("measures")
    )


def survivor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles whose exported values depend on which match survives deduplication, with their ranges.

    Each row has a raw title's number of rated ``matches`` and their minimum and maximum rating, budget
    and revenue. Two exports of the same sources can differ only within these ranges.
    """
    films = (
        select_funded_films(load_catalog(spark, data_dir), "title")
        .groupBy("title", *MATCH_KEY)
        .agg(
            F.count("*").alias("films"),
            *_min_max_aggs("budget"),
            *_min_max_aggs("revenue"),
        )
    )
    entries = (
        select_rated_entries(load_ratings(spark, data_dir))
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("entries"), *_min_max_aggs("rating"))
    )
    range_aggs, values_differ = [], F.lit(False)
    for col_name in ("rating", "budget", "revenue"):
        min_col = f"min_{col_name}"
        max_col = f"max_{col_name}"
        range_aggs += [F.min(min_col).alias(min_col), F.max(max_col).alias(max_col)]
        values_differ |= F.col(min_col) < F.col(max_col)
    match_count = F.sum(F.col("films") * F.col("entries")).alias("matches")
    return (
        join_on_key(films, entries)
        .groupBy("title")
        .agg(match_count, *range_aggs)
        .filter(values_differ)
    )


def _min_max_aggs(col_name: str) -> list[Column]:
    return [
        F.min(col_name).alias(f"min_{col_name}"),
        F.max(col_name).alias(f"max_{col_name}"),
    ]
