"""Match the catalogue to ratings, producing one deterministic row per rated catalogue title.

The result is defined over all pairs of catalogue and ratings rows, but those pairs are never built.
Only the top-ranked film and highest rating for a title and year can be selected, so both sides are
pre-aggregated before the join. Even a film with a third of all ratings joins as a single row.

``scope`` lists grouping columns, such as a folder, within which rows are matched independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.functions.titles import export_title
from filmweld.operators.cleaning import (
    DATASET_COLUMNS,
    DEFAULT_FLOORS,
    MATCH_KEY,
    Floors,
    select_funded_films,
    select_keyed_rows,
)
from filmweld.operators.rows import first_per_group
from filmweld.operators.salting import salted_join
from filmweld.sources.workspace import materialize

# Sentinel year assigned to every row on both sides when matching on title only.
ANY_YEAR = -1


def top_films_per_title_year(
    catalog: DataFrame, floors: Floors = DEFAULT_FLOORS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top funded film by budget, then revenue, per raw title and year, with a ``catalog_rows`` count."""
    return first_per_group(
        select_funded_films(catalog, *scope, "title", "genres", floors=floors),
        [*scope, "title", *MATCH_KEY],
        [-F.col("budget"), -F.col("revenue"), F.col("genres")],
        F.count("*").alias("catalog_rows"),
    )


def top_ratings(ratings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the highest valid rating, if any, and a ``rating_rows`` count per title key and year."""
    return (
        select_keyed_rows(ratings, *scope, "rating")
        .groupBy(*scope, *MATCH_KEY)
        .agg(
            F.max("rating").alias("letterboxd_rating"),
            F.count("*").alias("rating_rows"),
        )
    )


def join_on_key(
    films: DataFrame, ratings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join films pre-aggregated by raw title with ratings pre-aggregated by join key.

    Any number of raw titles can share a key: every non-Latin title that ends in "2" has the key ``2``.
    The aggregated catalogue is therefore materialized and sampled, and its hot keys are salted.
    """
    return salted_join(materialize(films), ratings, [*scope, *MATCH_KEY])


def best_matches(
    catalog: DataFrame,
    ratings: DataFrame,
    floors: Floors = DEFAULT_FLOORS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the best match per raw title and year. Each row represents ``catalog_rows * rating_rows`` pairs."""
    return join_on_key(
        top_films_per_title_year(catalog, floors, scope),
        top_ratings(ratings, scope),
        scope,
    )


def deduplicate_by_title(
    matches: DataFrame, scope: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Keep each raw title's rated match with the earliest year, then the highest budget, revenue and rating.

    All remaining output columns act as tie-breakers, so the result does not depend on the order
    of the input rows.
    """
    order_by = [
        F.col("year"),
        -F.col("budget"),
        -F.col("revenue"),
        -F.col("letterboxd_rating"),
        F.col("genres"),
    ]
    rated_matches = matches.filter(F.col("letterboxd_rating").isNotNull()).select(
        *scope, *DATASET_COLUMNS, "year", *carry
    )
    return first_per_group(
        rated_matches, [*scope, "title"], [*order_by, *map(F.col, carry)]
    )


def format_for_export(deduplicated: DataFrame) -> DataFrame:
    """Drop the year and format titles for export. Titles that differed only in quoting become duplicates."""
    return deduplicated.drop("year").withColumn("title", export_title(F.col("title")))


def final_dataset(
    catalog: DataFrame,
    ratings: DataFrame,
    floors: Floors = DEFAULT_FLOORS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the export dataset from the parsed catalogue and ratings."""
    return format_for_export(
        deduplicate_by_title(best_matches(catalog, ratings, floors, scope), scope)
    )
