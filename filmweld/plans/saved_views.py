"""Dashboard panels for all saved filters, computed in a single pass over the published dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmweld.functions.display import two_decimals, whole_with_commas
from filmweld.operators.cleaning import DATASET_COLUMNS
from filmweld.operators.film_filters import (
    EXACT_GENRE,
    WHOLE_WORDS,
    GenreSearch,
    apply_saved_filters,
)
from filmweld.operators.ranking import with_row_number
from filmweld.operators.summary import summary_metrics, build_summary
from filmweld.plans.dashboard import PREVIEW_FILMS, TOP_REVENUE_FILMS
from filmweld.plans.inputs import load_published
from filmweld.sources.tables import REPORT_FILTERS


def filter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that match each saved filter by rating range and exact genre.

    A film must have a rating within the range and, if any genres are selected, at least one of them.
    """
    return _shown(spark, data_dir).select("filter_id", *DATASET_COLUMNS)


def filter_films_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that match each saved filter, using whole-word genre matching.

    ``Fiction`` matches ``Science Fiction`` and ``War`` matches ``Post-War``, but ``Music`` does not
    match ``Musical``. Special characters in genres are matched literally.
    """
    return _shown(spark, data_dir, WHOLE_WORDS).select("filter_id", *DATASET_COLUMNS)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's film count, mean rating and mean revenue, plus the formatted means.

    A filter with no matches still gets a row, with null means formatted as ``N/A``.
    """
    films = load_published(spark, data_dir)
    filters = REPORT_FILTERS.read(spark, data_dir)
    metrics = (
        apply_saved_filters(build_summary(films), filters)
        .groupBy("filter_id")
        .agg(*summary_metrics(F.lit(True)))
    )
    return filters.join(metrics, "filter_id", "left").select(
        "filter_id",
        films.agg(F.count("*")).scalar().alias("total_films"),
        F.coalesce("shown_films", F.lit(0)).alias("shown_films"),
        "mean_rating",
        "mean_revenue",
        two_decimals(F.col("mean_rating")).alias("rating_text"),
        whole_with_commas(F.col("mean_revenue")).alias("revenue_text"),
    )


def report_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching films per saved filter and rating.

    Ratings are not binned. ``row_no`` numbers each filter's rows in ascending rating order.
    """
    filtered = apply_saved_filters(
        build_summary(load_published(spark, data_dir)),
        REPORT_FILTERS.read(spark, data_dir),
    )
    rating_counts = filtered.groupBy("filter_id", "letterboxd_rating").agg(
        F.sum("films").alias("films")
    )
    numbered = with_row_number(rating_counts, ["filter_id"], ["letterboxd_rating"])
    return numbered.select("filter_id", "row_no", "letterboxd_rating", "films")


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 films for each saved filter, in the filter's sort order.

    Nulls sort last in either direction. Ties are broken by title and then the remaining
    columns.
    """
    previews = _top_n_per_filter(
        _shown(spark, data_dir), [_sort_key(), *DATASET_COLUMNS], PREVIEW_FILMS
    )
    return previews.select("filter_id", "row_no", *DATASET_COLUMNS)


def report_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by revenue for each saved filter, breaking ties by the filter's sort order."""
    with_revenue = _shown(spark, data_dir).filter(F.col("revenue").isNotNull())
    top = _top_n_per_filter(
        with_revenue,
        [-F.col("revenue"), _sort_key(), "title", "letterboxd_rating"],
        TOP_REVENUE_FILMS,
    )
    return top.select("filter_id", "row_no", "title", "revenue", "letterboxd_rating")


def _shown(
    spark: SparkSession, data_dir: str, search: GenreSearch = EXACT_GENRE
) -> DataFrame:
    return apply_saved_filters(
        load_published(spark, data_dir), REPORT_FILTERS.read(spark, data_dir), search
    )


def _sort_key() -> Column:
    """Return the filter's sort value, negated for a descending sort."""
    sort_by = F.col("sort_by")
    sort_value = (
        F.when(sort_by == "revenue", F.col("revenue"))
        .when(sort_by == "budget", F.col("budget"))
        .otherwise(F.col("letterboxd_rating"))
    )
    return F.when(F.col("sort_ascending"), sort_value).otherwise(-sort_value)


def _top_n_per_filter(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per filter, sorted ascending by ``order_by`` with nulls last.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per filter.
    """
    row_number = F.row_number().over(
        Window.partitionBy("filter_id").orderBy(*map(F.asc_nulls_last, order_by))
    )
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= n)
