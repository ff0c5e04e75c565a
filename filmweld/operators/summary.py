"""Pre-aggregated summary used to compute the dashboard's counts, averages and histogram for any view settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.operators.rows import with_pushdown_barrier, total


def build_summary(films: DataFrame) -> DataFrame:
    """Aggregate films by genres string and rating. A view filter matches either all films in a group or none."""
    return (
        with_pushdown_barrier(films.select("genres", "letterboxd_rating", "revenue"))
        .groupBy("genres", "letterboxd_rating")
        .agg(
            F.count("*").alias("films"),
            F.count("revenue").alias("revenue_films"),
            F.sum("revenue").alias("revenue_sum"),
            F.max("revenue").alias("top_revenue"),
        )
    )


def summary_metrics(view_filter: Column) -> list[Column]:
    """Aggregate summary rows matching ``view_filter`` to ``shown_films``, ``mean_rating`` and ``mean_revenue``."""
    film_count, revenue_count, revenue_sum = (
        F.when(view_filter, F.col(name))
        for name in ("films", "revenue_films", "revenue_sum")
    )
    return [
        total(film_count).alias("shown_films"),
        F.try_divide(
            F.sum(film_count * F.col("letterboxd_rating")), F.sum(film_count)
        ).alias("mean_rating"),
        F.try_divide(F.sum(revenue_sum), F.sum(revenue_count)).alias("mean_revenue"),
    ]
