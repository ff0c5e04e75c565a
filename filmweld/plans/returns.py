"""Return-on-budget metrics for published films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.values import MAX_RATING, MIN_RATING
from filmweld.operators.cleaning import DEFAULT_FLOORS, NUMERIC_COLUMNS
from filmweld.operators.ranking import median, with_running_total
from filmweld.operators.rows import with_pushdown_barrier
from filmweld.plans.inputs import load_published
from filmweld.sources.workspace import materialize

_GROUP_COLUMNS = ["budget_decile", "stars"]


def return_on_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute break-even counts, returns and revenue concentration by budget decile and whole-star rating.

    A film's return is revenue divided by budget. ``pooled_return`` is a group's total revenue divided
    by its total budget, ``median_return`` is the exact median, and ``hit_share`` is the revenue share
    of the top 10% of films by revenue. Only published films that meet ``DEFAULT_FLOORS`` and have a
    valid rating are included, without deduplication. Equal budgets fall into the same decile.
    """
    films = with_pushdown_barrier(
        load_published(spark, data_dir).select(*NUMERIC_COLUMNS)
    )
    films = films.filter(
        F.col("letterboxd_rating").between(MIN_RATING, MAX_RATING)
        & DEFAULT_FLOORS.passed()
    )
    films = materialize(
        films.select(
            F.floor("letterboxd_rating").cast("int").alias("stars"), "budget", "revenue"
        )
    )
    row_count = films.count()

    def cumulative_counts(df: DataFrame, keys: list[str], column: str) -> DataFrame:
        return with_running_total(
            df.groupBy(*keys, column).count(),
            keys,
            column,
            "count",
            distinct_values=row_count,
        )

    decile = (1 + F.expr("10 * below div group_total")).cast("int")
    lower_bounds = (
        cumulative_counts(films, [], "budget")
        .groupBy(decile)
        .agg(F.min("budget"))
        .collect()
    )
    decile = F.coalesce(
        *(
            F.when(F.col("budget") >= bound, n)
            for n, bound in sorted(lower_bounds, reverse=True)
        ),
        F.lit(1),
    )
    films = films.withColumns(
        {"budget_decile": decile, "return": F.col("revenue") / F.col("budget")}
    )

    totals = films.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("films"),
        F.count_if(F.col("revenue") >= F.col("budget")).alias("paid_back"),
        (F.sum("revenue") / F.sum("budget")).alias("pooled_return"),
    )
    medians = (
        cumulative_counts(films, _GROUP_COLUMNS, "return")
        .groupBy(*_GROUP_COLUMNS)
        .agg(median("return", "count").alias("median_return"))
    )
    count_above = F.col("group_total") - F.col("below") - F.col("count")
    top_decile_count = F.greatest(
        F.least(F.ceil(F.col("group_total") / 10) - count_above, F.col("count")),
        F.lit(0),
    )
    hit_share = F.sum(F.col("revenue") * top_decile_count) / F.sum(
        F.col("revenue") * F.col("count")
    )
    shares = (
        cumulative_counts(films, _GROUP_COLUMNS, "revenue")
        .groupBy(*_GROUP_COLUMNS)
        .agg(hit_share.alias("hit_share"))
    )
    return totals.join(medians, _GROUP_COLUMNS).join(shares, _GROUP_COLUMNS)
