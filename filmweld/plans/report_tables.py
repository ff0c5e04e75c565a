"""Precomputed tables that serve dashboard queries without a full dataset scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.genres import join_genres, split_genres
from filmweld.operators.cleaning import DATASET_COLUMNS, NUMERIC_COLUMNS
from filmweld.operators.ranking import with_row_number
from filmweld.operators.rows import named_struct
from filmweld.operators.summary import build_summary
from filmweld.plans.inputs import load_published
from filmweld.sources.tables import require_path, write_table
from filmweld.sources.workspace import new_workspace_path, temporary_steps

PAGE_FILMS = 200
PAGES_PER_VOLUME = 50_000
PAGES_SCHEMA = (
    "sort_by string, volume bigint, row_no bigint, page_no bigint, "
    "title string, genres string, letterboxd_rating double, budget double, revenue double"
)


@temporary_steps()
def report_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a paginated copy of the dataset for each sortable column, in descending order.

    Each page holds 200 films and can be read on its own with ``fetch_page``. Ties are broken by title
    and then the remaining columns, and nulls sort last.
    """
    sort_keys = F.array(
        *(named_struct(sort_by=name, figure=F.col(name)) for name in NUMERIC_COLUMNS)
    )
    films = load_published(spark, data_dir).select("*", F.inline(sort_keys))
    order_by = [F.desc_nulls_last("figure"), *map(F.asc_nulls_last, DATASET_COLUMNS)]
    page = F.ceil(F.col("row_no") / PAGE_FILMS)
    pages = with_row_number(films, ["sort_by"], order_by, few_groups=True).select(
        "sort_by",
        F.floor(page / PAGES_PER_VOLUME).alias("volume"),
        "row_no",
        page.alias("page_no"),
        *DATASET_COLUMNS,
    )
    output_path = f"{output_dir or new_workspace_path(spark, 'report')}/pages"
    sorted_pages = pages.sortWithinPartitions("sort_by", "volume", "row_no")
    return write_table(
        sorted_pages, output_path, partition_by=["sort_by", "volume"]
    ).drop("volume")


def fetch_page(
    spark: SparkSession, output_dir: str, sort_by: str, page_no: int
) -> DataFrame:
    """Read one page of ``report_pages``, using partition pruning and Parquet statistics to skip the rest."""
    pages = spark.read.schema(PAGES_SCHEMA).parquet(
        require_path(spark, f"{output_dir}/pages", "table of pages")
    )
    partition_df = pages.filter(
        (F.col("sort_by") == sort_by) & (F.col("volume") == page_no // PAGES_PER_VOLUME)
    )
    return (
        partition_df.filter(F.col("page_no") == page_no)
        .select("row_no", *DATASET_COLUMNS)
        .orderBy("row_no")
    )


def report_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write film counts and revenue pre-aggregated by genre set and rating.

    Each rated film contributes to exactly one row, so any filter's metrics can be computed by summing
    the matching rows.
    """
    summary = build_summary(load_published(spark, data_dir)).filter(
        F.col("letterboxd_rating").isNotNull()
    )
    genre_set = join_genres(split_genres(F.col("genres"))).alias("genre_set")
    sums = [
        F.sum(name).alias(name) for name in ("films", "revenue_films", "revenue_sum")
    ]
    aggregated = summary.groupBy(genre_set, "letterboxd_rating").agg(*sums)
    return write_table(
        aggregated, f"{output_dir or new_workspace_path(spark, 'report')}/summary"
    )
