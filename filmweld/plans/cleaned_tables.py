"""Write the sources as typed tables, and import and export datasets as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.titles import export_title
from filmweld.functions.values import rating_status
from filmweld.operators.cleaning import (
    DEFAULT_FLOORS,
    NUMERIC_COLUMNS,
    MATCH_KEY,
    parse_dataset,
)
from filmweld.operators.rows import union_by_name
from filmweld.plans.inputs import load_catalog, load_ratings
from filmweld.sources.csv_files import read_export, write_csv
from filmweld.sources.tables import PUBLISHED_FILMS, write_table
from filmweld.sources.workspace import new_workspace_path


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every catalogue row with its match key and parsed amounts, flagging those that meet the minimum amounts.

    No rows are dropped: unparseable values become null. The table is written to ``clean_catalog`` in
    ``output_dir``.
    """
    passes_floor = DEFAULT_FLOORS.passed().alias("passes_floor")
    catalog = load_catalog(spark, data_dir).select(
        "film_id", "title", *MATCH_KEY, "genres", "budget", "revenue", passes_floor
    )
    return write_table(
        catalog, f"{output_dir or new_workspace_path(spark, 'cleaned')}/clean_catalog"
    )


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate entries and write valid ratings to ``clean_ratings`` and the rest to ``rejected_ratings``.

    Returns the union of both tables. A rejected entry is stored with its raw rating and a ``rating_status``
    of ``missing``, ``malformed`` or ``out_of_range``.
    """
    output_dir = output_dir or new_workspace_path(spark, "cleaned")
    ratings = load_ratings(spark, data_dir)
    is_valid = F.col("rating").isNotNull()
    valid_df = (
        ratings.filter(is_valid).select("entry_id", *MATCH_KEY, "rating").distinct()
    )
    rejected_df = (
        ratings.filter(~is_valid)
        .select("entry_id", *MATCH_KEY, "raw_rating")
        .distinct()
    )
    rejected_df = rejected_df.withColumn(
        "rating_status", rating_status(F.col("raw_rating"))
    )
    return union_by_name(
        [
            write_table(valid_df, f"{output_dir}/clean_ratings").withColumn(
                "rating_status", F.lit("ok")
            ),
            write_table(rejected_df, f"{output_dir}/rejected_ratings").drop(
                "raw_rating"
            ),
        ]
    )


def reload_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published dataset, parse its numeric columns and count the unparseable values in each row.

    An export may come from another system, so signs and exponents are accepted and ranges are not validated.
    """
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in NUMERIC_COLUMNS
    )
    parsed_df = parse_dataset(
        PUBLISHED_FILMS.read(spark, data_dir).withColumn(
            "filled_as_text", non_null_count
        )
    )
    return parsed_df.withColumn(
        "unreadable_values", F.col("filled_as_text") - non_null_count
    ).drop("filled_as_text")


def export_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue's text columns to CSV, formatted as in the final dataset, and read them back.

    Quotes, commas, line breaks and leading or trailing spaces are preserved; empty strings become null.
    """
    title = export_title(F.col("title")).alias("title")
    text_df = load_catalog(spark, data_dir).select(
        "film_id", title, "original_title", "genres", "overview"
    )
    export_path = f"{output_dir or new_workspace_path(spark, 'texts')}/catalog_texts"
    write_csv(text_df, export_path)
    return read_export(spark, export_path, text_df.schema)
