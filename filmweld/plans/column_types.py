"""Infer the column types of input CSV files and detect schema drift between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmweld.functions.values import NUMBER_PATTERN, is_full_match
from filmweld.operators.delivered_files import column_values
from filmweld.plans.inputs import load_csv_files

# A column gets the first type compatible with all its values, falling back to string.
COLUMN_TYPES = ("int", "bigint", "double", "date", "boolean")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type compatible with all values in each column of each readable CSV.

    The types are ``int``, ``bigint``, ``double``, ``date``, ``boolean`` and ``string``. The main job
    reads all columns as strings; this shows what schema inference would produce for the same files.
    """
    column_stats = (
        column_values(load_csv_files(spark, data_dir))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            F.count("value").alias("filled_values"),
            F.bit_and(_compatible_types_bitmask(F.col("value"))).alias("fits"),
        )
    )
    candidates = [
        F.when(F.col("fits").bitwiseAND(_type_bitmask(name)) > 0, name)
        for name in COLUMN_TYPES
    ]
    return column_stats.withColumn(
        "inferred_type", F.coalesce(*candidates, F.lit("string"))
    ).drop("fits")


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the types inferred for each column name across deliveries, to detect upstream format changes.

    Returns one row per lower-cased name and inferred type, with the number of non-empty ``columns`` of
    that type, their ``share`` of the columns with that name and the first file that contains one.
    """
    column_types = infer_column_types(spark, data_dir).filter(
        F.col("column_name").isNotNull() & (F.col("filled_values") > 0)
    )
    type_counts = column_types.groupBy(
        F.lower("column_name").alias("column_name"), "inferred_type"
    ).agg(F.count("*").alias("columns"), F.min("file_id").alias("first_file_id"))
    # Each name has one row per type here, so window partitions stay small regardless of input size.
    return type_counts.withColumn(
        "share",
        F.col("columns") / F.sum("columns").over(Window.partitionBy("column_name")),
    )


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << COLUMN_TYPES.index(name) for name in type_names)


def _compatible_types_bitmask(value: Column) -> Column:
    """Return a bitmask of the types compatible with ``value``, or null if it is null."""
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    is_date = (
        is_full_match(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
        & value.try_cast("date").isNotNull()
    )
    is_boolean = (F.octet_length(value) <= len("false")) & is_full_match(
        value, "(?i)true|false"
    )
    # Signs, decimal points and digits all sort before the colon, so alphabetic values skip the numeric regexes.
    return (
        F.when(value >= ":", F.when(is_boolean, _type_bitmask("boolean")).otherwise(0))
        .when(is_full_match(value, "[+-]?[0-9]++"), integer_mask)
        .when(is_full_match(value, NUMBER_PATTERN), _type_bitmask("double"))
        .when(is_date, _type_bitmask("date"))
        .when(value.isNotNull(), 0)
    )
