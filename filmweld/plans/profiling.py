"""Profile the raw sources before a run to identify data that cleaning will discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.values import (
    parse_amount,
    parse_rating,
    parse_year,
    value_shape,
)
from filmweld.operators.rows import (
    most_frequent_value,
    named_struct,
    union_by_name,
    total,
)
from filmweld.sources.tables import FILM_CATALOG, FILM_RATINGS

# The parser for each column, which determines whether the main job accepts a value.
_PARSERS = {
    "budget": parse_amount,
    "revenue": parse_amount,
    "release_date": parse_year,
    "date": parse_year,
    "rating": parse_rating,
}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's null, blank and distinct counts, maximum length and most frequent value.

    All statistics are exact and include duplicate rows. Ties for the most frequent value go to the
    smallest.
    """
    value, frequency = F.col("value"), F.col("uses")
    counts = []
    for table in (FILM_CATALOG, FILM_RATINGS):
        df = table.read(spark, data_dir)
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        # Zero-count placeholder rows keep the columns of an empty table in the profile.
        zero_counts = spark.range(1).select(
            F.inline(
                F.array(
                    *(named_struct(column_name=name, uses=0) for name in string_cols)
                )
            )
        )
        counts.append(
            union_by_name([_value_counts(df, string_cols), zero_counts]).withColumn(
                "table_name", F.lit(table.name)
            )
        )
    return (
        union_by_name(counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("total_rows"),
            total(F.when(value.isNull(), frequency)).alias("null_rows"),
            total(F.when(F.trim(value) == "", frequency)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent_value("value", "uses").alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_rows"),
        )
    )


def value_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each amount, date and rating format, and how many of them the main job accepts.

    A ``shape`` has ``9`` for each run of digits and ``a`` for each run of letters. A shape with many rows
    but few accepted values indicates a format that causes films to be silently dropped.
    """
    sources = (table.read(spark, data_dir) for table in (FILM_CATALOG, FILM_RATINGS))
    counts = union_by_name(
        _value_counts(df, [name for name in df.columns if name in _PARSERS])
        for df in sources
    )
    value = F.col("value")
    is_accepted = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parse(value).isNotNull())
            for name, parse in _PARSERS.items()
        )
    )
    return (
        counts.filter(value.isNotNull())
        .groupBy("column_name", value_shape(value).alias("shape"))
        .agg(
            F.sum("uses").alias("total_rows"),
            total(F.when(is_accepted, F.col("uses"))).alias("accepted_rows"),
            F.min(value).alias("example"),
        )
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], columns, "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("uses"))
