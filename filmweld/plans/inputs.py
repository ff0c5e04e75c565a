"""Load the raw tables with typed columns. Column pruning means Spark reads and cleans only those a job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.operators.cleaning import parse_catalog, parse_dataset, parse_ratings
from filmweld.operators.delivered_files import parse_files
from filmweld.operators.prefilter import possibly_matching
from filmweld.operators.salting import salted_join
from filmweld.sources import filesystem
from filmweld.sources.discovery import is_csv
from filmweld.sources.tables import (
    FILM_CATALOG,
    FILM_RATINGS,
    INPUT_FILES,
    PUBLISHED_FILMS,
)

_ROW_GROUP_BYTES = 128 * 2**20


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog(FILM_CATALOG.read(spark, data_dir))


def load_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalog_versions(FILM_CATALOG.read(spark, data_dir))


def build_catalog_versions(raw_catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalogue on its raw values, drop ``overview`` and parse the remaining columns.

    Overviews make up most of the table, so only their 64-bit hashes are shuffled. A hash collision
    matters only between rows of the same film that are identical in every other column.
    """
    hashed_df = raw_catalog.withColumn("overview", F.xxhash64("overview"))
    return parse_catalog(hashed_df.distinct().drop("overview"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(FILM_RATINGS.read(spark, data_dir))


def load_reviewed_catalog(
    spark: SparkSession, data_dir: str, labels: DataFrame
) -> DataFrame:
    """Load the catalogue rows referenced by ``labels``, filtering before parsing."""
    return parse_catalog(
        _filter_reviewed_rows(FILM_CATALOG.read(spark, data_dir), labels, "film_id")
    )


def load_reviewed_ratings(
    spark: SparkSession, data_dir: str, labels: DataFrame
) -> DataFrame:
    """Load the ratings rows referenced by ``labels``, filtering before parsing."""
    return parse_ratings(
        _filter_reviewed_rows(FILM_RATINGS.read(spark, data_dir), labels, "entry_id")
    )


def _filter_reviewed_rows(rows: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Semi-join ``rows`` to ``labels``. Few rows are reviewed, so a prefilter keeps the rest out of the shuffle."""
    candidates = possibly_matching(rows, labels, [id_col])
    return salted_join(
        candidates,
        labels.select(id_col).distinct(),
        [id_col],
        "left_semi",
        sample_from=rows,
    )


def load_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dataset(PUBLISHED_FILMS.read(spark, data_dir))


def load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files for parsing.

    Parsing is far more expensive than reading, so the table is repartitioned first if it is too
    small to provide one row group per core.
    """
    files = INPUT_FILES.read(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.total_size(spark, INPUT_FILES.locate(spark, data_dir))
        < num_cores * _ROW_GROUP_BYTES
    )
    return files.repartition(num_cores, "file_id") if is_small else files


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input CSV files and parse their headers and records."""
    return parse_files(load_files(spark, data_dir).filter(is_csv()))
