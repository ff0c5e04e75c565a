"""Raw input table definitions and Parquet read/write helpers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmweld.errors import MissingSourceError
from filmweld.sources import filesystem


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path``, or raise ``MissingSourceError`` if it does not exist."""
    if not filesystem.exists(spark, path):
        raise MissingSourceError(f"The {what} is missing: nothing found at {path}")
    return path


@dataclass(frozen=True)
class RawTable:
    """A table stored as ``<name>.parquet``, either a single file or a directory of files."""

    name: str
    schema: str

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        return require_path(
            spark, f"{data_dir}/{self.name}.parquet", f"table {self.name}"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir))


FILM_CATALOG = RawTable(
    "film_catalog",
    "film_id bigint, title string, original_title string, genres string, budget string, revenue string, "
    "release_date string, original_language string, runtime string, overview string",
)
FILM_RATINGS = RawTable(
    "film_ratings",
    "entry_id bigint, name string, date string, rating string, runtime string, description string, "
    "rated_at timestamp_ntz, received_at timestamp_ntz",
)
CATALOG_CHANGES = RawTable(
    "catalog_changes",
    "change_id bigint, film_id bigint, op string, title string, genres string, budget string, revenue string, "
    "release_date string, changed_at timestamp_ntz, received_at timestamp_ntz",
)
PUBLISHED_FILMS = RawTable(
    "published_films",
    "title string, genres string, letterboxd_rating string, budget string, revenue string",
)
INPUT_FILES = RawTable(
    "input_files",
    "file_id bigint, folder_id bigint, file_path string, file_text string, modified_at timestamp_ntz",
)
MATCH_LABELS = RawTable(
    "match_labels",
    "label_id bigint, film_id bigint, entry_id bigint, is_match boolean",
)
REPORT_FILTERS = RawTable(
    "report_filters",
    "filter_id bigint, min_rating double, max_rating double, selected_genres array<string>, "
    "sort_by string, sort_ascending boolean",
)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet data from zero or more directories."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
