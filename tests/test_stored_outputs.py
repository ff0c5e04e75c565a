"""Tests for the batch jobs' output files and rerun behavior."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from filmweld.plans import cleaned_tables
from tests.support import assert_same_rows, fetch_sql_rows

REBUILT_CATALOG_SQL = (
    "SELECT * EXCLUDE (taken_from) FROM survivors WHERE taken_from = 'edited_catalog'"
)

# Synthetic file deliveries. The catalog in folder 3 is deliberately truncated inside a quoted field.
CATALOG = "title,budget,revenue\nUp,5000,6000\n"
RATINGS = "name,rating\nup,4\n"
DELIVERIES = [
    (file_id, folder, path, content, datetime(2024, 1, 1))
    for file_id, (folder, path, content) in enumerate(
        [
            (1, "TMDB.csv", CATALOG),
            (1, "letterboxd.csv", RATINGS),
            (2, "TMDB.csv", CATALOG),
            (3, "TMDB.csv", 'title\n"Up'),
            (3, "letterboxd.csv", RATINGS),
            (4, "notes.txt", ""),
            (5, "TMDB.csv", CATALOG),
            (5, "letterboxd.csv", "name,rating\ndown,4\n"),
            (6, "TMDB.csv", CATALOG),
            (6, "letterboxd.csv", "name\nup\n"),
        ]
    )
]


def test_rejected_ratings_preserve_raw_values(spark, awkward_dir, output_dir):
    cleaned_tables.clean_ratings(spark, awkward_dir, output_dir)
    rejected = spark.read.parquet(f"{output_dir}/rejected_ratings").select(
        "entry_id", "raw_rating"
    )
    assert_same_rows(
        rejected,
        fetch_sql_rows(
            awkward_dir, "SELECT entry_id, raw_rating FROM entries WHERE rating IS NULL"
        ),
    )
