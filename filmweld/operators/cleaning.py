"""Parse the string columns of the catalogue, ratings and exported datasets into typed columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.functions.genres import export_genres
from filmweld.functions.titles import title_key
from filmweld.functions.values import (
    parse_amount,
    parse_number,
    parse_rating,
    parse_year,
)
from filmweld.operators.rows import with_pushdown_barrier

# Amounts below this threshold are treated as placeholder values.
DEFAULT_MIN_AMOUNT = 1000

MATCH_KEY = ("title_clean", "year")
NUMERIC_COLUMNS = ("letterboxd_rating", "budget", "revenue")
DATASET_COLUMNS = ("title", "genres", *NUMERIC_COLUMNS)


@dataclass(frozen=True)
class Floors:
    """Minimum budget and revenue required to keep a film. ``None`` accepts any value, including null."""

    budget: int | None = DEFAULT_MIN_AMOUNT
    revenue: int | None = DEFAULT_MIN_AMOUNT

    def passed(self) -> Column:
        condition = F.lit(True)
        for name, minimum in (("budget", self.budget), ("revenue", self.revenue)):
            if minimum is not None:
                condition &= F.col(name) >= minimum
        return F.coalesce(condition, F.lit(False))


DEFAULT_FLOORS = Floors()


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Add the join key, parse budget and revenue, and format the genres for export."""
    return catalog.withColumns(
        {
            "title_clean": title_key(F.col("title")),
            "year": parse_year(F.col("release_date")),
            "genres": export_genres(F.col("genres")),
            "budget": parse_amount(F.col("budget")),
            "revenue": parse_amount(F.col("revenue")),
        }
    )


def parse_ratings(ratings: DataFrame) -> DataFrame:
    """Add the join key and validate the rating, keeping the original string as ``raw_rating``."""
    return ratings.withColumnRenamed("rating", "raw_rating").withColumns(
        {
            "title_clean": title_key(F.col("name")),
            "year": parse_year(F.col("date")),
            "rating": parse_rating(F.col("raw_rating")),
        }
    )


def parse_dataset(dataset: DataFrame) -> DataFrame:
    """Parse the rating, budget and revenue columns of an exported dataset as doubles."""
    return dataset.withColumns(
        {name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS}
    )


def select_keyed_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the join key and ``columns`` from parsed rows with a non-null title key and year."""
    df = with_pushdown_barrier(df.select(*MATCH_KEY, *columns))
    return df.filter(F.col("title_clean").isNotNull() & F.col("year").isNotNull())


def select_rated_entries(ratings: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply ``select_keyed_rows`` and keep only entries with a valid rating."""
    return select_keyed_rows(ratings, "rating", *columns).filter(
        F.col("rating").isNotNull()
    )


def select_funded_films(
    catalog: DataFrame, *columns: str | Column, floors: Floors = DEFAULT_FLOORS
) -> DataFrame:
    """Apply ``select_keyed_rows`` and keep only films that meet the minimum budget and revenue."""
    return select_keyed_rows(catalog, "budget", "revenue", *columns).filter(
        floors.passed()
    )
