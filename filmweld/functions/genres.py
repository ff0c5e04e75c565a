"""Helpers for genre lists, which are pipe-delimited in the catalogue and comma-delimited in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SEPARATOR = ", "

# Matches a valid first or last character of a genre.
_GENRE_BOUNDARY_CHAR = r"[^,\p{IsWhite_Space}]"


def export_genres(genres: Column) -> Column:
    """Replace the catalogue's pipe delimiters with commas, leaving the values unchanged."""
    return F.replace(genres, F.lit("|"), F.lit(GENRE_SEPARATOR))


def split_genres(genres: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty genres. Null returns an empty array."""
    pattern = F.lit(f"{_GENRE_BOUNDARY_CHAR}(?:[^,]*{_GENRE_BOUNDARY_CHAR})?")
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(genres, F.lit("")), pattern, 0)
    )


def has_genre(genres: Column) -> Column:
    """Check whether ``split_genres`` would return at least one genre."""
    return F.coalesce(genres.rlike(_GENRE_BOUNDARY_CHAR), F.lit(False))


def join_genres(genres: Column) -> Column:
    """Sort an array of distinct genres and join it into a canonical string."""
    return F.array_join(F.sort_array(genres), GENRE_SEPARATOR)
