"""Apply dashboard filters to an exported film dataset, individually or from a table of saved filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.functions.genres import split_genres
from filmweld.functions.text import mark_boundaries, mark_term, split_on_word_boundaries
from filmweld.operators.rows import with_pushdown_barrier, total
from filmweld.operators.salting import salted_join

BROADCAST_BYTES = 16 * 2**20

# Genres and tokens are never empty, so the empty string is a safe sentinel for "no genre filter".
_ANY_GENRE = ""


@dataclass(frozen=True)
class GenreSearch:
    """Strategy for matching a selected genre against a film's genres string.

    A film matches if ``holds(haystack(text), needle(genre))``; ``holds_any`` applies the same check to
    an array of needles. A match implies that ``token(genre)`` is in ``tokens(text)``, so the token
    can be used as the join key between films and filters.
    """

    haystack: Callable[[Column], Column]
    needle: Callable[[Column], Column]
    holds: Callable[[Column, Column], Column]
    holds_any: Callable[[Column, Column], Column]
    tokens: Callable[[Column], Column]
    token: Callable[[Column], Column]


EXACT_GENRE = GenreSearch(
    haystack=split_genres,
    needle=lambda genre: genre,
    holds=F.array_contains,
    holds_any=F.arrays_overlap,
    tokens=split_genres,
    token=lambda genre: genre,
)
WHOLE_WORDS = GenreSearch(
    haystack=mark_boundaries,
    needle=mark_term,
    holds=F.contains,
    holds_any=lambda haystack, needles: F.exists(
        needles, lambda needle: F.contains(haystack, needle)
    ),
    tokens=lambda text: F.array_distinct(split_on_word_boundaries(text)),
    token=lambda genre: F.get(split_on_word_boundaries(genre), 0),
)


def rating_within(min_rating: Column, max_rating: Column) -> Column:
    """Check that the rating is in an inclusive range. Null or NaN means unbounded, and unrated films never match."""

    def bound_or_default(value: Column, default: float) -> Column:
        return F.coalesce(F.nanvl(value.cast("double"), F.lit(default)), F.lit(default))

    rating = F.col("letterboxd_rating")
    return (rating >= bound_or_default(min_rating, -math.inf)) & (
        rating <= bound_or_default(max_rating, math.inf)
    )


def has_selected_genre(
    selected_genres: Sequence[str], search: GenreSearch = EXACT_GENRE
) -> Column:
    """Check whether a film has any of the selected genres. An empty selection matches every film."""
    if not selected_genres:
        return F.lit(True)
    needles = F.array(
        *(search.needle(F.lit(genre)) for genre in selected_genres if genre)
    )
    return search.holds_any(
        search.haystack(_genres_text()), needles.cast("array<string>")
    )


def apply_saved_filters(
    films: DataFrame, filters: DataFrame, search: GenreSearch = EXACT_GENRE
) -> DataFrame:
    """Return one row per film and matching saved filter, with the filter's id and sort order.

    Films and filters are equi-joined on genre, so a film is never compared with filters for other
    genres and the join scales to large numbers of filters.
    """
    # Null and empty genres match nothing.
    terms = F.array_distinct(F.filter("selected_genres", lambda genre: genre != ""))
    no_genre_filter = F.coalesce(F.array_size("selected_genres"), F.lit(0)) == 0
    filter_tokens = filters.select(
        "*", F.posexplode_outer(terms).alias("place", "term")
    ).select(
        "filter_id",
        "sort_by",
        "sort_ascending",
        "min_rating",
        "max_rating",
        F.when(no_genre_filter, _ANY_GENRE)
        .otherwise(search.token(F.col("term")))
        .alias("token"),
        search.needle(F.col("term")).alias("needle"),
        F.transform(F.slice(terms, 1, F.col("place")), search.needle).alias(
            "earlier_needles"
        ),
    )
    film_tokens = (
        with_pushdown_barrier(films)
        .withColumn("haystack", search.haystack(_genres_text()))
        .withColumn(
            "token",
            F.explode(F.array_append(search.tokens(_genres_text()), _ANY_GENRE)),
        )
    )
    # If a film matches several of a filter's genres, keep only the first match to avoid duplicates.
    haystack = F.col("haystack")
    is_first_match = search.holds(haystack, F.col("needle")) & ~search.holds_any(
        haystack, F.col("earlier_needles")
    )
    return (
        _join_on_token(film_tokens, filter_tokens)
        .filter(rating_within(F.col("min_rating"), F.col("max_rating")))
        .filter(F.col("needle").isNull() | is_first_match)
        .select("filter_id", "sort_by", "sort_ascending", *films.columns)
    )


def _join_on_token(film_tokens: DataFrame, filter_tokens: DataFrame) -> DataFrame:
    """Broadcast the filters if their measured size is small. Otherwise salt the join, as it has a few hot keys."""
    (size_bytes,) = filter_tokens.agg(
        total(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return film_tokens.join(F.broadcast(filter_tokens), "token")
    return salted_join(film_tokens, filter_tokens.hint("merge"), ["token"])


def _genres_text() -> Column:
    return F.coalesce("genres", F.lit(""))
