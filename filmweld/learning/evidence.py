"""Comparison features for record linkage between catalogue films and ratings entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.functions.text import jaccard_similarity, trigram_set, word_set
from filmweld.functions.titles import search_key
from filmweld.functions.values import likely_year, parse_minutes
from filmweld.operators.rows import first_per_group, named_struct

MAX_TYPOS = 2

# Agreement levels for each comparison, from best to worst. If either side is null, the level is "unknown".
COMPARISON_LEVELS = {
    "title_evidence": ("same", "mistyped", "similar", "related", "different"),
    "year_evidence": ("same", "one_apart", "two_apart", "different"),
    "runtime_evidence": ("same", "close", "near", "different"),
    "synopsis_evidence": ("similar", "different"),
}


def film_comparison_struct() -> Column:
    """Build the ``film`` struct of a catalogue row's comparison fields. A missing title falls back to the original title."""
    original_title_key = search_key(F.col("original_title"))
    title_key = F.coalesce(search_key(F.col("title")), original_title_key)
    return named_struct(
        spelling=title_key,
        **_common_comparison_fields("release_date", "overview"),
        original_spelling=original_title_key,
    ).alias("film")


def entry_comparison_struct() -> Column:
    """Build the ``entry`` struct of a ratings row's comparison fields."""
    return named_struct(
        spelling=search_key(F.col("name")),
        **_common_comparison_fields("date", "description"),
    ).alias("entry")


def _common_comparison_fields(date_col: str, synopsis_col: str) -> dict[str, Column]:
    return {
        "year": likely_year(F.col(date_col)),
        "minutes": parse_minutes(F.col("runtime")),
        "synopsis": F.col(synopsis_col),
    }


def select_best_evidence(pairs: DataFrame, pair_key: Sequence[str]) -> DataFrame:
    """Apply ``with_evidence`` and, for each ``pair_key``, keep the film version closest to the entry.

    Each comparison adds a distance from 0 (best level) to 1 (worst level). The title has double weight.
    """
    distance = sum(
        F.nvl(
            F.nullifzero(F.array_position(F.lit(list(levels)), F.col(comparison))) - 1,
            F.lit((len(levels) - 1) / 2),
        )
        * ((2 if comparison == "title_evidence" else 1) / (len(levels) - 1))
        for comparison, levels in COMPARISON_LEVELS.items()
    )
    return first_per_group(
        with_evidence(pairs),
        pair_key,
        [distance, *map(F.col, [*COMPARISON_LEVELS, "film_id"])],
    )


def with_evidence(pairs: DataFrame) -> DataFrame:
    """Replace the nullable ``film`` and ``entry`` structs with one column per comparison in ``COMPARISON_LEVELS``."""
    film, entry = F.col("film"), F.col("entry")
    entry_title = entry["spelling"]
    film_titles = (film["spelling"], film["original_spelling"])
    both_have_synopsis = film["synopsis"].isNotNull() & entry["synopsis"].isNotNull()
    with_metrics = pairs.withColumns(
        {
            "edits": F.least(
                *(
                    F.nullif(F.levenshtein(title, entry_title, MAX_TYPOS), F.lit(-1))
                    for title in film_titles
                )
            ),
            "trigrams": F.greatest(
                *(
                    jaccard_similarity(trigram_set(title), trigram_set(entry_title))
                    for title in film_titles
                )
            ),
            "words": F.when(
                both_have_synopsis,
                jaccard_similarity(
                    word_set(film["synopsis"]), word_set(entry["synopsis"])
                ),
            ),
        }
    )
    edits = F.col("edits")
    title_sim = F.col("trigrams")
    synopsis_sim = F.col("words")
    year_diff, runtime_diff = (
        F.abs(film[field] - entry[field]) for field in ("year", "minutes")
    )
    conditions = {
        "title_evidence": (
            edits == 0,
            4 * edits <= F.length(entry_title),
            title_sim >= 0.7,
            title_sim >= 0.5,
            title_sim >= 0,
        ),
        "year_evidence": (
            year_diff == 0,
            year_diff == 1,
            year_diff == 2,
            year_diff > 2,
        ),
        "runtime_evidence": (
            runtime_diff <= 2,
            runtime_diff <= 5,
            runtime_diff <= 15,
            runtime_diff > 15,
        ),
        "synopsis_evidence": (synopsis_sim >= 0.3, synopsis_sim < 0.3),
    }
    level_columns = {
        comparison: F.coalesce(
            *map(F.when, conditions[comparison], levels), F.lit("unknown")
        )
        for comparison, levels in COMPARISON_LEVELS.items()
    }
    return with_metrics.withColumns(level_columns).drop(
        "film", "entry", "edits", "trigrams", "words"
    )
