"""Tests for candidate generation for films missed by exact key matching. All titles and synopses are synthetic."""

import random
import string
from itertools import product

from filmweld.learning.candidates import CleanSources, candidate_pairs
from tests.support import assert_same_rows, write_tables


def random_word(rng, length):
    return "".join(rng.sample(string.ascii_lowercase, length))


def test_titles_match_within_two_years_and_synopses_within_same_year(
    spark, tmp_path, like_a_cluster
):
    rng = random.Random(1)
    years = [None, *range(1998, 2007)]
    catalog, ratings, expected = [], [], []
    for record_id, (match_type, catalog_year, rating_year) in enumerate(
        product(["mistyped", "reworded", "synopsis"], years, years)
    ):
        first_word, second_word, unrelated_title, *synopsis_words = (
            random_word(rng, 12) for _ in range(9)
        )
        rating_title = {
            "mistyped": f"{first_word[:4]}00{first_word[6:]}",
            "reworded": f"{second_word} {first_word}",
            "synopsis": unrelated_title,
        }[match_type]
        catalog_title = (
            f"{first_word} {second_word}" if match_type == "reworded" else first_word
        )
        synopsis = " ".join(synopsis_words) if match_type == "synopsis" else None
        catalog.append(
            (
                record_id,
                catalog_title,
                None,
                None,
                None,
                None,
                catalog_year and str(catalog_year),
                None,
                None,
                synopsis,
            )
        )
        ratings.append(
            (
                record_id,
                rating_title,
                rating_year and str(rating_year),
                "4",
                None,
                synopsis,
            )
        )
        if catalog_year == rating_year or (
            match_type != "synopsis"
            and catalog_year
            and rating_year
            and abs(catalog_year - rating_year) <= 2
        ):
            expected.append((record_id, record_id))
    sources = CleanSources.read(
        spark, write_tables(tmp_path, film_catalog=catalog, film_ratings=ratings)
    )
    assert_same_rows(candidate_pairs(sources).select("film_id", "entry_id"), expected)
