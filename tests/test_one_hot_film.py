"""Data skew tests: with a single film in both sources, a job that generated all 10 billion pairs would not finish."""

import pytest
from filmweld.operators.matching import best_matches
from filmweld.plans.inputs import load_catalog, load_ratings
from tests.support import max_partition_fraction, write_tables

ROWS = 100_000
PAIRS = ROWS * ROWS
KEY = "crowded harbor"
SYNOPSIS = "every ship comes home on the same night"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    film = ("Crowded Harbor", None, None, "2000", "3000", "2001", None, "90", SYNOPSIS)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        files=4,
        film_catalog=[(i, *film) for i in range(ROWS)],
        film_ratings=[
            (i, "Crowded Harbor", "2001", str(i % 5), "90", SYNOPSIS)
            for i in range(ROWS)
        ],
    )


def test_best_matches_spreads_skewed_title_key_across_partitions(
    spark, tmp_path, like_a_cluster
):
    # A third of the synthetic titles are non-Latin sequels that all normalize to the join key "2".
    titles = [f"Film {i}" if i % 3 else f"{chr(0x4E00 + i)} 2" for i in range(6_000)]
    data_dir = write_tables(
        tmp_path,
        film_catalog=[
            (i, title, None, None, "2000", "3000", "2001")
            for i, title in enumerate(titles)
        ],
        film_ratings=[(i, title, "2001", "4") for i, title in enumerate(titles)],
    )
    matches = best_matches(load_catalog(spark, data_dir), load_ratings(spark, data_dir))
    assert sorted(row.title for row in matches.collect()) == sorted(titles)
    assert max_partition_fraction(matches) < 0.2
