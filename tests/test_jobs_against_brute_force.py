"""Compare exact and approximate jobs that SQL cannot express with brute-force Python implementations."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from filmweld.learning.agreement import unsupervised_match_weights
from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    reference_em_match_probabilities,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def greedy_pairs(data_dir):
    candidates = fetch_sql_rows(
        data_dir,
        """SELECT title_clean, c.year, r.year, count(DISTINCT entry_id) FROM films c JOIN entries r USING (title_clean)
        WHERE abs(c.year - r.year) <= 2 GROUP BY ALL""",
    )
    matched = set()
    for key, catalog_year, ratings_year, entry_count in sorted(
        candidates, key=lambda c: (abs(c[1] - c[2]), -c[3], c[1], c[2])
    ):
        films = {("catalog", key, catalog_year), ("ratings", key, ratings_year)}
        if not films & matched:
            matched |= films
            yield key, catalog_year, ratings_year, entry_count


def test_unsupervised_weights_match_reference_em(spark, data_dir):
    def extract_minutes(runtime):
        return re.match("[0-9]*", runtime or "")[0]

    pairs = fetch_sql_rows(
        data_dir,
        """SELECT coalesce(c.year = r.year, false), c.runtime, r.runtime, c.title = r.name
        FROM film_rows c JOIN entries r USING (title_clean) WHERE taken_from = 'distinct_catalog'""",
    )
    pattern_counts = Counter(
        (same_year, extract_minutes(left) == extract_minutes(right) != "", same_title)
        for same_year, left, right, same_title in pairs
    )
    assert_same_rows(
        unsupervised_match_weights(spark, data_dir),
        reference_em_match_probabilities(pattern_counts),
    )


@pytest.fixture(scope="module")
def overflowing_dir(tmp_path_factory):
    """Write tables whose distinct titles and amounts exceed sketch capacity, with the frequent titles last."""
    rng = random.Random(0)
    names = [f"film {i}" for i in range(60_000)]
    names += [
        f"hit {frequency}" for frequency in range(0, 400, 20) for _ in range(frequency)
    ]
    return write_tables(
        tmp_path_factory.mktemp("overflowing"),
        files=2,
        film_catalog=[
            {
                "film_id": i,
                "title": name,
                "genres": "Drama",
                "budget": str(int(rng.lognormvariate(12, 3))),
            }
            for i, name in enumerate(names[30_000:])
        ],
        film_ratings=[
            {"entry_id": i, "name": name, "date": "2001"}
            for i, name in enumerate(names)
        ],
    )


parametrize_edge_case_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "overflowing_dir"], indirect=True
)
