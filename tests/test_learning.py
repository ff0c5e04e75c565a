"""Evaluate the models on held-out data."""

import math
from collections import Counter
from statistics import fmean
from unittest import mock

import pyarrow.parquet as pq
import pytest
from filmweld.learning import column_roles, genres, matcher, search
from filmweld.plans import inputs
from filmweld.sources.tables import MATCH_LABELS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    fetch_sql_rows,
    write_tables,
)

REVIEWED_TABLES = ("match_labels", "film_catalog", "film_ratings")


def split_train_test(predictions):
    rows = predictions.collect()
    train, test = (
        [row for row in rows if row.data_split == split] for split in ("train", "test")
    )
    assert 0.1 <= len(test) / (len(train) + len(test)) <= 0.3
    return train, test


def rmse(pairs):
    return math.sqrt(fmean((actual - predicted) ** 2 for actual, predicted in pairs))


def test_match_scores_are_independent_of_test_labels_and_row_order(
    spark, awkward_dir, tmp_path
):
    scores = (
        matcher.learned_match_scores(spark, awkward_dir)
        .select("label_id", "data_split", "score")
        .collect()
    )
    test_ids = {row.label_id for row in scores if row.data_split == "test"}
    tables = generate_edge_case_tables()
    tables["match_labels"] = [
        (*row[:3], not row[3]) if row[0] in test_ids else row
        for row in tables["match_labels"]
    ]
    retrained_scores = matcher.learned_match_scores(
        spark, write_tables(tmp_path, **tables)
    )
    assert test_ids and sorted(
        retrained_scores.select("label_id", "data_split", "score").collect()
    ) == sorted(scores)


def test_genre_predictions_beat_majority_baseline_regardless_of_shard_count(
    spark, sample_dir, output_dir, monkeypatch
):
    predictions = genres.predict_missing_genres(spark, sample_dir)
    monkeypatch.setattr(genres, "SHARD_COUNTS", 15_000)
    assert_same_rows(
        genres.predict_missing_genres(spark, sample_dir, output_dir), predictions
    )
    assert genres.GenreModel.load(spark, output_dir).shards > 1
    train, test = split_train_test(predictions)
    [(majority_genre, _)] = Counter(
        genre for row in train for genre in row.known_genres.split(", ")
    ).most_common(1)
    hit_rate = fmean(
        row.predicted_genre in row.known_genres.split(", ") for row in test
    )
    assert (
        hit_rate
        >= fmean(majority_genre in row.known_genres.split(", ") for row in test) + 0.15
    )


def test_genre_model_learns_full_vocabulary_and_all_genres(spark, tmp_path):
    # 210,000 equally frequent synthetic words across 30 genres.
    catalog = [
        {
            "film_id": n,
            "genres": f"Genre {n % 30}",
            "overview": " ".join(f"w{n % 2_100}x{k}" for k in range(100)),
        }
        for n in range(3 * 2_100)
    ]
    _, test = split_train_test(
        genres.predict_missing_genres(
            spark, write_tables(tmp_path, film_catalog=catalog)
        )
    )
    hits = [
        row.predicted_genre for row in test if row.predicted_genre == row.known_genres
    ]
    assert len(hits) >= 0.9 * len(test) and len(set(hits)) == 30


def test_matcher_handles_duplicate_labels_and_conflicting_catalog_rows(
    spark, sample_dir, tmp_path
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in REVIEWED_TABLES
    }
    labels = [
        {**label, "label_id": i} for i, label in enumerate(tables["match_labels"] * 11)
    ]
    tables["match_labels"] = [*labels, (-1, -1, -1, None)]
    tables["film_ratings"].append((-1, "Winter Harbor", "2001", "4", "100"))
    for title, year, runtime in (
        ("Winter Harbor", "2001", "100"),
        ("Another Name", "1950", "20"),
    ):
        tables["film_catalog"].append(
            {"film_id": -1, "title": title, "release_date": year, "runtime": runtime}
        )
    scores = matcher.learned_match_scores(spark, write_tables(tmp_path, **tables))
    split_train_test(scores)
    assert scores.filter("label_id = -1").first().score > 0.9


def test_join_film_versions_spreads_skewed_key_across_partitions(spark, like_a_cluster):
    films = spark.range(3_000).selectExpr(
        "if(id % 2 > 0, 0, id) AS film_id", "id AS film"
    )
    joined = matcher.join_film_versions(
        films, spark.range(-1, 3_000).toDF("film_id").filter("film_id % 2 <= 0")
    )
    assert joined.count() == 3_001 and max_partition_fraction(joined) < 0.3


@pytest.mark.parametrize(
    "load", [inputs.load_reviewed_catalog, inputs.load_reviewed_ratings]
)
def test_unreviewed_rows_are_filtered_before_shuffle(
    spark, tmp_path, like_a_cluster, load
):
    rows = [(n,) for n in range(1000)] * 2
    labels = [(n, 50 * (n // 2), 50 * (n // 2), True) for n in range(50)]
    data_dir = write_tables(
        tmp_path, film_catalog=rows, film_ratings=rows, match_labels=labels
    )
    with mock.patch.object(inputs, "salted_join", wraps=inputs.salted_join) as join_spy:
        reviewed = load(spark, data_dir, MATCH_LABELS.read(spark, data_dir))
    join_input, _, join_keys = join_spy.call_args.args[:3]
    assert_same_rows(reviewed.select(*join_keys), rows[::50])
    assert join_input.count() < 50


def test_genre_model_trains_on_genres_and_synopsis_from_separate_rows(spark, tmp_path):
    catalog = [{"film_id": 99, "overview": "A lasso!"}]
    for film_id, (genre, overview) in enumerate(
        [("Western", "lasso saddle"), ("Drama", "tears")] * 10
    ):
        catalog += [
            {"film_id": film_id, "genres": genre},
            {"film_id": film_id, "overview": overview},
        ]
    predictions = genres.predict_missing_genres(
        spark, write_tables(tmp_path, film_catalog=catalog)
    )
    assert_same_rows(
        predictions.filter("film_id = 99"), [(99, None, "predict", "Western")]
    )


def test_predicts_column_roles_for_held_out_files(spark, sample_dir):
    train, test = split_train_test(column_roles.predict_column_roles(spark, sample_dir))
    assert fmean(row.predicted_role == row.known_role for row in test) >= 0.9
    assert not {row.file_id for row in train} & {row.file_id for row in test}


# Synthetic pairs that an exact-key join misses: (catalog title, catalog year, ratings name, ratings year, is match).
NEAR_MISSES = [
    ("The Lighthouse Keeper", "1990", "The Lighthuose Keeper", "1990", True),
    ("The Long Winter Voyage", "1991", "Long Winter Voyage, The", "1991", True),
    ("Salt Market", "1992", "Salt Market", "1993", True),
    ("Ночной паром", "1994", "ночной паром!", "1994", True),
    ("Evening at the Observatory", "1996", "Evening at the Obsevratory", "1997", True),
    ("Told Twice", "1998", "Zweimal erzählt", "1998", True),
    ("", "1999", "Original Only", "1999", True),
    ("Paper Tower", "1995", "Paper Tiger", "1995", False),
]


@pytest.fixture
def reviewed_dir(tmp_path):
    """Write labeled pairs that train the matcher to accept a fuzzy match only if the runtimes agree."""
    catalog, ratings, labels = [], [], []
    for i in range(205):
        title, year, name, date, is_match = NEAR_MISSES[i % len(NEAR_MISSES)]
        prefix, budget = ("", "5000") if i < len(NEAR_MISSES) else (f"{i**5} ", "0")
        synopsis = (
            " ".join(f"word{i}x{n}" for n in range(9))
            if title == "Told Twice"
            else None
        )
        titles = (prefix + title, None) if title else (" ", prefix + name)
        catalog.append(
            (i, *titles, "Drama", budget, "6000", year, "en", "90", synopsis)
        )
        ratings.append(
            (i, prefix + name, date, "4", "90" if is_match else "150", synopsis)
        )
        if prefix:
            labels.append((i, i, i, is_match))
    catalog.append((999, "Exact", None, None, "5000", "6000", "2000", None, None, None))
    ratings += [(999, "exact", "2000", "3"), (1000, None, None, None)]
    return write_tables(
        tmp_path, film_catalog=catalog, film_ratings=ratings, match_labels=labels
    )


def test_learned_build_includes_all_baseline_titles(spark, awkward_dir):
    title_counts = Counter(
        row.title
        for row in search.build_with_learned_matches(spark, awkward_dir).collect()
    )
    assert all(title and title.strip(" ") for title in title_counts)
    assert title_counts >= Counter(
        title for (title,) in fetch_sql_rows(awkward_dir, "SELECT title FROM exported")
    )
