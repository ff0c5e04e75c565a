"""Predict a film's genre from its synopsis with multinomial naive Bayes.

No words or genres are pruned. Words are hashed into a fixed number of buckets, so the features per
film and the counts per genre are bounded regardless of catalogue size.
Weights are integers, so their sums do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.genres import join_genres, split_genres
from filmweld.functions.text import word_set
from filmweld.functions.titles import null_if_empty
from filmweld.learning.holdout import (
    data_split,
    held_out,
    in_split,
    load_model,
    save_model,
)
from filmweld.operators.ranking import with_running_total
from filmweld.operators.rows import first_per_group, union_by_name
from filmweld.plans.inputs import load_catalog
from filmweld.sources.tables import write_table
from filmweld.sources.workspace import new_workspace_path, materialize

WORD_BUCKETS = 2**20
# Genres are scored in shards. Each shard holds at most this many counts, plus those of one more genre.
SHARD_COUNTS = 4_000_000

_LOG_PROB_SCALE = 10_000
# Sentinel bucket added to every film, so that its count is the number of films in a genre.
_FILM_COUNT_BUCKET = WORD_BUCKETS


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes model. ``counts`` has one row per ``genre``, with its ``shard`` and ``tallies`` (films per word bucket)."""

    counts: DataFrame
    shards: int

    @classmethod
    def fit(cls, train: DataFrame, output_dir: str) -> GenreModel:
        """Fit the model on each film's ``genres`` and ``words`` arrays, and save the counts."""
        by_genre = train.select(
            F.explode("genres").alias("genre"),
            F.array_append("words", _FILM_COUNT_BUCKET).alias("words"),
        )
        word_counts = (
            by_genre.select("genre", F.explode("words").alias("word"))
            .groupBy("genre", "word")
            .count()
        )
        count_list = F.collect_list(
            F.struct("word", F.col("count").alias("uses"))
        ).alias("tallies")
        genres = materialize(
            word_counts.groupBy("genre").agg(count_list, F.count("*").alias("size"))
        )
        num_genres, total_size = genres.agg(F.count("*"), F.sum("size")).first()
        genre_offsets = with_running_total(
            genres.drop("tallies"), [], "genre", "size", distinct_values=num_genres
        )
        shards = genre_offsets.select(
            "genre", F.floor(F.col("below") / SHARD_COUNTS).alias("shard")
        )
        counts = write_table(
            genres.drop("size").join(shards, "genre"), f"{output_dir}/model/counts"
        )
        return cls(counts, -(-(total_size or 0) // SHARD_COUNTS))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> GenreModel:
        num_shards = load_model(spark, output_dir)["parameters"]["shards"]
        return cls(spark.read.parquet(f"{output_dir}/model/counts"), num_shards)

    def predict(self, films: DataFrame) -> DataFrame:
        """Replace ``words`` with ``predicted_genre`` for each ``film_id``, breaking ties by ascending genre name."""
        if not self.shards:
            return films.drop("words").withColumn(
                "predicted_genre", F.lit(None).cast("string")
            )
        # Safe to collect: the vocabulary size is bounded by WORD_BUCKETS.
        vocabulary = (
            self.counts.select(F.explode("tallies.word"))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        shards = (
            self.counts.filter(F.col("shard") == shard_id).toArrow()
            for shard_id in range(self.shards)
        )
        predictions = union_by_name(
            materialize(_predict_genre_in_shard(films, shard, vocabulary))
            for shard in shards
            if len(shard)
        )
        if self.shards > 1:
            predictions = first_per_group(
                predictions, ["film_id"], [-F.col("score"), F.col("predicted_genre")]
            )
        return predictions.drop("score")


def _predict_genre_in_shard(
    films: DataFrame, shard: pa.Table, vocabulary: np.ndarray
) -> DataFrame:
    """Return each film's top genre within one shard, with its ``score``. Out-of-vocabulary words are ignored."""

    def fixed_point_log(values: np.ndarray) -> np.ndarray:
        return np.rint(np.log(values) * _LOG_PROB_SCALE).astype(np.int32)

    shard = shard.sort_by("genre")
    genre_names = shard["genre"].combine_chunks()
    count_lists = shard["tallies"].combine_chunks()
    genre_indices = count_lists.value_parent_indices().to_numpy().astype(np.int32)
    words, counts = (field.to_numpy() for field in count_lists.flatten().flatten())
    is_word = words != _FILM_COUNT_BUCKET
    in_vocabulary = np.bincount(vocabulary, minlength=WORD_BUCKETS).astype(bool)
    log_priors = fixed_point_log(counts[~is_word])
    log_normalizers = fixed_point_log(
        np.bincount(genre_indices, counts * is_word) + len(vocabulary)
    )
    sort_order = np.argsort(words)
    offsets = np.searchsorted(words[sort_order], np.arange(WORD_BUCKETS + 1)).astype(
        np.int32
    )
    genre_indices, log_counts = genre_indices[sort_order], fixed_point_log(
        counts[sort_order] + 1
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_genres = np.zeros(len(batch), int)
            scores = np.zeros(len(batch))
            for row, film_words in enumerate(
                batch["words"].to_numpy(zero_copy_only=False)
            ):
                spans = [
                    slice(0, 0),
                    *map(
                        slice,
                        offsets[film_words].tolist(),
                        offsets[film_words + 1].tolist(),
                    ),
                ]
                postings = (
                    np.concatenate([values[span] for span in spans])
                    for values in (genre_indices, log_counts)
                )
                genre_scores = (
                    log_priors
                    + np.bincount(*postings, minlength=len(genre_names))
                    - in_vocabulary[film_words].sum() * log_normalizers
                )
                best_genres[row], scores[row] = (
                    genre_scores.argmax(),
                    genre_scores.max(),
                )
            predictions = batch.drop_columns("words").append_column(
                "predicted_genre", genre_names.take(best_genres)
            )
            yield predictions.append_column("score", pa.array(scores))

    return films.mapInArrow(
        score_batches,
        films.drop("words")
        .schema.add("predicted_genre", "string")
        .add("score", "double"),
    )


def predict_missing_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict a genre for every film with a synopsis, so that films with no genre can pass a genre filter.

    The test metric is the fraction of held-out films whose ``known_genres`` include the prediction.
    """
    output_dir = output_dir or new_workspace_path(spark, "genre-model")
    films = materialize(_films_with_synopsis(load_catalog(spark, data_dir)))
    train = films.filter(~held_out("film_id"))
    model = (
        GenreModel.fit(train, output_dir)
        if retrain
        else GenreModel.load(spark, output_dir)
    )
    films = model.predict(films).withColumn(
        "known_genres", null_if_empty(join_genres(F.col("genres")))
    )
    films = films.select("*", data_split("known_genres", held_out("film_id")))
    if retrain:
        hit = F.array_contains("genres", F.col("predicted_genre")).cast("int")
        test_metrics = films.filter(in_split("test")).agg(
            F.count("*").alias("films"), F.avg(hit).alias("hit_rate")
        )
        save_model(
            spark, output_dir, {"shards": model.shards}, test_metrics.first().asDict()
        )
    return films.select("film_id", "known_genres", "data_split", "predicted_genre")


def _films_with_synopsis(catalog: DataFrame) -> DataFrame:
    """Return one row per film with a synopsis, aggregating ``genres`` and word buckets across its rows."""
    words = word_set(F.nvl("overview", F.lit("")))
    buckets = F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(WORD_BUCKETS)))
    zipped = F.arrays_zip(
        split_genres(F.col("genres")).alias("genre"), buckets.alias("word")
    )
    df = catalog.select(
        "film_id",
        F.col("overview").rlike("[A-Za-z]").alias("described"),
        zipped.alias("pieces"),
    )
    by_film = df.select("film_id", "described", F.inline("pieces")).groupBy("film_id")
    aggregations = F.collect_set("genre").alias("genres"), F.collect_set("word").alias(
        "words"
    )
    return (
        by_film.agg(*aggregations, F.bool_or("described").alias("described"))
        .filter("described")
        .drop("described")
    )
