"""Normalize genre spellings and split hyphen-delimited genre lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.genres import split_genres
from filmweld.operators.rows import most_frequent_value, first_per_group
from filmweld.operators.salting import salted_join
from filmweld.plans.inputs import load_catalog
from filmweld.sources.workspace import materialize


def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres in their canonical spelling, splitting lists such as ``Drama-War``.

    Tokens that differ only in case map to the spelling used by the most films. A name is split recursively
    at the first hyphen with a known genre on both sides, so ``Post-War`` is not split unless ``Post`` also
    occurs as a genre. ``repaired`` is true if none of the film's original tokens exactly matches ``genre``.
    """
    tokens = load_catalog(spark, data_dir).select(
        "film_id", F.explode(split_genres(F.col("genres"))).alias("piece")
    )
    tokens = materialize(tokens.distinct()).withColumn("name", F.lower("piece"))
    token_counts = tokens.groupBy("name", "piece").count()
    spellings = materialize(
        token_counts.groupBy("name").agg(
            most_frequent_value("piece", "count").alias("genre")
        )
    )

    parts = spellings.select("name").join(
        _resolve_leaf_parts(spellings.select("name")), "name", "left"
    )
    genre_lookup = parts.withColumn("part", F.coalesce("part", "name")).join(
        spellings.toDF("part", "genre"), "part"
    )
    film_genres = salted_join(tokens, genre_lookup, ["name"])
    return film_genres.groupBy("film_id", "genre").agg(
        F.bool_and(F.col("piece") != F.col("genre")).alias("repaired")
    )


def _resolve_leaf_parts(names: DataFrame) -> DataFrame:
    """Return every leaf ``part`` of each splittable ``name``. Each iteration doubles the resolved depth."""
    words = F.split("name", "-")
    candidates = names.filter(F.size(words) > 1).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    for side, count in (
        ("left", F.col("cut")),
        ("right", F.col("cut") - F.size(words)),
    ):
        side_text = F.get(
            split_genres(
                F.call_function("substring_index", F.col("name"), F.lit("-"), count)
            ),
            0,
        )
        candidates = candidates.withColumn(side, side_text).join(
            names.toDF(side), side, "left_semi"
        )
    splits = first_per_group(candidates, ["name"], [F.col("cut")])
    parts = materialize(
        splits.select("name", F.explode(F.array("left", "right")).alias("part"))
    )

    while not parts.join(
        parts.select(F.col("name").alias("part")), "part", "left_semi"
    ).isEmpty():
        expanded_parts = parts.join(parts.toDF("part", "smaller"), "part", "left")
        parts = materialize(
            expanded_parts.select(
                "name", F.coalesce("smaller", "part").alias("part")
            ).distinct()
        )
    return parts
