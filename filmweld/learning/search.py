"""Apply the learned matcher to both full sources, and select the next pairs to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmweld.learning.candidates import WORK_KEY, CleanSources, candidate_pairs
from filmweld.learning.evidence import COMPARISON_LEVELS
from filmweld.learning.holdout import held_out
from filmweld.learning.matcher import (
    MATCH_THRESHOLD,
    PAIR_KEY,
    Matcher,
    reviewed_pairs,
    train_matcher,
)
from filmweld.operators.cleaning import DEFAULT_FLOORS
from filmweld.operators.matching import (
    format_for_export,
    best_matches,
    deduplicate_by_title,
)
from filmweld.operators.ranking import top_n_rows
from filmweld.operators.rows import first_per_group, union_by_name
from filmweld.operators.salting import salted_join
from filmweld.plans.build import DATASET_FOLDER, EXPORT_FOLDER
from filmweld.session import estimate_parallelism, run_concurrently
from filmweld.sources.csv_files import write_csv
from filmweld.sources.seen_files import SeenFiles
from filmweld.sources.tables import FILM_CATALOG, FILM_RATINGS, write_table
from filmweld.sources.workspace import new_workspace_path, temporary_steps

REVIEW_BATCH_SIZE = 200


def load_or_build_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    sources: CleanSources | None = None,
) -> DataFrame:
    """Return the cached ``candidate_pairs``. They do not depend on labels, so they are rebuilt only when a source changes."""
    path = f"{output_dir}/candidates"
    tables = [FILM_CATALOG, FILM_RATINGS]
    # The manifest is stored in the table directory, so an interrupted overwrite also removes it.
    manifest = SeenFiles(spark, f"{path}/_searched_files.json", data_dir, tables)
    if manifest.are_unchanged():
        return spark.read.parquet(path)
    candidates = write_table(
        candidate_pairs(sources or CleanSources.read(spark, data_dir)), path
    )
    manifest.commit(*tables)
    return candidates


def learned_matches(
    films: DataFrame, candidates: DataFrame, matcher: Matcher, threshold: float
) -> DataFrame:
    """Join films that pass ``DEFAULT_FLOORS`` to the top rating of the unmatched works they are the best candidate for.

    Films below the floors are ranked too, so that their ratings are not assigned to an eligible film with the same title.
    """
    scored = candidates.select(
        "rated_work", *WORK_KEY, "letterboxd_rating", matcher.score()
    )
    best_candidates = first_per_group(
        scored, ["rated_work"], [-F.col("score"), *map(F.col, WORK_KEY)]
    )
    accepted = best_candidates.filter(
        (F.col("score") >= threshold) & F.lit(matcher.is_trained)
    ).drop("rated_work")
    top_ratings = first_per_group(
        accepted, WORK_KEY, [-F.col("letterboxd_rating"), -F.col("score")]
    )
    eligible_films = films.filter(DEFAULT_FLOORS.passed()).select(
        "title", "genres", "budget", "revenue", "year", *WORK_KEY
    )
    return salted_join(eligible_films, top_ratings, WORK_KEY)


@temporary_steps()
def build_with_learned_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Build and export the final dataset from exact key matches and learned matches.

    Both types are deduplicated together by title in the standard order. The export has the standard
    columns; the returned table also has ``matched_by`` and, for learned matches, ``score``.
    A film with a blank title is exported under its original title.
    """
    output_dir = output_dir or new_workspace_path(spark, "learned")
    sources = CleanSources.read(spark, data_dir)
    exact_matches, candidates, matcher = run_concurrently(
        lambda: best_matches(sources.films, sources.entries),
        lambda: load_or_build_candidates(spark, data_dir, output_dir, sources),
        lambda: (
            _train_from_reviews(spark, data_dir, output_dir)[1]
            if retrain
            else Matcher.load(spark, output_dir)
        ),
    )
    matches_by_method = {
        "equal_key": exact_matches,
        "matcher": learned_matches(sources.films, candidates, matcher, threshold),
    }
    matches = union_by_name(
        df.withColumn("matched_by", F.lit(method))
        for method, df in matches_by_method.items()
    )
    dataset = format_for_export(
        deduplicate_by_title(matches, carry=["matched_by", "score"])
    )
    dataset = write_table(dataset, f"{output_dir}/{DATASET_FOLDER}")
    write_csv(dataset.drop("matched_by", "score"), f"{output_dir}/{EXPORT_FOLDER}")
    return dataset


@temporary_steps()
def match_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int = REVIEW_BATCH_SIZE,
) -> DataFrame:
    """Retrain the matcher on the current labels, then select and save the next ``batch`` pairs to review.

    Pairs come from open reviews and from search candidates that were never sent for review. Rerun
    as labels arrive: labelled pairs leave the queue and train the new model, and the cached
    candidates are reused as long as both sources are unchanged.
    """
    output_dir = output_dir or new_workspace_path(spark, "review")
    candidates, (review_pairs, matcher) = run_concurrently(
        lambda: load_or_build_candidates(spark, data_dir, output_dir),
        lambda: _train_from_reviews(spark, data_dir, output_dir),
    )
    num_labels = F.col("yes") + F.col("no")
    pools = {
        "open_review": review_pairs.filter(num_labels == 0),
        "search": candidates.join(review_pairs, PAIR_KEY, "left_anti"),
    }
    unlabelled = union_by_name(
        df.select(*PAIR_KEY, F.lit(origin).alias("origin"), *COMPARISON_LEVELS)
        for origin, df in pools.items()
    )
    # Exclude held-out pairs, whose labels would only be used for evaluation and never for training.
    unlabelled = first_per_group(
        unlabelled.filter(~held_out(*PAIR_KEY)),
        PAIR_KEY,
        list(map(F.col, COMPARISON_LEVELS)),
    )
    label_counts = (
        review_pairs.filter(~F.col("is_test"))
        .groupBy(*COMPARISON_LEVELS)
        .agg(F.sum(num_labels).alias("verdicts"))
    )
    queue = select_review_batch(
        unlabelled.select("*", matcher.score()), label_counts, batch
    )
    return write_table(queue, f"{output_dir}/review_queue")


def _train_from_reviews(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, Matcher]:
    review_pairs = reviewed_pairs(spark, data_dir)
    return review_pairs, train_matcher(review_pairs, output_dir)


def select_review_batch(
    scored: DataFrame, label_counts: DataFrame, batch: int
) -> DataFrame:
    """Select and rank the ``batch`` pairs with the highest ``gain``.

    A label is most informative when the score is uncertain and the comparison pattern has few
    labels. Pairs earlier in the queue count as labelled, which keeps the batch diverse.
    """
    top_pairs = scored
    pair_hash = F.xxhash64(*PAIR_KEY)
    # Patterns can be heavily skewed, so limit to the batch size per salt bucket first, then per pattern.
    for salt_cols in (
        [F.pmod(pair_hash, F.lit(estimate_parallelism(scored.sparkSession)))],
        [],
    ):
        window = Window.partitionBy(*COMPARISON_LEVELS, *salt_cols).orderBy(
            pair_hash, *PAIR_KEY
        )
        top_pairs = top_pairs.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= batch
        )
    gain = (
        F.col("score")
        * (1 - F.col("score"))
        / (F.nvl("verdicts", F.lit(0)) + F.col("place"))
    )
    # Safe to broadcast: there are only a few hundred comparison patterns.
    with_gain = top_pairs.join(
        F.broadcast(label_counts), list(COMPARISON_LEVELS), "left"
    ).select(*scored.columns, gain.alias("gain"))
    return top_n_rows(
        with_gain, [F.desc("gain"), F.asc("film_id"), F.asc("entry_id")], batch
    )
