"""Train a classifier on labelled pairs to predict whether a catalogue film and a ratings entry match."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.learning.evidence import (
    COMPARISON_LEVELS,
    select_best_evidence,
    entry_comparison_struct,
    film_comparison_struct,
)
from filmweld.learning.holdout import data_split, held_out, load_model, save_model
from filmweld.learning.linear import Linear, feature_array
from filmweld.operators.rows import union_by_name
from filmweld.operators.salting import find_hot_keys, salted_join
from filmweld.plans.inputs import load_reviewed_catalog, load_reviewed_ratings
from filmweld.session import run_concurrently
from filmweld.sources.tables import MATCH_LABELS
from filmweld.sources.workspace import new_workspace_path, materialize

MATCH_THRESHOLD = 0.5
# A pair with more than this fraction of all labels would dominate the test metrics, so it is never held out.
DOMINANT_SHARE = 0.1
PAIR_KEY = ["film_id", "entry_id"]

_REG_PARAM = 0.0005
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Matcher:
    """A logistic regression on one-hot encoded comparison levels."""

    log_odds: Linear

    @classmethod
    def fit(cls, pairs: DataFrame) -> Matcher:
        """Fit the model on the output of ``reviewed_pairs``.

        Spark aggregates the labels by comparison pattern. There are at most 450 patterns, so the
        driver only has to run Newton's method on a small matrix.
        """
        patterns = pairs.groupBy(*COMPARISON_LEVELS).agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no")
        )
        pattern_counts = sorted(patterns.select(_features(), "yes", "no").collect())
        positives, negatives = (
            np.array([row[label] for row in pattern_counts], float)
            for label in ("yes", "no")
        )
        if not (positives.any() and negatives.any()):
            return cls(Linear.of(int(positives.any()) - int(negatives.any())))
        features = np.array([[1, *row[0]] for row in pattern_counts])
        weights = np.zeros(features.shape[1])
        penalty = _REG_PARAM * (positives + negatives).sum() * np.eye(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = 1 / (1 + np.exp(-features @ weights))
            gradient = (
                features.T @ (positives - (positives + negatives) * probs)
                - penalty @ weights
            )
            neg_hessian = (
                features.T * ((positives + negatives) * probs * (1 - probs)) @ features
                + penalty
            )
            weights += np.linalg.solve(neg_hessian, gradient)
        return cls(Linear.of(weights[0], weights[1:]))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Matcher:
        return cls(Linear(**load_model(spark, output_dir)["parameters"]["log_odds"]))

    @property
    def is_trained(self) -> bool:
        """Whether the training data contained both classes. If not, every pair gets the same score."""
        return bool(self.log_odds.coefficients)

    def score(self) -> Column:
        """Return the match probability for rows produced by ``with_evidence``."""
        return (1 / (1 + F.exp(-self.log_odds.apply(_features())))).alias("score")


def _features() -> Column:
    return feature_array(
        *(
            F.col(comparison) == level
            for comparison, levels in COMPARISON_LEVELS.items()
            for level in levels
        )
    )


def reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair sent for review, with its best evidence, ``yes`` and ``no`` label counts and ``is_test`` flag."""
    labels = MATCH_LABELS.read(spark, data_dir)
    num_labels = labels.agg(F.count("is_match")).first()[0]
    pairs = labels.groupBy(*PAIR_KEY).agg(
        F.count_if("is_match").alias("yes"), F.count_if(~F.col("is_match")).alias("no")
    )
    pairs = pairs.withColumn(
        "is_test",
        held_out(*PAIR_KEY)
        & (F.col("yes") + F.col("no") <= DOMINANT_SHARE * num_labels),
    )

    def load_film_versions() -> DataFrame:
        return materialize(
            load_reviewed_catalog(spark, data_dir, labels)
            .select("film_id", film_comparison_struct())
            .distinct()
        )

    def join_entries() -> DataFrame:
        entries = (
            load_reviewed_ratings(spark, data_dir, labels)
            .select("entry_id", entry_comparison_struct())
            .distinct()
        )
        return materialize(
            salted_join(pairs, entries, ["entry_id"], "left", sample_from=labels)
        )

    return materialize(
        select_best_evidence(
            join_film_versions(*run_concurrently(load_film_versions, join_entries)),
            PAIR_KEY,
        )
    )


def join_film_versions(films: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left join each pair to every version of its film. Either side may be heavily skewed on ``film_id``."""
    hot_keys = find_hot_keys(pairs, ["film_id"])
    unmatched = salted_join(
        pairs,
        films.select("film_id").distinct(),
        ["film_id"],
        "left_anti",
        hot=hot_keys,
    )
    return union_by_name(
        [salted_join(films, pairs, ["film_id"], hot_partners=hot_keys), unmatched]
    )


def train_matcher(pairs: DataFrame, output_dir: str) -> Matcher:
    """Fit a matcher on the training pairs, evaluate it on the test pairs and save it."""
    matcher = Matcher.fit(pairs.filter(~F.col("is_test")))
    save_model(
        pairs.sparkSession,
        output_dir,
        asdict(matcher),
        _evaluate_matcher(matcher, pairs.filter("is_test")),
    )
    return matcher


def _evaluate_matcher(matcher: Matcher, pairs: DataFrame) -> dict[str, float | None]:
    """Compute exact accuracy and ROC AUC, collecting at most one row per comparison pattern."""
    counts_by_score = sorted(
        pairs.groupBy(matcher.score()).agg(F.sum("yes"), F.sum("no")).collect()
    )
    scores, positives, negatives = (
        np.array(counts_by_score, dtype=float).reshape(-1, 3).T
    )
    num_labels = positives.sum() + negatives.sum()
    num_pos_neg_pairs = positives.sum() * negatives.sum()
    return {
        "verdicts": int(num_labels),
        "accuracy": (
            float(
                np.where(scores >= MATCH_THRESHOLD, positives, negatives).sum()
                / num_labels
            )
            if num_labels
            else None
        ),
        "roc_auc": (
            float(
                (positives * (negatives.cumsum() - negatives / 2)).sum()
                / num_pos_neg_pairs
            )
            if num_pos_neg_pairs
            else None
        ),
    }


def learned_match_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score every pair that was sent for review, including those not yet labelled.

    ``score`` is the predicted match probability, based on how well the title, year, runtime and
    synopsis agree with the film's best-matching row. All labels for a pair are assigned to the
    same side of the train/test split.
    """
    output_dir = output_dir or new_workspace_path(spark, "matcher")
    labels = MATCH_LABELS.read(spark, data_dir)
    pairs = reviewed_pairs(spark, data_dir)
    matcher = (
        train_matcher(pairs, output_dir) if retrain else Matcher.load(spark, output_dir)
    )
    scored = salted_join(
        labels, pairs.select(*PAIR_KEY, "is_test", matcher.score()), PAIR_KEY
    )
    predicted = (F.col("score") >= MATCH_THRESHOLD).alias("predicted_match")
    return scored.select(
        "label_id",
        "is_match",
        data_split("is_match", F.col("is_test")),
        "score",
        predicted,
    )
