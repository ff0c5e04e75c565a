"""Classify a CSV column's role from its values alone, for columns with unrecognized header names."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.values import is_full_match
from filmweld.learning.holdout import (
    data_split,
    held_out,
    in_split,
    load_model,
    save_model,
)
from filmweld.learning.linear import Linear, fit_classifier
from filmweld.operators.delivered_files import column_values
from filmweld.operators.rows import with_pushdown_barrier, named_struct
from filmweld.plans.inputs import load_csv_files
from filmweld.sources import roles
from filmweld.sources.workspace import new_workspace_path, materialize

# Known header names for each role, used to label the training data.
NAMES_BY_ROLE = {
    "title": roles.CATALOG_TITLE.names + roles.RATINGS_TITLE.names,
    "date": roles.DATE.names,
    "rating": roles.RATING.names,
    "amount": roles.BUDGET.names + roles.REVENUE.names,
    "genres": roles.GENRES.names,
    "other": ("id", "runtime", "minute", "overview", "description"),
}

# Value formats in priority order; the first matching pattern is used.
VALUE_PATTERNS = {
    "prose": r"(?s).{80,}|(?:\S++ ){6,}+\S++",
    "list": r"[^|]*+\|.*+",
    "word": r"\p{L}++",
    "phrase": r"(?s)[^0-9]*?\p{L}{3}.*+",
    "zero": r"0(?:\.0++)?",
    "score": r"\s*+[0-9](?:[.,][0-9]*+)?\s*+",
    "short_number": r"[0-9]{2,3}(?:\.0| min)?",
    "year": r"(?:18|19|20)[0-9]{2}(?:\.0)?",
    "day": r"[0-9]{1,4}[-/][0-9]{1,2}[-/].*+",
    "thousands": r"[0-9]+000(?:\.[0-9]++)?",
    "medium_number": r"[0-9]{4,7}",
    "long_number": r"[0-9]{8,}",
    "fraction": r"[0-9]++\.[0-9]++",
}


def column_features(parsed_files: DataFrame) -> DataFrame:
    """Return one row per non-empty column, with value format frequencies and length statistics as ``features``."""
    value = F.col("value")
    kind = F.coalesce(
        *(
            F.when(is_full_match(value, pattern), name)
            for name, pattern in VALUE_PATTERNS.items()
        )
    )
    values = with_pushdown_barrier(column_values(parsed_files)).filter(
        value.isNotNull()
    )
    values = with_pushdown_barrier(
        values.withColumns({"kind": kind, "length": F.length(value)}).drop("value")
    )
    frequencies = [
        F.sqrt(F.count_if(F.col("kind") == name) / F.count("*"))
        for name in VALUE_PATTERNS
    ]
    length_stats = [F.log(agg_func("length")) for agg_func in (F.min, F.avg, F.max)]
    return values.groupBy("file_id", "column_no", "column_name").agg(
        F.array(*frequencies, *length_stats).alias("features")
    )


@dataclass(frozen=True)
class RoleModel:
    scores: dict[str, Linear]

    @classmethod
    def fit(cls, train_df: DataFrame) -> RoleModel:
        return cls(
            fit_classifier(
                train_df.withColumns({"label": F.col("known_role"), "weight": F.lit(1)})
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> RoleModel:
        params_by_role = load_model(spark, output_dir)["parameters"]["scores"]
        return cls({role: Linear(**params) for role, params in params_by_role.items()})

    def predicted_role(self) -> Column:
        """Return the highest-scoring role for a row of ``column_features``."""
        scored = [
            named_struct(score=model.apply(F.col("features")), role=role)
            for role, model in self.scores.items()
        ]
        return (
            F.array_max(F.array(*scored))["role"] if scored else F.lit("other")
        ).alias("predicted_role")


def predict_column_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the role of every non-empty column in the input CSV files, training on those with known headers.

    The holdout split is by file, so the metrics reflect performance on unseen files.
    """
    output_dir = output_dir or new_workspace_path(spark, "role-model")
    column_name = F.lower("column_name")
    known_role = F.coalesce(
        *(
            F.when(column_name.isin(*names), role)
            for role, names in NAMES_BY_ROLE.items()
        )
    )
    features_df = column_features(load_csv_files(spark, data_dir)).withColumn(
        "known_role", known_role
    )
    features_df = materialize(
        features_df.select("*", data_split("known_role", held_out("file_id")))
    )
    if retrain:
        _train(features_df, output_dir)
    model = RoleModel.load(spark, output_dir)
    return features_df.select(
        "file_id", "column_no", "known_role", "data_split", model.predicted_role()
    )


def _train(features_df: DataFrame, output_dir: str) -> None:
    model = RoleModel.fit(features_df.filter(in_split("train")))
    is_correct = (model.predicted_role() == F.col("known_role")).cast("int")
    metrics_df = features_df.filter(in_split("test")).agg(
        F.count("*").alias("columns"), F.avg(is_correct).alias("accuracy")
    )
    save_model(
        features_df.sparkSession, output_dir, asdict(model), metrics_df.first().asDict()
    )
