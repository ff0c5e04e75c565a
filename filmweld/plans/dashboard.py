"""Compute the dashboard panels for given view settings. Only the final panel results leave the cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.genres import has_genre, split_genres
from filmweld.functions.values import MAX_RATING, MIN_RATING
from filmweld.operators.cleaning import DATASET_COLUMNS, NUMERIC_COLUMNS, parse_dataset
from filmweld.operators.film_filters import (
    EXACT_GENRE,
    WHOLE_WORDS,
    has_selected_genre,
    rating_within,
)
from filmweld.operators.ranking import top_n_rows, with_row_number
from filmweld.operators.rows import (
    with_pushdown_barrier,
    named_struct,
    union_by_name,
    total,
)
from filmweld.operators.summary import summary_metrics, build_summary
from filmweld.plans.build import publish_tables
from filmweld.sources.csv_files import read_source
from filmweld.sources.roles import Role, bind_roles
from filmweld.sources.tables import PUBLISHED_FILMS
from filmweld.sources.workspace import new_workspace_path, materialize

PREVIEW_FILMS = 200
TOP_REVENUE_FILMS = 10
METRICS = (
    "total_films",
    "min_rating",
    "max_rating",
    "shown_films",
    "mean_rating",
    "mean_revenue",
)


@dataclass(frozen=True)
class ViewSettings:
    """Dashboard filter and sort settings. The defaults define the initial view.

    ``genres=None`` selects every genre in the dataset, which excludes films without a genre; an empty
    selection disables the genre filter. With ``whole_words``, ``Fiction`` also matches ``Science Fiction``.
    """

    min_rating: float | None = None
    max_rating: float | None = None
    genres: Sequence[str] | None = None
    whole_words: bool = False
    sort_by: str = "letterboxd_rating"
    ascending: bool = False

    def __post_init__(self) -> None:
        if self.sort_by not in NUMERIC_COLUMNS:
            raise ValueError(
                f"sort_by must be one of {', '.join(NUMERIC_COLUMNS)}, not {self.sort_by}"
            )


DEFAULT_VIEW = ViewSettings()


class Dashboard:
    """Dashboard panels for a dataset. Metrics, genres and the histogram share a single scan.

    Missing columns are treated as null, except that the rating filter is skipped if there is no rating column.
    """

    def __init__(
        self, dataset: DataFrame, settings: ViewSettings = DEFAULT_VIEW
    ) -> None:
        source = bind_roles(dataset, {name: Role((name,)) for name in DATASET_COLUMNS})
        self._has_ratings = source.has("letterboxd_rating")
        self._films = parse_dataset(source.rows)
        self._summary = materialize(build_summary(self._films))
        self._shown = self._passes(settings)
        sort_col = F.col(settings.sort_by)
        self._order = [
            (
                sort_col.asc_nulls_last()
                if settings.ascending
                else sort_col.desc_nulls_last()
            ),
            F.asc_nulls_last("title"),
            F.desc_nulls_last("revenue"),
            *map(F.asc_nulls_last, ("letterboxd_rating", "genres", "budget")),
        ]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        dataset_path: str,
        settings: ViewSettings = DEFAULT_VIEW,
    ) -> Dashboard:
        """Load a CSV or Parquet dataset. Raises an error if it is missing or partially written."""
        return cls(read_source(spark, dataset_path), settings)

    def _passes(self, settings: ViewSettings) -> Column:
        if settings.genres is None:
            has_any_genre = has_genre(F.col("genres"))
            genre_filter = (
                F.lit(True)
                if self._summary.filter(has_any_genre).isEmpty()
                else has_any_genre
            )
        else:
            genre_filter = has_selected_genre(
                settings.genres, WHOLE_WORDS if settings.whole_words else EXACT_GENRE
            )
        rating_filter = rating_within(
            F.lit(settings.min_rating), F.lit(settings.max_rating)
        )
        return rating_filter & genre_filter if self._has_ratings else genre_filter

    def figures(self) -> DataFrame:
        """Return one row with the dataset's film count and rating range, and the metrics of the filtered films."""
        rating = F.col("letterboxd_rating")
        return self._summary.agg(
            total("films").alias("total_films"),
            (F.min(rating) if self._has_ratings else F.lit(MIN_RATING)).alias(
                "min_rating"
            ),
            (F.max(rating) if self._has_ratings else F.lit(MAX_RATING)).alias(
                "max_rating"
            ),
            *summary_metrics(self._shown),
            F.max(F.when(self._shown, F.col("top_revenue"))).alias("top_revenue"),
        )

    def genres(self) -> DataFrame:
        """Return all distinct genres, regardless of the view settings."""
        return self._summary.select(
            F.explode(split_genres(F.col("genres"))).alias("genre")
        ).distinct()

    def histogram(self) -> DataFrame:
        return (
            self._summary.filter(self._shown)
            .groupBy("letterboxd_rating")
            .agg(F.sum("films").alias("films"))
            .dropna()
        )

    def shown_films(self) -> DataFrame:
        return with_pushdown_barrier(self._films).filter(self._shown)

    def preview(self) -> DataFrame:
        return top_n_rows(self.shown_films(), self._order, PREVIEW_FILMS)

    def top_revenue(self) -> DataFrame:
        films_with_revenue = self.shown_films().filter(F.col("revenue").isNotNull())
        top_films = top_n_rows(
            films_with_revenue, [F.desc("revenue"), *self._order], TOP_REVENUE_FILMS
        )
        return top_films.select("row_no", "title", "revenue", "letterboxd_rating")

    def panels(self) -> DataFrame:
        """Return all panels as one long-format table, with their rows numbered in display order."""
        metrics = [
            named_struct(
                panel="metric",
                row_no=row_no,
                label=name,
                figure=F.col(name).cast("double"),
            )
            for row_no, name in enumerate(METRICS, 1)
        ]
        list_panels = [
            self.genres().select(
                F.lit("genre").alias("panel"), F.col("genre").alias("label")
            ),
            self.histogram()
            .withColumnRenamed("films", "figure")
            .withColumn("panel", F.lit("histogram")),
        ]
        film_panels = [
            df.withColumnsRenamed({"title": "label", "revenue": "figure"}).withColumn(
                "panel", F.lit(panel)
            )
            for panel, df in (
                ("preview", self.preview()),
                ("top_revenue", self.top_revenue()),
            )
        ]
        numbered_lists = with_row_number(
            union_by_name(list_panels),
            ["panel"],
            ["label", "letterboxd_rating"],
            few_groups=True,
        )
        panels = union_by_name(
            [
                self.figures().select(F.inline(F.array(*metrics))),
                numbered_lists,
                *film_panels,
            ]
        )
        return panels.select("panel", "row_no", "label", "letterboxd_rating", "figure")


def dashboard_report(
    spark: SparkSession, data_dir: str, settings: ViewSettings = DEFAULT_VIEW
) -> DataFrame:
    """Return all dashboard panels for the published dataset.

    The panels are ``metric``, ``genre``, ``histogram``, ``preview`` and ``top_revenue``. ``label``
    holds a metric name, genre or title, and ``figure`` holds a metric value, film count or
    revenue.
    """
    return Dashboard.open(
        spark, PUBLISHED_FILMS.locate(spark, data_dir), settings
    ).panels()


def compute_default_view_metrics(spark: SparkSession, export_path: str) -> DataFrame:
    """Compute the default view's metrics and the genre count, reading only the export."""
    dashboard = Dashboard.open(spark, export_path)
    genre_count = dashboard.genres().agg(F.count("*")).scalar().alias("genre_count")
    return dashboard.figures().select(
        *METRICS[:3], genre_count, *METRICS[3:], "top_revenue"
    )


def build_then_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and export the final dataset, then report the default view's metrics from the written files.

    The report comes from ``compute_default_view_metrics``, which can be rerun on the export without a rebuild.
    """
    build = publish_tables(
        spark, data_dir, output_dir or new_workspace_path(spark, "final")
    )
    return compute_default_view_metrics(spark, build.export_path)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's genres in sorted order, with the film count for each.

    Genres are case-sensitive and sort by code point, so misspellings are listed alongside the correct spellings.
    """
    raw_genre_counts = PUBLISHED_FILMS.read(spark, data_dir).groupBy("genres").count()
    genres = raw_genre_counts.select(
        F.explode(split_genres(F.col("genres"))).alias("genre"), "count"
    )
    genre_counts = genres.groupBy("genre").agg(F.sum("count").alias("films"))
    return with_row_number(genre_counts, [], ["genre"], few_groups=True).select(
        "genre", "row_no", "films"
    )
