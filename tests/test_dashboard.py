"""Tests for dashboard view settings and the stored report tables."""

import pytest

from filmweld.errors import MissingSourceError
from filmweld.plans.dashboard import Dashboard, ViewSettings, dashboard_report
from filmweld.plans.report_tables import fetch_page, report_pages
from filmweld.plans.saved_views import report_previews
from filmweld.sources.tables import PUBLISHED_FILMS
from tests.support import assert_same_rows, executed_plan, create_df

FILMS = [
    ("A", "Science Fiction", "4.5", "1000", "300"),
    ("B", "Fiction, Drama", "3", "N/A", "100"),
    ("C", None, "3.0", "3000", "900"),
    ("D", "Drama", "3,5", "4000", "700"),
    ("E", "Drama", "1", "2000", None),
]


@pytest.fixture
def films(spark):
    return create_df(spark, FILMS, PUBLISHED_FILMS.schema)


@pytest.mark.parametrize(
    ("settings", "titles"),
    [
        (ViewSettings(), "ABE"),
        (ViewSettings(genres=[]), "ABCE"),
        (ViewSettings(genres=[""]), ""),
        (ViewSettings(genres=["Fiction"]), "B"),
        (ViewSettings(genres=["Fiction"], whole_words=True), "AB"),
        (ViewSettings(min_rating=3, max_rating=3, genres=[]), "BC"),
        (ViewSettings(sort_by="budget", ascending=True), "AEB"),
        (ViewSettings(sort_by="budget"), "EAB"),
    ],
)
def test_view_settings_filter_and_sort_films(films, settings, titles):
    dashboard = Dashboard(films, settings)
    assert "".join(row.title for row in sorted(dashboard.preview().collect())) == titles
    assert dashboard.figures().first().shown_films == len(titles)


def test_default_view_panels(films):
    dashboard = Dashboard(films)
    assert_same_rows(dashboard.figures(), [(5, 1.0, 4.5, 3, 8.5 / 3, 200.0, 300.0)])
    assert_same_rows(
        dashboard.genres(), [("Drama",), ("Fiction",), ("Science Fiction",)]
    )
    assert_same_rows(dashboard.histogram(), [(1.0, 1), (3.0, 1), (4.5, 1)])
    assert_same_rows(
        dashboard.top_revenue(), [(1, "A", 300.0, 4.5), (2, "B", 100.0, 3.0)]
    )
    assert "TakeOrderedAndProject" in executed_plan(dashboard.preview())


def test_dataset_without_rating_or_genre_columns_is_not_filtered(films):
    assert_same_rows(
        Dashboard(films.select("title", "revenue")).figures(),
        [(5, 0.0, 5.0, 5, None, 500.0, 900.0)],
    )


def test_missing_source_and_invalid_sort_column_raise_errors(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="published_films"):
        dashboard_report(spark, str(tmp_path))
    with pytest.raises(ValueError, match="sort_by"):
        ViewSettings(sort_by="title")


def test_fetch_page_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, output_dir
):
    pages = report_pages(spark, awkward_dir, output_dir)
    page = fetch_page(spark, output_dir, "revenue", 2)
    assert [row.row_no for row in page.collect()] == list(range(201, 401))
    assert_same_rows(
        page, pages.filter("sort_by = 'revenue' AND page_no = 2").select(page.columns)
    )
    plan = executed_plan(page)
    assert (
        "PartitionFilters: [isnotnull(sort_by" in plan and "EqualTo(page_no,2)" in plan
    )


def test_preview_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan_lines = executed_plan(report_previews(spark, awkward_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
