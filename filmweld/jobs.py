"""Registry of the jobs that can be run by name from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from filmweld.learning import (
    agreement,
    column_roles,
    film_figures,
    genres,
    matcher,
    search,
)
from filmweld.plans import (
    build,
    catalog_audit,
    cleaned_tables,
    clusters,
    column_types,
    dashboard,
    deliveries,
    estimates,
    export_audit,
    export_repair,
    film_master,
    fuzzy_matches,
    genre_names,
    genre_statistics,
    history,
    key_matches,
    maintenance,
    match_audit,
    match_quality,
    profiling,
    report_tables,
    returns,
    saved_views,
)
from filmweld.streaming import deliveries as file_feed
from filmweld.streaming import edits, ratings

# A job takes a SparkSession and the raw data directory, followed by any job-specific parameters.
Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Building": (
        build.build_final_dataset,
        build.republish_with_new_floors,
        build.build_row_counts,
        cleaned_tables.clean_catalog,
        cleaned_tables.clean_ratings,
        cleaned_tables.export_csv_roundtrip,
        maintenance.upsert_catalog,
        maintenance.refresh_final_dataset,
        history.backfill_dataset_history,
        film_master.build_film_master,
        genre_names.normalize_genres,
    ),
    "Delivered folders": (
        deliveries.discover_sources,
        deliveries.parse_csv_files,
        deliveries.bind_column_roles,
        column_types.infer_column_types,
        column_types.column_type_drift,
        deliveries.land_source_files,
        deliveries.build_from_input_folders,
    ),
    "Dashboard and reports": (
        dashboard.dashboard_report,
        dashboard.build_then_report,
        dashboard.genre_list,
        cleaned_tables.reload_published,
        saved_views.filter_films,
        saved_views.filter_films_by_word,
        saved_views.report_kpis,
        saved_views.report_histograms,
        saved_views.report_previews,
        saved_views.report_top_revenue,
        report_tables.report_pages,
        report_tables.report_summary_table,
        genre_statistics.genre_decade_rollup,
        genre_statistics.rating_revenue_correlation,
        returns.return_on_budget,
    ),
    "Matching": (
        key_matches.match_title_year,
        key_matches.match_mean_rating,
        key_matches.match_nearest_year,
        key_matches.match_folded_titles,
        key_matches.match_original_title,
        key_matches.match_one_to_one,
        fuzzy_matches.match_misspelled_titles,
        fuzzy_matches.match_by_synopsis,
        fuzzy_matches.approx_similar_titles,
        clusters.film_identity_clusters,
        clusters.title_spelling_clusters,
    ),
    "Audits of the match": (
        match_audit.catalog_row_outcomes,
        match_audit.unmatched_rated_films,
        match_audit.match_coverage_by_year,
        match_audit.join_fanout_by_key,
        match_audit.title_only_match_risk,
        match_audit.remakes_lost_to_dedupe,
        match_audit.floor_sensitivity,
        match_quality.survivor_spread,
        match_quality.key_rule_accuracy,
    ),
    "Audits of the data": (
        profiling.source_column_profile,
        profiling.value_format_census,
        catalog_audit.title_key_collisions,
        catalog_audit.export_title_collisions,
        catalog_audit.consolidate_film_ids,
        catalog_audit.financial_outliers,
        export_audit.validate_published,
        export_audit.published_diff,
        export_repair.repair_shifted_export_rows,
    ),
    "Estimates": (
        estimates.approx_distinct_titles,
        estimates.approx_money_quantiles,
        estimates.approx_hot_keys,
        estimates.approx_match_size,
    ),
    "Streams": (
        ratings.stream_clean_ratings,
        ratings.stream_final_dataset,
        ratings.stream_latest_rating,
        ratings.stream_daily_feed_quality,
        edits.stream_match_changes,
        edits.stream_genre_totals,
        file_feed.stream_land_files,
    ),
    "Models": (
        agreement.unsupervised_match_weights,
        matcher.learned_match_scores,
        search.build_with_learned_matches,
        search.match_review_queue,
        film_figures.predict_missing_ratings,
        film_figures.impute_missing_revenue,
        genres.predict_missing_genres,
        column_roles.predict_column_roles,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
