"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.operators.delivered_files import data_records, parse_files
from filmweld.sources.batch_log import BatchLog
from filmweld.sources.discovery import is_csv
from filmweld.sources.tables import INPUT_FILES
from filmweld.sources.workspace import new_workspace_path
from filmweld.streaming.feed import CATCH_UP, Pace, cached, read_feed, run_feed

LANDING_TABLES = {
    "records": "file_id bigint, record_no bigint, field_count int, field_values array<string>, ragged boolean",
    "manifest": (
        "file_id bigint, folder_id bigint, size_bytes bigint, status string, records bigint, ragged_records bigint, "
        "file_path string, header array<string>, problem string"
    ),
}


def stream_land_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest each delivered CSV into ``records`` exactly once and log every file in ``manifest``.

    Returns the manifest. A file's ``status`` is ``ignored`` (not a CSV), ``unreadable``,
    ``empty`` or ``landed``. A record is ragged if its field count differs from the header's.

    Both tables are committed atomically, so a reader never sees records without their manifest row.
    """
    output_dir = output_dir or new_workspace_path(spark, "files-feed")
    batch_log = BatchLog(spark, output_dir, LANDING_TABLES)
    status = (
        F.when(~is_csv(), "ignored")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("landed")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition across all cores: a batch is often one row group, and parsing costs far more than the shuffle.
        with cached(
            parse_files(
                batch_df.repartition(spark.sparkContext.defaultParallelism, "file_id")
            )
        ) as files:
            records = data_records(files).withColumn(
                "ragged", F.col("field_count") != F.array_size("field_values")
            )
            record_counts = (
                batch_log.write("records", batch_id, records)
                .groupBy("file_id")
                .agg(
                    F.count("*").alias("records"),
                    F.count_if("ragged").alias("ragged_records"),
                )
            )
            manifest = (
                files.withColumn("status", status)
                .drop("records")
                .join(record_counts, "file_id", "left")
            )
            batch_log.write(
                "manifest", batch_id, manifest.fillna(0, ["records", "ragged_records"])
            )
        batch_log.commit(batch_id)

    run_feed(
        read_feed(spark, INPUT_FILES, data_dir, pace),
        process_batch,
        batch_log.is_committed,
        output_dir,
        pace,
    )
    return batch_log.read("manifest").drop("file_path", "header", "problem")
