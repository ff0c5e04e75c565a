"""Row numbers, running totals and exact medians within groups of any size.

A window function sorts each group in a single task. Here the rows are range-partitioned by group and
sort key instead, so a large group is distributed across many tasks. Each task processes its own segment
(the rows of one group in one partition), and the few per-segment totals supply the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmweld.sources.workspace import materialize

# Maximum group size that a window function can comfortably process in a single task.
WINDOW_ROWS = 100_000

_SEGMENT_KEY = ["_range", "_group"]


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``row_no``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).alias("row_no"), *df.columns
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``row_no``, starting at 1 within each group. Tied rows get consecutive numbers.

    Set ``few_groups`` only if the number of groups does not grow with the data. The offsets, about
    one per partition, are then broadcast, and the rows are shuffled only once.
    """
    # The source partition ID is the last sort key, so even a large run of ties can be split across partitions.
    sort_keys = [*group_cols, *order_by, "_origin"]
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = materialize(
        _with_segment_key(partitioned_df, group_cols).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    segments = indexed_df.groupBy(*_SEGMENT_KEY).agg(
        F.count("*").alias("_weight"), F.min("_place").alias("_first")
    )
    offsets = segments.select(
        *_SEGMENT_KEY,
        (_preceding_segment_weight() - F.col("_first") + 1).alias("_shift"),
    )
    joined_df = indexed_df.join(
        F.broadcast(offsets) if few_groups else offsets, _SEGMENT_KEY
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_no")
    )


def with_running_total(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    *,
    distinct_values: float = math.inf,
) -> DataFrame:
    """Add the cumulative weight of the group's smaller values as ``below`` and its total weight as ``group_total``.

    ``counts`` has one row per group and value. If the caller passes a small ``distinct_values``,
    no group can be large, so a plain window function is used.
    """

    def window_totals(*partition_cols: str) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(value_col)
        running_total, total_weight = (
            F.sum(weight_col).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (Window.currentRow, Window.unboundedFollowing)
        )
        return running_total - F.col(weight_col), total_weight

    if distinct_values <= WINDOW_ROWS:
        preceding_weight, total_weight = window_totals(*group_cols)
        return counts.withColumns(
            {"below": preceding_weight, "group_total": total_weight}
        )

    partitioned_df = materialize(
        _with_segment_key(counts.repartitionByRange(*group_cols, value_col), group_cols)
    )
    # Only groups that cross a partition boundary need offsets, so there are at most two per partition.
    boundary_offsets = (
        partitioned_df.groupBy(*_SEGMENT_KEY)
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn("_before", _preceding_segment_weight())
        .withColumn("_whole", F.sum("_weight").over(Window.partitionBy("_group")))
        .filter(F.col("_whole") > F.col("_weight"))
    )
    preceding_weight, total_weight = window_totals(*_SEGMENT_KEY)
    return partitioned_df.join(
        F.broadcast(boundary_offsets), _SEGMENT_KEY, "left"
    ).select(
        *counts.columns,
        (F.coalesce("_before", F.lit(0)) + preceding_weight).alias("below"),
        F.coalesce("_whole", total_weight).alias("group_total"),
    )


def lower_median(value_col: str, weight_col: str) -> Column:
    """Aggregate ``with_running_total`` output to the median, taking the lower of two middle values."""
    return F.min(
        F.when(
            2 * (F.col("below") + F.col(weight_col)) >= F.col("group_total"),
            F.col(value_col),
        )
    )


def median(value_col: str, weight_col: str) -> Column:
    """Aggregate ``with_running_total`` output to the median, taking the mean of two middle values."""
    upper_median = F.max(
        F.when(2 * F.col("below") <= F.col("group_total"), F.col(value_col))
    )
    return (lower_median(value_col, weight_col) + upper_median) / 2


def mean_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``rank`` of each distinct value within its group, using the average rank for ties."""
    counts = with_running_total(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col, "count"
    )
    return counts.select(
        *group_cols,
        value_col,
        (F.col("below") + (F.col("count") + 1) / 2).alias("rank"),
    )


def _with_segment_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            "_range": F.spark_partition_id(),
            "_group": F.struct(*group_cols) if group_cols else F.lit(0),
        }
    )


def _preceding_segment_weight() -> Column:
    return F.sum("_weight").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("_weight")
