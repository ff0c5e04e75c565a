"""Skew-tolerant operations that add group-level values to each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmweld.llm.arrays import with_columns
from filmweld.llm.documents import map_batches
from filmweld.operators.components import connected_components
from filmweld.operators.salting import find_hot_keys_from_counts, salted_join
from filmweld.session import estimate_parallelism
from filmweld.sources.workspace import materialize


def with_group_representative(
    df: DataFrame,
    group_cols: Sequence[str],
    member: Column,
    agg_func: Callable[[Column], Column] = F.min,
) -> DataFrame:
    """Add ``leader``, the ``member`` that ``agg_func`` selects from each group, and ``group_size``.

    ``df`` should already be materialized. A row with a null in ``group_cols`` forms its own group.
    """
    group_stats = df.groupBy(*group_cols).agg(
        agg_func(member).alias("leader"), F.count("*").alias("count")
    )
    multi_row_groups = materialize(group_stats.filter(F.col("count") > 1))
    hot_keys = find_hot_keys_from_counts(
        multi_row_groups, group_cols, least=estimate_parallelism(df.sparkSession)
    )
    joined = salted_join(
        df,
        multi_row_groups.withColumnRenamed("count", "group_size"),
        group_cols,
        "left",
        hot=hot_keys,
    )
    return joined.withColumns(
        {
            "leader": F.coalesce("leader", member),
            "group_size": F.nvl("group_size", F.lit(1)),
        }
    )


def with_component_representative(
    df: DataFrame, edges: DataFrame, member: Column
) -> DataFrame:
    """Add ``leader``, the minimum ``member`` in the connected component of each row's ``node``."""
    with_component = salted_join(df, connected_components(edges), ["node"], "left")
    with_component = materialize(
        with_component.withColumn("component", F.coalesce("component", "node"))
    )
    return with_group_representative(with_component, ["component"], member)


def first_value_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_cols: Sequence[str],
    *,
    others_only: bool = False,
) -> DataFrame:
    """Return ``output_cols`` and ``first``, the first ``value`` for each row's key when ordered by ``order_cols``.

    ``key_cols`` must start with a 64-bit hash and contain no nulls. ``value`` must be a non-null bigint
    and is evaluated after sorting. ``others_only`` excludes rows whose own value equals ``first``.

    Rows are range-partitioned by hash and ``order_cols``, so a hot key spans as many partitions as it
    needs, and each task streams through its sorted partition. Only a run of equal keys at a partition
    boundary can have started in another partition. Tasks therefore also emit their boundary runs (two
    per partition unless hashes collide), which are broadcast to correct each partition's leading rows.
    """
    # The source partition ID splits up even large sets of identical rows and is stable across task retries.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        key_cols[0], *order_cols, "_origin"
    )
    key_aliases = [f"_key{i}" for i in range(len(key_cols))]
    sorted_df = partitioned.sortWithinPartitions(*key_cols, *order_cols).select(
        *(F.col(name).alias(alias) for name, alias in zip(key_cols, key_aliases)),
        *output_cols,
        value.alias("_value"),
        F.monotonically_increasing_id().alias("_run"),
    )
    schema = sorted_df.schema.toNullable().add("first", "long")
    scanned = materialize(
        map_batches(
            sorted_df,
            _scan_sorted_partition,
            schema,
            keys=key_aliases,
            others_only=others_only,
        )
    )

    is_boundary = F.col(key_aliases[0]).isNotNull()
    global_first = F.first("first").over(
        Window.partitionBy(*key_aliases).orderBy("_run")
    )
    boundary_runs = scanned.filter(is_boundary).select(
        "_run", global_first.alias("_earliest")
    )
    result = scanned.filter(~is_boundary).join(
        F.broadcast(boundary_runs), "_run", "left"
    )
    result = result.withColumn("first", F.coalesce("_earliest", "first"))
    return (
        result.filter(F.col("first") != F.col("_value")) if others_only else result
    ).select(*output_cols, "first")


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str], others_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's rows with null keys, then the first row of each boundary run with its keys."""
    boundary_rows = None
    for batch in batches:
        rows = (
            batch
            if boundary_rows is None
            else pa.concat_batches([boundary_rows, batch])
        )
        is_run_start = np.arange(len(rows)) == 0
        for name in keys:
            is_run_start[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        run_start_idx = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        hashes = rows[keys[0]].to_numpy()
        values = rows["_value"].to_numpy()
        has_first_hash = hashes == hashes[0]

        output_mask = np.arange(len(rows)) >= len(rows) - len(batch)
        if others_only:
            output_mask &= has_first_hash | (values != values[run_start_idx])
        null_keys = {name: pa.nulls(len(rows), rows[name].type) for name in keys}
        run_ids = pa.array(rows["_run"].to_numpy()[run_start_idx], mask=~has_first_hash)
        yield with_columns(
            rows, **null_keys, _run=run_ids, first=values[run_start_idx]
        ).filter(output_mask)
        boundary_rows = rows.filter(
            is_run_start & (has_first_hash | (hashes == hashes[-1]))
        )
    if boundary_rows is not None:
        yield with_columns(boundary_rows, first=boundary_rows["_value"])
