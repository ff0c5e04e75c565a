"""DataFrame and column helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so that downstream filters do not recompute ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, and every
    join adds such a filter on its keys. For regex-derived columns that doubles the cost of a scan.
    A single-row generator prevents the inlining and stays within whole-stage codegen. It also
    disables column pruning for ``columns``, which defaults to all columns.
    """
    barrier_cols = columns or df.columns
    other_cols = [name for name in df.columns if name not in barrier_cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*barrier_cols)))).select(
        *df.columns
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], *aggs: Column
) -> DataFrame:
    """Return each group's first row by ascending ``order_by``, nulls last, with any additional ``aggs``.

    Rows are partially aggregated before the shuffle, so large groups do not cause skew.
    """
    payload = F.struct(*(name for name in df.columns if name not in group_cols))
    sort_key = F.struct(
        *(field for expr in order_by for field in (expr.isNull(), expr))
    )
    first_rows = df.groupBy(*group_cols).agg(
        F.min_by(payload, sort_key).alias("_first"), *aggs
    )
    return first_rows.select(
        *("_first.*" if name == "_first" else name for name in first_rows.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named_struct(**fields: Column | object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col`` in a group; ties go to the smallest value."""
    return F.min(
        F.when(
            F.col(value_col).isNotNull(),
            named_struct(rank=-F.col(count_col), value=F.col(value_col)),
        )
    )["value"]
