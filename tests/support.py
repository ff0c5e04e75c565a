"""Build small tables, query them with DuckDB and compare rows."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.sources import tables
from filmweld.sql import with_typed_views, load_statements

RAW_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.RawTable)
}
STATEMENTS = load_statements()

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(rows, schema):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def add_file(data_dir, table_name, rows):
    """Add a Parquet file to a raw table atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(create_arrow_table(rows, RAW_TABLES[table_name].schema), temp_path)
    temp_path.rename(part_path)


def write_tables(data_dir, files=1, **rows):
    """Write all raw tables and return the directory. Tables not given in ``rows`` are written empty."""
    for table_name in RAW_TABLES:
        for file_index in range(files):
            add_file(data_dir, table_name, rows.get(table_name, [])[file_index::files])
    return str(data_dir)


def _run_query(data_dir, statement):
    connection = duckdb.connect()
    for table_name in RAW_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    result = connection.sql(statement)
    spark_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in result.types
    ]
    return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir, statement):
    """Run a SQL statement against the raw tables and their typed views, and return the rows."""
    return _run_query(data_dir, with_typed_views(statement))[1]


def assert_matches_sql(result_df, data_dir, statement):
    expected_dtypes, expected_rows = _run_query(data_dir, statement)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _collect_rows(rows):
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def executed_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(rows):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def list_data_files(directory):
    """Return the sorted entry names in a directory, excluding Hadoop checksums and the _SUCCESS marker."""
    return sorted(
        path.name
        for path in Path(directory).iterdir()
        if path.suffix != ".crc" and path.name != "_SUCCESS"
    )


@contextmanager
def stopped_at(owner, step, call=1):
    """Simulate a crash by patching ``step`` on ``owner`` to raise on call number ``call``; expect the block to fail."""
    original = getattr(owner, step)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, step, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def levenshtein(a, b):
    distances = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, distances[0] = distances[0], i
        for j, y in enumerate(b, 1):
            diagonal, distances[j] = distances[j], min(
                distances[j] + 1, distances[j - 1] + 1, diagonal + (x != y)
            )
    return distances[-1]


def reference_em_match_probabilities(pattern_counts):
    """Run expectation-maximisation in plain Python; return each agreement pattern, its count and match probability."""
    match_prior, m_probs, u_probs = 0.5, [0.9] * 3, [0.1] * 3

    def posterior(flags):
        match, non_match = (
            prior
            * math.prod(prob if flag else 1 - prob for flag, prob in zip(flags, probs))
            for prior, probs in ((match_prior, m_probs), (1 - match_prior, u_probs))
        )
        return match / (match + non_match)

    for _ in range(20):
        matches = {
            flags: count * posterior(flags) for flags, count in pattern_counts.items()
        }
        non_matches = {
            flags: count - matches[flags] for flags, count in pattern_counts.items()
        }
        match_prior = (sum(matches.values()) + 1) / (sum(pattern_counts.values()) + 2)
        m_probs, u_probs = (
            [
                (sum(weights[flags] for flags in weights if flags[n]) + 1)
                / (sum(weights.values()) + 2)
                for n in range(3)
            ]
            for weights in (matches, non_matches)
        )
    return [
        (*flags, count, posterior(flags)) for flags, count in pattern_counts.items()
    ]
