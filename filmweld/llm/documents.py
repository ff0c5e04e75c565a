"""Helpers to read a corpus, process its text in Python, and join the results back to its rows.

Operators that compare documents work on narrow rows, which identify a document by its *key*:
``doc_id`` and ``text_hash``, a hash of its text. The hash only distinguishes rows with null or
duplicate ids; no operator treats it as evidence that two documents are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmweld.session import estimate_parallelism
from filmweld.sources import filesystem
from filmweld.sources.tables import require_path

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, either a single file or a directory of files, from ``data_dir``."""
    return spark.read.parquet(
        require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, for a table whose rows are expensive to process.

    A single file may have only one row group, which one task would read, so it is repartitioned.
    """
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) != 1:
        return df
    size_bytes = filesystem.total_size(spark, f"{data_dir}/{name}.parquet")
    num_partitions = min(estimate_parallelism(spark), size_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def key_columns() -> list[Column]:
    return [doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select each row's key and text. Other columns are dropped to avoid name collisions with internal columns."""
    return docs.select(*key_columns(), text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str | StructType,
    **kwargs: object,
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to each partition.

    With long texts, Spark's default Arrow batch is tens of megabytes and is copied several times in both
    the JVM and the Python worker. A smaller limit is set on the session unless it already has one.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df.mapInArrow(partial(func, **kwargs), schema)


def with_join_key(decisions: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Replace the document key columns and ``extra_cols`` with a single join column, ``key``."""
    return decisions.withColumn(
        "key", _build_join_key(*map(F.col, [*DOC_KEY, *extra_cols]))
    ).drop(*DOC_KEY, *extra_cols)


def rows_by_key(
    docs: DataFrame, extra_cols: Sequence[Column] = (), *, once: bool = False
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with its join ``key``. If ``once``, deduplicate by key deterministically."""
    keyed = docs.select(
        _build_join_key(*key_columns(), *extra_cols).alias("key"),
        F.struct("*").alias("row"),
    )
    if not once:
        return keyed
    return keyed.groupBy("key").agg(
        F.min_by("row", F.col("row").dropFields("text").cast("string")).alias("row")
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, *, once: bool = False
) -> DataFrame:
    """Drop the rows of ``docs`` whose key has ``kept`` set to false in ``decisions``, preserving all columns."""
    dropped_keys = with_join_key(decisions.filter(~F.col("kept")).select(*DOC_KEY))
    return (
        rows_by_key(docs, once=once)
        .join(dropped_keys, "key", "left_anti")
        .select("row.*")
    )


def _build_join_key(id_col: Column, text_hash: Column, *extra_cols: Column) -> Column:
    """Build a null-safe string join key.

    A struct would also work, but Spark casts it when the two sides of a join differ in nullability,
    which reshuffles text that was just grouped by that struct.
    """
    return F.concat_ws(
        ":",
        text_hash.cast("string"),
        F.nvl(id_col.cast("string"), F.lit("")),
        *extra_cols,
    )
