"""Shared workspace for intermediate tables and for outputs with no explicit path."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from filmweld.errors import ConfigurationError
from filmweld.sources import filesystem
from filmweld.sources.tables import write_table

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmweld-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, namespaced by application ID to allow per-application retention."""
    return f"{get_shared_folder(spark)}/filmweld/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, cleaned up by the enclosing ``temporary_steps``, if any."""
    path = new_workspace_path(spark, "step")
    if stack := _cleanup_stack.get():
        stack.callback(filesystem.remove_folder, spark, path)
    return path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table with the given ``options`` and read it back.

    The table survives executor loss, truncates the lineage, enables column pruning downstream, and
    gives the optimizer an accurate size for choosing broadcast joins.
    """
    path = new_temp_path(rows.sparkSession)
    materialized = write_table(rows, path, **options)
    if _cleanup_stack.get() is None:
        filesystem.remove_at_exit(rows.sparkSession, path)
    return materialized


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the tables created by ``materialize`` when the block or decorated job exits, even on failure.

    DataFrames used afterwards must read from an output table, not from these temporary tables. Tables
    created outside such a block are kept until the application exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
