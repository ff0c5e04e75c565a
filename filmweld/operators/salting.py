"""An equi-join that mitigates data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.operators.rows import with_pushdown_barrier
from filmweld.session import estimate_parallelism

HOT_KEY_ROWS = 20_000
MAX_SALTED_KEYS = 100
_MIN_HOT_KEY_SAMPLE_ROWS = 100


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    hot: Sequence[int] | None = None,
    hot_partners: Sequence[int] = (),
) -> DataFrame:
    """Return the result of ``rows.join(partners, on, how)``, salting join keys that are skewed in ``rows``.

    Adaptive query execution (AQE) does not split a join that follows or feeds an aggregation on the
    same key, which is the usual case here. Instead, hot keys are detected by sampling, their rows are
    salted, and only the matching ``partners`` rows are replicated for every salt. Any other key holds
    under 1% of the rows, and since both sides are now reshuffled, AQE can split those. Sampling affects
    only the partitioning, never the result.

    Sampling reads ``rows`` a second time. If it is not a scan or a materialized table, pass one with
    the same keys as ``sample_from``. Joins on the same keys can share one sample by passing the result
    of ``find_hot_keys`` as ``hot``. ``how`` must be an inner or left join type; an inner join can also
    salt the keys that are skewed in ``partners``, passed as ``hot_partners``.
    """
    if how not in (
        ("inner",) if hot_partners else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"This salted join cannot be of type {how}")
    if hot is None:
        hot = find_hot_keys(rows if sample_from is None else sample_from, on)
    hot_partners = [key_hash for key_hash in hot_partners if key_hash not in hot]
    rows = with_pushdown_barrier(rows, *on)
    if not hot and not hot_partners:
        return rows.join(partners, list(on), how)

    partners = partners.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )
    left = _with_salt(rows, on, hot, hot_partners)
    right = _with_salt(partners, on, hot_partners, hot)
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the hot join keys in ``rows``, estimated from a sample."""
    sample_fraction = min(1.0, _MIN_HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS)
    # Unlike sample(), a filter is pushed below the projection, so keys are computed only for sampled rows.
    counts = (
        rows.filter(F.rand(0) < sample_fraction)
        .groupBy(F.xxhash64(*on).alias("fingerprint"))
        .count()
    )
    return _top_key_hashes(counts, HOT_KEY_ROWS * sample_fraction)


def find_hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], least: int | None = None
) -> list[int]:
    """Like ``find_hot_keys``, but use each key's exact ``count``. ``least`` overrides the minimum row count."""
    return _top_key_hashes(
        counts.select(F.xxhash64(*on).alias("fingerprint"), "count"),
        least or HOT_KEY_ROWS,
    )


def _top_key_hashes(counts: DataFrame, least: float) -> list[int]:
    hot_key_counts = counts.filter(F.col("count") >= least).orderBy(F.desc("count"))
    return [row.fingerprint for row in hot_key_counts.take(MAX_SALTED_KEYS)]


def _with_salt(
    rows: DataFrame,
    on: Sequence[str],
    salted_keys: Sequence[int],
    replicated_keys: Sequence[int],
) -> DataFrame:
    num_salts = 4 * estimate_parallelism(rows.sparkSession)
    key_hash = F.xxhash64(*on)
    # The partition ID spreads exact duplicates and, unlike a random number, is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    rows = rows.withColumn(
        "_salt",
        (
            F.when(key_hash.isin(*salted_keys), salt).otherwise(0)
            if salted_keys
            else F.lit(0)
        ),
    )
    if not replicated_keys:
        return rows
    max_salt = F.when(key_hash.isin(*replicated_keys), num_salts - 1).otherwise(
        F.col("_salt")
    )
    return rows.withColumn("_salt", F.explode(F.sequence("_salt", max_salt)))
