"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks. All blocks are sorted, and each gets a content ID (``name``)
from the position of its first occurrence in that order. Adjacent pairs of IDs are then sorted and
assigned IDs in the same way, level by level, until each document has a single ID. IDs are based on
full value comparisons, so two documents end with the same level and ID if and only if their texts
are equal. Hashes are used only for partitioning and sorting.

The text is shuffled once. Each subsequent level has narrow rows, and half as many as the previous one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.llm.arrays import to_binary_array, flatten_bytes, segment_positions
from filmweld.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_kept_documents,
    select_key_and_text,
    map_batches,
)
from filmweld.llm.groups import first_value_by_key, with_group_representative
from filmweld.operators.rows import union_by_name
from filmweld.sources.workspace import materialize

BLOCK_BYTES = 4096

# A document is a sequence of ``width`` content IDs. Only the first carries its digest and input row count.
_POSITION_COLUMNS = (*DOC_KEY, "place", "width", "digest", "repeats")
_BLOCK_SCHEMA = f"{DOC_KEY_SCHEMA}, place bigint, width bigint, digest binary, repeats bigint, block binary"
_PADDING_ID = -1


def exact_duplicates(
    docs: DataFrame, *, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the key, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row of ``docs``.

    Among duplicate texts, the row with the largest ``doc_id`` is kept. ``ignore_case`` lowercases
    ASCII letters only. ``digest`` is the SHA-256 of the normalised text, for use outside this corpus;
    it is not used for grouping.

    Null texts are treated as empty, and empty texts are duplicates of each other. Texts are never
    truncated. A null ``doc_id`` sorts first. Duplicate rows are each counted and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    identities = document_identities(
        docs, ignore_case=ignore_case, block_bytes=block_bytes
    )
    key = F.struct(*DOC_KEY)
    return with_group_representative(identities, ["level", "name"], key, F.max).select(
        *DOC_KEY,
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        (key == F.col("leader")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, *, ignore_case: bool = True) -> DataFrame:
    """Return one row per ``exact_duplicates`` group, with all columns. Identical rows are deduplicated too."""
    return filter_kept_documents(
        docs, exact_duplicates(docs, ignore_case=ignore_case), once=True
    )


def document_identities(
    docs: DataFrame, *, ignore_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's key and ``digest``, plus the ``level`` and ``name`` that identify its text."""
    blocks = map_batches(
        select_key_and_text(docs),
        _split_into_blocks,
        _BLOCK_SCHEMA,
        ignore_case=ignore_case,
        block_bytes=block_bytes,
    )
    levels = [_assign_content_ids(blocks, "block")]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_content_ids(
                _adjacent_pairs(levels[-1].filter(F.col("width") > 1)), "left", "right"
            )
        )

    roots = union_by_name(
        df.filter(F.col("width") == 1).withColumn("level", F.lit(level))
        for level, df in enumerate(levels)
    )
    exploded = roots.withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
    return materialize(exploded.select(*DOC_KEY, "digest", "level", "name"))


def _assign_content_ids(df: DataFrame, *content_cols: str) -> DataFrame:
    hashed = df.withColumn("hash", F.xxhash64(*content_cols))
    row_id = F.monotonically_increasing_id()
    with_ids = first_value_by_key(
        hashed, ["hash", *content_cols], [*DOC_KEY, "place"], row_id, _POSITION_COLUMNS
    )
    return with_ids.withColumnRenamed("first", "name")


def _adjacent_pairs(content_ids: DataFrame) -> DataFrame:
    is_left = F.col("place") % 2 == 0
    parent_cols = F.shiftright("place", 1).alias("place"), F.shiftright(
        F.col("width") + 1, 1
    ).alias("width")
    return content_ids.groupBy(*DOC_KEY, *parent_cols).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(is_left, _PADDING_ID).otherwise(F.col("name"))).alias("right"),
        F.max("digest").alias("digest"),
        F.sum("repeats").alias("repeats"),
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], ignore_case: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(
            pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]
        )
        digests = pa.array(
            [
                hashlib.sha256(data[start:end]).digest()
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )
        block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
        row_idx, block_idx = np.repeat(
            np.arange(len(batch)), block_counts
        ), segment_positions(block_counts)
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOC_KEY},
                "place": block_idx,
                "width": block_counts[row_idx],
                "digest": digests.take(pa.array(row_idx, mask=block_idx > 0)),
                "repeats": (block_idx == 0).astype(np.int64),
                "block": to_binary_array(
                    data,
                    np.append(offsets[row_idx] + block_idx * block_bytes, len(data)),
                ),
            }
        )
