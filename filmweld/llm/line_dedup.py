"""Deduplicate lines across documents, removing those that appear in an earlier document.

Lines are sorted by 128-bit hash, then by document and position, without shuffling their text. A
streaming scan then sees each line's first occurrence before its duplicates, however many there are.
The result is a compact bitmap per document, which can be stored and applied to the texts later.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from filmweld.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_key_and_text,
    map_batches,
    with_join_key,
)
from filmweld.llm.groups import first_value_by_key
from filmweld.sources.workspace import materialize

MIN_LINE_LENGTH = 10

_HASH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_lines bigint, line_no bigint, high bigint, low bigint"
)
_MAX_ID = 2**63 - 1


def build_keep_bitmaps(
    docs: DataFrame, *, shortest_line: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Return the key, ``n_lines`` and ``keep_bitmap`` for each document that has lines to drop.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    ASCII letters. A line with at least ``shortest_line`` code points after normalisation is kept only
    in the document with the smallest ``doc_id``, which retains all its occurrences. Each bitmap has one
    bit per line, set if the line is kept, and is DEFLATE-compressed; decode it with ``unpack_bitmap``.

    A null or empty text counts as one empty line. Texts and lines are never truncated. Rows that share
    a ``doc_id`` are not deduplicated against each other, and null IDs sort last. Duplicate rows share
    one bitmap. Other columns are ignored, and empty input produces empty output.
    """
    line_hashes = materialize(
        map_batches(
            select_key_and_text(docs),
            _hash_lines,
            _HASH_SCHEMA,
            shortest_line=shortest_line,
        )
    )
    line_hashes = line_hashes.withColumn("holder", F.coalesce("doc_id", F.lit(_MAX_ID)))
    output_cols = [*DOC_KEY, "n_lines", "line_no"]
    duplicates = first_value_by_key(
        line_hashes,
        ["high", "low"],
        ["holder", "line_no"],
        F.col("holder"),
        output_cols,
        others_only=True,
    )
    dropped_by_doc = duplicates.groupBy(*DOC_KEY, "n_lines").agg(
        F.collect_set("line_no").alias("dropped")
    )
    return materialize(
        map_batches(
            dropped_by_doc,
            _to_bitmaps,
            f"{DOC_KEY_SCHEMA}, n_lines bigint, keep_bitmap binary",
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` of the kept lines for each row of ``docs``."""
    joined = with_join_key(
        select_key_and_text(docs).withColumn("id", F.col("doc_id"))
    ).join(with_join_key(bitmaps), "key", "left")
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    return map_batches(joined.select("id", "text", "keep_bitmap"), _drop_lines, schema)


def pack_bitmap(keep_mask: np.ndarray) -> bytes:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS, memLevel=1)
    return compressor.compress(np.packbits(keep_mask)) + compressor.flush()


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress a bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(packed, count=n_lines).view(bool)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], shortest_line: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        offsets = lines.offsets.to_numpy().astype(np.int64)
        trimmed = pc.ascii_trim_whitespace(lines.values)
        eligible_idx = np.flatnonzero(
            pc.utf8_length(trimmed).to_numpy() >= shortest_line
        )
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                trimmed.cast(pa.large_binary()).take(eligible_idx).to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        row_idx = np.searchsorted(offsets, eligible_idx, side="right") - 1
        position_cols = {
            "n_lines": np.diff(offsets)[row_idx],
            "line_no": eligible_idx - offsets[row_idx],
        }
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOC_KEY},
                **position_cols,
                "high": high,
                "low": low,
            }
        )


def _to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped, offsets = flatten_lists(batch["dropped"])
        bitmaps = []
        for n_lines, dropped_idx in zip(
            batch["n_lines"].to_pylist(), np.split(dropped, offsets[1:-1])
        ):
            keep_mask = np.ones(n_lines, bool)
            keep_mask[dropped_idx] = False
            bitmaps.append(pack_bitmap(keep_mask))
        yield batch.drop_columns("dropped").append_column(
            "keep_bitmap", pa.array(bitmaps, pa.binary())
        )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        offsets = lines.offsets.to_numpy().astype(np.int64)
        keep_mask = np.ones(offsets[-1], bool)
        for bitmap, start, end in zip(
            batch["keep_bitmap"].to_pylist(), offsets, offsets[1:]
        ):
            if bitmap is not None:
                keep_mask[start:end] = unpack_bitmap(bitmap, end - start)
        kept_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["id"],
                "n_lines": np.diff(offsets),
                "n_dropped": np.diff(offsets - kept_offsets),
                "text": pc.binary_join(
                    to_list_array(lines.values.filter(keep_mask), kept_offsets), "\n"
                ),
            }
        )
