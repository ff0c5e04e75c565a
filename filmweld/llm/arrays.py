"""Vectorised NumPy and Arrow helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROW_OVERHEAD = 32


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, so that each batch holds about ``target_size`` bytes or list items of ``column``.

    An oversized row is never split; it becomes the last row of its batch.
    """
    buffered, remaining = [], target_size
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), int(np.searchsorted(offsets, offsets[start] + remaining))
            )
            buffered.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield _concat_batches(buffered)
                buffered, remaining = [], target_size
    if buffered:
        yield _concat_batches(buffered)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Replace or append columns. All columns of the result are nullable, so that such batches share a schema."""
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings or binaries, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array of any numeric dtype at ``offsets`` into binary values."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def flatten_struct_lists(
    values: pa.ListArray,
) -> tuple[pa.StructArray, Iterator[slice]]:
    """Flatten non-null lists of structs into one struct array and a slice for each list."""
    offsets = lengths_to_offsets(values.value_lengths().to_numpy()).tolist()
    return values.flatten(), map(slice, offsets, offsets[1:])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into lists."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def gather_lists(
    lookup: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists of ``lookup`` at ``indices``, and concatenate those between consecutive ``offsets``."""
    gathered = lookup.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive ``offsets``. The last offset must equal ``len(values)``."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine arrays of hashes element-wise. The result depends on argument order."""
    combined = hashes[0]
    for next_hashes in hashes[1:]:
        combined = combined * _GOLDEN_GAMMA + next_hashes
    return mix64(combined)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in ``texts``, in order, and the offsets of each text's words.

    Words are separated by ASCII whitespace: the space character and codes 9 to 13.
    """
    data, offsets = flatten_bytes(texts)
    # Insert a space before each text and after the last, plus padding to keep eight-byte reads in bounds.
    padded = np.insert(data, np.concatenate([offsets, np.full(8, len(data))]), 32)
    is_whitespace = (padded == 32) | (padded - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, block_counts)
    block_offsets = 8 * segment_positions(block_counts) + 8
    tail_blocks = (
        uint64_view[starts[word_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    hashes[long_words] = combine_hashes(
        hashes[long_words],
        segment_sums(
            mix64(tail_blocks + block_offsets.view(np.uint64) * _GOLDEN_GAMMA),
            lengths_to_offsets(block_counts),
        ),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
