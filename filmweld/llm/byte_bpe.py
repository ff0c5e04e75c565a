"""Vectorised byte-level BPE that applies each merge to many words at once.

A standard encoder repeatedly scans each word for its best pair. Here the distinct words of a corpus
shard are stored in one linked list of tokens, and an inverted index maps each mergeable pair to its
positions. Merges are applied in rank order: each step applies one merge at all its positions and
looks up only the adjacent pairs again.

A shard is a bounded run of one partition's documents, so there is no shuffle, a frequent word costs
one entry per shard, and a failed task recomputes only its own work.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    rebatch,
    gather_lists,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from filmweld.llm.documents import doc_id, map_batches, valid_utf8_text

# The GPT-2 pre-tokenisation pattern, which splits text into words. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 8 * 1024 * 1024

_NO_TOKEN = -1
_POSITIONS_PER_BATCH = 1 << 18
_SEGMENTS_PER_BATCH = 4096


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and a merge table from token pairs to merged tokens.

    The ranks must come from BPE training: they cover every byte, and merging a token's own bytes in
    rank order produces that token. The tables take a few megabytes and are serialised with the tasks.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        merges = sorted(
            ((ranks[token[:split]] << 32) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_TOKEN)]
        ).T.copy()

    @classmethod
    def load(cls, ranks_file: str) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = [
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = (left.astype(np.int64) << 32) + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_TOKEN)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row of ``docs``, without special tokens.

    Each match of ``pattern`` is encoded independently; if two occurrences of a merge overlap, the
    leftmost is applied. Null or empty text has no ids. Text longer than ``shard_bytes`` is not split.
    Null and duplicate document ids pass through, other columns are ignored, and empty input gives empty output.
    """
    if regex.compile(pattern).groups:
        raise ValueError("The groups of a split pattern must be non-capturing")
    texts = docs.select(doc_id(), valid_utf8_text())
    schema = "doc_id bigint, ids array<int>"
    return map_batches(
        texts,
        _encode,
        schema,
        vocabulary=vocabulary,
        pattern=pattern,
        shard_bytes=shard_bytes,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row of ``encoded``.

    Null ``ids`` decode to empty bytes. If any id is null or out of vocabulary, ``decoded`` is null.
    """
    df = encoded.select(doc_id(), F.col("ids").cast("array<int>"))
    return map_batches(
        df,
        _decode,
        "doc_id bigint, ids array<int>, decoded binary",
        tokens=vocabulary.tokens,
    )


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return the token ids of each word."""
    data, offsets = flatten_bytes(words)
    # Insert a sentinel before each word and after the last to prevent merges across words.
    tokens = np.insert(vocabulary.byte_ids[data], offsets, _NO_TOKEN)
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    # The merge rank of the pair starting at each position, and an inverted index from rank to positions.
    pair_ranks = np.full(len(tokens), _NO_TOKEN, np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def enqueue_pairs(positions: np.ndarray) -> None:
        pair_ranks[positions] = ranks = vocabulary.merged(
            tokens[positions], tokens[next_pos[positions]]
        )
        packed = np.sort((ranks << 32 | positions)[ranks != _NO_TOKEN])
        if not len(packed):
            return
        ranks = packed >> 32
        positions = packed.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)])
        ):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[start:end])

    for batch_start in range(0, len(tokens) - 1, _POSITIONS_PER_BATCH):
        enqueue_pairs(
            np.arange(
                batch_start, min(batch_start + _POSITIONS_PER_BATCH, len(tokens) - 1)
            )
        )
    while rank_heap:
        merge_rank = heapq.heappop(rank_heap)
        candidates = np.concatenate(positions_by_rank.pop(merge_rank))
        left = _drop_overlapping_pairs(
            np.sort(candidates[pair_ranks[candidates] == merge_rank]), next_pos
        )
        if not len(left):
            continue
        right = next_pos[left]
        tokens[left], tokens[right], pair_ranks[right] = (
            merge_rank,
            _NO_TOKEN,
            _NO_TOKEN,
        )
        next_pos[left] = following = next_pos[right]
        prev_pos[following] = left
        preceding = prev_pos[left]
        enqueue_pairs(
            np.concatenate(
                [left, preceding[:1], preceding[1:][preceding[1:] != left[:-1]]]
            )
        )

    remaining = np.flatnonzero(tokens != _NO_TOKEN)
    return to_list_array(
        tokens[remaining], remaining.searchsorted(offsets + np.arange(len(offsets)))
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs (e.g. a repeated letter)."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def _segment_texts(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments that can be pre-tokenised independently, and return them with each text's offsets.

    With the default pattern, a space after a visible ASCII character always starts a match. Splitting
    there gives short segments, so the pattern only needs to run on the distinct ones.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), boundaries.searchsorted(offsets)


def _pretokenize(segments: pa.Array, pattern: str) -> pa.ListArray:
    find_words = regex.compile(pattern).findall
    list_type = pa.list_(pa.string())
    texts = segments.cast(pa.string())
    chunks = (
        texts[start : start + _SEGMENTS_PER_BATCH]
        for start in range(0, len(texts) + 1, _SEGMENTS_PER_BATCH)
    )
    return pa.concat_arrays(
        [pa.array(map(find_words, chunk.to_pylist()), list_type) for chunk in chunks]
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    pattern: str,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch(batches, "text", shard_bytes):
        segments, offsets = _segment_texts(shard["text"], pattern)
        segments = segments.dictionary_encode()
        segment_words = _pretokenize(segments.dictionary, pattern)
        words = segment_words.values.dictionary_encode()
        segment_token_ids = gather_lists(
            apply_merges(words.dictionary, vocabulary),
            words.indices,
            segment_words.offsets.to_numpy(),
        )
        documents = pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "stretches": to_list_array(segments.indices, offsets),
            }
        )
        for batch in rebatch([documents], "stretches"):
            ids = gather_lists(segment_token_ids, *flatten_lists(batch["stretches"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode(
    batches: Iterator[pa.RecordBatch], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "ids"):
        ids, offsets = flatten_lists(batch["ids"])
        in_range = (ids >= 0) & (ids < len(tokens))
        token_bytes = tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        )
        data, token_offsets = flatten_bytes(token_bytes)
        decoded = to_binary_array(data, token_offsets[offsets])
        if token_bytes.null_count:
            unknown_counts = np.diff(
                lengths_to_offsets(
                    token_bytes.is_null().to_numpy(zero_copy_only=False)
                )[offsets]
            )
            decoded = decoded.take(
                pa.array(np.arange(len(batch)), mask=unknown_counts > 0)
            )
        yield batch.append_column("decoded", decoded)
