"""Length-limited canonical Huffman coding, vectorized over batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from filmweld.llm.arrays import lengths_to_offsets, segment_positions

# The decoder reads 32 bits from a byte boundary, and a code may start at that byte's last bit.
MAX_SUPPORTED_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits by package-merge (Larmore and Hirschberg, 1990).

    Unused IDs get length 0. When frequencies tie, the smaller ID gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if (
        not 1 <= max_length <= MAX_SUPPORTED_CODE_LENGTH
        or len(used_ids) > 1 << max_length
    ):
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_masks, weights = [], counts[:0]
    for _ in range(max_length):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        weights = weights[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedSequences:
    """Concatenated encoded sequences. Each is byte-aligned, with checkpoints relative to its start."""

    sizes: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned by length and then ID, so ``lengths`` fully defines them.

    Each sequence is split into blocks of ``block_ids`` IDs. A block's starting bit offset is stored as
    a checkpoint so that it can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self.longest = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        entry_counts = 1 << (self.longest - lengths[ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = lengths_to_offsets(entry_counts)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self.longest)
        # Lookup table from each ``longest``-bit window to its leading code: ID in the high bits, length in the low five.
        self._table = np.resize(
            np.repeat((ids << 5 | lengths[ids]).astype(np.uint32), entry_counts),
            1 << self.longest,
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        """Encode the sequences of ``ids`` delimited by ``offsets``, most significant bit first."""
        sizes = np.diff(offsets)
        bit_widths = self.lengths[ids]
        nonempty_idx = np.flatnonzero(sizes)
        padding = (
            -np.add.reduceat(bit_widths, offsets[nonempty_idx], dtype=np.uint8) & 7
        )
        bit_widths[offsets[nonempty_idx + 1] - 1] += padding
        bit_offsets = lengths_to_offsets(bit_widths)

        # A padded code is at most 32 bits wide, so a code starts in every 32-bit word except possibly the last.
        shifted_codes = self._codes[ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        packed_codes = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(bit_offsets[:-1] >> 5, prepend=-1))
        )
        words = np.zeros(len(packed_codes) + 1, np.uint32)
        words[:-1] = packed_codes >> np.uint64(32)
        words[1:] |= packed_codes.astype(np.uint32)

        block_counts = -(-sizes // self.block_ids)
        sequence_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[
                sequence_starts + self.block_ids * segment_positions(block_counts)
            ]
            - bit_offsets[sequence_starts]
        )
        return EncodedSequences(
            sizes,
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] >> 3,
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(self, encoded: EncodedSequences) -> np.ndarray:
        """Decode all sequences into a flat array of IDs. Blocks advance together, with one table lookup each per step."""
        block_counts = np.diff(encoded.block_offsets)
        block_sizes = np.minimum(
            np.repeat(encoded.sizes, block_counts)
            - self.block_ids * segment_positions(block_counts),
            self.block_ids,
        )
        block_order = np.argsort(-block_sizes)
        bit_offsets = (
            8 * np.repeat(encoded.byte_offsets[:-1], block_counts) + encoded.checkpoints
        )[block_order]
        output_offsets = lengths_to_offsets(block_sizes)[block_order]
        padded = np.concatenate([encoded.data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(encoded.data), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        ids = np.empty(block_sizes.sum(), np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(
                -block_sizes[block_order], -np.arange(block_sizes.max(initial=0))
            )
        ):
            bit_offsets = bit_offsets[:n_active]
            window = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entries = self._table.take(window >> np.uint32(32 - self.longest))
            ids[step:][output_offsets[:n_active]] = entries
            bit_offsets += entries & 31
        return ids >> 5
