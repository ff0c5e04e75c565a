"""Find near-duplicate embeddings with sorted random-projection LSH (Charikar, STOC 2002).

Each bit of a vector's signature records which side of a random hyperplane it lies on. Each pass
samples those bits into a key and sorts by it, placing similar vectors close together. A sliding
window then compares each vector with the following vectors in its run (consecutive rows with the
same key prefix). Runs that exceed the window size or may span a batch boundary are instead compared
in tiles, which can be spread across any number of tasks. A pair is therefore found whenever it
shares a prefix in any pass, regardless of skew.

The passes sort signatures rather than vectors, in a single shuffle. Each candidate pair is emitted
only by the first pass in which its prefixes collide, and only then are its vectors fetched for
verification. Verification outputs link counts and a spanning forest rather than one row per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmweld.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    rebatch,
    component_roots,
    flatten_lists,
    flatten_struct_lists,
    with_columns,
)
from filmweld.llm.documents import map_batches
from filmweld.llm.groups import with_component_representative, with_group_representative
from filmweld.operators.ranking import with_row_number
from filmweld.operators.salting import salted_join
from filmweld.sources.workspace import materialize

_SIGNATURE_BITS = 512
_MIN_SORTED_BITS = 256
_SORTED_BITS_PER_DIMENSION = 4
# Extra key bits after the prefix, so the most similar vectors in a long run sort into the same block.
_SUFFIX_BITS = 16
_BLOCKING_KEY = ["label", "dimensions"]
_SORT_COLUMNS = ["pass_no", *_BLOCKING_KEY, "key", "node"]

# Candidate pairs are encoded as ascending node ids plus a bit-packed adjacency matrix.
_CANDIDATE_SCHEMA = pa.schema({"nodes": pa.list_(pa.int64()), "pairs": pa.binary()})
# A row with null pairs holds a block of nodes and signatures from a run deferred to tiled comparison.
_CANDIDATE_OR_BLOCK_SCHEMA = pa.schema(
    [
        *_CANDIDATE_SCHEMA,
        ("signatures", pa.binary()),
        ("run", pa.string()),
        ("pass_no", pa.int32()),
    ]
)


@dataclass(frozen=True)
class VectorDedupOptions:
    threshold: float = 0.98
    window_vectors: int = 64
    # A tile is a pair of blocks whose vectors are collected into one row for verification.
    block_vectors: int = 64
    # Allowed false negative rate for a pair exactly at the threshold. Determines the number of passes.
    miss_rate: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class LshPasses:
    """LSH parameters: the signature length, the key ``bits`` for each pass and the maximum Hamming distance."""

    sorted_bits: int
    bits: np.ndarray
    prefix_bits: int
    most_differing: int

    @classmethod
    def plan(
        cls, num_vectors: int, dimensions: int, options: VectorDedupOptions
    ) -> LshPasses:
        """Size the prefix so runs average about a quarter of a window, and choose enough passes for the miss rate.

        Every pass shuffles signatures to avoid fetching vectors, so low-dimensional vectors use shorter
        signatures. This sends more pairs to verification but does not increase the miss rate.
        """
        if not 0.5 <= options.threshold <= 1:
            raise ValueError(
                "The threshold for near duplicates is a cosine from 0.5 to 1"
            )
        prefix_bits = min(
            (num_vectors // options.window_vectors).bit_length() + 2, 63 - _SUFFIX_BITS
        )
        num_bits = min(
            max(dimensions * _SORTED_BITS_PER_DIMENSION // 64 * 64, _MIN_SORTED_BITS),
            _SIGNATURE_BITS,
        )
        flip_prob = math.acos(options.threshold) / math.pi
        # For each Hamming distance, compute its probability and the probability of a prefix collision.
        distance_probs = np.array(
            [
                math.comb(num_bits, n)
                * flip_prob**n
                * (1 - flip_prob) ** (num_bits - n)
                for n in range(num_bits + 1)
            ]
        )
        collision_probs = np.array(
            [
                math.comb(num_bits - n, prefix_bits) / math.comb(num_bits, prefix_bits)
                for n in range(num_bits + 1)
            ]
        )
        num_passes = next(
            n
            for n in count(1)
            if distance_probs @ (1 - collision_probs) ** n <= options.miss_rate / 2
        )
        rng = np.random.default_rng(options.seed)
        bits = np.stack([rng.permutation(num_bits)[:64] for _ in range(num_passes)])
        return cls(
            num_bits,
            bits,
            prefix_bits,
            int(np.searchsorted(np.cumsum(distance_probs), 1 - options.miss_rate / 2)),
        )

    def signatures(self, column: pa.Array) -> np.ndarray:
        """Decode a binary column into a matrix with one signature per row."""
        return (
            flatten_bytes(column)[0].view(np.uint64).reshape(-1, self.sorted_bits // 64)
        )

    def keys(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the signatures' sort keys for each pass."""
        signature_bits = np.unpackbits(signatures.view(np.uint8), axis=1)
        for bit_indices in self.bits:
            packed = (
                np.packbits(signature_bits.take(bit_indices, axis=1), axis=1)
                .view(">u8")
                .ravel()
            )
            yield (packed >> np.uint64(64 - self.prefix_bits - _SUFFIX_BITS)).astype(
                np.int64
            )

    def prefixes(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        return (keys >> _SUFFIX_BITS for keys in self.keys(signatures))

    def are_close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(a ^ b).sum(axis=1, dtype=np.uint16) <= self.most_differing
        )


def near_duplicate_vectors(
    embeddings: DataFrame, options: VectorDedupOptions = VectorDedupOptions()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    values, in double precision, is at least the threshold. ``component_id`` is the smallest ``vec_id``
    in the connected component, and that vector is kept.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains
    a null or non-finite element. Vectors of different lengths are never linked. A null ``vec_id`` sorts
    last. Duplicate rows are linked to each other and get the same result. Extra columns are ignored,
    and empty input produces empty output.
    """
    typed = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
    )
    schema = "vec_id bigint, label string, embedding array<double>, dimensions bigint, digest binary, signature binary"
    hashed = map_batches(typed, _compute_signatures, schema, seed=options.seed)
    hashed = materialize(hashed.withColumn("row_no", F.monotonically_increasing_id()))

    # Collapse exact duplicates into a single node.
    duplicate_groups = with_group_representative(
        hashed.drop("embedding"), ["label", "digest"], F.col("row_no")
    )
    members = materialize(
        duplicate_groups.withColumnsRenamed({"leader": "node", "group_size": "copies"})
    )
    nodes = members.where(
        (F.col("row_no") == F.col("node")) & F.col("digest").isNotNull()
    )
    (largest_group,) = (
        nodes.groupBy(*_BLOCKING_KEY)
        .count()
        .agg(F.max(F.struct("count", "dimensions")))
        .first()
    )
    passes = LshPasses.plan(*(largest_group or (0, 0)), options)

    signature = F.substring("signature", 1, passes.sorted_bits // 8).alias("signature")
    candidates = _find_candidate_pairs(
        nodes.select(*_BLOCKING_KEY, "node", signature), passes, options
    )
    vectors = nodes.select("node", "copies").join(
        hashed.select(F.col("row_no").alias("node"), "embedding"), "node"
    )
    verified = _verify_candidates(candidates, vectors, options.threshold)

    link_counts = materialize(
        verified.groupBy("node").agg(F.sum("links").alias("links"))
    )
    members_with_counts = materialize(
        salted_join(
            members.select("vec_id", "node", "copies"), link_counts, ["node"], "left"
        )
    )
    precedence = F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id")
    return with_component_representative(
        members_with_counts, verified.select("node", "root"), precedence
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("leader.vec_id").alias("component_id"),
        (precedence == F.col("leader")).alias("kept"),
    )


def _find_candidate_pairs(
    nodes: DataFrame, passes: LshPasses, options: VectorDedupOptions
) -> DataFrame:
    """Return the distinct pairs of similar signatures that share a prefix in any pass, in bounded-size windows."""
    schema = "label string, dimensions bigint, node bigint, signature binary, pass_no int, key bigint"
    sorted_nodes = (
        map_batches(nodes, _add_pass_keys, schema, passes=passes)
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    run_id = F.concat_ws(
        ":", "pass_no", F.shiftright("key", _SUFFIX_BITS), "dimensions", "label"
    )
    runs = sorted_nodes.select(run_id.alias("run"), "pass_no", "node", "signature")
    scan_results = materialize(
        map_batches(
            runs,
            _scan_sliding_windows,
            from_arrow_schema(_CANDIDATE_OR_BLOCK_SCHEMA),
            passes=passes,
            options=options,
        )
    )

    is_block = F.col("pairs").isNull()
    tiles = _build_tiles(scan_results.where(is_block).drop("pairs"))
    tile_candidates = map_batches(
        tiles, _compare_tiles, from_arrow_schema(_CANDIDATE_SCHEMA), passes=passes
    )
    return (
        scan_results.where(~is_block)
        .select(*_CANDIDATE_SCHEMA.names)
        .union(tile_candidates)
    )


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with every earlier block in the same run."""
    numbered = materialize(with_row_number(blocks, ["run"], [F.col("nodes")[0]]))
    block = F.struct("nodes", "signatures")
    partners = F.explode(F.sequence(F.lit(1), "row_no")).alias("partner")
    left = numbered.select("run", "pass_no", "row_no", block.alias("left"), partners)
    right = numbered.select(
        "run", F.col("row_no").alias("partner"), block.alias("right")
    )
    # A few blocks can fan out into many tiles; a broadcast join would concentrate them in the few scan tasks.
    tiles = left.join(right.hint("merge"), ["run", "partner"])
    return tiles.select(
        "pass_no",
        (F.col("row_no") == F.col("partner")).alias("is_one_block"),
        "left",
        "right",
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify cosine similarity, returning each linked ``node``, its ``links`` count and component ``root`` per window."""
    numbered = materialize(
        candidates.withColumn("window", F.monotonically_increasing_id())
    )
    candidate_vectors = numbered.select(
        "window", F.explode("nodes").alias("node")
    ).join(vectors, "node")
    entries = candidate_vectors.groupBy("window").agg(
        F.collect_list(F.struct("node", "copies", "embedding")).alias("entries")
    )
    windows = numbered.drop("nodes").join(entries, "window")
    return materialize(
        map_batches(
            windows,
            _verify_batches,
            "node bigint, links bigint, root bigint",
            threshold=threshold,
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    hyperplanes = np.empty((0, _SIGNATURE_BITS))
    for batch in rebatch(batches, "embedding"):
        values, offsets = flatten_lists(batch["embedding"])
        dimensions = np.diff(offsets)
        is_labelled = batch["label"].is_valid().to_numpy(zero_copy_only=False)
        if dimensions.max() > len(hyperplanes):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dimensions.max(), _SIGNATURE_BITS)
            )
        digests = [None] * len(batch)
        signature_bits = np.zeros((len(batch), _SIGNATURE_BITS), bool)
        for dim in np.unique(dimensions):
            rows = np.flatnonzero((dimensions == dim) & is_labelled)
            vectors = values[offsets[rows, None] + np.arange(dim)]
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            signature_bits[rows[is_valid]] = (
                _rescale_vectors(vectors[is_valid]) @ hyperplanes[:dim] > 0
            )
            for row, vector in zip(rows[is_valid], vectors[is_valid]):
                digests[row] = hashlib.blake2b(vector, digest_size=16).digest()
        signatures = to_binary_array(
            np.packbits(signature_bits),
            np.arange(len(batch) + 1) * _SIGNATURE_BITS // 8,
        )
        yield with_columns(
            batch,
            dimensions=dimensions,
            digest=pa.array(digests, pa.binary()),
            signature=signatures,
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _add_pass_keys(
    batches: Iterator[pa.RecordBatch], passes: LshPasses
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pass_no, keys in enumerate(
            passes.keys(passes.signatures(batch["signature"]))
        ):
            yield with_columns(
                batch, pass_no=np.full(len(batch), pass_no, np.int32), key=keys
            )


def _scan_sliding_windows(
    batches: Iterator[pa.RecordBatch], passes: LshPasses, options: VectorDedupOptions
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs for complete runs that fit in a window, and split all other runs into blocks."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        pass_numbers = batch["pass_no"].to_numpy()
        signatures = passes.signatures(batch["signature"])
        run_ends = pc.run_end_encode(batch["run"]).run_ends.to_numpy()
        run_lengths = np.diff(run_ends, prepend=0)
        # The first and last runs may span a batch boundary.
        fits_window = (
            (run_lengths <= options.window_vectors)
            & (run_ends > run_lengths)
            & (run_ends < len(batch))
        )

        scan_ends = np.repeat(np.where(fits_window, run_ends, 0), run_lengths)
        pairs = _find_close_neighbours(signatures, scan_ends, passes)
        pairs = pairs[_is_first_collision(pairs, signatures, pass_numbers, passes)]
        pairs_by_run = np.split(
            nodes[pairs], np.flatnonzero(np.diff(scan_ends[pairs[:, 0]])) + 1
        )
        output_rows = [
            _to_adjacency_matrix(run_pairs)
            for run_pairs in pairs_by_run
            if len(run_pairs)
        ]

        for start, end in zip(
            (run_ends - run_lengths)[~fits_window].tolist(),
            run_ends[~fits_window].tolist(),
        ):
            run_fields = {
                "run": batch["run"][start].as_py(),
                "pass_no": int(pass_numbers[start]),
            }
            for block_start in range(start, end, options.block_vectors):
                block = slice(
                    block_start, min(block_start + options.block_vectors, end)
                )
                output_rows.append(
                    {
                        **run_fields,
                        "nodes": nodes[block],
                        "signatures": signatures[block].tobytes(),
                    }
                )
        yield pa.RecordBatch.from_pylist(output_rows, _CANDIDATE_OR_BLOCK_SCHEMA)


def _find_close_neighbours(
    signatures: np.ndarray, scan_ends: np.ndarray, passes: LshPasses
) -> np.ndarray:
    """Return index pairs with ``i < j < scan_ends[i]`` within the maximum Hamming distance, sorted by ``i``."""
    indices = np.arange(len(scan_ends))
    offset = 1
    pairs = [np.empty((0, 2), np.int64)]
    while len(indices := indices[indices + offset < scan_ends[indices]]):
        matched = indices[
            passes.are_close(
                signatures.take(indices, 0), signatures.take(indices + offset, 0)
            )
        ]
        pairs.append(np.stack([matched, matched + offset], axis=1))
        offset += 1
    pairs = np.concatenate(pairs)
    return pairs[np.argsort(pairs[:, 0])]


def _is_first_collision(
    pairs: np.ndarray,
    signatures: np.ndarray,
    pass_numbers: np.ndarray,
    passes: LshPasses,
) -> np.ndarray:
    """Return a mask of the index pairs whose prefixes did not collide in any earlier pass."""
    indices, inverse = np.unique(pairs.ravel(), return_inverse=True)
    current_pass = pass_numbers[pairs[:, 0]]
    is_new = np.ones(len(pairs), bool)
    for pass_no, prefixes in enumerate(
        islice(passes.prefixes(signatures[indices]), int(current_pass.max(initial=0)))
    ):
        is_new &= (pass_no >= current_pass) | (
            prefixes[inverse[::2]] != prefixes[inverse[1::2]]
        )
    return is_new


def _unpack_blocks(
    column: pa.StructArray, passes: LshPasses
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nodes, offsets = flatten_lists(column.field("nodes"))
    return zip(
        np.split(nodes, offsets[1:-1]),
        np.split(passes.signatures(column.field("signatures")), offsets[1:-1]),
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], passes: LshPasses
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's candidate pairs. Most pairs in a dense cluster collided earlier, so exclude those first."""
    for batch in batches:
        candidates = []
        block_iters = (
            _unpack_blocks(batch[side], passes) for side in ("left", "right")
        )
        tiles = zip(
            batch["pass_no"].to_pylist(),
            batch["is_one_block"].to_pylist(),
            *block_iters,
        )
        for (
            pass_no,
            is_same_block,
            (left_nodes, left_signatures),
            (right_nodes, right_signatures),
        ) in tiles:
            is_new = np.ones((len(left_signatures), len(right_signatures)), bool)
            for left_prefixes, right_prefixes in islice(
                zip(
                    passes.prefixes(left_signatures), passes.prefixes(right_signatures)
                ),
                pass_no,
            ):
                is_new &= left_prefixes[:, None] != right_prefixes
            left_indices, right_indices = np.nonzero(
                np.triu(is_new, 1) if is_same_block else is_new
            )
            is_close = passes.are_close(
                left_signatures.take(left_indices, 0),
                right_signatures.take(right_indices, 0),
            )
            if is_close.any():
                candidates.append(
                    _to_adjacency_matrix(
                        np.stack(
                            [
                                left_nodes[left_indices[is_close]],
                                right_nodes[right_indices[is_close]],
                            ],
                            axis=1,
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _to_adjacency_matrix(pairs: np.ndarray) -> dict[str, np.ndarray | bytes]:
    nodes, indices = np.unique(pairs.ravel(), return_inverse=True)
    matrix = np.zeros((len(nodes), len(nodes)), bool)
    matrix[indices[::2], indices[1::2]] = True
    return {"nodes": nodes, "pairs": np.packbits(matrix).tobytes()}


def _verify_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, slices = flatten_struct_lists(batch["entries"])
        all_nodes = entries.field("node").to_numpy()
        all_copies = entries.field("copies").to_numpy()
        values, offsets = flatten_lists(entries.field("embedding"))
        results = [np.empty((3, 0), np.int64)]
        for window, pairs in zip(slices, batch["pairs"].to_pylist()):
            order = np.argsort(all_nodes[window])
            nodes = all_nodes[window][order]
            copies = all_copies[window][order]
            num_nodes = len(order)
            vectors = _rescale_vectors(
                values[offsets[window.start] : offsets[window.stop]].reshape(
                    num_nodes, -1
                )[order]
            )
            dot_products = vectors @ vectors.T
            similarities = dot_products / np.sqrt(
                np.outer(dot_products.diagonal(), dot_products.diagonal())
            )
            is_candidate = (
                np.unpackbits(
                    np.frombuffer(pairs, np.uint8), count=num_nodes * num_nodes
                )
                .reshape(num_nodes, num_nodes)
                .view(bool)
            )
            is_linked = is_candidate & (similarities >= threshold)
            link_counts = (is_linked | is_linked.T) @ copies
            roots = component_roots(num_nodes, *np.nonzero(is_linked))
            results.append(
                np.stack([nodes, link_counts, nodes[roots]])[:, link_counts > 0]
            )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["node", "links", "root"]
        )
