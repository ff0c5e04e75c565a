"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each band of a document's MinHash signature hashes to an LSH bucket. Each sample also flips one bit of
the document's odd sketch. Equal samples cancel when two sketches are XORed, so the Hamming distance
estimates the number of differing samples, and is more precise for more similar documents. Candidate
pairs that share a bucket and have close sketches are then verified on their full shingle sets.

Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the first node of each of its buckets. This connects a cluster of
   near duplicates of any size in linear time.
3. If a bucket still contains several components, their sketches are compared in tiles of bounded
   size. Nodes with close sketches across components form candidate groups, whose texts are also
   compared in tiles. No link that could affect the result is skipped, and even two large clusters
   just below the threshold are compared without emitting a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.llm.arrays import (
    combine_hashes,
    rebatch,
    component_roots,
    flatten_lists,
    matrix_to_list_array,
    flatten_struct_lists,
    word_hashes,
)
from filmweld.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_kept_documents,
    select_key_and_text,
    map_batches,
    with_join_key,
)
from filmweld.llm.groups import (
    first_value_by_key,
    with_component_representative,
    with_group_representative,
)
from filmweld.operators.components import connected_components
from filmweld.operators.salting import salted_join
from filmweld.sources.workspace import materialize

_SIGNATURE_SCHEMA = f"{DOC_KEY_SCHEMA}, n_shingles bigint, set_digest binary, buckets array<bigint>, sketch array<bigint>"
_LINK_SCHEMA = "a bigint, b bigint"
_SHINGLES_PER_BATCH = 256
# When sizing text tiles, a node gains one extra unit of weight per this many shingles.
_SHINGLES_PER_NODE = 2048
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class NearDedupOptions:
    """MinHash LSH and sketch settings. The defaults miss about 3 in 100,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 56
    band_samples: int = 6
    sketch_words: int = 16
    # A pair goes to exact verification unless its estimate is this many standard deviations below the threshold.
    margin: float = 5.0
    tile_nodes: int = 256
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @property
    def least_estimate(self) -> float:
        threshold = self.threshold_percent / 100
        return threshold - self.margin * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )

    @property
    def most_odd_bits(self) -> float:
        """The expected Hamming distance between two sketches at similarity ``least_estimate``."""
        return (
            -self.sketch_bits
            / 2
            * math.expm1(
                -4 * self.samples * (1 - self.least_estimate) / self.sketch_bits
            )
        )


def near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Cluster near duplicates and return each row's key, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds the 64-bit
    hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle.
    Documents are linked if their sets have a Jaccard similarity of at least ``threshold_percent``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.

    Null or blank texts have no shingles and no links. Long texts are not truncated. A null ``doc_id``
    sorts last. Duplicate rows get identical results. Other columns are ignored, and empty input
    gives an empty result.
    """
    doc_signatures = materialize(
        signatures(docs, options).withColumn("row_no", F.monotonically_increasing_id())
    )
    exact_groups = with_group_representative(
        doc_signatures.drop("buckets", "sketch"), ["set_digest"], F.col("row_no")
    )
    members = materialize(
        exact_groups.select(
            *DOC_KEY, "n_shingles", "row_no", F.col("leader").alias("node")
        )
    )
    duplicates = members.filter(F.col("row_no") != F.col("node"))
    nodes = doc_signatures.filter(F.col("n_shingles") > 0).join(
        duplicates, "row_no", "left_anti"
    )
    links = _find_duplicate_links(
        nodes.withColumnRenamed("row_no", "node"), docs, options
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    return with_component_representative(members, links, sort_key).select(
        *DOC_KEY,
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Keep one row, with all columns, per component found by ``near_duplicates``. Identical rows are deduplicated."""
    return filter_kept_documents(docs, near_duplicates(docs, options), once=True)


def signatures(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Compute each row's key, ``n_shingles``, ``set_digest`` (null for an empty set), ``buckets`` and ``sketch``."""
    return map_batches(
        select_key_and_text(docs),
        _compute_signatures,
        _SIGNATURE_SCHEMA,
        options=options,
    )


def estimated_similarity(
    a: Column, b: Column, options: NearDedupOptions = NearDedupOptions()
) -> Column:
    """Estimate Jaccard similarity from two odd sketches. The estimate is 0 if at least half their bits differ."""
    hamming_distance = sum(
        F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(options.sketch_words)
    )
    symmetric_diff_size = (
        -options.sketch_bits / 2 * F.log1p(-2 * hamming_distance / options.sketch_bits)
    )
    return F.greatest(1 - symmetric_diff_size / (2 * options.samples), F.lit(0.0))


def _find_duplicate_links(
    nodes: DataFrame, docs: DataFrame, options: NearDedupOptions
) -> DataFrame:
    """Return enough verified links to connect all nodes that share a bucket and meet the similarity threshold."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_links = first_value_by_key(
        entries,
        ["bucket"],
        ["node"],
        F.col("node"),
        ["bucket", "node"],
        others_only=True,
    )
    star_pairs = materialize(
        bucket_links.select(
            F.col("node").alias("a"), F.col("first").alias("b")
        ).distinct()
    )

    # From here on, sketches and texts are only needed for nodes that share a bucket.
    candidate_nodes = star_pairs.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    candidate_sketches = nodes.select("node", *DOC_KEY, "n_shingles", "sketch").join(
        candidate_nodes, "node", "left_semi"
    )
    node_data = with_join_key(select_key_and_text(docs)).join(
        with_join_key(materialize(candidate_sketches)), "key"
    )
    node_data = materialize(node_data.drop("key").dropDuplicates(["node"]))
    sketches = node_data.select("node", "sketch")
    texts = node_data.select("node", "text")

    estimate = estimated_similarity(F.col("sketch_a"), F.col("sketch_b"), options)
    candidate_pairs = materialize(
        _join_endpoint_values(star_pairs, sketches)
        .filter(estimate >= options.least_estimate)
        .select("a", "b")
    )
    star_links = materialize(
        map_batches(
            _join_endpoint_values(candidate_pairs, texts),
            _verify_pairs,
            _LINK_SCHEMA,
            options=options,
        )
    )
    components = connected_components(star_links)

    bucket_members = bucket_links.select(
        F.col("bucket").alias("group"), "node", F.lit(1).alias("weight")
    )
    candidate_links = map_batches(
        _build_tiles(bucket_members, components, sketches, options),
        _build_spanning_forests,
        _LINK_SCHEMA,
        options=options,
    )
    weights = node_data.select(
        "node", (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_NODE)).alias("weight")
    )
    candidate_groups = (
        connected_components(candidate_links)
        .toDF("node", "group")
        .join(weights, "node")
    )
    tiles = _build_tiles(candidate_groups, components, node_data, options)
    return star_links.union(
        map_batches(tiles, _verify_tiles, _LINK_SCHEMA, options=options)
    )


def _join_endpoint_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both endpoints of materialized star-graph ``pairs``. Only join key ``b`` can be skewed."""
    values_a, values_b = (
        values.toDF(endpoint, f"{values.columns[1]}_{endpoint}")
        for endpoint in ("a", "b")
    )
    return salted_join(pairs.join(values_a, "a"), values_b, ["b"], sample_from=pairs)


def _build_tiles(
    members: DataFrame,
    components: DataFrame,
    node_data: DataFrame,
    options: NearDedupOptions,
) -> DataFrame:
    """Split each ``group`` into tiles (lists of ``nodes``) so that every cross-component pair shares a tile.

    A group's tiles form a grid. Nodes outside the largest component are hashed to grid rows as the probe side
    (``seeks``), and all nodes to grid columns as the build side (``offered``). Single-component groups have no tiles.
    """
    labeled_members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labeled_members = materialize(labeled_members)
    component_weights = labeled_members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / options.tile_nodes).alias("rows"),
        F.ceil(F.sum("weight") / options.tile_nodes).alias("columns"),
    )
    grid_members = salted_join(
        labeled_members, materialize(grids.filter(F.col("rows") > 0)), ["group"]
    ).join(node_data, "node")

    is_probe = F.col("component") != F.col("largest")
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    row_start = F.pmod(F.xxhash64("node"), num_rows) * num_cols
    col_index = F.pmod(F.xxhash64("node"), num_cols)
    col_tiles = F.sequence(col_index, num_rows * num_cols - 1, num_cols)
    row_tiles = F.when(
        is_probe, F.sequence(row_start, row_start + num_cols - 1)
    ).otherwise(col_tiles)
    entry = F.struct(
        *node_data.columns,
        F.when(is_probe, F.col("component")).otherwise(_MAX_RANK).alias("rank"),
        (is_probe & F.col("tile").between(row_start, row_start + num_cols - 1)).alias(
            "seeks"
        ),
        (F.col("tile") % num_cols == col_index).alias("offered"),
    )
    entries = grid_members.withColumn(
        "tile", F.explode(F.array_union(row_tiles, col_tiles))
    )
    return (
        entries.groupBy("group", "tile")
        .agg(F.collect_list(entry).alias("nodes"))
        .select("nodes")
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    # Zero-pad each text so shingles never cross into the next text and a short text still fills one shingle.
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    shingles = combine_hashes(
        *(padded[shift : len(padded) - width + shift] for shift in range(width))
    )
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sets = []
    for start, count in zip(offsets[:-1] + width * np.arange(len(texts)), counts):
        sorted_hashes = np.sort(shingles[start : start + count])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], options: NearDedupOptions
) -> Iterator[pa.RecordBatch]:
    sample_indices = np.arange(options.samples, dtype=np.uint64)
    # Multiplying by an odd number permutes the odd 32-bit integers.
    multipliers = combine_hashes(
        sample_indices + np.uint64(1), np.uint64(options.seed)
    ).astype(np.uint32) | np.uint32(1)
    for batch in rebatch(batches, "text"):
        sets = _shingle_sets(batch["text"], options.shingle_words)
        minhashes = np.full(
            (len(sets), options.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for minhash, shingles in zip(minhashes, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    minhash,
                    (odd_hashes[start : start + _SHINGLES_PER_BATCH] * multipliers).min(
                        axis=0
                    ),
                    out=minhash,
                )

        sample_hashes = combine_hashes(sample_indices, minhashes.astype(np.uint64))
        buckets = combine_hashes(*np.split(sample_hashes, options.band_samples, axis=1))
        parity = np.zeros((len(sets), options.sketch_bits), np.uint8)
        bit_indices = (sample_hashes % np.uint64(options.sketch_bits)).view(np.int64)
        np.add.at(
            parity.ravel(),
            (bit_indices + options.sketch_bits * np.arange(len(sets))[:, None]).ravel(),
            np.uint8(1),
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_digest": pa.array(digests, pa.binary()),
                "buckets": matrix_to_list_array(buckets.view(np.int64)),
                "sketch": matrix_to_list_array(
                    np.packbits(parity & 1, axis=1).view(np.int64)
                ),
            }
        )


def _meets_jaccard_threshold(
    a: np.ndarray, b: np.ndarray, options: NearDedupOptions
) -> bool:
    # A stable sort merges two sorted runs in linear time.
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= options.threshold_percent * (
        len(merged) - intersection_size
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], options: NearDedupOptions
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.concat_arrays([batch["text_a"], batch["text_b"]]).dictionary_encode()
        sets, pairs = _shingle_sets(
            texts.dictionary, options.shingle_words
        ), texts.indices.to_numpy().reshape(2, -1)
        yield batch.select(["a", "b"]).filter(
            [
                _meets_jaccard_threshold(sets[a], sets[b], options)
                for a, b in pairs.T.tolist()
            ]
        )


def _find_tile_candidates(
    tiles: pa.ListArray, options: NearDedupOptions
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    """Yield the nodes and index pairs (closest sketches first) of each tile with cross-component candidates."""
    entries, slices = flatten_struct_lists(tiles)
    ranks, is_probe, is_build = (
        entries.field(name).to_numpy(False) for name in ("rank", "seeks", "offered")
    )
    sketches = (
        flatten_lists(entries.field("sketch"))[0]
        .view(np.uint64)
        .reshape(-1, options.sketch_words)
        .T.copy()
    )
    for tile in slices:
        a = np.flatnonzero(is_probe[tile])
        b = np.flatnonzero(is_build[tile])
        differences = (
            sketches[:, tile].take(a, axis=1)[:, :, None]
            ^ sketches[:, tile].take(b, axis=1)[:, None, :]
        )
        hamming_distances = np.bitwise_count(differences).sum(axis=0, dtype=np.int32)
        matches = np.nonzero(
            (hamming_distances <= options.most_odd_bits)
            & (ranks[tile][a, None] < ranks[tile][b])
        )
        if len(matches[0]):
            yield entries[tile], np.stack([a[matches[0]], b[matches[1]]], axis=1)[
                np.argsort(hamming_distances[matches])
            ]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], options: NearDedupOptions
) -> Iterator[pa.RecordBatch]:
    """Reduce each tile's candidate pairs to a spanning forest."""
    for batch in batches:
        links = set()
        for entries, pairs in _find_tile_candidates(batch["nodes"], options):
            nodes = entries.field("node").to_numpy()
            roots = nodes[component_roots(len(nodes), *pairs.T)]
            links.update(
                zip(nodes[nodes != roots].tolist(), roots[nodes != roots].tolist())
            )
        yield _link_batch(list(links))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], options: NearDedupOptions
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs on their shingle sets, skipping pairs already connected within the tile."""
    for batch in batches:
        links = []
        for entries, pairs in _find_tile_candidates(batch["nodes"], options):
            nodes = entries.field("node").to_pylist()
            components = np.array(entries.field("rank"))
            sets = _shingle_sets(entries.field("text"), options.shingle_words)
            for a, b in pairs.tolist():
                if components[a] != components[b] and _meets_jaccard_threshold(
                    sets[a], sets[b], options
                ):
                    components = np.where(
                        components == components[a], components[b], components
                    )
                    links.append((nodes[a], nodes[b]))
        yield _link_batch(links)


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )
