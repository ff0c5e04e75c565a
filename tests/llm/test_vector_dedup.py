import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmweld.llm import queries
from filmweld.llm.vector_dedup import (
    LshPasses,
    VectorDedupOptions,
    near_duplicate_vectors,
)
from tests.llm.corpus import (
    assert_matches_statement,
    connected_components,
    smallest_id,
    create_partitioned_df,
)
from tests.support import assert_same_rows

SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def normalize_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def rotate_vector(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``, which must have unit length."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    ("conditions", "dimensions"),
    [("like_a_cluster", 24), ("tiny_batches", 24), ("like_a_cluster", 160)],
)
def test_degrees_and_components_match_brute_force(
    spark, request, conditions, dimensions
):
    request.getfixturevalue(conditions)
    rng = np.random.default_rng(0)
    vectors = [
        normalize_vector(list(rng.standard_normal(dimensions))) for _ in range(150)
    ]
    # Pairs just above and below the threshold, a cluster much larger than a window, exact duplicates and a chain.
    vectors += [
        rotate_vector(vectors[n], 0.9801 if n % 2 else 0.9799, rng) for n in range(80)
    ]
    vectors += [
        rotate_vector(vectors[100], rng.uniform(0.985, 1), rng) for _ in range(120)
    ] + [vectors[100]] * 60
    for _ in range(20):
        vectors.append(rotate_vector(vectors[-1], 0.985, rng))
    rows = [
        (int(n), list(vector), 1)
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    edge_cases += [[1.0, 2.0], [1e300, 2e300], [1.0, 2.0, 0.0]]
    rows += [(1_000 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (2_000, rows[1][1], 2),
        (2_001, rows[1][1], None),
        (2_002, rows[1][1], None),
    ]
    rows += [(None, rows[1][1], 1), rows[3]]

    result_df = near_duplicate_vectors(
        create_partitioned_df(spark, rows, SCHEMA),
        VectorDedupOptions(window_vectors=16, block_vectors=16),
    )

    valid_vectors = [
        (n, unit_vector, row[2])
        for n, row in enumerate(rows)
        if row[2] and (unit_vector := normalize_vector(row[1])) is not None
    ]
    edges = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(valid_vectors, 2)
        if label_a == label_b and len(x) == len(y) and x @ y >= 0.98
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    component_ids = [
        smallest_id(rows[i][0] for i in component)
        for component in connected_components(len(rows), edges)
    ]
    assert_same_rows(
        result_df,
        [
            (row[0], degree, component_id, row[0] == component_id)
            for row, degree, component_id in zip(rows, degrees, component_ids)
        ],
    )


def test_lsh_prefix_length_and_pass_count_grow_with_vector_count():
    small_plan, large_plan = (
        LshPasses.plan(num_vectors, 768, VectorDedupOptions())
        for num_vectors in (10**4, 10**9)
    )
    assert (
        small_plan.prefix_bits < large_plan.prefix_bits
        and len(small_plan.bits) < len(large_plan.bits) < 200
    )


@pytest.mark.parametrize(
    ("dimensions", "sorted_bits"), [(2, 256), (64, 256), (100, 384), (768, 512)]
)
def test_miss_rate_is_bounded_across_signature_lengths(dimensions, sorted_bits):
    options = VectorDedupOptions(miss_rate=0.01)
    num_pairs = 20_000
    passes = LshPasses.plan(10**6, dimensions, options)
    rng = np.random.default_rng(0)
    sign_bits = rng.random((num_pairs, sorted_bits)) < 0.5
    flip_mask = rng.random(sign_bits.shape) < math.acos(options.threshold) / math.pi
    a, b = (
        np.packbits(bits, axis=1).view(np.uint64)
        for bits in (sign_bits, sign_bits ^ flip_mask)
    )

    shares_prefix = np.any(
        [x == y for x, y in zip(passes.prefixes(a), passes.prefixes(b))], axis=0
    )

    assert passes.sorted_bits == sorted_bits
    assert (
        np.count_nonzero(~(shares_prefix & passes.are_close(a, b)))
        <= 1.2 * options.miss_rate * num_pairs
    )


def test_empty_input(spark):
    assert (
        near_duplicate_vectors(create_partitioned_df(spark, [], SCHEMA)).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_embeddings(spark, sample_dir)
    assert_matches_statement(
        result_df, sample_dir, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL
    )
