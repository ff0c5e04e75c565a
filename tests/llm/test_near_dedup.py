import random
from itertools import combinations

from pyarrow.dataset import dataset
from pyspark.sql import functions as F

from filmweld.llm import queries
from filmweld.llm.near_dedup import (
    NearDedupOptions,
    estimated_similarity,
    near_duplicates,
    signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_statement,
    connected_components,
    documents,
    generate_text,
    smallest_id,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_components_match_brute_force(spark, like_a_cluster):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    # Variants near the similarity threshold, with their base text omitted, so most buckets hold several components.
    texts = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(90)]
    texts += [apply_random_edits(texts[3 + 4 * n], 100 + n, 1) for n in range(15)]
    # A transitive chain with disjoint endpoints, a pair at exactly 75% Jaccard similarity, and a pair just below.
    texts += [numbered_words("chain", 10 * n, 10 * n + 100) for n in range(14)]
    texts += [
        numbered_words("at", 0, 34),
        numbered_words("at", 0, 44),
        numbered_words("under", 0, 78),
    ]
    texts += [
        numbered_words("under", 0, 104),
        long_text,
        apply_random_edits(long_text, 0, 100),
        "Two Words",
        "two\twords",
        "two words more",
    ]
    texts += [generate_text(3, 50)] * 70 + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    rows += [
        rows[5],
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (6, generate_text(5, 50)),
    ]

    result_df = near_duplicates(
        documents(spark, rows), NearDedupOptions(tile_nodes=16)
    ).drop("text_hash")

    shingle_sets = [shingles(text) for _, text in rows]
    pairs = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if not shingle_sets[pair[0]].isdisjoint(shingle_sets[pair[1]])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = [
        smallest_id(rows[i][0] for i in component)
        for component in connected_components(len(rows), edges)
    ]
    expected = [
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]
    assert_same_rows(result_df, expected)


def test_clusters_just_below_threshold_stay_separate_without_materializing_pairs(
    spark, shared_dir
):
    text_a = numbered_words("word", 0, 200)
    text_b = numbered_words("word", 0, 168) + " " + numbered_words("else", 0, 32)
    rows = [(n, f"{text_b if n % 2 else text_a} copy{n}") for n in range(1_200)]
    existing_step_dirs = set(shared_dir.glob("filmweld/*/step-*"))

    result_df = near_duplicates(documents(spark, rows))

    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(n, n % 2) for n, _ in rows]
    )
    new_step_dirs = set(shared_dir.glob("filmweld/*/step-*")) - existing_step_dirs
    assert max(
        dataset(step_dir).count_rows() for step_dir in new_step_dirs
    ) <= 60 * len(rows)


def test_odd_sketch_error_decreases_with_similarity(spark):
    base_text = generate_text(1, 1_000)
    texts = [
        apply_random_edits(base_text, num_edits, num_edits)
        for num_edits in (0, 1, 2, 5, 10, 20, 30)
    ] + [generate_text(2, 1_000)]
    sketches_df = signatures(documents(spark, list(enumerate(texts))))
    base_sketch = F.lit(sketches_df.filter("doc_id = 0").first().sketch)
    for doc_id, estimate in sketches_df.select(
        "doc_id", estimated_similarity(F.col("sketch"), base_sketch)
    ).collect():
        a = shingles(base_text)
        b = shingles(texts[doc_id])
        similarity = len(a & b) / len(a | b)
        assert abs(estimate - similarity) <= 0.2 * (1 - similarity) ** 0.5


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_statement(
        result_df, sample_dir, queries.NEAR_DUPLICATE_DOCUMENTS_SQL
    )
