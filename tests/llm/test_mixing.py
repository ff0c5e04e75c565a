from collections import Counter, defaultdict

import pytest

from filmweld.llm.mixing import mix_sources, mixed_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, executed_plan

ROWS = [
    (n, generate_text(n, 5 + n % 60), ["hot", "hot", "hot", "Z", "a", "é", None][n % 7])
    for n in range(300)
]
ROWS += [(400 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (500, generate_text(0, 3_000), "hot"),
    (501, None, "empty"),
    (502, "one", "tiny"),
    (None, "no id", "Z"),
    ROWS[3],
]


def reference_mixing_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {**allocations, **capped}
        capped |= newly_capped


def test_mix_meets_targets_and_interleaves_sources_evenly(
    spark, like_a_cluster, written_plans
):
    docs_df = documents(spark, ROWS)
    mix = mix_sources(docs_df, (5, 2, 1), share=1.5, most_epochs=2, block_words=16)

    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    weights = dict(zip(["Z", "a", "empty", "hot", "tiny", "é", None], (5, 2, 1) * 3))
    targets = reference_mixing_targets(sizes, weights, 1.5 * sizes.total(), 2)
    actual = mix.documents.collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in actual],
        [
            (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
            for doc_id, text, source in ROWS
        ],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )

    spans_by_slot = defaultdict(list)
    for span in mix.spans.orderBy("slot", "position").collect():
        assert span.position == sum(
            previous_span.n_words for previous_span in spans_by_slot[span.slot]
        )
        spans_by_slot[span.slot].append(span)
    assert all(
        len({span.source for span in spans}) == 1 for spans in spans_by_slot.values()
    )
    assert sum(
        sum(span.n_words for span in spans) != 16 for spans in spans_by_slot.values()
    ) <= len(targets)
    source_order = [spans[0].source for spans in spans_by_slot.values()]
    fractions = {
        source: count / len(source_order)
        for source, count in Counter(source_order).items()
    }
    running_counts = Counter()
    for prefix_length, source in enumerate(source_order, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - fraction * prefix_length) <= 6
            for name, fraction in fractions.items()
        )

    mixed_df = mixed_documents(docs_df, mix)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter()
    for row in actual:
        expected_counts[row.doc_id] += (
            (2 * row.taken + row.size) // (2 * row.size) if row.size else 0
        )
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == +expected_counts
    assert {(row.doc_id, row.text, row.source) for row in rows} <= set(ROWS)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*written_plans, executed_plan(mix.documents)]
    )


def test_mix_with_named_weights_is_independent_of_partitioning(spark):
    weights = {"hot": 1, None: 3}
    single_partition_df, multi_partition_df = (
        mix_sources(
            documents(spark, ROWS, num_partitions), weights, share=0.1, block_words=50
        ).spans.drop("row_id")
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    word_counts = dict(single_partition_df.groupBy("source").sum("n_words").collect())
    assert word_counts.keys() == {"hot", None} and word_counts[None] == pytest.approx(
        3 * word_counts["hot"], abs=2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input(spark, rows):
    mix = mix_sources(documents(spark, rows), (1,), share=1.5, most_epochs=2)
    assert_same_rows(
        mix.documents.select("doc_id", "target", "taken"),
        [(row[0], 0.0, 0) for row in rows],
    )
