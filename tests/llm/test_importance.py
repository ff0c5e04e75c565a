import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmweld.llm.documents import read_table
from filmweld.llm.importance import (
    importance_scores,
    flag_top_k,
    ngram_counts,
    select_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_partitioned_df,
    split_words,
)


def create_labels_df(spark, rows):
    return create_partitioned_df(
        spark, rows, {"doc_id": pa.int64(), "quality": pa.int32()}
    )


def test_separates_held_out_documents_by_quality(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    selection_df = select_by_quality(
        read_table(spark, sample_dir, "documents"), labels_df.filter("doc_id % 3 > 0")
    )
    held_out = selection_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality == 1]) >= 0.95
    assert np.mean([row.kept for row in held_out if row.quality == 0]) <= 0.3


def test_handles_edge_case_documents_and_labels(spark, tiny_batches):
    # Low-quality documents are synthetic: clean text with noise after every word.
    high_quality = [(n, generate_text(n, 150)) for n in range(160)] + [
        (160, generate_text(160, 50_000)),
        (None, generate_text(161, 150)),
    ]
    low_quality = [
        (n, generate_text(n, 150).replace(" ", "$$$ ")) for n in range(200, 260)
    ]
    rows = [
        *high_quality,
        *low_quality,
        *enumerate(EDGE_CASE_TEXTS, 300),
        high_quality[1],
        low_quality[1],
    ]
    labels = [(n, 1) for n in range(0, 160, 2)] + [(n, 0) for n in range(200, 260, 2)]
    labels += [(0, 1), (200, 1), (None, 1), (3, None), (999, 0)]
    docs_df = documents(spark, rows)

    actual = select_by_quality(docs_df, create_labels_df(spark, labels)).collect()

    assert len(actual) == len(rows)
    assert all(row.kept for row in actual if row.doc_id is None or row.doc_id <= 160)
    assert sum(row.kept for row in actual if row.doc_id in range(200, 260)) <= 10
    assert [row.log_weight for row in actual if row.doc_id in (300, 301, 302)] == [
        0,
        0,
        0,
    ]
    assert len({row for row in actual if row.doc_id == 1}) == 1
    ngram_totals = ngram_counts(docs_df, F.col("doc_id") == 0).sum(axis=1)
    assert ngram_totals.tolist() == [
        2 * 150,
        2 * sum(len(split_words(text)) for _, text in rows),
    ]


def test_capped_sample_of_balanced_labels_does_not_over_filter(spark):
    rows = [
        (n, generate_text(n, 150).replace(" ", "$$$ " if n < 60 else " "))
        for n in range(600)
    ]
    labels_df = create_labels_df(spark, [(n, int(n >= 60)) for n in range(120)])
    selection_df = select_by_quality(documents(spark, rows), labels_df, most_labels=100)
    selected_ids = {row.doc_id for row in selection_df.filter("kept").collect()}
    assert (
        len(selected_ids - set(range(60))) >= 530
        and len(selected_ids & set(range(60))) <= 10
    )


def test_sampling_follows_weights_and_is_deterministic(spark):
    rows = [(n, "heavy" if n % 2 else "light") for n in range(8_000)]
    log_ratios = np.where(
        ngram_counts(documents(spark, [(0, "heavy")]), F.lit(True))[0] > 0,
        math.log(3) / 2,
        0,
    )
    scored_dfs = (
        importance_scores(documents(spark, rows, num_partitions), log_ratios)
        for num_partitions in (2, 5)
    )
    selected_ids, rerun_ids = (
        {row.doc_id for row in flag_top_k(df, 500).filter("kept").collect()}
        for df in scored_dfs
    )
    assert selected_ids == rerun_ids and len(selected_ids) == 500
    assert np.mean([doc_id % 2 for doc_id in selected_ids]) == pytest.approx(
        0.75, abs=0.06
    )


@pytest.mark.parametrize("rows", [[], list(enumerate(EDGE_CASE_TEXTS))])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    selection_df = select_by_quality(
        documents(spark, rows), create_labels_df(spark, [])
    )
    assert [row.kept for row in selection_df.collect()] == [True] * len(rows)
