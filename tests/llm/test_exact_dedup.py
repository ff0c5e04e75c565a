import hashlib

from filmweld.llm import queries
from filmweld.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_statement,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def test_duplicate_groups_match_full_text_comparison(spark, tiny_batches):
    # Cover reordered blocks, a difference in the last byte, and prefixes that end on a block boundary.
    blocks = ["abcd" * 4, "efgh" * 4, "ijkl" * 4]
    similar_texts = [
        "".join(blocks[n] for n in order)
        for order in ([0], [0, 0], [0, 1], [1, 0], [0, 1, 2], [0, 1, 0, 1, 2])
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *similar_texts,
        *(text + "!" for text in similar_texts),
        *(text.upper() for text in similar_texts),
        "É",
        "é",
    ]
    rows = list(enumerate(texts + [similar_texts[-1]] * 60))
    rows += [
        rows[12],
        rows[3],
        (None, "word"),
        (None, "without an id"),
        (3, "another text under one id"),
    ]

    result_df = exact_duplicates(documents(spark, rows), block_bytes=16).drop(
        "text_hash"
    )

    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(ascii_lower(text).encode()).digest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    assert_same_rows(result_df, expected)


def test_compares_long_texts_in_full_and_deduplicates_identical_rows(spark):
    long_text = generate_text(1, 5_000)
    docs_df = documents(
        spark,
        [
            (1, long_text),
            (2, long_text),
            (2, long_text),
            (3, long_text[:-1] + "?"),
            (4, long_text.upper()),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df, ignore_case=False)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 3, 4]


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicate_documents(spark, sample_dir)
    assert_matches_statement(
        result_df, sample_dir, queries.EXACT_DUPLICATE_DOCUMENTS_SQL
    )
