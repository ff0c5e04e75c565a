import math

from filmweld.llm import queries
from filmweld.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, unpack_bitmap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_statement,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    split_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, lines in split_docs:
        for line in lines:
            min_ranks[normalize(line)] = min(rank, min_ranks.get(normalize(line), rank))
    for doc_id, rank, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_ranks[normalize(line)] == rank
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_line_dedup_matches_brute_force(spark, tiny_batches):
    boilerplate = "All rights reserved"
    long_text = "\n".join(f"line number {n}" for n in range(3_000))
    rows = [
        (n, f"{generate_text(n, 6)}\n\t{boilerplate.upper()} \r\n\nshort")
        for n in range(100, 250)
    ]
    rows += [(7, f"{boilerplate}\n{boilerplate}\nshort"), (8, boilerplate)]
    rows += [(9, "ééééééééé\néééééééééé"), (10, "ééééééééé\néééééééééé\n")]
    rows += [
        (11, long_text),
        (12, f"{long_text}\nthe very last line"),
        (None, boilerplate),
        (None, "only without an id"),
    ]
    rows += [
        rows[0],
        (8, "another text under one id"),
        *enumerate(EDGE_CASE_TEXTS * 2, 20),
    ]
    docs_df = documents(spark, rows)

    bitmaps_df = build_keep_bitmaps(docs_df)

    assert_same_rows(apply_bitmaps(docs_df, bitmaps_df), reference_line_dedup(rows))
    (long_doc,) = bitmaps_df.filter("doc_id = 12").collect()
    assert list(unpack_bitmap(long_doc.keep_bitmap, long_doc.n_lines)) == [
        False
    ] * 3_000 + [True]
    assert len(long_doc.keep_bitmap) < 20
    assert bitmaps_df.filter("doc_id IN (7, 11)").isEmpty()


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        queries.deduplicated_lines(spark, sample_dir),
        sample_dir,
        queries.DEDUPLICATED_LINES_SQL,
    )
