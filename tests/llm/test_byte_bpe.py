import hashlib
import sys
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filmweld.llm import byte_bpe, queries
from filmweld.llm.tokenizing import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def ranks(vocabulary):
    return {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.text("aeinst", max_size=30),
            st.text(".-", max_size=40),
            st.text("éя千", max_size=9),
        )
    )
)
def test_apply_merges_matches_tiktoken_per_word(vocabulary, library, words):
    actual = byte_bpe.apply_merges(pa.array(words, pa.string()), vocabulary)
    assert actual.to_pylist() == [library.encode_ordinary(word) for word in words]


def test_edge_case_documents_match_tiktoken_and_round_trip(
    spark, tiny_batches, vocabulary, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 30_000)),
        (None, "without an id"),
        (3, "word"),
        (21, " " * 999),
    ]
    rows += [(n, generate_text(n, 30)) for n in range(30, 150)]
    encoded = byte_bpe.encode(documents(spark, rows), vocabulary, shard_bytes=3_000)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(byte_bpe.decode(encoded, vocabulary), expected)


def test_splitting_matches_tiktoken_across_unicode_categories(
    spark, vocabulary, library
):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    characters = [
        c for n, c in enumerate(assigned) if n < 2_000 or c.isspace() or n % 20 == 0
    ]
    text = "".join(f"a{c}  {c}1{c} .{c}'s {c}\n" for c in characters)
    assert byte_bpe.encode(
        documents(spark, [(1, text)]), vocabulary
    ).first().ids == library.encode_ordinary(text)


def test_custom_pattern_is_applied_to_full_text(spark, vocabulary, ranks):
    pattern = r"\p{L}+ ?|\P{L}"
    text = generate_text(1, 200)
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    actual = byte_bpe.encode(documents(spark, [(1, text)]), vocabulary, pattern=pattern)
    assert actual.first().ids == reference_encoding.encode_ordinary(text)


def test_unknown_ids_decode_to_null(spark, vocabulary, ranks):
    rows = [(1, None), (2, [ranks[b"a"]]), (3, [0, 999_999]), (4, [-1]), (5, [0, None])]
    decoded = byte_bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"a", None, None, None]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_produces_no_tokens(spark, rows):
    assert [
        row.n_tokens
        for row in queries.byte_bpe_round_trip(documents(spark, rows)).collect()
    ] == [0] * len(rows)


def test_digests_query_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.byte_bpe_digests(spark, sample_dir), expected)
