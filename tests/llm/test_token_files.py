import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmweld.errors import ConfigurationError, MissingSourceError
from filmweld.llm import queries, tokenizing
from filmweld.llm.arrays import lengths_to_offsets
from filmweld.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from filmweld.llm.token_files import read_token_files, write_token_files
from filmweld.llm.tokenizing import TokenIds, tokenize, tokenizer_path
from filmweld.sources import filesystem
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, stopped_at


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 9, 40, 500]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = code_lengths(np.array([0, *counts]), max_length).tolist()
    feasible_lengths = (
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and max(lengths) <= max_length
        and sum(2.0**-n for n in lengths[1:]) <= 1
    )
    assert (
        np.dot(lengths[1:], counts) == (np.array(list(feasible_lengths)) @ counts).min()
    )


def test_codes_are_canonical():
    encoded = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), 2).encode(
        np.array([0, 1, 2, 3]), np.array([0, 4])
    )
    assert (
        "".join(map(str, np.unpackbits(encoded.data[:2])))
        == "10" + "0" + "110" + "111" + "0000000"
    )
    assert encoded.checkpoints.tolist() == [0, 3]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=6),
    st.sampled_from([5, 12, 20]),
)
def test_sequences_and_single_blocks_round_trip(sequences, max_length):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), max_length), block_ids=7)
    ids = np.array([value for sequence in sequences for value in sequence], int)
    encoded = code.encode(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert code.decode(encoded).tolist() == ids.tolist()
    if sequences and len(sequences[0]) >= 14:
        second_block = EncodedSequences(
            np.array([7]),
            encoded.data,
            encoded.byte_offsets[:2],
            encoded.checkpoints[1:2],
            np.array([0, 1]),
        )
        assert code.decode(second_block).tolist() == sequences[0][7:14]


def test_rejects_insufficient_max_code_length():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


def test_edge_case_documents_round_trip_in_order(
    spark, tiny_batches, output_dir, monkeypatch
):
    # Lower the limits so the word cache fills up partway through.
    monkeypatch.setattr(tokenizing, "_TEXT_BYTES_AT_ONCE", 1_000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 8_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((n, generate_text(n, 40)) for n in range(10, 90)),
        (95, generate_text(0, 40_000)),
    ]
    rows += [rows[12]] * 50 + [
        (None, "without an id"),
        (11, "another text under one id"),
    ]
    tokens = tokenize(
        documents(spark, rows),
        tokenizer_path(queries.WORD_TOKENIZER),
        end_id=1,
        by_word=True,
    )

    write_token_files(tokens, output_dir)

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = reference_token_ids(queries.WORD_TOKENIZER, [text for _, text in rows])
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
            for row in stored_rows
        ],
        [(doc_id, len(ids) + 1, [*ids, 1]) for (doc_id, _), ids in zip(rows, expected)],
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    parts = [
        pq.read_table(path)
        for path in sorted(Path(output_dir, "documents").glob("*.parquet"))
    ]
    file_doc_ids = [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()]
    assert len(parts) > 1 and file_doc_ids == [row.doc_id for row in stored_rows] == [
        *sorted(file_doc_ids[:-1]),
        None,
    ]
    assert sum(
        len(bits) for part in parts for bits in part["bits"].to_pylist()
    ) < 1.2 * sum(map(len, expected))


def test_per_word_tokenization_of_latin_text_matches_reference(spark):
    rng = random.Random(0)
    characters = [*map(chr, range(33, 0x180)), *"aeinstAÉß.,'" * 40, "\u030c"]
    texts = [
        " ".join(
            "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(5_000)
        )
        for _ in range(4)
    ]
    tokens = tokenize(
        documents(spark, list(enumerate(texts))),
        tokenizer_path(queries.WORD_TOKENIZER),
        by_word=True,
    )
    actual = [
        np.frombuffer(row.ids, tokens.id_type).tolist()
        for row in sorted(tokens.rows.collect())
    ]
    assert actual == reference_token_ids(queries.WORD_TOKENIZER, texts)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    tokens = tokenize(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))),
        tokenizer_path("byte_bpe_50k.json"),
    )
    actual = [
        np.frombuffer(row.ids, tokens.id_type).tolist()
        for row in sorted(tokens.rows.collect())
    ]
    assert actual == reference_token_ids("byte_bpe_50k.json", EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, np.array([70_000] * 3, "<u4").tobytes())]]
)
def test_empty_input_and_single_32_bit_token_id_round_trip(spark, output_dir, rows):
    write_token_files(
        TokenIds(spark.createDataFrame(rows, "doc_id bigint, ids binary"), 100_000),
        output_dir,
    )
    assert_same_rows(
        read_token_files(spark, output_dir).select("doc_id", "ids"),
        [(n, ids or b"") for n, ids in rows],
    )


def test_incomplete_output_cannot_be_read_or_overwritten(spark, output_dir):
    tokens = TokenIds(
        spark.createDataFrame([(1, b"\x01\x00")], "doc_id bigint, ids binary").coalesce(
            1
        ),
        10,
    )
    with stopped_at(filesystem, "write_json"):
        write_token_files(tokens, output_dir)
    with pytest.raises(MissingSourceError):
        read_token_files(spark, output_dir)
    with pytest.raises(ConfigurationError):
        write_token_files(tokens, output_dir)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(
            queries.WORD_TOKENIZER, docs["text"].to_pylist()
        )
    ]
    expected = zip(
        docs["doc_id"].to_pylist(),
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)
