"""Tokenize documents with a Hugging Face ``tokenizers`` file and pack the ids as little-endian integers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from filmweld.errors import ConfigurationError
from filmweld.llm.arrays import (
    to_binary_array,
    rebatch,
    gather_lists,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from filmweld.llm.documents import doc_id, map_batches, valid_utf8_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_BYTES = 48 * 1024 * 1024

_TEXT_BYTES_AT_ONCE = 8 * 1024 * 1024
_WORDS_PER_BATCH = 4096
# Most words consist of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,"


@dataclass(frozen=True)
class TokenIds:
    """Rows of ``doc_id`` and ``ids``, a binary column of token ids below ``vocabulary_size`` packed as ``id_type``."""

    rows: DataFrame
    vocabulary_size: int

    @property
    def id_type(self) -> str:
        return id_type_for(self.vocabulary_size)


def id_type_for(vocabulary_size: int) -> str:
    """Return the smallest NumPy dtype, 16 or 32 bits, that can hold every token id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int | None = None,
    by_word: bool = False,
) -> TokenIds:
    """Encode each row's full text without special tokens, and append ``end_id`` if given.

    Set ``by_word`` only if the tokenizer splits on whitespace and discards it. Each worker then caches
    token ids per word, up to ``REMEMBERED_BYTES``, and calls the tokenizer only on cache misses. This
    produces the same ids in a fraction of the time.

    Null text is treated as empty. Null and duplicate ``doc_id`` values pass through, other columns are ignored,
    and empty input gives an empty result. The file is read on the driver, so executors do not need a copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary_size = (
        max(*Tokenizer.from_str(definition).get_vocab().values(), end_id or 0) + 1
    )
    rows = map_batches(
        docs.select(doc_id(), valid_utf8_text()),
        _tokenize,
        "doc_id bigint, ids binary",
        shared=docs.sparkSession.sparkContext.broadcast({"definition": definition}),
        end_id=end_id,
        by_word=by_word,
        id_type=id_type_for(vocabulary_size),
    )
    return TokenIds(rows, vocabulary_size)


class _Encoder:
    """A per-worker tokenizer with a cache of encoded words."""

    def __init__(self, definition: str, id_type: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spelling = {
            ord(letter): self._spelled(letter) for letter in _LETTERS
        } | dict.fromkeys(map(ord, _PUNCTUATION))
        self.mark_ids = {punct: self._encode(punct) for punct in _PUNCTUATION}
        test_words = [
            letters + punct
            for letters in (_LETTERS, _LETTERS[::-1], *_LETTERS)
            for punct in _PUNCTUATION
        ]
        self.goes_by_letter = all(
            self._encode_plain(word) == self._encode(word) for word in test_words
        )
        self.known_words = pa.array([], pa.string())
        self.known_ids = self._encode_words(self.known_words)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        return self._packed([self._encode(text) for text in texts.to_pylist()])

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        dict_indices = (
            pc.index_in(self.known_words, words.dictionary).fill_null(-1).to_numpy()
        )
        lookup_indices = np.full(len(words.dictionary), -1, np.int32)
        lookup_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        uncached_words = words.dictionary.filter(lookup_indices < 0)
        lookup_indices[lookup_indices < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )
        lookup_table = pa.concat_arrays(
            [self.known_ids, self._encode_words(uncached_words)]
        )
        if (
            lookup_table.nbytes + self.known_words.nbytes + uncached_words.nbytes
            <= REMEMBERED_BYTES
        ):
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, uncached_words]),
                lookup_table,
            )
        return gather_lists(
            lookup_table,
            lookup_indices[words.indices.to_numpy()],
            word_lists.offsets.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fast_path_mask = pc.and_(
            pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"),
            self.goes_by_letter,
        )
        encoded = []
        for start in range(0, len(words) + 1, _WORDS_PER_BATCH):
            batch = zip(
                *(
                    values[start : start + _WORDS_PER_BATCH].to_numpy(False)
                    for values in (words, fast_path_mask)
                )
            )
            ids = [
                self._encode_plain(word) if use_fast_path else self._encode(word)
                for word, use_fast_path in batch
            ]
            encoded.append(self._packed(ids))
        return pa.concat_arrays(encoded)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_plain(self, word: str) -> list[int]:
        """Encode a word directly with the model, bypassing the expensive normalization and pre-tokenization steps.

        Valid only if those steps handle each letter independently and split off the punctuation, which ``__init__`` checks.
        """
        ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
        return ids + self.mark_ids[word[-1]] if word[-1] in _PUNCTUATION else ids

    def _spelled(self, letter: str) -> str:
        """Return ``letter`` after normalization and pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _packed(self, encoded: list[list[int]]) -> pa.ListArray:
        sizes = np.fromiter(map(len, encoded), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(encoded), self.id_type),
            lengths_to_offsets(sizes),
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int | None,
    by_word: bool,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    # Cache the encoder in the worker's copy of the broadcast, which is reused across tasks and released with the job.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"], id_type)
    encoder = shared.value["encoder"]
    for batch in (
        rebatch(batches, "text", _TEXT_BYTES_AT_ONCE)
        if by_word
        else rebatch(batches, "text")
    ):
        ids, offsets = flatten_lists(
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
