"""Store token ids compressed with a Huffman code built from corpus-wide token frequencies.

A token folder contains:

``documents/``
    Parquet files sorted by ``doc_id``. Each row has the document's ``n_tokens``, its encoded
    ``bits``, the ``checkpoints`` at which its blocks start, its partition id (``part``) and the
    ``offset`` of its first token within that partition.
``parts/``
    For each ``part``, the number of tokens in all preceding partitions (``before``).
``code.json``
    The code length of each token id and the number of ids per block. Written last as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmweld.errors import ConfigurationError
from filmweld.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    rebatch,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from filmweld.llm.documents import doc_id, map_batches
from filmweld.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from filmweld.llm.tokenizing import TokenIds
from filmweld.sources import filesystem
from filmweld.sources.tables import require_path
from filmweld.sources.workspace import materialize, temporary_steps

MAX_CODE_LENGTH = 20
IDS_PER_BLOCK = 256

_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
)
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, part int, offset bigint"
_PARTS_SCHEMA = "part int, before bigint"
# Decode enough blocks per vectorized batch to amortize the NumPy call overhead.
_DECODE_BATCH_BYTES = 1024 * 1024


@temporary_steps()
def write_token_files(
    tokens: TokenIds,
    folder: str,
    *,
    longest_code: int = MAX_CODE_LENGTH,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write every row of ``tokens`` to ``folder``, raising ``ConfigurationError`` if the folder is not empty.

    Ids are encoded before rows are sorted, so only compressed data is shuffled. Null ``ids`` are treated
    as empty, and sequences are never truncated. A null ``doc_id`` sorts last. Rows with the same ``doc_id``
    are all stored, in an order determined by their token ids. Other columns are ignored, and empty input
    gives a valid folder with no documents.
    """
    spark = tokens.rows.sparkSession
    if filesystem.list_names(spark, folder):
        raise ConfigurationError(
            f"Token files need a new folder, but {folder} is not empty"
        )
    rows = materialize(
        tokens.rows.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
    )
    lengths = code_lengths(
        id_counts(TokenIds(rows, tokens.vocabulary_size)), longest_code
    )

    encoded = map_batches(
        rows,
        _encode,
        _ENCODED_SCHEMA,
        lengths=lengths,
        block_ids=block_ids,
        id_type=tokens.id_type,
    )
    sort_key = F.asc_nulls_last("doc_id")
    encoded = encoded.withColumns(
        {"tie": F.xxhash64("bits", "n_tokens"), "origin": F.spark_partition_id()}
    )
    ordered = (
        encoded.repartitionByRange(sort_key, "tie", "origin")
        .sortWithinPartitions(sort_key, "tie")
        .drop("tie", "origin")
    )
    docs_with_offsets = map_batches(
        ordered.withColumn("part", F.spark_partition_id()), _add_offsets, _STORED_SCHEMA
    )
    docs_with_offsets.write.option("parquet.enable.dictionary", False).parquet(
        f"{folder}/documents"
    )

    # There is only one row per file, so the unpartitioned window stays small.
    partition_sizes = (
        _read_encoded_documents(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partition_sizes.select("part", partition_offset.alias("before")).write.parquet(
        f"{folder}/parts"
    )
    filesystem.write_json(
        spark,
        f"{folder}/code.json",
        {"block_ids": block_ids, "code_lengths": lengths.tolist()},
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    metadata = filesystem.read_json(
        spark, require_path(spark, f"{folder}/code.json", "code of the token files")
    )
    partition_offsets = spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
    rows = _read_encoded_documents(spark, folder).join(
        F.broadcast(partition_offsets), "part"
    )
    return map_batches(
        rows.withColumn("start", F.col("before") + F.col("offset")),
        _decode,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        lengths=np.array(metadata["code_lengths"], np.uint8),
        block_ids=metadata["block_ids"],
    )


def id_counts(tokens: TokenIds) -> np.ndarray:
    """Count the occurrences of each token id in the vocabulary."""
    size = tokens.vocabulary_size
    rows = tokens.rows.select("ids")
    partial_counts = map_batches(
        rows, _count_ids, "id bigint, uses bigint", size=size, id_type=tokens.id_type
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _read_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/documents")


def _unpack_ids(batch: pa.RecordBatch, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["ids"])
    return data.view(id_type).astype(np.intp), offsets // np.dtype(id_type).itemsize


def _count_ids(
    batches: Iterator[pa.RecordBatch], size: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in rebatch(batches, "ids"):
        counts += np.bincount(_unpack_ids(batch, id_type)[0], minlength=size)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})


def _encode(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, block_ids: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    codec = HuffmanCode(lengths, block_ids)
    for batch in rebatch(batches, "ids"):
        encoded = codec.encode(*_unpack_ids(batch, id_type))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": encoded.sizes,
                "checkpoints": to_list_array(
                    encoded.checkpoints, encoded.block_offsets
                ),
                "bits": to_binary_array(encoded.data, encoded.byte_offsets),
            }
        )


def _add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def _decode(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, block_ids: int
) -> Iterator[pa.RecordBatch]:
    codec = HuffmanCode(lengths, block_ids)
    for batch in rebatch(batches, "bits", _DECODE_BATCH_BYTES):
        sizes = batch["n_tokens"].to_numpy()
        ids = codec.decode(
            EncodedSequences(
                sizes,
                *flatten_bytes(batch["bits"]),
                *flatten_lists(batch["checkpoints"]),
            )
        )
        packed = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(sizes)
        )
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column("ids", packed)
