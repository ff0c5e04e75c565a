"""Pipeline from raw documents to a tokenized training mix, built on the ``filmweld.llm`` operators.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return document rows with the input schema unchanged, including extra columns. Null text is treated
as empty, a null id or source is treated as a regular value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmweld.llm.documents import filter_kept_documents, read_table, read_texts
from filmweld.llm.exact_dedup import drop_exact_duplicates
from filmweld.llm.importance import select_by_quality
from filmweld.llm.mixing import mixed_documents
from filmweld.llm.near_dedup import drop_near_duplicates
from filmweld.llm.queries import byte_bpe_round_trip, training_mix
from filmweld.sources.tables import write_table
from filmweld.sources.workspace import new_workspace_path, temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling using the ``labels`` table. Duplicate rows are kept or dropped together."""
    return filter_kept_documents(
        docs, select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training mix order, one row per sample. Documents with no words are never sampled."""
    return mixed_documents(docs, training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token ids, with digests of the ids and of the decoded text."""
    return byte_bpe_round_trip(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared workspace."""
    output_dir = new_workspace_path(spark, "corpus")
    df = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps():
            df = write_table(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df
