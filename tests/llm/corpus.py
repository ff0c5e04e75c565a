"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row text_hash first hash node kept size ids score weight label2 turn rule host quality digest".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "ÉCOLE École école\u00a0und\u2003so\x85weiter \x1c\x00",
    "千と千尋の神隠し 👩‍👩‍👧 e\u0301 \u0301 ΟΔΟΣ İ",
    "it's  they're\n\n  we'll 12345 3.14 aaaaaaaaaaaaaaaaaaaaa ......... \r\n",
    "<|endoftext|> between <|startoftext|>",
    "x" * 5_000,
]


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo an el".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_partitioned_df(spark, rows, schema, num_partitions=3):
    """Create a partitioned DataFrame with extra columns that collide with the operators' internal names."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in columns
    }
    return spark.createDataFrame(pa.table({**columns, **extra})).repartition(
        num_partitions
    )


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    return create_partitioned_df(
        spark, [(*row, None)[:3] for row in rows], schema, num_partitions
    )


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set that includes the node itself."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def smallest_id(ids):
    return min((value for value in ids if value is not None), default=None)


def assert_matches_statement(result, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    expected = connection.sql(query)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
