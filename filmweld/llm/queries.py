"""Queries that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label). Large outputs such as token ids and texts are
reported as digests. Where a query can be expressed in plain SQL, a DuckDB reference query is defined
next to it, and the tests compare the two results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.llm import byte_bpe
from filmweld.llm.documents import read_table, read_texts
from filmweld.llm.exact_dedup import exact_duplicates
from filmweld.llm.html_text import extract_articles
from filmweld.llm.importance import select_by_quality
from filmweld.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from filmweld.llm.mixing import Mix, mix_sources
from filmweld.llm.near_dedup import near_duplicates
from filmweld.llm.token_files import read_token_files, write_token_files
from filmweld.llm.tokenizing import tokenize, tokenizer_path
from filmweld.llm.url_filter import ALLOW, BLOCK, classify_urls, rule_table
from filmweld.llm.vector_dedup import near_duplicate_vectors
from filmweld.sources.workspace import new_workspace_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read them back, and return a summary of each document."""
    folder = output_dir or new_workspace_path(spark, "token-files")
    docs = read_texts(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        tokenize(docs, tokenizer_file, end_id=END_OF_DOCUMENT_ID, by_word=True), folder
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the documents labeled high quality, and flag those kept by resampling."""
    selection = select_by_quality(
        read_texts(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return selection.select("doc_id", "log_weight", "score", "kept")


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle Jaccard similarity >= 0.75, marking each cluster's lowest id as kept."""
    groups = near_duplicates(read_texts(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    return byte_bpe_round_trip(
        read_texts(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def byte_bpe_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, digests of its token ids and decoded text, and ``ids``."""
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM placed
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document, and return line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_texts(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each web page as allowed or blocked based on the URL rules and the page's aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    mix = training_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 150% of the corpus word count, cycling weights 5, 2, 1 over the sources, for at most two epochs."""
    return mix_sources(docs, MIX_WEIGHTS, share=MIX_SHARE, most_epochs=MIX_EPOCHS)


EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY text)
"""


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark each group's highest id as kept."""
    groups = exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.98 END
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98, marking each cluster's lowest id as kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
