"""Select documents by importance resampling (Xie et al., NeurIPS 2023).

Two generative models estimate the probabilities of hashed unigrams and bigrams: one for the target
text and one for the raw corpus. A document's importance weight is its likelihood ratio under them.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights.

The texts are scanned twice, to count n-grams and to compute weights, and are never shuffled. Model
size depends only on the number of buckets, not on the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmweld.llm.arrays import combine_hashes, rebatch, segment_sums, word_hashes
from filmweld.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id,
    select_key_and_text,
    map_batches,
    text_or_empty,
)
from filmweld.operators.ranking import with_row_number
from filmweld.sources.workspace import materialize

BUCKETS = 2**16
PASSAGE_WORDS = 256
MAX_LABELS = 1_000_000

# Pseudocount added to each bucket's target count and to the count expected from the raw corpus.
_PRIOR_COUNT = 8
# Fraction of bad documents assumed to score below every good document.
_LOW_QUALITY_THRESHOLD = 0.8
_START_OF_TEXT, _REPEATED_WORD = 0, 1


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_labels: int = MAX_LABELS,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` towards those labelled with ``quality`` 1, returning ``importance_scores`` plus ``kept``.

    The raw model is fitted on all documents. The target model is fitted on at most ``most_labels``
    labelled documents, sampled by ID hash, so that the labels can be broadcast.

    The number of rejected documents is the estimated number of bad ones. One estimate uses the
    fraction of bad labels. The other, which holds even if the labels are not a random sample, counts
    the documents that score as low as most bad ones. Dropping good text costs more than keeping a little
    bad text, so the first estimate is reduced by its standard error and the lower of the two is used.

    Labels with a null ID or quality, or with no matching document, are ignored. If a document has
    several labels, the lowest is used. All documents are kept unless there are both good and bad labels.
    """
    sampled_labels = F.broadcast(_sample_labels(labels, most_labels))
    docs_with_labels = docs.select(doc_id(), text_or_empty()).join(
        sampled_labels, "doc_id", "left"
    )
    scored = importance_scores(
        docs,
        log_ratios(*ngram_counts(docs_with_labels, F.col("is_good"), buckets)),
        seed=seed,
    )

    bad_score = F.when(~F.col("is_good"), F.round("score", 1))
    agg_exprs = (
        F.count_if("is_good"),
        F.count(bad_score),
        F.percentile(bad_score, _LOW_QUALITY_THRESHOLD),
    )
    n_good, n_bad, bad_score_cutoff = (
        scored.join(sampled_labels, "doc_id").agg(*agg_exprs).first()
    )
    if not n_good or not n_bad:
        return scored.withColumn("kept", F.lit(True))
    n_rows, n_low_scoring = scored.agg(
        F.count("*"), F.count_if(F.round("score", 1) <= bad_score_cutoff)
    ).first()
    bad_fraction = (n_bad - math.sqrt(n_good * n_bad / (n_good + n_bad))) / (
        n_good + n_bad
    )
    return flag_top_k(
        scored,
        n_rows
        - math.floor(
            min(bad_fraction * n_rows, n_low_scoring / _LOW_QUALITY_THRESHOLD)
        ),
    )


def ngram_counts(
    docs: DataFrame, is_target: Column, buckets: int = BUCKETS
) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket, returning one row for target texts and one for all texts.

    Hashing is sensitive to case and punctuation.
    """
    texts = docs.select(
        text_or_empty(), F.coalesce(is_target, F.lit(False)).alias("is_target")
    )
    partial_counts = map_batches(
        texts,
        _count_ngram_buckets,
        "bucket bigint, target bigint, raw bigint",
        buckets=buckets,
    )
    totals = partial_counts.groupBy("bucket").sum("target", "raw").toArrow()
    counts = np.zeros((2, buckets), np.int64)
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw corpus probability for each bucket.

    The target model is smoothed towards the raw one, so rare buckets have little effect and an empty target has none.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_weights = (
        raw_probs
        * (target_counts + _PRIOR_COUNT)
        / (raw_probs * target_counts.sum() + _PRIOR_COUNT)
    )
    return np.log(target_weights / target_weights.sum() / raw_probs)


def importance_scores(
    docs: DataFrame,
    ratios: np.ndarray,
    *,
    passage_words: int = PASSAGE_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return the key, ``log_weight`` and ``score`` (log weight plus Gumbel noise) for each row of ``docs``.

    Texts longer than ``passage_words`` are read in full, and their log weights are normalised to that
    length to avoid length bias. The noise comes from a hash of the key and ``seed``, so it is deterministic.

    Texts that are null or have no words get a log weight of 0. A null ``doc_id`` is treated like any other.
    Duplicate rows get the same score. Other columns are ignored, and empty input produces empty output.
    """
    schema = f"{DOC_KEY_SCHEMA}, log_weight double"
    weighted = map_batches(
        select_key_and_text(docs),
        _compute_log_weights,
        schema,
        ratios=ratios,
        passage_words=passage_words,
    )
    return materialize(
        weighted.withColumn("score", F.col("log_weight") + _gumbel_noise(seed))
    )


def flag_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Flag the top ``k`` rows by ``score`` as ``kept``, including ties at the cutoff."""
    ranked = with_row_number(
        scored.select("score"), [], [F.desc("score")], few_groups=True
    )
    (cutoff,) = ranked.filter(F.col("row_no") <= k).agg(F.min("score")).first()
    return scored.withColumn(
        "kept", F.lit(False) if cutoff is None else F.col("score") >= cutoff
    )


def _sample_labels(labels: DataFrame, most_labels: int) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("quality").cast("int")).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    )
    if doc_labels.count() <= most_labels:
        return doc_labels
    ranked = with_row_number(doc_labels, [], [F.xxhash64("doc_id")], few_groups=True)
    return materialize(ranked.filter(F.col("row_no") <= most_labels).drop("row_no"))


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*DOC_KEY, F.lit(seed)), 12) + 0.5
    ) / 2**52
    return -F.log(-F.log(uniform))


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each unigram and the bigram ending with it (as two rows), and each text's word offsets."""
    unigrams, offsets = word_hashes(texts)
    prev_unigrams = np.roll(unigrams, 1)
    prev_unigrams[offsets[offsets < len(unigrams)]] = _START_OF_TEXT
    # All repeated-word bigrams share one feature, so a few examples of repetitive text are enough to estimate it.
    bigrams = np.where(
        prev_unigrams == unigrams,
        np.uint64(_REPEATED_WORD),
        combine_hashes(prev_unigrams, unigrams),
    )
    return (np.stack([unigrams, bigrams]) % np.uint64(buckets)).view(np.int64), offsets


def _count_ngram_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    target_counts, raw_counts = np.zeros((2, buckets), np.int64)
    for batch in rebatch(batches, "text"):
        features, offsets = _hash_ngrams(batch["text"], buckets)
        target_mask = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        target_counts += np.bincount(
            features.compress(target_mask, axis=1).ravel(), minlength=buckets
        )
        raw_counts += np.bincount(features.ravel(), minlength=buckets)
    used_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "target": target_counts[used_buckets],
            "raw": raw_counts[used_buckets],
        }
    )


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, passage_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        features, offsets = _hash_ngrams(batch["text"], len(ratios))
        passage_counts = np.maximum(np.diff(offsets) / passage_words, 1)
        log_weights = (
            segment_sums(ratios[features].sum(axis=0), offsets) / passage_counts
        )
        yield batch.select(DOC_KEY).append_column("log_weight", pa.array(log_weights))
