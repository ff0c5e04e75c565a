"""Losing an executor also loses its shuffle files, so a stage finishes on recomputed input.

Operators that assign row numbers or range-partition data must still return the same rows as a failure-free run.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from filmweld.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle outputs once during each job's final stage, while some of its tasks are still pending."""
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    status_tracker = sc.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    affected_stage_ids = set()
    stop_event = Event()
    original_partitions = spark.conf.get(partitions_key)

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stage = (
                    status_tracker.getStageInfo(max(job.stageIds))
                    if len(job.stageIds) > 1
                    else None
                )
                if (
                    stage
                    and stage.numActiveTasks
                    and stage.stageId not in affected_stage_ids
                ):
                    affected_stage_ids.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        sc.getConf().get("spark.executor.id")
                    )

    spark.conf.set(partitions_key, 3 * sc.defaultParallelism)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
            spark.conf.set(partitions_key, original_partitions)
        future.result()
    if not any(
        stage and stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, affected_stage_ids)
    ):
        pytest.skip("Every stage had read its input before the files were lost")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generate_text(n % 3 and n, 40)}\n{generate_text(n % 7, 8)}"
        for n in range(300)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    documents(spark, [*rows, rows[1], (None, texts[2])]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.deduplicated_lines,
        queries.exact_duplicate_documents,
        queries.source_mix,
    ],
)
def test_partial_stage_retry_returns_same_rows(
    spark, like_a_cluster, corpus_dir, query
):
    expected = query(spark, corpus_dir).collect()
    with losing_shuffles(spark):
        assert_same_rows(query(spark, corpus_dir), expected)
