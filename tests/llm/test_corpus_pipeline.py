import hashlib
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from filmweld.sources.tables import write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_partitioned_df,
)


def write_corpus_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_partitioned_df(
        spark, labels, {"doc_id": pa.int64(), "quality": pa.int32()}
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Low-quality documents are synthetic: clean text with noise after every word.
    high_quality = [
        (n, generate_text(n, 150), ["a", "b", "c", None][n % 4]) for n in range(120)
    ]
    low_quality = [
        (n, generate_text(n, 150).replace(" ", "$$$ "), "a") for n in range(200, 240)
    ]
    duplicates = [
        (300, high_quality[0][1], "a"),
        (301, high_quality[2][1] + " more", "a"),
        high_quality[4],
        (None, generate_text(999, 150), None),
    ]
    rows = [
        *high_quality,
        *low_quality,
        *duplicates,
        *((400 + n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    data_dir = write_corpus_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n < 200)) for n, _, _ in (high_quality + low_quality)[::2]],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], data_dir), f"{data_dir}/{name}")
        )

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    _, selected, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        selected.keys() >= {row[0] for row in high_quality + duplicates}
        and sum(selected[row[0]] for row in low_quality) <= 8
    )
    assert set(exact_deduped.values()) == {
        1
    } and selected.keys() - exact_deduped.keys() - {400} == {0}
    assert exact_deduped.keys() - near_deduped.keys() == {301}
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    digests = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text, _ in rows
    }
    assert all(
        row.decoded_sha256 == digests[row.doc_id] for row in stage_dfs[-1].collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
