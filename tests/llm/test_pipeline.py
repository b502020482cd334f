"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

from pathlib import Path

import corpus_pipeline
from relaylens.sources.folders import get_shared_root
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_folder(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_passage = generate_text(20, 60)
    clean_text = generate_text(21, 60)
    test_rows = [
        (100, f"{clean_text} You idiot, you moron!"),
        (101, clean_text),
        (102, generate_text(22, 2_000)),
        (103, generate_text(22, 2_000) + " indeed"),
        (104, f"{generate_text(23, 90)} <{shared_passage}>"),
        (105, f"{generate_text(24, 90)} [{shared_passage}]"),
        (106, "Log in with password=made-up-1 please"),
    ]
    docs = with_conflicting_columns(documents(spark, test_rows + make_edge_case_rows()))
    plan_df = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, docs), str(tmp_path / "out")
    )

    stage_texts = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == docs.dtypes
        stage_texts.append(
            dict(
                stage_df.filter("doc_id BETWEEN 100 AND 106")[
                    "doc_id", "text"
                ].collect()
            )
        )
    assert stage_texts[0] == dict(test_rows[1:])
    assert stage_texts[1] == dict(test_rows[1:3] + test_rows[4:])
    assert stage_texts[2] == stage_texts[1] | {105: f"{generate_text(24, 90)} []"}
    assert stage_texts[3] == stage_texts[2] | {
        106: "Log in with password=[REDACTED] please"
    }
    assert plan_df.filter("token_start = 0").count() == stage_df.count()


def test_handles_empty_input(spark, tmp_path, no_docs):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, no_docs)).collect()
        == []
    )


def test_cleans_up_intermediate_tables_in_shared_directory(spark, tmp_path):
    shared_root = Path(get_shared_root(spark))
    existing_tables = set(shared_root.glob("scratch-*/*"))
    corpus_pipeline.run(
        spark,
        write_folder(spark, tmp_path, documents(spark, [(1, generate_text(1, 50))])),
    )
    new_tables = set(shared_root.glob("scratch-*/*")) - existing_tables
    assert [table.name for table in new_tables] == ["best_fit_packing"]
