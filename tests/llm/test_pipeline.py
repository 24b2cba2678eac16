"""Test the corpus pipeline end to end, injecting bad documents for each filter stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtally.llm import jobs
from tests.llm.support import (
    collect_column,
    encode_with_reference_tokenizer,
    read_sample_table,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "predicted",
    "kept",
    "contaminated",
    "document",
    "a.b",
)


@pytest.fixture(scope="module")
def outcome(spark, medium_dir, tmp_path_factory):
    """Run the pipeline; return its input, the injected rows with the stage that should drop each, and the stage outputs."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = jobs.read_table(spark, medium_dir, "documents")
    positive_labels_df = jobs.read_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    clean_df = (
        documents_df.join(positive_labels_df, "doc_id")
        .filter("n_chars BETWEEN 1500 AND 1700")
        .sort("doc_id")
    )
    first, second, third = (row.text for row in clean_df.take(3))
    benchmark_text = max(read_sample_table(medium_dir, "benchmark")["text"], key=len)
    injected_docs = {
        10_001: (None, "language_id"),
        10_002: ("", "language_id"),
        10_003: ("12 34 ... 56", "language_id"),
        10_009: ("καλημέρα κόσμε " * 20, "language_id"),
        10_004: (first.upper().replace(" ", "!! "), "quality"),
        10_005: (first, "near_duplicates"),
        10_006: (f"{second} and the", "near_duplicates"),
        10_007: (f"{third[:700]} {benchmark_text}", "decontamination"),
        10_008: (first[:500] + second[500:1000] + third[1000:], None),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, (text, _) in injected_docs.items()
    ]
    documents_df = documents_df.union(
        spark.createDataFrame(rows + rows, documents_df.schema)
    )
    documents_df = documents_df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )
    documents_df.write.parquet(str(corpus_dir / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (corpus_dir / name).symlink_to(f"{medium_dir}/{name}")
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out"))
    return (
        documents_df,
        injected_docs,
        {name: pq.read_table(corpus_dir / "out" / name) for name in STAGE_NAMES},
    )


def test_injected_documents_are_dropped_at_expected_stage(outcome):
    _, injected_docs, stage_outputs = outcome
    for doc_id, (_, expected_stage) in injected_docs.items():
        stages_without_doc = (
            name
            for name in STAGE_NAMES
            if doc_id not in stage_outputs[name]["doc_id"].to_pylist()
        )
        assert next(stages_without_doc, None) == expected_stage


def test_filters_keep_high_quality_documents_and_all_columns(outcome, medium_dir):
    documents_df, _, stage_outputs = outcome
    labels = read_sample_table(medium_dir, "labels")
    high_quality_ids = {
        doc_id
        for doc_id, quality in zip(labels["doc_id"], labels["quality"])
        if quality
    }
    assert len(
        high_quality_ids & set(stage_outputs["quality"]["doc_id"].to_pylist())
    ) > 0.98 * len(high_quality_ids)
    for name in STAGE_NAMES[:-1]:
        assert stage_outputs[name].column_names == documents_df.columns
        assert all(
            stage_outputs[name][column].unique().to_pylist() == ["own"]
            for column in CONFLICTING_COLUMNS
        )


def test_last_stage_encodes_each_remaining_document_once(outcome):
    filtered, encoded = (
        outcome[2][name].sort_by("doc_id") for name in STAGE_NAMES[-2:]
    )
    assert encoded["doc_id"].to_pylist() == filtered["doc_id"].unique().to_pylist()
    expected_ids = encode_with_reference_tokenizer(
        jobs.WORD_TOKENIZER, filtered["text"].to_pylist()
    )
    assert encoded["ids"].to_pylist() == expected_ids


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def run_pipeline(last_condition: str, **kwargs):
        def make_stage(name: str, condition: str):
            return name, lambda _, df, __: started_stages.append(name) or df.filter(
                condition
            )

        stages = [
            make_stage("first", "doc_id < 10"),
            make_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sample_dir, str(tmp_path), **kwargs)

    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline("assert_true(doc_id < 9, 'made-up failure') IS NULL")
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 7")
    for _ in range(2):
        assert collect_column(run_pipeline("doc_id > 7", resume=True), "doc_id") == [
            8,
            9,
        ]
    assert started_stages == ["first", "last", "last"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "first",
        "last",
        "last_2",
    ]


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_empty_input(spark, sample_dir, name):
    empty_df = jobs.read_table(spark, sample_dir, "documents").filter("doc_id < 0")
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, empty_df, sample_dir).collect() == []
    )
