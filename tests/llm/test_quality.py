"""Test the quality classifier on held-out labels and synthetic low-quality text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.pu_learning import estimate_prior, fit_non_negative_risk
from airtally.llm.quality import fit_quality_model, score_quality
from tests.llm.support import collect_column, create_documents_df, generate_prose


@pytest.mark.parametrize("prior", [0.5, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def generate_features(labels: np.ndarray) -> np.ndarray:
        features = rng.normal(0, 0.08, (len(labels), 4)) + np.outer(
            labels - prior, [0.5, 0, 0.3, 0]
        )
        return np.insert(features, 0, 1, axis=1)

    is_positive = rng.random(4000) < prior
    positives = generate_features(np.ones(2000))
    unlabelled = generate_features(is_positive)
    estimated_prior = estimate_prior(positives, unlabelled)
    assert prior - 0.08 < estimated_prior < prior + 0.02
    weights = fit_non_negative_risk(positives, unlabelled, estimated_prior)
    assert np.mean((unlabelled @ weights > 0) == is_positive) > 0.98


def test_job_predictions_match_held_out_labels(spark, large_dir):
    scored_df = jobs.run_quality_scores(spark, large_dir)
    held_out_df = scored_df.filter("held_out").join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05


def test_training_ignores_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(jobs.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    model = jobs.train_quality_model(documents_df, labels_df)
    flipped_model = jobs.train_quality_model(
        documents_df, labels_df.withColumn("quality", flipped_label)
    )
    assert model.weights.tolist() == flipped_model.weights.tolist()


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic prose with 20% low-quality documents and some duplicate rows."""
    rng = random.Random(0)
    texts = [
        generate_low_quality_text(rng, i) if i % 5 == 0 else generate_prose(rng, 80)
        for i in range(800)
    ]
    documents_df = create_documents_df(
        spark, [*texts, None, texts[1], "x"], doc_id=[*range(801), 1, None]
    )
    trusted_df = documents_df.filter("doc_id % 5 IN (1, 2) OR doc_id IS NULL")
    return fit_quality_model(
        documents_df.withColumn("features", F.lit(0)), trusted_df, 600
    )


def generate_low_quality_text(rng: random.Random, kind: int) -> str:
    """Generate all-caps prose, repeated lines or random numbers, depending on ``kind``."""
    digits = " ".join(str(rng.randrange(10**6)) for _ in range(60))
    return [
        generate_prose(rng, 80).upper(),
        (generate_prose(rng, 4) + "\n") * 20,
        digits,
    ][kind % 3]


def test_accepts_unseen_prose_and_rejects_low_quality_text(spark, model):
    rng = random.Random(1)
    texts = [generate_prose(rng, 80) for _ in range(30)] + [
        generate_low_quality_text(rng, kind) for kind in range(30)
    ]
    predicted = collect_column(
        score_quality(create_documents_df(spark, texts), model), "predicted"
    )
    assert 0.6 < model.prior < 0.85
    assert predicted == [1] * 30 + [0] * 30


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 80)
    texts = [
        None,
        "",
        clean_text,
        clean_text,
        clean_text + " " + generate_prose(rng, 200_000).upper(),
    ]
    documents_df = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("x"), "Predicted": F.lit(7)}
    )
    scores = collect_column(score_quality(documents_df, model), "score")
    assert scores[:2] == [0, 0] and scores[2] == scores[3] > 0.7 > scores[4]


def test_accepts_all_non_null_texts_without_trusted_documents(spark):
    documents_df = create_documents_df(spark, ["a", "$$$", None])
    empty_df = create_documents_df(spark, [])
    scored_df = score_quality(documents_df, fit_quality_model(documents_df, empty_df))
    assert collect_column(scored_df, "predicted") == [1, 1, 0]
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )


@pytest.mark.parametrize("size", [1, 3, 200])
def test_accepts_every_document_in_clean_corpus(spark, size):
    rng = random.Random(size)
    documents_df = create_documents_df(
        spark, [generate_prose(rng, rng.randint(20, 300)) for _ in range(size)]
    )
    model = fit_quality_model(documents_df, documents_df.filter("doc_id % 3 = 0"))
    assert collect_column(score_quality(documents_df, model), "predicted") == [1] * size
