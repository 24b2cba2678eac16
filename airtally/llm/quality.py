"""A text quality classifier that needs only positive examples.

Trusted documents are the positives, and the corpus itself is the unlabelled sample. The model is
linear, uses only features of the text, and is fitted on bounded-size samples.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import to_list_array
from airtally.llm.columns import apply_arrow_kernel, sanitize_text
from airtally.llm.pu_learning import estimate_prior, fit_non_negative_risk, sigmoid
from airtally.llm.text_features import extract_text_features
from airtally.workspace import materialize_table

SAMPLE_DOCUMENTS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A linear quality model. ``prior`` is the estimated fraction of high-quality documents."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for how likely each text is to be high quality."""
        features = extract_text_features(texts)
        margins = (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        return pa.array(sigmoid(margins) * features.any(axis=1))


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    Up to ``sample_size`` trusted documents and up to as many from the whole corpus are sampled by
    the hash of ``doc_id``. Duplicate IDs count once, and null IDs are ignored. ``prior`` is the
    fraction of high-quality documents, if known. With no trusted documents there is no basis for
    rejecting any, so the model accepts every text.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    doc_ids = texts.select("doc_id").dropna().distinct()
    positives = _sample_features(
        texts, doc_ids.intersect(trusted.select("doc_id")), sample_size
    )
    if not len(positives):
        log.warning("no document is trusted, so the quality model accepts every text")
        return QualityModel(np.zeros(1), bias=np.inf, prior=1.0)
    unlabelled = _sample_features(texts, doc_ids, sample_size)

    feature_means = unlabelled.mean(axis=0)
    samples = [
        np.insert(features - feature_means, 0, 1, axis=1)
        for features in (positives, unlabelled)
    ]
    prior = estimate_prior(*samples) if prior is None else prior
    weights = fit_non_negative_risk(*samples, prior)
    return QualityModel(
        weights[1:], float(weights[0] - feature_means @ weights[1:]), prior
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted``: 1 if it is at least ``threshold``.

    Null and empty texts score 0. Rows are scored independently, so identical texts get the same
    score, duplicate rows are preserved and empty input returns an empty result. Existing ``score``
    and ``predicted`` columns are overwritten; other columns pass through.
    """
    score = apply_arrow_kernel(
        documents.sparkSession, model.score, sanitize_text(), "double"
    )
    scored_df = documents.withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_features(
    texts: DataFrame, doc_ids: DataFrame, sample_size: int
) -> np.ndarray:
    """Return features for a sample of ``doc_ids``. Only the sampled texts reach a Python worker."""

    def featurize_batch(batch: pa.Array) -> pa.Array:
        features = extract_text_features(batch)
        return to_list_array(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )

    # Filter by hash before the limit; otherwise every partition would emit ``sample_size`` IDs.
    doc_ids = materialize_table(doc_ids)
    sample_key = F.pmod(F.xxhash64("doc_id"), max(doc_ids.count(), 1))
    sampled_ids = (
        doc_ids.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )
    sampled_texts = texts.join(F.broadcast(sampled_ids), "doc_id", "semi")
    features = apply_arrow_kernel(
        texts.sparkSession, featurize_batch, F.col("text"), "array<float>"
    )
    features_df = sampled_texts.select("doc_id", features.alias("features"))
    table = (
        features_df.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    return np.array(table.sort_by("doc_id")["features"].to_numpy().tolist())
