"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over the byte n-grams of its words, and each document
as a mixture of languages with weights estimated by expectation-maximisation. Languages are added
greedily as long as each improves the log-likelihood by more than a penalty. A uniform distribution
represents all languages not seen in training. See Lui, Lau and Baldwin, "Automatic detection and
language identification of multilingual documents" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import hash_rows, lengths_to_offsets, get_string_buffers
from airtally.llm.columns import (
    apply_arrow_kernel,
    distribute_package,
    iter_text_slices,
    sanitize_text,
    expand_struct,
)
from airtally.llm.words import ASCII_NON_LETTERS, Words, split_words

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5_000
# Together with the number of buckets, this caps the model size at 128 MiB.
MAX_LANGUAGES = 512

_NUM_BUCKETS = 1 << 16
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
# Floor on a word's likelihood in any language, relative to its most likely language.
_MIN_WORD_ODDS = 1e-4
# Log-likelihood gain required to add a language, scaled by the log of the word count.
_PENALTY = 3.0
_TOLERANCE = 1e-3
_DOCUMENTS_PER_TASK = 2_000
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document counts) and n-gram log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_shares: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's primary language, its mixture weight, and the full mixture."""
        words = _extract_alphabetic_words(texts)
        labels = [*self.languages, None]
        mixtures = [[] for _ in range(len(texts))]
        if self.languages and len(words.numbers):
            odds = self._word_odds(words.distinct)
            for row in np.flatnonzero(np.diff(words.offsets)):
                word_ids = words.numbers[words.offsets[row] : words.offsets[row + 1]]
                selected, weights = select_languages(
                    odds.take(word_ids, axis=1), self.log_priors
                )
                order = np.argsort(-weights, kind="stable")
                mixtures[row] = [
                    (labels[selected[i]], float(weights[i])) for i in order
                ]
        known_components = (
            (component for component in mixture if component[0] is not None)
            for mixture in mixtures
        )
        top_languages, scores = zip(
            *(next(components, (UNDETERMINED, 0.0)) for components in known_components)
        )
        fields = {
            "lang_pred": top_languages,
            "score": scores,
            "languages": pa.array(mixtures, _MIXTURE_TYPE),
        }
        return pa.record_batch(fields).to_struct_array()

    def _word_odds(self, words: pa.Array) -> np.ndarray:
        """Return relative likelihoods by language (row) and word (column); unknown is last."""
        buckets, offsets = _hash_ngrams(words)
        log_likelihoods = [
            np.add.reduceat(log_probs[buckets], offsets[:-1])
            for log_probs in self.log_shares
        ]
        log_likelihoods = np.stack(
            [*log_likelihoods, -math.log(_NUM_BUCKETS) * np.diff(offsets)],
            dtype=np.float32,
        )
        # Rescale because every byte is counted once per n-gram length.
        odds = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_LENGTH
        )
        return odds.clip(min=_MIN_WORD_ODDS)


def select_languages(
    odds: np.ndarray, log_priors: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Greedily select a text's languages and mixture weights from its per-word ``odds``.

    The mixture starts with the most likely single language among those that have a prior.
    """
    monolingual_log_likelihoods = np.log(odds[: len(log_priors)]).sum(axis=1)
    selected = [int(np.argmax(monolingual_log_likelihoods + log_priors))]
    weights = np.ones(1)
    log_likelihood = monolingual_log_likelihoods[selected[0]]
    penalty = _PENALTY * math.log(1 + odds.shape[1])
    full_weights, max_log_likelihood = fit_proportions(odds)
    for candidate in np.argsort(-full_weights, kind="stable").tolist():
        if max_log_likelihood - log_likelihood <= penalty:
            break
        if candidate not in selected:
            trial_weights, trial_log_likelihood = fit_proportions(
                odds[[*selected, candidate]]
            )
            if trial_log_likelihood - log_likelihood > penalty:
                selected = [*selected, candidate]
                weights = trial_weights
                log_likelihood = trial_log_likelihood
    return selected, weights


def fit_proportions(odds: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights for the rows of ``odds`` by EM; return them with the log-likelihood."""
    weights = np.full(len(odds), 1 / len(odds), odds.dtype)
    while True:
        expected_counts = weights * (odds @ (1 / (weights @ odds)))
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return weights, np.log(weights @ odds).sum()


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the full ``text`` of rows with a non-null ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing ``doc_id``. Languages whose texts contain no letters are excluded from the model.

    The model takes 256 KiB per language and is broadcast, so more than ``max_languages`` distinct
    ``lang`` values raise an error rather than being dropped silently.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    labelled = documents.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    doc_counts = labelled.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    doc_counts = dict(doc_counts.orderBy("lang").limit(max_languages + 1).collect())
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )

    doc_count_map = F.map_from_arrays(
        F.lit([*doc_counts]).cast("array<string>"), F.lit([*doc_counts.values()])
    )
    sample_key = F.pmod(
        F.xxhash64("doc_id"), F.try_element_at(doc_count_map, "lang").cast("long")
    )
    sample_size = sum(
        min(count, documents_per_language) for count in doc_counts.values()
    )
    ngram_counts = (
        labelled.filter(sample_key < documents_per_language)
        .repartition(sample_size // _DOCUMENTS_PER_TASK + 1)
        .mapInArrow(_count_ngrams, "lang string, bucket long, ngrams double")
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), _NUM_BUCKETS))
    rows = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[rows, ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "ngrams"
    ].to_numpy()
    ngram_probs = (1 - _SMOOTHING) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _NUM_BUCKETS
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(ngram_probs, dtype=np.float32)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its share of the words as ``score``, and all selected ``languages``.

    In ``languages``, the share of words in unknown languages has a null ``lang``. A text in an
    unseen script therefore still gets a known ``lang_pred``, but with a score near 0.

    Predictions use only ``text``, in full. If it is null, empty or has no letters, or if the model
    has no languages, the prediction is ``und`` with score 0. Ties are broken by document count,
    then by language name. Duplicate rows are preserved and empty input gives empty output. Other
    columns pass through unless their names collide with the three output columns.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_languages(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return expand_struct(
        documents,
        apply_arrow_kernel(
            spark, predict_languages, sanitize_text(), _PREDICTION_SCHEMA
        ),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _extract_alphabetic_words(texts)
                buckets, offsets = _hash_ngrams(words.distinct)
                counts = np.bincount(
                    buckets, np.repeat(words.frequencies(), np.diff(offsets))
                )
                nonzero_buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(language, len(nonzero_buckets)),
                    nonzero_buckets,
                    counts[nonzero_buckets].astype(float),
                ]
                yield pa.record_batch(columns, names=["lang", "bucket", "ngrams"])


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping those made up only of non-ASCII symbols."""
    words = split_words(texts, ASCII_NON_LETTERS)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    keep_mask = has_letter[words.numbers]
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    return Words(pc.utf8_lower(words.distinct), words.numbers[keep_mask], offsets)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's byte n-grams into buckets, including those ending in a trailing space."""
    data, offsets = get_string_buffers(words)
    padded_bytes = np.insert(
        np.frombuffer(data, np.uint8), offsets[1:], ord(" ")
    ).astype(np.uint64)
    offsets = offsets + np.arange(len(offsets))
    ngrams = padded_bytes
    buckets = np.empty((len(padded_bytes), _MAX_NGRAM_LENGTH), np.uint16)
    for prefix_length in range(_MAX_NGRAM_LENGTH):
        buckets[:, prefix_length] = (
            hash_rows((ngrams * _MAX_NGRAM_LENGTH + prefix_length)[:, None])
            % _NUM_BUCKETS
        )
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1]] = 0
        ngrams = prefixes << 8 | padded_bytes
    return buckets.ravel(), offsets * _MAX_NGRAM_LENGTH
