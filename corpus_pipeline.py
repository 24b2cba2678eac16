"""Five-stage pipeline from raw documents to token ids. Each stage writes Parquet for the next.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. The four filter stages preserve all input columns, regardless of their names. No stage
truncates text, and empty input produces empty output.
"""

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import cli
from airtally.llm import jobs
from airtally.llm.bpe import resolve_tokenizer_path
from airtally.llm.decontamination import find_contamination
from airtally.llm.encoding import encode
from airtally.llm.language import identify_languages
from airtally.llm.near_duplicates import drop_near_duplicates
from airtally.llm.quality import score_quality
from airtally.sources.filesystem import exists
from airtally.workspace import resolve_output_folder

log = logging.getLogger("airtally.llm.pipeline")

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no known language accounts for at least a third of the words.

    This includes null, empty and letter-free texts. The model is trained on ``docs``; a null
    ``lang`` only excludes a row from training. If no row has a language label, all rows are kept.
    Duplicate rows are kept or dropped together.
    """
    model = jobs.train_language_model(docs)
    if not model.languages:
        return docs
    return _apply_filter(
        docs, lambda df: identify_languages(df, model), F.col("score") >= 1 / 3
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, including null and empty texts.

    If no document has label 1, only null and empty texts are dropped. Duplicate rows are kept or
    dropped together.
    """
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return _apply_filter(
        docs, lambda df: score_quality(df, model), F.col("predicted") == 1
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` of each cluster connected by 80% five-word shingle overlap.

    Rows without words or without an id are not clustered and are kept. Duplicate rows are reduced
    to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages that match the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` per row, including duplicates; null text has no ids."""
    encoded = encode(
        docs.select("doc_id", "text"), resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each to a new folder in ``output_dir``.

    Output is never overwritten, so a stage's folder must not already exist. Set ``resume`` to
    continue an interrupted run on the same input; completed stages are read instead of recomputed.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            _resolve_complete_or_unused_path(spark, f"{folder}/{name}")
            if resume
            else f"{folder}/{name}"
        )
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                path
            )
        elif not resume:
            raise FileExistsError(
                f"{path} exists; resume that run or choose another folder"
            )
        log.info("stage %s is complete in %s", name, path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_complete_or_unused_path(spark: SparkSession, path: str) -> str:
    """Return the first of ``path``, ``path_2``, ... that has a ``_SUCCESS`` marker or does not exist."""
    candidates = itertools.chain(
        [path], (f"{path}_{attempt}" for attempt in itertools.count(2))
    )
    return next(
        p for p in candidates if exists(spark, f"{p}/_SUCCESS") or not exists(spark, p)
    )


def _apply_filter(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows of ``docs`` that satisfy ``condition`` after scoring.

    The input columns are packed into a struct so that ``score_fn`` cannot overwrite them.
    """
    packed = docs.select("text", F.struct("*").alias("document"))
    return score_fn(packed).filter(condition).select("document.*")


if __name__ == "__main__":
    cli.main(jobs={"run": run})
