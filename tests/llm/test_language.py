"""Test language identification on held-out labels and mixtures of synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.language import fit_language_model, identify_languages
from tests.llm.support import collect_column, create_documents_df, generate_prose

SYLLABLES = {
    "aa": "ta re mo in ul pe",
    "bb": "ski zo wy ch in ta",
    "cc": "да ну ко ли ве ст",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 60
    texts = [generate_prose(rng, 60, SYLLABLES[language]) for language in languages]
    documents_df = create_documents_df(
        spark, [*texts, None, "123", "x"], lang=[*languages, "aa", "dd", None]
    )
    return fit_language_model(documents_df, documents_per_language=30)


def test_job_predictions_match_held_out_labels(spark, large_dir):
    labels_df = jobs.read_table(spark, large_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        jobs.run_language_id(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    accuracy, min_score, max_score = held_out_df.agg(
        accuracy_expr, F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.99 and 0 <= min_score <= max_score <= 1


def test_training_ignores_held_out_labels(spark, sample_dir):
    documents_df = jobs.read_table(spark, sample_dir, "documents")
    mislabelled_df = documents_df.withColumn(
        "lang", F.when(jobs.held_out(), "xx").otherwise(F.col("lang"))
    )
    assert jobs.train_language_model(mislabelled_df).languages == [
        "de",
        "en",
        "es",
        "fr",
    ]


def test_training_skips_language_without_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


@pytest.mark.parametrize(
    "words",
    [{"aa": 300}, {"bb": 210, "aa": 90}, {"cc": 50_000, "aa": 30_000, "bb": 20_000}],
)
def test_detects_language_shares_in_mixed_text(spark, model, words):
    rng = random.Random(1)
    text = "\n".join(
        generate_prose(rng, words[language], SYLLABLES[language])
        for language in reversed(words)
    )
    row = identify_languages(create_documents_df(spark, [text]), model).first()
    expected_shares = {
        language: count / sum(words.values()) for language, count in words.items()
    }
    assert dict(row.languages) == pytest.approx(expected_shares, abs=0.04)
    assert (row.lang_pred, row.score) == (next(iter(words)), row.languages[0].share)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    text = generate_prose(random.Random(2), 200, SYLLABLES["aa"]) + " дану"
    assert identify_languages(
        create_documents_df(spark, [text]), model
    ).first().languages == [("aa", 1)]


def test_unknown_language_words_lower_the_score(spark, model):
    rng = random.Random(3)
    known_text = generate_prose(rng, 60, SYLLABLES["aa"])
    unknown_text = generate_prose(rng, 140, "κα λη με ρα σο")
    result_df = identify_languages(
        create_documents_df(spark, [f"{known_text} {unknown_text}", unknown_text]),
        model,
    )
    assert collect_column(result_df, "score") == pytest.approx([0.3, 0], abs=0.02)
    assert collect_column(result_df, "lang_pred")[0] == "aa"


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3", "€ — ½ 😀", "ДАНУ!", "ДАНУ!"]
    documents_df = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("x"), "fields": F.lit(1)}
    )
    result_df = identify_languages(documents_df, model).sort("doc_id")
    expected = [("und", 0, 1)] * 5 + [("cc", 1, 1)] * 2
    assert result_df.select("lang_pred", "score", "fields").collect() == expected


def test_ties_break_by_document_count_then_name(spark):
    documents_df = create_documents_df(
        spark, ["same"] * 5, lang=["c", "c", "b", "b", "a"]
    )
    result_df = identify_languages(documents_df, fit_language_model(documents_df))
    assert collect_column(result_df, "lang_pred") == ["b"] * 5


def test_rejects_more_than_max_languages(spark):
    documents_df = create_documents_df(
        spark, ["one", "two", "three"], lang=["a", "b", "c"]
    )
    assert fit_language_model(documents_df, max_languages=3).languages == [
        "a",
        "b",
        "c",
    ]
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(documents_df, max_languages=2)


def test_model_without_training_data_predicts_undetermined(spark):
    documents_df = create_documents_df(spark, ["word"]).withColumn("lang", F.lit(None))
    model = fit_language_model(documents_df)
    assert collect_column(identify_languages(documents_df, model), "lang_pred") == [
        "und"
    ]
    empty_df = documents_df.limit(0)
    assert identify_languages(empty_df, fit_language_model(empty_df)).collect() == []
