import numpy as np
import pytest
from pyspark.sql import functions as F

from porchlight.llm.language import (
    Features,
    identify_languages,
    filter_by_language,
    train_identifier,
)
from porchlight.llm.queries import document_languages
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered

ENGLISH = "the weather is nice and the house is warm "
GERMAN = "das Wetter ist schön und die Straße ist ruhig "


def train(spark, rows, **options):
    return train_identifier(
        create_parameter_df(spark, rows, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        [(ENGLISH, "en"), (GERMAN, "de"), (GERMAN, None), (None, "fr"), ("123", "es")],
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("de", "en")
    probabilities = np.exp(
        model.log_probabilities,
        where=model.log_probabilities != 0,
        out=np.zeros((2, 1 << 18)),
    )
    assert probabilities.sum(axis=1) == pytest.approx([1, 1], abs=1e-2)


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?!",
        "\u0301",
        "THE HOUSE",
        "die Straße",
        "die Straße",
        "日本語のテキスト",
    ]
    predictions = collect_in_id_order(
        identify_languages(numbered(spark, texts).coalesce(1), model), "language"
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert [prediction.label for prediction in predictions[4:7]] == ["en", "de", "de"]
    assert predictions[5] == predictions[6] and 0.9 < predictions[5].score <= 1
    assert predictions[7].label in model.languages and predictions[7].score < 0.2
    assert identify_languages(numbered(spark, []), model).collect() == []


def test_classifies_long_text_without_truncation(spark, model):
    texts = [ENGLISH * 5000 + GERMAN * 9000, GERMAN * 5000 + ENGLISH * 9000]
    predictions = collect_in_id_order(
        identify_languages(numbered(spark, texts), model), "language"
    )
    assert [prediction.label for prediction in predictions] == ["de", "en"]


def test_ties_resolve_to_first_label_and_empty_model_returns_undetermined(spark):
    docs = numbered(spark, ["same"])
    tied_model = train(spark, [("same", "b"), ("same", "a")])
    assert identify_languages(docs, tied_model).first().language == ("a", 0.5)
    assert identify_languages(docs, train(spark, [])).first().language == ("und", 0.0)


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        train(
            spark, [("a", label) for label in "xyz"], features=Features(bucket_bits=25)
        )


def test_filter_keeps_requested_languages_and_preserves_other_columns(spark, model):
    docs = numbered(spark, [ENGLISH, GERMAN, None, "日本語"]).withColumn(
        "language", F.lit("mine")
    )
    assert [
        (row.doc_id, row.lang, row.language)
        for row in filter_by_language(docs, model).collect()
    ] == [
        (0, "en", "mine"),
        (1, "de", "mine"),
    ]
    assert collect_in_id_order(
        filter_by_language(docs, model, languages=["de"]), "lang"
    ) == ["de"]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(sample_docs) and len(is_correct) > 200
    assert np.mean(is_correct) > 0.98
