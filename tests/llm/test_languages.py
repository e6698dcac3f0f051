"""Tests for language identification."""

import numpy as np
import pytest

from marquee.llm.jobs import language_predictions
from marquee.llm.languages import (
    identify_languages,
    fit_language_model,
    select_mixtures,
)
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_input_rows,
)

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka ta la na ma pa".split(),
    "oo": "sho vro glo pto dro".split(),
    "ru": "жи ли на ко ст".split(),
}


def generate_language_text(language: str, num_words: int, seed: object = "new") -> str:
    return generate_text(seed, num_words, LANGUAGE_SYLLABLES[language]) + " "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, 200, n), language)
        for language in LANGUAGE_SYLLABLES
        for n in range(4)
    ]
    rows += [(None, None, "xx"), (9, "unlabelled", None)]
    return fit_language_model(
        add_conflicting_columns(create_docs_df(spark, rows, "lang"))
    )


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    segments = {
        "oo": generate_language_text("oo", 300),
        "aa": generate_language_text("aa", 200),
        "ru": generate_language_text("ru", 50),
    }
    text = "".join(segments.values())
    prediction = identify_languages(create_docs_df(spark, [(1, text)]), model).first()
    proportions = {
        language: len(segment.encode()) / len(text.encode())
        for language, segment in segments.items()
    }
    assert [component.lang for component in prediction.mixture] == list(segments)
    assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.02)
    assert (prediction.lang_pred, prediction.score) == (
        "oo",
        pytest.approx(proportions["oo"], abs=0.02),
    )


def test_second_language_requires_likelihood_gain_above_penalty():
    log_likelihoods = np.array([[0.0] * 9 + [-15], [-15.0] * 9 + [0]])
    spans = np.array([10])
    assert select_mixtures(log_likelihoods, spans, 20)[0].ravel().tolist() == [1, 0]
    assert select_mixtures(log_likelihoods, spans, 5)[0].ravel() == pytest.approx(
        [0.9, 0.1], 1e-4
    )


def test_edge_case_rows(spark, model):
    assert model.languages == sorted(LANGUAGE_SYLLABLES)
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 € — 😀", "und"),
        (None, "жили", "ru"),
    ]
    rows += [(4, "KATALA", "aa")] * 2 + [
        (5, generate_language_text("oo", 150_000) + "kata", "oo")
    ]
    result = identify_languages(
        add_conflicting_columns(create_docs_df(spark, rows, "expected")), model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.lang_pred == row.expected
        assert (
            (row.score, row.mixture) == (0, [])
            if row.expected == "und"
            else row.score > 0.9
        )
    assert_conflicting_columns_unchanged(result)


def test_indistinguishable_languages_tie(spark):
    docs = create_docs_df(spark, [(1, "kata", "b"), (2, "kata", "a")], "lang")
    prediction = identify_languages(docs, fit_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_table(spark, model):
    empty_docs = create_docs_df(spark, [], "lang")
    assert identify_languages(empty_docs, model).collect() == []
    predictions = identify_languages(
        create_docs_df(spark, [(1, "kata")]), fit_language_model(empty_docs)
    )
    assert predictions.first().lang_pred == "und"


def test_job_is_accurate_on_held_out_documents(spark, data):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(data("sf0.01"))
    }
    held_out = language_predictions(spark, data("sf0.01")).where("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
