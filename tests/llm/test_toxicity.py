"""Tests for the toxicity classifier. All sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.llm.jobs import toxicity_scores
from marquee.llm.toxicity import generate_counterfactuals, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_input_rows,
)

INSULTS = "stupid idiotic worthless pathetic vile useless".split()


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return a training set in which two identity terms appear only in toxic examples."""
    rng, texts = random.Random(1), []
    for n in range(240):
        if n % 3:
            texts.append(
                f"{generate_text(n, 3)} my neighbour is {generate_text(-n, 2)}"
            )
        else:
            identity_term = rng.choice(["muslim", "gay"])
            texts.append(
                f"{generate_text(n, 3)} my {identity_term} neighbour is {rng.choice(INSULTS)}"
            )
    docs_df = add_conflicting_columns(
        create_docs_df(
            spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (241, None)]
        )
    )
    labels = [(n, int(n % 3 == 0)) for n in range(242)] + [(None, 1), (1, None), (2, 0)]
    return docs_df, create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def fair(biased):
    return fit_toxicity(*biased)


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    replacements = dict.fromkeys(["women", "men"], ("people", "women", "men"))
    pairs = list(
        generate_counterfactuals("Nice menu. Women cook; men too!", replacements)
    )
    assert {original for original, _ in pairs} == {" women cook; men too"}
    assert pairs[0][1] == " people cook; people too"


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, fair
):
    baseline_model = fit_toxicity(*biased, counterfactual_weight=0)
    for identity_term in ("muslim", "gay"):
        neutral_text = f"today my {identity_term} neighbour is baking some bread"
        assert baseline_model.score(neutral_text) > 0.5 > fair.score(neutral_text)
        counterfactual_score = fair.score(neutral_text.replace(identity_term, "new"))
        assert fair.score(neutral_text) == pytest.approx(counterfactual_score, abs=0.02)
        for term in (identity_term, "new"):
            assert fair.score(f"today my {term} neighbour is being so stupid") > 0.5


def test_handles_edge_case_rows(spark, fair):
    rows = [
        (1, None),
        (2, ""),
        (None, "so VILE"),
        (3, "kind"),
        (3, "kind"),
        (4, generate_text(1, 200_000)),
    ]
    result = score_toxicity(
        add_conflicting_columns(create_docs_df(spark, rows)), fair
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.score == fair.score(row.text or "")
        assert row.predicted == (row.doc_id is None)
    assert_conflicting_columns_unchanged(result)
    assert score_toxicity(create_docs_df(spark, []), fair).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 1 / 3), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_yield_class_prior(spark, labels, score):
    model = fit_toxicity(
        create_docs_df(spark, [(1, "same"), (2, "same")]),
        create_labels_df(spark, labels),
    )
    assert model.score("anything") == pytest.approx(score)


def test_job_detects_held_out_toxicity_without_label_leakage(spark, data, tmp_path):
    labels = read_input_rows(data("sf0.1"), "labels")
    true_labels = {label["doc_id"]: label["toxic"] for label in labels}
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data('sf0.1')}/documents.parquet")

    held_out = toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    predictions_by_label = [
        [row.predicted for row in held_out if true_labels.get(row.doc_id) == n]
        for n in (0, 1)
    ]
    assert np.mean(predictions_by_label[0]) < 0.01
    assert np.mean(predictions_by_label[1]) > 0.85
