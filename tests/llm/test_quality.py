"""Tests that the weak-label model estimates labeller accuracies and the scorer separates unseen junk from prose."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.labellers import ABSTAIN, BAD, GOOD, fit_label_model
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tallyhouse.llm.queries import quality_scores, read
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_junk_text(doc_id) if doc_id < 60 else make_prose(doc_id))
        for doc_id in range(300)
    ]
    return fit_quality_model(make_documents_df(spark, rows + make_edge_case_rows()))


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    is_good = rng.random(40_000) < 0.7
    sensitivity = np.array([0.95, 0.9, 0.8, 0.99, 0.7])
    specificity = np.array([0.9, 0.6, 0.8, 0.5, 0.7])
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], sensitivity, specificity
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert label_model.right_on_bad == pytest.approx(specificity, abs=0.02)


def test_drops_unseen_junk_and_keeps_prose_of_any_length(spark, model):
    clean_rows = [
        (doc_id, make_prose(doc_id, length))
        for doc_id, length in enumerate([1, 3, 8, 40, 500, 5000], 1000)
    ]
    input_df = make_documents_df(
        spark,
        clean_rows
        + [(doc_id, make_junk_text(doc_id, 24)) for doc_id in range(2000, 2020)],
    )
    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, model):
    scored_df = score_quality(
        make_documents_df(spark, make_edge_case_rows()), model
    ).selectExpr("doc_id", "score = 0", "kept")
    blank_flags = [
        (doc_id, not (text or "").strip()) for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(scored_df) == Counter(
        (doc_id, is_blank, not is_blank) for doc_id, is_blank in blank_flags
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    rows = [(doc_id, make_prose(doc_id, 1 + doc_id)) for doc_id in range(200)]
    assert drop_low_quality(make_documents_df(spark, rows)).count() == 200


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []
