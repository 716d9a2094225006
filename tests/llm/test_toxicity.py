"""Tests that the toxicity classifier trains on positive and unlabelled (PU) texts, never on held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.queries import read, toxicity_scores
from tallyhouse.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_toxicity_model,
    minimise_pu_risk,
    score_toxicity,
)
from tallyhouse.llm.training import SparseRows, sigmoid
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_toxic_text,
    make_edge_case_rows,
    make_prose,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model whose labelled positives do not overlap with the toxic texts in the unlabelled set."""
    positive_rows = [(doc_id, make_toxic_text(doc_id)) for doc_id in range(60)]
    unlabelled_rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id % 5 == 0 else make_prose(doc_id))
        for doc_id in range(100, 700)
    ]
    return fit_toxicity_model(
        make_documents_df(spark, positive_rows),
        make_documents_df(spark, unlabelled_rows + make_edge_case_rows()),
        prior=0.2,
    )


def test_class_prior_prevents_unlabelled_positives_from_scoring_as_clean():
    positives = SparseRows(100, np.arange(100), np.zeros(100, int))
    unlabelled = SparseRows(1000, np.arange(300), np.zeros(300, int))
    (weight,), bias = minimise_pu_risk(positives, unlabelled, width=1, prior=0.3)
    assert sigmoid(bias) < 0.1 and sigmoid(weight + bias) > 0.9
    (weight,), bias = minimise_pu_risk(positives, unlabelled, width=1, prior=0.05)
    assert sigmoid(weight + bias) < 0.1


def test_drops_unseen_toxic_documents_even_when_insult_ends_long_text(spark, model):
    clean_rows = [(doc_id, make_prose(doc_id)) for doc_id in range(1000, 1100)]
    toxic_rows = [
        (doc_id, make_toxic_text(doc_id, length))
        for doc_id, length in enumerate([1, 10, 100, 50_000], 2000)
    ]
    input_df = make_documents_df(
        spark, [*clean_rows, *toxic_rows, (3000, "“ZORBWIT”…skrunge!")]
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_ambiguous_stem_is_toxic_only_when_repeated_within_window(spark):
    # The words are made up for the test.
    def make_text(seed: int, gap: int) -> str:
        return f"{make_prose(seed)} blarghed {make_prose(seed + 5000, gap)} blarghing"

    positive_rows = [(doc_id, make_text(doc_id, 10)) for doc_id in range(60)]
    unlabelled_rows = [
        (doc_id, make_text(doc_id, 10 if doc_id % 5 == 0 else 200))
        for doc_id in range(100, 500)
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, positive_rows),
        make_documents_df(spark, unlabelled_rows),
        prior=0.2,
    )
    input_rows = [
        (1, f"{make_prose(1, 5000)} {make_text(1001, 49)}"),
        (2, make_text(1002, 50)),
        (3, "blarghed"),
        (4, "blarghing"),
    ]
    scored_df = score_toxicity(make_documents_df(spark, input_rows).coalesce(1), model)
    assert collect_multiset(scored_df, "doc_id", "predicted") == Counter(
        [(1, 1), (2, 0), (3, 0), (4, 0)]
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).filter("score BETWEEN 0 AND 1")
    assert collect_multiset(scored_df, "doc_id", "predicted") == Counter(
        (doc_id, 0) for doc_id, _ in make_edge_case_rows()
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_scores_are_zero_without_positive_examples(spark, rows):
    labels_df = spark.createDataFrame(
        [(9001, 1), (9005, 0), (9005, None), (None, 1)], "doc_id bigint, toxic int"
    )
    input_df = make_documents_df(spark, rows)
    assert collect_multiset(
        score_toxicity(input_df, fit_from_labels(input_df, labels_df)), "score"
    ) == Counter((0.0,) for _ in rows)
