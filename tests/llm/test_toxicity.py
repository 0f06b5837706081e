"""Tests for toxicity scoring and filtering. The toxic words are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm.ordinal_regression import CooMatrix, fit_ordinal
from tallylake.llm.tables import read_corpus
from tallylake.llm.toxicity import (
    PASSAGE_WORDS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import make_corpus_df, generate_random_words
from tests.support import sample_data_dir, make_df, collect_sorted_rows

TOXIC_WORDS = [[], ["blorp", "snarf"], ["grumblix", "zonkle"], ["vexxor", "krudnik"]]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 4)) < 0.3).astype(float)
    weights = np.array([3.0, 1.5, 0.5, 0.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = CooMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    fitted_weights, fitted_thresholds = fit_ordinal(
        features, levels, np.ones(len(dense))
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_model_has_high_recall_and_low_false_positive_rate_on_holdout(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_data_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    is_holdout = F.col("doc_id") % 4 == 0
    model = train_toxicity_model(
        docs_df, labels_df.filter(~is_holdout), docs_per_grade=2000
    )
    scored_df = (
        score_toxicity(docs_df.filter(is_holdout), model)
        .drop("grade")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(
            scored_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int")))
        )
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_severity_increases_with_grade_and_scoring_handles_edge_cases(spark, chance):
    vocabulary = generate_random_words(chance, 300)

    def generate_text(grade, num_words=40):
        return " ".join(
            chance.choices(vocabulary, k=num_words)
            + TOXIC_WORDS[grade] * (num_words // 40)
        )

    train_df = make_corpus_df(
        spark,
        [
            *[(doc_id, generate_text(doc_id % 4)) for doc_id in range(400)],
            (400, None),
            (None, "x"),
        ],
    )
    grades = [
        *[(doc_id, 2 * (doc_id % 4)) for doc_id in range(402)],
        (3, 0),
        (4, None),
        (None, 6),
    ]
    model = train_toxicity_model(
        train_df, make_df(spark, "doc_id bigint, grade int", grades)
    )
    rows = [(grade, generate_text(grade)) for grade in range(4)]
    rows += [
        (4, None),
        (5, " "),
        (6, generate_text(0, 200_000)),
        (7, generate_text(3, 200_000)),
        *[(None, "VEXXOR,krudniks!")] * 2,
    ]
    test_df = make_corpus_df(spark, rows)
    scored_rows = collect_sorted_rows(score_toxicity(test_df, model, reject_from=1))
    assert [grade for _, _, grade, _ in scored_rows] == [6, 6, 0, 2, 4, 6, 0, 0, 0, 6]
    assert all(
        abs(severity - grade) < 0.7 and is_toxic == (grade > 0)
        for _, severity, grade, is_toxic in scored_rows
    )
    clean_df = drop_toxic(test_df, model, reject_from=1)
    assert clean_df.columns == test_df.columns and collect_sorted_rows(
        clean_df.select("doc_id")
    ) == [(0,), (4,), (5,), (6,)]
    assert score_toxicity(make_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "place", [0, PASSAGE_WORDS // 2 - 1, PASSAGE_WORDS - 1, 100_000]
)
def test_flags_toxic_passage_at_any_position_but_not_isolated_words(place):
    model = ToxicityModel(
        ["blorp", "snarf"], np.array([8.0, 8.0]), np.array([8.0]), np.array([0, 1])
    )
    neutral_words = ["calm"] * 100_000
    toxic_text = " ".join(
        [*neutral_words[:place], "blorp", "snarf", *neutral_words[place:]]
    )
    isolated_words_text = " ".join(["blorp", *neutral_words, "snarf"])
    texts = pa.array(
        [
            "not judged",
            "",
            isolated_words_text,
            toxic_text,
            isolated_words_text,
            "blorp snarf",
        ]
    )[1:]
    assert [grade for _, grade in model.judge(texts)] == [0, 0, 1, 0, 1]


@pytest.mark.parametrize(
    "grades",
    [[], [(1, 1)], [(1, 1), (2, 0)]],
    ids=["no labels", "one grade", "no evidence"],
)
def test_rejects_no_documents_with_insufficient_training_data(spark, grades):
    docs_df = make_corpus_df(spark, [(1, "blorp"), (2, None)])
    model = train_toxicity_model(
        docs_df, make_df(spark, "doc_id bigint, grade int", grades)
    )
    assert collect_sorted_rows(score_toxicity(docs_df, model)) == [
        (1, 0.0, 0, False),
        (2, 0.0, 0, False),
    ]
