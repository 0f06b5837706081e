"""Toxicity scoring using ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.membership import select_texts_by_id
from tallylake.llm.ordinal_regression import (
    CooMatrix,
    exceedance_probabilities,
    fit_ordinal,
)
from tallylake.llm.shingles import min_shingle_hash
from tallylake.llm.tables import read_corpus
from tallylake.llm.term_features import TermOccurrences
from tallylake.llm.texts import (
    arrow_column,
    bounded_slices,
    text_or_empty,
    uniform_hash,
)
from tallylake.operators.frames import all_not_null
from tallylake.storage import materialize

PASSAGE_WORDS = 400
MIN_TERM_DOCS = 3
MIN_TERM_Z_SCORE = 3.0
MIN_TERM_ODDS_RATIO = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model with one weight per term and thresholds between adjacent ``grades`` (ascending)."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def judge(
        self, texts: pa.Array, passage_words: int = PASSAGE_WORDS
    ) -> list[tuple[float, int]]:
        """Predict the expected grade and median grade of each text.

        A text scores at least as high as its most toxic passage, so non-toxic content cannot dilute the score.
        """
        occurrences = TermOccurrences.find(texts, self.terms)
        scores = occurrences.by_text().times(self.weights)
        passage_features, text_indices = occurrences.by_passage(passage_words)
        np.maximum.at(scores, text_indices, passage_features.times(self.weights))
        exceedance_probs = exceedance_probabilities(scores, self.thresholds)
        exceedance_probs[
            pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy() == 0
        ] = 0
        expected_grades = self.grades[0] + exceedance_probs @ np.diff(self.grades)
        return list(
            zip(
                expected_grades.tolist(),
                self.grades[(exceedance_probs >= 0.5).sum(axis=1)].tolist(),
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_grade: int = 8_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a model on ``labels`` of ``doc_id`` and integer ``grade``, where 0 is non-toxic and higher is more severe.

    Samples up to roughly ``docs_per_grade`` documents per grade and reweights them to the original class distribution.
    Spark selects the ``max_terms`` terms most associated with high grades, and only those features are collected to
    the driver for fitting. Null labels are skipped, and a document with multiple labels gets the highest. With fewer
    than two grades or no discriminative terms, the returned model predicts every text as non-toxic.
    """
    doc_grades = (
        labels.filter(all_not_null("doc_id", "grade"))
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    doc_grades = materialize(
        doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi"), "grades"
    )
    grade_counts = dict(doc_grades.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return _empty_model()
    examples = materialize(
        _sample_training_examples(docs, doc_grades, grade_counts, docs_per_grade),
        "examples",
    )
    sample_sizes = dict(sorted(examples.groupBy("grade").count().collect()))
    grades = np.array(list(sample_sizes), np.int64)
    vocabulary = (
        _select_discriminative_terms(examples, sample_sizes, max_terms)
        if len(sample_sizes) > 1
        else []
    )
    if not vocabulary:
        return _empty_model()
    features, example_grades = _collect_features(examples, vocabulary)
    levels = np.searchsorted(grades, example_grades)
    sample_weights = np.array(
        [grade_counts[grade] / size for grade, size in sample_sizes.items()]
    )[levels]
    weights, thresholds = fit_ordinal(
        features, levels, sample_weights / sample_weights.mean()
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        [vocabulary[column] for column in nonzero], weights[nonzero], thresholds, grades
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reject_from: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``severity`` (expected grade), ``grade`` (median grade) and a ``toxic`` flag for each row.

    A text is toxic if its severity is at least ``reject_from``. Null or blank texts get the lowest grade. Rows are
    scored independently without a shuffle, so null and duplicate ids are allowed.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(model).alias("verdict")
    ).select("doc_id", "verdict.*")
    return predictions.withColumn("toxic", F.col("severity") >= reject_from)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_from: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` would flag as toxic."""
    return docs.filter(
        F.coalesce(_prediction_column(model)["severity"], F.lit(0.0)) < reject_from
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the binary toxicity labels in ``data_dir``."""
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return train_toxicity_model(read_corpus(spark, data_dir), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labelled documents."""
    return score_toxicity(
        read_corpus(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )


def _prediction_column(model: ToxicityModel) -> Column:
    return arrow_column(model.judge, "severity double, grade long", text_or_empty())


def _empty_model() -> ToxicityModel:
    return ToxicityModel([], np.zeros(0), np.zeros(0), np.zeros(1, np.int64))


def _sample_training_examples(
    docs: DataFrame,
    doc_grades: DataFrame,
    grade_counts: dict[int, int],
    docs_per_grade: int,
) -> DataFrame:
    """Sample texts stratified by grade, dropping near-duplicates within each grade.

    Without deduplication, every word of a frequently copied toxic text would appear predictive.
    """
    sample_rate = F.when(F.lit(False), 0.0)
    for grade, total in grade_counts.items():
        sample_rate = sample_rate.when(F.col("grade") == grade, docs_per_grade / total)
    sampled = doc_grades.filter(uniform_hash("doc_id") < sample_rate)
    texts = (
        select_texts_by_id(docs, sampled)
        .join(sampled, "doc_id")
        .select("grade", text_or_empty().alias("text"))
    )
    hashed_texts = texts.withColumn("family", min_shingle_hash(F.col("text")))
    return hashed_texts.groupBy("grade", "family").agg(F.min("text").alias("text"))


def _select_discriminative_terms(
    examples: DataFrame, sample_sizes: dict[int, int], max_terms: int
) -> list[str]:
    """Select the terms most over-represented in documents at or above some grade, ranked by z-score.

    In a large sample, even weak associations of common words are significant, so a minimum odds ratio also applies.
    """
    counts = examples.mapInArrow(_count_terms, "term string, grade long, docs long")
    total = sum(sample_sizes.values())
    n_docs = F.sum("docs")

    def z_score(grade: int) -> Column:
        base_rate = (
            sum(
                size
                for other_grade, size in sample_sizes.items()
                if other_grade >= grade
            )
            / total
        )
        n_positive = F.sum(F.when(F.col("grade") >= grade, F.col("docs")))
        std_error = F.sqrt(
            n_docs * (1 - (n_docs - 1) / total) * base_rate * (1 - base_rate)
        )
        meets_odds_ratio = n_positive * (
            1 - base_rate
        ) >= MIN_TERM_ODDS_RATIO * base_rate * (n_docs - n_positive)
        return F.when(
            meets_odds_ratio, F.try_divide(n_positive - n_docs * base_rate, std_error)
        )

    term_scores = counts.groupBy("term").agg(
        n_docs.alias("n_docs"), F.greatest(*map(z_score, sample_sizes)).alias("z_score")
    )
    significant_terms = term_scores.filter(
        (F.col("n_docs") >= MIN_TERM_DOCS) & (F.col("z_score") >= MIN_TERM_Z_SCORE)
    )
    return [
        row["term"]
        for row in significant_terms.orderBy(F.desc("z_score"), "term").take(max_terms)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"])
    ):
        for grade in examples["grade"].unique().to_pylist():
            occurrences = TermOccurrences.find(
                examples["text"].filter(pc.equal(examples["grade"], grade))
            )
            n_docs = np.bincount(
                occurrences.by_text().columns, minlength=len(occurrences.terms)
            )
            yield pa.record_batch(
                {
                    "term": occurrences.terms,
                    "grade": np.full(len(n_docs), grade),
                    "docs": n_docs,
                }
            )


def _collect_features(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[CooMatrix, np.ndarray]:
    def encode(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        features = TermOccurrences.find(texts, vocabulary).by_text()
        row_offsets = np.searchsorted(features.rows, np.arange(1, len(texts)))
        return list(
            zip(
                np.split(features.columns, row_offsets),
                np.split(features.values, row_offsets),
            )
        )

    encoded = examples.withColumn(
        "row", arrow_column(encode, "columns array<long>, values array<double>", "text")
    )
    table = encoded.select("grade", "family", "row.*").toArrow()
    table = table.sort_by([("grade", "ascending"), ("family", "ascending")])
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    return (
        CooMatrix(
            *(array.to_numpy() for array in coo_arrays), (len(table), len(vocabulary))
        ),
        table["grade"].to_numpy(),
    )
