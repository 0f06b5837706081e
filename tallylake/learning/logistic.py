"""Probability prediction with logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Light L2 regularisation keeps the weights finite when a rare feature perfectly separates the classes.
REG_PARAM = 1e-3
MAX_ITERATIONS = 30


def fit_predict_probability(
    train: DataFrame, to_score: DataFrame, output_col: str
) -> DataFrame:
    """Fit on the ``features`` and binary ``label`` of ``train``, then add the probability of label 1 to ``to_score``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    num_examples, num_positives = train.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return to_score.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(train)
    return model.transform(to_score).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
