"""Star rating prediction from review text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.retail.reviews import MAX_RATING, MIN_RATING, has_valid_rating
from tallylake.retail.staging import stg_reviews

NUM_HASH_FEATURES = 2**16
REG_PARAM = 0.3
MAX_ITERATIONS = 20


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram ``features`` from the full title and comment; bigrams capture "not good"."""
    text = F.lower(F.concat_ws(" ", "title", "customer_comment"))
    tokens = reviews.withColumn(
        "_words", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(tokens)
    terms = bigrams.withColumn("_terms", F.concat("_words", "_pairs"))
    return HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(terms)


def predict_ratings(reviews: DataFrame, cut_off: datetime) -> DataFrame:
    """Fit a ridge regression on reviews with a valid rating before ``cut_off``, then score all other reviews."""
    reviews = with_text_features(reviews)
    is_train = (has_valid_rating() & (F.col("created_at") < cut_off)).eqNullSafe(True)
    train = reviews.filter(is_train)
    scored = reviews.filter(~is_train)
    if train.isEmpty():
        scored = scored.withColumn("prediction", F.lit((MIN_RATING + MAX_RATING) / 2))
    else:
        regression = LinearRegression(
            labelCol="rating", regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        scored = regression.fit(train.select("features", "rating")).transform(scored)
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(MIN_RATING)), F.lit(MAX_RATING)
    )
    return scored.select(
        "review_id",
        "created_at",
        "rating",
        clipped_prediction.alias("predicted_rating"),
    )


def review_rating_prediction(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc(2025, 1, 1)
) -> DataFrame:
    """Predict star ratings from review text to impute missing or invalid ratings and check new ones."""
    return predict_ratings(stg_reviews.read(spark, data_dir), cut_off)
