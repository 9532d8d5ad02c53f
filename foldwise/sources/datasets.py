"""The two model input schemas, and helpers that convert arbitrary tables to them.

Ratings are ``row_id, user_id, movie_id, rating``. Samples are ``sample_id, diagnosis, features``.
The first column of each is a unique key, used to assign splits and folds and to break ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import recode
from foldwise.functions.vectors import is_valid_vector

MIN_RATING, MAX_RATING = 0.5, 5.0
DIAGNOSES = BENIGN, MALIGNANT = "B", "M"


def in_rating_range() -> Column:
    """Check that ``rating`` is within the valid range. False for NaN."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_usable_rating() -> Column:
    """Check that a row has a user ID, a movie ID and an in-range rating. Never null."""
    has_ids = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return has_ids & F.col("rating").isNotNull() & in_rating_range()


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to ratings that are valid for training. Duplicates are retained."""
    return ratings.where(is_usable_rating())


def to_interaction_table(
    df: DataFrame, key: str, user: str, item: str, rating: str
) -> DataFrame:
    """Map the given columns to the ratings schema and drop invalid rows."""
    ratings = df.select(
        F.col(key).cast("bigint").alias("row_id"),
        F.col(user).try_cast("bigint").alias("user_id"),
        F.col(item).try_cast("bigint").alias("movie_id"),
        F.col(rating).try_cast("double").alias("rating"),
    )
    return usable_ratings(ratings)


def to_feature_table(
    df: DataFrame,
    key: str,
    features: str | Sequence[str],
    label: str,
    positive: object = None,
) -> DataFrame:
    """Map a DataFrame with a vector column, or one column per feature, to the samples schema.

    Null features keep their position in the vector. Labels are binarized only if a ``positive``
    label is given.
    """
    vector = F.col(features) if isinstance(features, str) else F.array(*features)
    samples = df.select(
        F.col(key).cast("bigint").alias("sample_id"),
        F.col(label).alias("diagnosis"),
        vector.cast("array<double>").alias("features"),
    )
    return samples if positive is None else binarize_labels(samples, positive)


def binarize_labels(samples: DataFrame, positive: object) -> DataFrame:
    """Map the ``positive`` label to malignant and all others to benign, for binary classifiers."""
    is_positive = F.col("diagnosis") == positive
    return samples.withColumn("diagnosis", recode(is_positive, MALIGNANT, BENIGN))


def is_trainable(n_features: int) -> Column:
    """Check that a sample has a valid diagnosis and a complete feature vector. Never null."""
    has_valid_label = F.coalesce(
        F.col("diagnosis").isin(BENIGN, MALIGNANT), F.lit(False)
    )
    return has_valid_label & is_valid_vector(F.col("features"), n_features)


def is_malignant() -> Column:
    """Return the label as a boolean classification target."""
    return F.col("diagnosis") == MALIGNANT


def predict_diagnosis(p_malignant: Column) -> Column:
    """Predict malignant if the probability exceeds 0.5, else benign. Null input gives null."""
    return recode(p_malignant > 0.5, MALIGNANT, BENIGN)
