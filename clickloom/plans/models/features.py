"""Categorical features for the linear models."""

from collections.abc import Iterable

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame


def hash_features(
    df: DataFrame, columns: Iterable[str], num_features: int
) -> DataFrame:
    """Add a `features` vector. Hashing needs no vocabulary, so free-text values cannot increase the model size."""
    names = list(columns)
    return FeatureHasher(
        inputCols=names,
        categoricalCols=names,
        outputCol="features",
        numFeatures=num_features,
    ).transform(df)
