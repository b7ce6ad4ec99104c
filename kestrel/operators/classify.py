"""The evergreen page classifier: a two-class decision tree from ``pyspark.ml``.

Features arrive as ``array<double>`` and become vectors with ``array_to_vector``, which
attaches no attribute metadata, so the tree treats every feature, the one-hot block
included, as continuous.
"""

from __future__ import annotations

import time

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Settings of the default tree: impurity, maximum depth, bins.
DEFAULT_IMPURITY = "entropy"
DEFAULT_MAX_DEPTH = 10
DEFAULT_MAX_BINS = 10
DEFAULT_SEED = 42
CLASS_NAMES = {0: "ephemeral", 1: "evergreen"}


def as_vectors(features: DataFrame) -> DataFrame:
    """Adds ``vector``, the features array as an ML vector."""
    return features.withColumn("vector", array_to_vector("features"))


def fit_tree(train: DataFrame, impurity: str = DEFAULT_IMPURITY, max_depth: int = DEFAULT_MAX_DEPTH,
             max_bins: int = DEFAULT_MAX_BINS, seed: int = DEFAULT_SEED) -> tuple[DecisionTreeClassificationModel, int]:
    """Fits the tree on rows with ``label`` and ``features``; returns it and the fit time in ms."""
    clf = DecisionTreeClassifier(
        featuresCol="vector", labelCol="label", predictionCol="prediction",
        impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed,
    )
    data = as_vectors(train.select("label", "features"))
    t0 = time.perf_counter()
    model = clf.fit(data)
    return model, int(round((time.perf_counter() - t0) * 1000))


def predict_classes(model: DecisionTreeClassificationModel, features: DataFrame) -> DataFrame:
    """The input columns plus ``prediction`` int (0 or 1)."""
    cols = features.columns
    scored = model.transform(as_vectors(features))
    return scored.select(*cols, F.col("prediction").cast("int").alias("prediction"))


def describe_class(prediction) -> "F.Column":
    """'ephemeral' for class 0, 'evergreen' for class 1."""
    return F.when(prediction == 0, F.lit(CLASS_NAMES[0])).when(prediction == 1, F.lit(CLASS_NAMES[1]))
