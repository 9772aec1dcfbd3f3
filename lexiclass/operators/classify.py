"""Classifier fitting and scoring with Spark ML.

Spark ML supplies the optimisers: logistic regression tree-aggregates gradients per
iteration, the decision tree shuffles split statistics per level, and both cache their
own instances. These helpers only fix settings and column names and turn fitted
models into tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = "features"
LABEL_INDEX = "label_index"


@dataclass(frozen=True)
class LRSettings:
    """Elastic-net logistic regression settings (multinomial above two labels)."""

    max_iter: int = 80
    reg_param: float = 0.3
    elastic_net_param: float = 0.1
    tol: float = 1e-6


@dataclass(frozen=True)
class DTSettings:
    """Gini decision-tree settings."""

    max_depth: int = 10
    min_info_gain: float = 0.0
    max_bins: int = 32
    min_instances_per_node: int = 1
    seed: int = 159147643


@dataclass(frozen=True)
class SVMSettings:
    """Linear SVM settings."""

    max_iter: int = 100
    reg_param: float = 0.1
    tol: float = 1e-6


def fit_lr(train: DataFrame, s: LRSettings = LRSettings()) -> LogisticRegressionModel:
    """Fit logistic regression on ``features`` / ``label_index``."""
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL_INDEX,
        maxIter=s.max_iter,
        regParam=s.reg_param,
        elasticNetParam=s.elastic_net_param,
        tol=s.tol,
        family="auto",
        standardization=True,
        fitIntercept=True,
    )
    return lr.fit(train)


def fit_dt(train: DataFrame, s: DTSettings = DTSettings()) -> DecisionTreeClassificationModel:
    """Fit a Gini decision tree on ``features`` / ``label_index``."""
    dt = DecisionTreeClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL_INDEX,
        impurity="gini",
        maxDepth=s.max_depth,
        minInfoGain=s.min_info_gain,
        maxBins=s.max_bins,
        minInstancesPerNode=s.min_instances_per_node,
        seed=s.seed,
    )
    return dt.fit(train)


def fit_svm(train: DataFrame, s: SVMSettings = SVMSettings()) -> LinearSVCModel:
    """Fit a binary linear SVM on ``features`` / ``label_index`` (1.0 is the positive class)."""
    svm = LinearSVC(featuresCol=FEATURES, labelCol=LABEL_INDEX, maxIter=s.max_iter, regParam=s.reg_param, tol=s.tol, fitIntercept=True)
    return svm.fit(train)


def score(model, features: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probability`` (of the predicted class).

    For a linear SVM, which has no probabilities, ``margin`` (toward class 1.0) is
    added instead and ``probability`` is null.
    """
    scored = model.transform(features)
    if isinstance(model, LinearSVCModel):
        return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).withColumn(
            "probability_of_prediction", F.lit(None).cast("double")
        )
    probs = vector_to_array("probability")
    return scored.withColumn("probability_of_prediction", probs[F.col("prediction").cast("int")])


def lr_coefficients(spark: SparkSession, model: LogisticRegressionModel, labels: list[str], terms: list[str]) -> DataFrame:
    """``label, term, coefficient`` for every (label, term) plus an intercept row per label.

    A binomial model has one coefficient row; it belongs to the second label (index
    1.0) and the first label's row is its negation, as the model's two margins are.
    """
    import numpy as np
    import pandas as pd

    if model.numClasses > 2 or model.coefficientMatrix.numRows > 1:
        matrix = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
    else:
        row = model.coefficients.toArray()
        matrix = np.vstack([-row, row])
        intercepts = np.array([-model.intercept, model.intercept])
    n_labels, n_terms = matrix.shape
    frame = pd.DataFrame(
        {
            "label": np.repeat(np.array(labels[:n_labels], dtype=object), n_terms),
            "term": np.tile(np.array(terms[:n_terms], dtype=object), n_labels),
            "coefficient": matrix.reshape(-1).astype("float64"),
        }
    )
    icpt = pd.DataFrame({"label": labels[:n_labels], "term": [None] * n_labels, "coefficient": intercepts.astype("float64")})
    both = pd.concat([frame, icpt], ignore_index=True)
    return spark.createDataFrame(both, "label string, term string, coefficient double")
