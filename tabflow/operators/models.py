"""Model fitting and scoring with MLlib (distributed optimisers and tree learners)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabflow.runtime import new_output_path

COEFFICIENT_SCHEMA = StructType(
    [StructField("feature", StringType()), StructField("coefficient", DoubleType())]
)
IMPORTANCE_SCHEMA = StructType(
    [StructField("feature", StringType()), StructField("importance", DoubleType())]
)


def tree_partitions(rows: int) -> int:
    """Tasks per pass of a tree learner: their number and their size both grow with the root of ``rows``."""
    return math.isqrt(rows) // 25 + 1


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows over partitions that follow from the rows alone, placed and ordered by their values.

    Tree learners draw their bootstrap samples per partition and row position.
    With both fixed by the data, a seed gives the same trees on any cluster.
    """
    partitions = partitions or tree_partitions(df.count())
    place = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.repartition(partitions, place).sortWithinPartitions(place)


def fit_logistic(
    train: DataFrame, label: str, features: str = "scaled_features", **params
) -> LogisticRegressionModel:
    """Binary logistic regression with intercept.

    Defaults: no penalty (``regParam=0``), ``maxIter=100``, ``tol=1e-6``.
    """
    settings = {"regParam": 0.0, "elasticNetParam": 0.0, "maxIter": 100, "tol": 1e-6}
    settings.update(params)
    lr = LogisticRegression(featuresCol=features, labelCol=label, **settings)
    fitted = lr.fit(train.withColumn(label, F.col(label).cast("double")))
    # A fresh model carries its training summary and with it the session, which can't be
    # sent to tasks once a query of the session was observed. A loaded one does not.
    return LogisticRegressionModel.load(save_model(fitted, train.sparkSession, "logistic-model"))


def predict_logistic(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add margin vector, probability vector, P(1) as ``p_positive`` and ``prediction``."""
    scored = model.transform(df)
    return scored.withColumn("p_positive", vector_to_array(F.col("probability"))[1])


def logistic_coefficients(
    model: LogisticRegressionModel, names: Sequence[str], spark=None
) -> DataFrame:
    """One row per feature slot plus ``intercept``: ``feature``, ``coefficient``."""
    coefs = model.coefficients.toArray().tolist()
    rows = list(zip(names, coefs)) + [("intercept", float(model.intercept))]
    session = spark or _active()
    return session.createDataFrame(rows, COEFFICIENT_SCHEMA)


def fit_forest_regressor(
    train: DataFrame,
    label: str,
    features: str = "scaled_features",
    seed: int = 1234,
    **params,
) -> RandomForestRegressionModel:
    """Bagged regression trees: 20 trees of depth 5, 32 bins, variance impurity."""
    settings = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "featureSubsetStrategy": "auto"}
    settings.update(params)
    rf = RandomForestRegressor(featuresCol=features, labelCol=label, seed=seed, **settings)
    return rf.fit(spread(train.withColumn(label, F.col(label).cast("double"))))


def predict_forest(model: RandomForestRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, the mean over the trees."""
    return model.transform(df)


def forest_importances(
    model: RandomForestRegressionModel, names: Sequence[str], spark=None
) -> DataFrame:
    """Feature importances by feature name (they sum to 1)."""
    values = model.featureImportances.toArray().tolist()
    session = spark or _active()
    return session.createDataFrame(list(zip(names, values)), IMPORTANCE_SCHEMA)


def scorer(preparation: PipelineModel, model: Model) -> PipelineModel:
    """Fitted preparation and model as one pipeline, to save and load together."""
    return PipelineModel(stages=[*preparation.stages, model])


def save_model(model, spark, name: str) -> str:
    """Save a fitted model or pipeline to a fresh folder; returns the path."""
    path = new_output_path(spark, name)
    model.write().save(path)
    return path


def _active():
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    if session is None:
        raise RuntimeError("no active SparkSession")
    return session
