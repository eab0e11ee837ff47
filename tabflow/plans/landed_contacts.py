"""Contacts that arrive in landed export files: do they resemble the known ones, and who will respond?"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import features as feat
from tabflow.operators import models
from tabflow.operators.drift import drift_report
from tabflow.plans.campaign import CATEGORICAL, LABEL, NUMERIC_FEATURES, contacts, with_income
from tabflow.plans.exports import campaign_export_read
from tabflow.runtime import write_table


def save_contact_scorer(df: DataFrame) -> str:
    """Train the response model on all contacts with income; returns where it is saved.

    Category indices, deviations and coefficients are saved as one pipeline.
    """
    data = with_income(df)
    feat.check_category_counts(data, CATEGORICAL)
    pipe = feat.feature_pipeline(NUMERIC_FEATURES, CATEGORICAL, "index", handle_invalid="keep", missing="keep")
    preparation = pipe.fit(data)
    model = models.fit_logistic(preparation.transform(data), LABEL, tol=1e-9, maxIter=500)
    return models.save_model(models.scorer(preparation, model), df.sparkSession, "contact_scorer")


def score_contacts(path: str, df: DataFrame) -> DataFrame:
    """Add ``probability``, that the contact accepts the offer, by the scorer saved at ``path``.

    Each row is scored by its own values alone. A category that training did not see gets
    the index after the known ones. Rows with a missing feature stay, with a NULL probability.
    """
    gaps = [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    gaps += [F.col(c).isNull() for c in CATEGORICAL]
    missing = reduce(lambda a, b: a | b, gaps)
    scored = PipelineModel.load(path).transform(df)
    return scored.select(*df.columns, F.when(~missing, feat.to_array("probability")[1]).alias("probability"))


def landed_contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the contacts of the landed campaign files by a model of the contact table."""
    path = save_contact_scorer(contacts(spark, data_dir))
    landed = campaign_export_read(spark, data_dir).drop(LABEL)
    return write_table(score_contacts(path, landed).select("file_name", "line_no", "ID", "probability"), "landed_contact_scores")


def landed_contact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far landed contacts differ from the contact table, per feature of the response model."""
    return drift_report(contacts(spark, data_dir), campaign_export_read(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL)
