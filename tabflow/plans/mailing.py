"""Decisions around a campaign mailing: how strict the model is, and how many contacts to write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.hashing import keyed_unit
from tabflow.operators import models
from tabflow.operators.ordering import ranked
from tabflow.operators.tuning import TOLERANCE, cross_validated_penalties
from tabflow.plans.campaign import KEY, LABEL, contacts, scaled_contacts
from tabflow.runtime import write_table

PENALTIES = [0.0, 0.01, 0.1, 1.0]
FOLDS = 5
FOLD_SEED = 1235


def campaign_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the response model's penalty by five-fold cross-validation on training rows.

    The model refitted on all training rows with the chosen penalty is saved.
    """
    fold = F.floor(keyed_unit(F.col(KEY), FOLD_SEED) * FOLDS).cast("int")
    rows = scaled_contacts(contacts(spark, data_dir)).select(F.col(LABEL).cast("double").alias(LABEL), "scaled_features", "split", fold.alias("fold"))
    # 24 fits read these rows many times over.
    rows = write_table(rows, "campaign_tuning_rows").persist()
    try:
        train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
        found = cross_validated_penalties(train, test, LABEL, "scaled_features", "fold", PENALTIES)
        for row in found:
            if row["chosen"]:
                best = models.fit_logistic(train, LABEL, regParam=row["penalty"], standardization=False, tol=TOLERANCE, maxIter=500)
                models.save_model(best, spark, "campaign_tuned_model")
    finally:
        rows.unpersist()
    schema = "penalty double, mean_auc double, min_auc double, test_auc double, chosen boolean"
    return spark.createDataFrame([tuple(r.values()) for r in found], schema)


def mailing_deciles(scored: DataFrame) -> DataFrame:
    """Profit of mailing the best tenth of a scored list, the best two tenths, and so on.

    ``scored`` has ``ID, probability, Response, Z_CostContact, Z_Revenue``. The ranked
    list is written as a table. ``best`` marks how far down the list a mailing pays most.
    """
    order = [F.desc("probability"), F.col("ID")]
    tenth = F.ceil(10 * F.col("rank") / F.col("total")).cast("int")
    listed = write_table(ranked(scored, order).withColumn("decile", tenth).drop("total"), "campaign_mailing_list")
    profit = F.col("Response") * F.col("Z_Revenue") - F.col("Z_CostContact")
    deciles = listed.groupBy("decile").agg(
        F.count("*").alias("contacts"),
        F.sum("Response").cast("long").alias("responders"),
        F.avg("probability").alias("mean_probability"),
        F.sum(profit).cast("long").alias("profit"),
    )
    # Ten rows from here on.
    so_far = F.sum("profit").over(Window.partitionBy().orderBy("decile"))
    first = F.row_number().over(Window.partitionBy().orderBy(F.desc("profit_so_far"), "decile"))
    return deciles.withColumn("profit_so_far", so_far).select(
        "decile", "contacts", "responders", (F.col("responders") / F.col("contacts")).alias("response_rate"),
        "mean_probability", "profit_so_far", (first == 1).alias("best"),
    )


def campaign_mailing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far down the ranked contact list a mailing pays, judged on held-out contacts."""
    rows = scaled_contacts(contacts(spark, data_dir)).select(KEY, LABEL, "Z_CostContact", "Z_Revenue", "split", "scaled_features")
    model = models.fit_logistic(rows.where(F.col("split") == "train"), LABEL)
    scored = models.predict_logistic(model, rows.where(F.col("split") == "test"))
    return mailing_deciles(scored.select(KEY, F.col("p_positive").alias("probability"), F.col(LABEL), "Z_CostContact", "Z_Revenue"))
