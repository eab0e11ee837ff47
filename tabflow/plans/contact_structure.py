"""What the campaign contacts look like before a model is trained: related columns and customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.clustering import cluster_centres
from tabflow.operators.correlation import correlations
from tabflow.operators.quantiles import present_values
from tabflow.plans.campaign import KEY, LABEL, NUMERIC_FEATURES, TRIMMED, campaign_sequential_trim, contacts, with_income
from tabflow.runtime import write_table


def campaign_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the model's numeric features move with each other and with the response."""
    return correlations(with_income(contacts(spark, data_dir)), [*NUMERIC_FEATURES, LABEL])


SEGMENTS = 4
#: Clustering ends in a local optimum, so it starts this many times and the best result counts.
STARTS = 10


def segment_centres(learning: DataFrame, cols: list[str], segments: int = SEGMENTS, starts: int = STARTS) -> tuple[list, list[list[float]]]:
    """Each column's (mean, deviation), and the centres of at most ``segments`` groups of ``learning``.

    Centres are in units of the deviations; a constant column is 0 everywhere.
    """
    stats = learning.agg(F.array(*[F.struct(F.avg(c).alias("mean"), F.stddev(c).alias("deviation")) for c in cols])).first()[0]
    if stats[0].mean is None:
        return stats, []
    scaled = learning.select(*[_scaled(F.col(c), s).alias(c) for c, s in zip(cols, stats)])
    return stats, cluster_centres(scaled, segments, starts).tolist()


def _scaled(value: Column, stat) -> Column:
    return value / F.lit(stat.deviation) if stat.deviation else F.lit(0.0)


def campaign_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every contact with an income, by household, spending and buying habits.

    Centres are learnt from the contacts that are no outliers. Segments are numbered by
    the rising mean income of these. A missing feature counts as their mean. Each segment's
    size, feature means and response rate are written next to the result.
    """
    learning = write_table(campaign_sequential_trim(spark, data_dir).dropDuplicates([KEY]), "segment-learning-rows")
    stats, centres = segment_centres(learning, TRIMMED)
    # A centre is a mean, so its income tells the segments' order.
    centres.sort(key=lambda centre: centre[TRIMMED.index("Income")])
    people = with_income(contacts(spark, data_dir)).dropDuplicates([KEY])
    features = [_scaled(F.coalesce(present_values(people, c), F.lit(s.mean)), s) for c, s in zip(TRIMMED, stats)]
    people = people.withColumn("_features", F.array(*features))
    away = [
        F.struct(
            F.sqrt(sum(((F.col("_features")[i] - x) * (F.col("_features")[i] - x) for i, x in enumerate(centre)), F.lit(0.0))).alias("distance"),
            F.lit(number).alias("segment"),
        )
        for number, centre in enumerate(centres, 1)
    ]
    nothing = F.struct(F.lit(None).cast("double").alias("distance"), F.lit(None).cast("int").alias("segment"))
    nearest = F.array_min(F.array(*away)) if away else nothing
    placed = write_table(people.withColumn("_nearest", nearest).select("*", "_nearest.*").drop("_nearest", "_features"), "segmented-contacts")
    profile = placed.groupBy("segment").agg(
        F.count("*").alias("contacts"), *[F.avg(c).alias(f"mean_{c}") for c in TRIMMED], F.avg(LABEL).alias("response_rate")
    )
    write_table(profile, "campaign_segment_profile")
    return placed.select(KEY, "segment", "distance")
