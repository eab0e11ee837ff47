"""Who travelled together, and how the rest of each party fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.hashing import keyed_split_label
from tabflow.operators.components import connected_components
from tabflow.plans.passengers import KEY, LABEL, SPLIT_SEED, raw_passengers
from tabflow.runtime import write_table


def travel_parties(people: DataFrame) -> DataFrame:
    """``passenger_id, party_id`` for ``people`` (``passenger_id, ticket, cabin``), one row per passenger.

    Passengers with the same ticket or a common cabin belong together, also through
    others. Each ticket and cabin links its passengers to the one with the smallest
    id, never all to each other. Blank or missing tickets and cabins link nobody.
    """
    shared = F.array_append(
        F.transform(F.split(F.coalesce("cabin", F.lit("")), r"\s+"), lambda c: F.struct(F.lit("cabin").alias("kind"), c.alias("name"))),
        F.struct(F.lit("ticket").alias("kind"), F.col("ticket").alias("name")),
    )
    held = people.select(KEY, F.explode(shared).alias("item")).where(F.col("item.name").rlike(r"\S"))
    held = write_table(held, "tickets-and-cabins")
    first = held.groupBy("item").agg(F.min(KEY).alias("b"), F.count("*").alias("n")).where("n > 1")
    links = held.join(first, "item").select(F.col(KEY).alias("a"), "b")
    roots = connected_components(links).withColumnsRenamed({"node": KEY, "root": "party_id"})
    return people.select(KEY).join(roots, KEY, "left").withColumn("party_id", F.coalesce("party_id", KEY))


def passenger_travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's party, and the survival rate of its other members that are training rows.

    A passenger's own label and all labels of test rows are left out, so the rate may
    serve as a feature of the survival model.
    """
    people = raw_passengers(spark, data_dir).where(F.col(KEY).isNotNull()).dropDuplicates([KEY])
    people = write_table(people.select(KEY, "ticket", "cabin", LABEL), "travellers")
    known = F.when(keyed_split_label(F.col(KEY), SPLIT_SEED) == "train", F.col(LABEL))
    placed = people.select(KEY, known.alias("known")).join(travel_parties(people), KEY)
    placed = write_table(placed, "travellers-in-parties")
    parties = placed.groupBy("party_id").agg(
        F.count("*").alias("party_size"), F.count("known").alias("all_known"), F.coalesce(F.sum("known"), F.lit(0)).alias("all_survived")
    )
    others = F.col("all_known") - F.col("known").isNotNull().cast("long")
    survived = F.col("all_survived") - F.coalesce("known", F.lit(0))
    return placed.join(parties, "party_id").select(
        KEY, "party_id", "party_size", others.alias("known_others"), F.when(others > 0, survived / others).alias("others_survival_rate")
    )
