"""Sizes of each job's keyed train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.split import keyed_split
from tabflow.sources.tables import read_table

# (table, key column, seed, label column or None) of each job's keyed split.
JOB_SPLITS = [
    ("campaign_contacts", "ID", 1234, "Response"),
    ("listings", "id", 1234, None),
    ("passengers", "passenger_id", 42, "survived"),
]


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive labels on each side of each job's keyed split."""
    parts = []
    for table, key, seed, label in JOB_SPLITS:
        split = keyed_split(read_table(spark, data_dir, table), key, seed)
        positives = F.sum(label).cast("bigint") if label else F.lit(None).cast("bigint")
        parts.append(
            split.groupBy("split").agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                positives.alias("positives"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "split", "rows", "positives")


# DuckDB reference: the same counts with the md5 rule written out.
SPLIT_SIZES_SQL = """
WITH s AS (
  SELECT 'campaign_contacts' AS table_name, ID AS k, 1234 AS seed, Response AS y FROM campaign_contacts
  UNION ALL SELECT 'listings', id, 1234, NULL FROM listings
  UNION ALL SELECT 'passengers', passenger_id, 42, survived FROM passengers
)
SELECT table_name,
  CASE WHEN ('0x' || substr(md5(seed::VARCHAR || ':' || k::VARCHAR), 1, 8))::BIGINT / 4294967296
       >= 0.8 THEN 'test' ELSE 'train' END AS split,
  count(*)::BIGINT AS rows, sum(y)::BIGINT AS positives
FROM s GROUP BY ALL
"""
