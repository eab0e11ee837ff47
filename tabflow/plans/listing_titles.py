"""Which words in listing titles go with unusual prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.casts import text_to_int
from tabflow.operators.quantiles import quantiles_of_counts
from tabflow.plans import sql_parts
from tabflow.plans.groupings import spelling_key
from tabflow.plans.listings import KEY, raw_listings
from tabflow.runtime import write_table

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _medians(values: DataFrame) -> DataFrame:
    """``g, n, median`` of ``values`` (``g, x``); equal values of a group are counted before they are sorted."""
    counts = values.groupBy("g", F.col("x").cast("double").alias("x")).agg(F.count("*").alias("c"))
    return quantiles_of_counts(counts.withColumn("series", F.lit(0)), [0.5]).select("g", "n", F.col("quantiles")[0].alias("median"))


def listing_title_price_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title word, how its listings' prices compare with the usual price of their district and room type.

    The usual price is the median of all priced listings there; ``median_ratio`` is the
    median of price over usual price. Every word counts once per title, rare ones too.
    """
    raw = raw_listings(spark, data_dir)
    place = F.struct(*[spelling_key(F.col(c)).alias(c) for c in ("neighbourhood_group", "room_type")])
    words = F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(WORD), F.lit(0)))
    priced = raw.select(KEY, place.alias("g"), text_to_int(F.col("price")).alias("x"), words.alias("words")).where("x IS NOT NULL")
    priced = write_table(priced.dropDuplicates([KEY]), "priced-titles")
    usual = _medians(priced).where("median <> 0").select("g", "median")
    ratios = priced.join(usual, "g").select(F.explode("words").alias("g"), (F.col("x") / F.col("median")).alias("x"))
    return _medians(ratios).select(F.col("g").alias("word"), F.col("n").alias("listings"), F.col("median").alias("median_ratio"))


# ------------------------------------------------- DuckDB reference queries

LISTING_TITLE_PRICE_WORDS_SQL = rf"""
WITH l AS (
  SELECT DISTINCT ON (id) {sql_parts.int_text('price')} AS price, name,
    lower(trim(neighbourhood_group, ' ' || chr(9) || chr(10) || chr(13))) AS district,
    lower(trim(room_type, ' ' || chr(9) || chr(10) || chr(13))) AS room
  FROM listings WHERE {sql_parts.int_text('price')} IS NOT NULL),
u AS (SELECT district, room, quantile_disc(price, 0.5) AS usual FROM l GROUP BY ALL),
w AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(name), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS word, price / usual AS ratio
  FROM l JOIN u ON l.district IS NOT DISTINCT FROM u.district AND l.room IS NOT DISTINCT FROM u.room
  WHERE usual <> 0)
SELECT word, count(*)::BIGINT AS listings, quantile_disc(ratio, 0.5) AS median_ratio FROM w GROUP BY word
"""
