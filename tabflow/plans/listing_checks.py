"""Plausibility checks of single listings: is the price usual for the area, can the review rate be true?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tabflow.functions.casts import cast_column
from tabflow.operators.quantiles import quantiles_of_counts
from tabflow.plans import sql_parts
from tabflow.plans.listings import KEY, raw_listings, review_date
from tabflow.runtime import write_table

#: Cells per degree; a comparable stands in a listing's own cell or in one of the eight around it.
CELLS = 100


def area_prices(listings: DataFrame) -> DataFrame:
    """``area, comparables, median_price`` for every ``area`` (room type and cell) with a listing.

    ``listings`` has ``area`` and ``price``. Equal prices of an area are counted before the
    areas meet, so a crowded cell weighs no more than its different prices. Medians are exact.
    """
    prices = write_table(listings.groupBy("area", "price").agg(F.count("*").alias("n")), "area-prices")
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    spread = prices.select("area", "price", "n", F.explode(steps).alias("step")).select(
        F.struct(
            F.col("area.room_type").alias("room_type"),
            (F.col("area.x") + F.col("step.x")).alias("x"),
            (F.col("area.y") + F.col("step.y")).alias("y"),
        ).alias("g"),
        "price", "n",
    )
    held = prices.select(F.col("area").alias("g")).distinct()
    counts = spread.join(held, "g", "left_semi").groupBy("g", F.col("price").cast("double").alias("x")).agg(F.sum("n").alias("c"))
    medians = quantiles_of_counts(counts.withColumn("series", F.lit(0)), [0.5])
    return medians.select(F.col("g").alias("area"), F.col("n").alias("comparables"), F.col("quantiles")[0].cast("int").alias("median_price"))


def listing_area_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the median of its room type in and around its cell."""
    raw = raw_listings(spark, data_dir)
    # Adding steps to cells in double precision can't overflow, wherever a listing claims to be.
    cell = lambda c: F.floor(CELLS * F.col(c)).cast("double")
    area = F.struct("room_type", cell("latitude").alias("x"), cell("longitude").alias("y"))
    price = cast_column(F.col("price"), StringType(), IntegerType())
    usable = price.isNotNull()
    for c in ("latitude", "longitude"):
        usable &= F.col(c).isNotNull() & ~F.isnan(c)
    listings = raw.where(usable).select(KEY, price.alias("price"), area.alias("area")).dropDuplicates([KEY])
    listings = write_table(listings, "placed-listings")
    ratio = F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price"))
    return listings.join(area_prices(listings), "area").select(KEY, "price", "comparables", "median_price", ratio.alias("price_ratio"))


#: A stated rate is rounded to two decimals, so the true one may be this much lower.
RATE_ROUNDING = 0.005
_DATE_SHAPE = r"^(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})$"


def listing_review_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose monthly review rate asks for more reviews than they have.

    A rate is an average up to the newest review of the table, so it spans at least the
    months since the listing's last review. Without a date or a rate there is no verdict.
    """
    date = F.when(F.col("last_review").rlike(_DATE_SHAPE), review_date(F.col("last_review")))
    raw = raw_listings(spark, data_dir)
    newest = raw.agg(F.max(date)).first()[0]
    rows = raw.dropDuplicates([KEY]).withColumn("months_since", F.datediff(F.lit(newest), date) * 12 / F.lit(365.25))
    rate = F.when(~F.isnan("reviews_per_month"), F.col("reviews_per_month"))
    return rows.withColumn("least_reviews", (rate - RATE_ROUNDING) * F.col("months_since")).select(
        KEY, "number_of_reviews", "reviews_per_month", "months_since", "least_reviews",
        (F.col("least_reviews") > F.col("number_of_reviews") + 0.001).alias("cannot_hold"),
    )


# ------------------------------------------------- DuckDB reference queries

LISTING_AREA_PRICE_CHECK_SQL = f"""
WITH l AS (
  SELECT DISTINCT id, {sql_parts.int_text('price')} AS price, room_type,
    floor(100 * latitude) AS x, floor(100 * longitude) AS y
  FROM listings
  WHERE {sql_parts.int_text('price')} IS NOT NULL AND {sql_parts.present('latitude')} AND {sql_parts.present('longitude')}),
m AS (
  SELECT a.room_type, a.x, a.y, count(*)::BIGINT AS comparables, quantile_disc(b.price, 0.5) AS median_price
  FROM (SELECT DISTINCT room_type, x, y FROM l) a
  JOIN l b ON a.room_type IS NOT DISTINCT FROM b.room_type AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
  GROUP BY ALL)
SELECT id, price, comparables, median_price,
  CASE WHEN median_price <> 0 THEN price / median_price END AS price_ratio
FROM l JOIN m ON l.room_type IS NOT DISTINCT FROM m.room_type AND l.x = m.x AND l.y = m.y
"""

LISTING_REVIEW_RATE_CHECK_SQL = """
WITH l AS (
  SELECT DISTINCT id, number_of_reviews, reviews_per_month,
    coalesce(try_strptime(last_review, '%Y-%m-%d'), try_strptime(last_review, '%m/%d/%Y'))::DATE AS reviewed
  FROM listings),
m AS (SELECT *, datediff('day', reviewed, (SELECT max(reviewed) FROM l)) * 12 / 365.25::DOUBLE AS months_since FROM l),
r AS (SELECT *, CASE WHEN NOT isnan(reviews_per_month) THEN (reviews_per_month - 0.005::DOUBLE) * months_since END AS least_reviews FROM m)
SELECT id, number_of_reviews, reviews_per_month, months_since, least_reviews,
  least_reviews > number_of_reviews + 0.001 AS cannot_hold
FROM r
"""
