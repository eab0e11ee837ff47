"""Breakdowns that guide feature work: survival by group, and categories by spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.operators.quantiles import present_values, quantiles_of_counts
from tabflow.plans import campaign, listings, passengers, sql_parts
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

GROUP_COLUMNS = ["pclass", "sex", "title"]
# Columns of each subtotal, from the grand total to the finest groups.
GROUPINGS = [[], ["pclass"], ["sex"], ["title"], ["pclass", "sex"], ["pclass", "sex", "title"]]


def title_of(name: Column) -> Column:
    """Title in ``Surname, Title. Given``: what stands between the first comma and the next full stop."""
    shape = r"^[^,]*,([^.]*)\."
    title = F.regexp_replace(F.regexp_extract(name, shape, 1), r"^\s+|\s+$", "")
    return F.when(name.rlike(shape), title)


def passenger_survival_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and exact median age by class, sex and title, with subtotals.

    A column outside the grouping is NULL; inside it, NULL is a group of its own, and
    ``grouped_by`` tells the two apart.
    """
    people = passengers.raw_passengers(spark, data_dir).dropDuplicates([passengers.KEY])
    sex = F.lower(F.regexp_replace("sex", r"^\s+|\s+$", ""))
    # Counted per age once; the groupings only add these counts up.
    ages = people.groupBy("pclass", sex.alias("sex"), title_of(F.col("name")).alias("title"), present_values(people, "age").alias("x")).agg(
        F.count("*").alias("passengers"), F.count_if(F.col("survived") == 1).alias("survivors")
    )
    missing = {c: F.lit(None).cast(ages.schema[c].dataType) for c in GROUP_COLUMNS}
    groups = F.array(*[
        F.struct(F.lit("+".join(own) or "all").alias("grouped_by"), *[(F.col(c) if c in own else missing[c]).alias(c) for c in GROUP_COLUMNS])
        for own in GROUPINGS
    ])
    counts = ages.select(F.explode(groups).alias("g"), "x", "passengers", "survivors").groupBy("g", "x").agg(
        F.sum("passengers").alias("passengers"), F.sum("survivors").alias("survivors")
    )
    counts = write_table(counts, "survival-counts")
    totals = counts.groupBy("g").agg(F.sum("passengers").alias("passengers"), F.sum("survivors").alias("survivors"))
    aged = F.when(F.col("x").isNotNull(), F.col("passengers")).otherwise(0)
    medians = quantiles_of_counts(counts.select("g", F.lit(0).alias("series"), "x", aged.alias("c")), [0.5])
    return totals.join(medians, "g").select(
        "g.*", "passengers", "survivors", (F.col("survivors") / F.col("passengers")).alias("survival_rate"),
        F.col("quantiles")[0].alias("median_age"),
    )


# Category columns of the three models.
CATEGORY_COLUMNS = {
    listings.TABLE: listings.CATEGORICAL,
    campaign.TABLE: campaign.CATEGORICAL,
    passengers.TABLE: ["sex", "embarked"],
}


def spelling_key(text: Column) -> Column:
    """What all spellings of a category share: lower case, without blanks or line breaks at the ends."""
    return F.lower(F.trim(text, F.lit(" \t\r\n")))


def category_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map from every stored spelling of a category to its most frequent one."""
    counts = []
    for table, columns in CATEGORY_COLUMNS.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
        cells = read_table(spark, data_dir, table).select(F.lit(table).alias("table_name"), F.inline(cells))
        found = cells.where("spelling IS NOT NULL").groupBy("table_name", "column_name", "spelling")
        counts.append(found.agg(F.count("*").alias("row_count")))
    spellings = reduce(DataFrame.unionByName, counts).withColumn("category", spelling_key(F.col("spelling")))
    # One row per spelling; a category has few.
    own = Window.partitionBy("table_name", "column_name", "category")
    first = F.min(F.struct(-F.col("row_count"), "spelling")).over(own)
    return write_table(
        spellings.select(
            "table_name", "column_name", "spelling", "row_count", first["spelling"].alias("usual"), F.sum("row_count").over(own).alias("category_rows")
        ),
        "category_spellings",
    )


# ------------------------------------------------- DuckDB reference queries

PASSENGER_SURVIVAL_BREAKDOWN_SQL = r"""
WITH p AS (
  SELECT DISTINCT ON (passenger_id) pclass, regexp_replace(lower(sex), '^\s+|\s+$', '', 'g') AS sex, survived,
    CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.')
         THEN regexp_replace(regexp_extract(name, '^[^,]*,([^.]*)\.', 1), '^\s+|\s+$', '', 'g') END AS title,
    CASE WHEN NOT isnan(age) THEN age END AS age
  FROM passengers)
SELECT CASE grouping(pclass, sex, title) WHEN 7 THEN 'all' WHEN 3 THEN 'pclass' WHEN 5 THEN 'sex' WHEN 6 THEN 'title'
            WHEN 1 THEN 'pclass+sex' ELSE 'pclass+sex+title' END AS grouped_by,
  pclass, sex, title, count(*)::BIGINT AS passengers, count(*) FILTER (WHERE survived = 1)::BIGINT AS survivors,
  (count(*) FILTER (WHERE survived = 1)) / count(*) AS survival_rate, quantile_disc(age, 0.5) AS median_age
FROM p GROUP BY GROUPING SETS ((), (pclass), (sex), (title), (pclass, sex), (pclass, sex, title))
"""

CATEGORY_SPELLING_MAP_SQL = f"""
WITH c AS ({sql_parts.union_all([
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS spelling, count(*)::BIGINT AS row_count, "
    f"lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))) AS category FROM {table} WHERE {c} IS NOT NULL GROUP BY {c}"
    for table, columns in CATEGORY_COLUMNS.items() for c in columns
])})
SELECT table_name, column_name, spelling, row_count,
  first_value(spelling) OVER (PARTITION BY table_name, column_name, category ORDER BY row_count DESC, spelling) AS usual,
  sum(row_count) OVER (PARTITION BY table_name, column_name, category)::BIGINT AS category_rows
FROM c
"""
