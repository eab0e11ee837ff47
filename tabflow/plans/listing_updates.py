"""Keeping the listing table up to date with landed export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.casts import cast_column
from tabflow.plans.exports import export_lines
from tabflow.plans.listings import KEY, raw_listings
from tabflow.runtime import write_table
from tabflow.sources import export_files as ex


def newest_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id of ``old`` and ``new``: the last one by file name and line.

    Both have the same columns; old rows have no file and lose against any new one.
    The winner counts as a whole row, with its NULLs. Rows that share an id and a
    place are copies of each other. Each row is moved once, to its id's task.
    """
    place = F.struct("file_name", "line_no")
    newest = old.unionByName(new).groupBy(KEY).agg(F.max_by(F.struct(*old.columns), place).alias("row"))
    return newest.select("row.*")


def listing_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing table with landed listings added and known ones replaced.

    Malformed records are set aside in one table with their file and line, records and
    listings without an id in another.
    """
    lines = export_lines(spark, data_dir).where(ex.kind_of(F.col("file_name")) == ex.LISTINGS.kind)
    records = write_table(ex.data_records(lines), "refresh_records")
    write_table(ex.malformed_of(records), "refresh_malformed")
    new = ex.parse_records(ex.good_of(records, ex.LISTINGS), ex.LISTINGS)

    raw = raw_listings(spark, data_dir)
    columns = []
    for field in spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in ex.LISTINGS.columns)).schema:
        columns.append(cast_column(F.col(field.name), raw.schema[field.name].dataType, field.dataType).alias(field.name))
    old = raw.select(*columns, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    new = new.select(*old.columns[:-1], F.col("line_no").cast("int").alias("line_no"))
    no_id = F.col(KEY).isNull()
    write_table(old.where(no_id).unionByName(new.where(no_id)), "refresh_without_id")
    return write_table(newest_versions(old.where(~no_id), new.where(~no_id)), "listings_refreshed")
