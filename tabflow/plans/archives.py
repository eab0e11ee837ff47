"""Archives of the training tables as delimited text, for use outside Spark.

An archive is only worth keeping if the tables can be restored from it, so every
archive is read back and compared with its table column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.comparison import copy_report
from tabflow.plans import campaign, listings, passengers, sql_parts
from tabflow.runtime import new_output_path
from tabflow.sources.csv import read_back, write_delimited
from tabflow.sources.tables import read_table

# Separator and key of every archived table.
ARCHIVED = {
    listings.TABLE: (",", listings.KEY),
    campaign.TABLE: (";", campaign.KEY),
    passengers.TABLE: (",", passengers.KEY),
}


def archive_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write one table's archive and return the report on what reading it back gives."""
    sep, key = ARCHIVED[name]
    table = read_table(spark, data_dir, name)
    path = new_output_path(spark, f"{name}_archive")
    write_delimited(table, path, sep)
    report = copy_report(read_back(spark, path, table.schema, sep), table, key)
    return report.select(F.lit(name).alias("table_name"), "*")


def delimited_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the three training tables as text and prove that nothing was lost."""
    return reduce(DataFrame.unionByName, [archive_table(spark, data_dir, name) for name in ARCHIVED])


# ------------------------------------------------- DuckDB reference queries

# Columns of each archived table in table order; True marks text.
_COLUMNS = {
    listings.TABLE: [
        (c, t.typeName() == "string" or c in listings.TEXT_TO_INT) for c, t in listings.DECLARED_TYPES.items()
    ],
    campaign.TABLE: [(c, not numeric) for c, numeric in campaign.COLUMNS],
    passengers.TABLE: [
        ("passenger_id", False), ("pclass", False), ("survived", False), ("name", True), ("sex", True), ("age", False),
        ("sibsp", False), ("parch", False), ("ticket", True), ("fare", False), ("cabin", True), ("embarked", True),
        ("boat", True), ("body", False), ("home_dest", True),
    ],
}

DELIMITED_ARCHIVE_CHECK_SQL = sql_parts.union_all(
    [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i + 1}::INTEGER AS position, count(*)::BIGINT AS rows_read, "
        f"(count(*) - count({c}))::BIGINT AS nulls_read, "
        f"{f'count(*) FILTER (WHERE {c} = {chr(39) * 2})' if text else '0'}::BIGINT AS empty_read, 0::BIGINT AS changed FROM {table}"
        for table, columns in _COLUMNS.items()
        for i, (c, text) in enumerate(columns)
    ]
)
