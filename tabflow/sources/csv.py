"""Delimited-text readers.

Types are inferred from the header and data unless a schema is given; an
explicit schema saves the extra inference scan and is what production jobs
should pass. Quoted fields holding line breaks need ``multi_line=True``,
which stops Spark from splitting a file across tasks, so it stays off unless
asked for.

:func:`write_delimited` and :func:`read_back` keep every value as it is. Text is
quoted where it must be, with ``""`` for a quote. An empty field is NULL, and a
quoted empty field is an empty text, as database exports write them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = True,
    infer_schema: bool = True,
    schema: StructType | str | None = None,
    sep: str = ",",
    multi_line: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read comma-separated (or ``sep``-separated) text with a header."""
    reader = spark.read.option("header", header).option("sep", sep)
    if multi_line:
        reader = reader.option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    sep: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read delimited text with a chosen separator, such as ``;``."""
    return read_csv(spark, path, sep=sep, schema=schema, **options)


#: Both sides must agree on these: backslashes are plain text, outer white space counts.
_EXACT = {
    "header": True, "escape": '"', "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", rows_per_file: int = 1_000_000) -> None:
    """Write delimited text files with a header to the new folder ``path``.

    A file with line breaks in its fields is read by one task, so large tables are
    cut into files of at most ``rows_per_file`` rows.
    """
    writer = df.write.options(**_EXACT).options(sep=sep, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file)
    writer.mode("errorifexists").csv(path)


def read_back(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """The rows that :func:`write_delimited` wrote, every value unchanged."""
    # The reader takes one text for NULL. Drawn here, no stored text can equal it.
    null = f"null-{uuid.uuid4()}"
    return read_delimited(spark, path, sep, schema, multi_line=True, nullValue=null, emptyValue="", **_EXACT)
