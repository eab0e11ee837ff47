"""Jobs over landed export files (``export_lines``): validate, quarantine, load.

Before loading, each landed file is checked (lines, records, well-formed and
malformed records, header); malformed records are quarantined with their
file and first line; well-formed records are parsed with an explicit schema
into typed listing or contact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.runtime import write_table
from tabflow.sources import export_files as ex
from tabflow.sources.tables import read_table

TABLE = "export_lines"


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines of every export file."""
    return read_table(spark, data_dir, TABLE)


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, records, good and bad records, header check."""
    return ex.file_validation(export_lines(spark, data_dir))


def export_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the wrong number of fields, with their raw text and location."""
    return ex.malformed_records(export_lines(spark, data_dir))


def export_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from the landed files' header and data."""
    return ex.infer_types(export_lines(spark, data_dir))


def load_export(lines: DataFrame, fmt: ex.ExportFormat, name: str) -> DataFrame:
    """Quarantine malformed records of one kind and write the typed table.

    Records are rebuilt once and staged as a written table; the quarantine
    and the typed table both read the staged records.
    """
    lines = lines.where(ex.kind_of(F.col("file_name")) == fmt.kind)
    staged = write_table(ex.data_records(lines), f"{name}_records")
    write_table(ex.malformed_of(staged), f"{name}_quarantine")
    return write_table(ex.parse_records(ex.good_of(staged, fmt), fmt), name)


def listing_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows from the comma-separated listing exports."""
    return load_export(export_lines(spark, data_dir), ex.LISTINGS, "listing_exports")


def campaign_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contact rows from the semicolon-separated campaign exports."""
    return load_export(export_lines(spark, data_dir), ex.CAMPAIGN, "campaign_exports")


# ------------------------------------------------- DuckDB reference queries

_RECORDS = """
WITH l AS (
  SELECT file_name, line_no, line,
    coalesce(sum((length(line) - length(replace(line, '"', ''))) % 2) OVER (
      PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      % 2 AS before
  FROM export_lines),
s AS (SELECT *, sum(CASE WHEN before = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec FROM l),
r AS (SELECT file_name, min(line_no) AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record
      FROM s GROUP BY file_name, rec),
c AS (SELECT *, CASE WHEN starts_with(file_name, 'listings/') THEN 16
                     WHEN starts_with(file_name, 'campaign/') THEN 24 END AS expected,
        len(string_split(regexp_replace(record, '"[^"]*(?:""[^"]*)*"', '', 'g'),
            CASE WHEN starts_with(file_name, 'listings/') THEN ',' ELSE ';' END)) AS fields
      FROM r WHERE line_no > 1 AND record <> '')
"""

EXPORT_MALFORMED_RECORDS_SQL = _RECORDS + """
SELECT file_name, line_no::INTEGER AS line_no, fields::INTEGER AS fields, record FROM c
WHERE expected IS NOT NULL AND fields <> expected
"""

EXPORT_FILE_VALIDATION_SQL = _RECORDS + f"""
, per_file AS (
  SELECT file_name, count(*)::BIGINT AS lines,
    coalesce(bool_or(line_no = 1 AND line = CASE
      WHEN starts_with(file_name, 'listings/') THEN '{ex.LISTINGS.header}'
      WHEN starts_with(file_name, 'campaign/') THEN '{ex.CAMPAIGN.header}' END), false) AS header_ok
  FROM export_lines GROUP BY file_name)
SELECT p.file_name, regexp_extract(p.file_name, '^([^/]+)/', 1) AS kind, p.lines,
  count(c.record)::BIGINT AS records, count(*) FILTER (WHERE c.fields = c.expected)::BIGINT AS good,
  count(*) FILTER (WHERE c.record IS NOT NULL AND c.fields <> c.expected)::BIGINT AS bad, p.header_ok
FROM per_file p LEFT JOIN c USING (file_name)
GROUP BY p.file_name, p.lines, p.header_ok
"""
