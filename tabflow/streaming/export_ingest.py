"""Streaming ingestion of export files as they land in a folder.

Each new file is read whole (a landed file is the unit of arrival), split
into records by a small per-file helper, checked for its field count and
parsed with the explicit export schema. Well-formed rows append to the typed
table and malformed records to a quarantine table, both through Spark's
file sink, whose commit log makes every file count exactly once. Progress
lives in the checkpoint folder, so a stopped and restarted ingest neither
loses nor repeats files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.sources import export_files as ex

RECORD_SCHEMA = "file_name string, line_no int, record string"


def record_splitter() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function splitting whole landed files into records.

    A line starts a record when the quotes before it in its file are
    balanced; header and empty records are kept. The function is built here,
    as a closure, so it ships to Python workers by value.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names, starts, texts = [], [], []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                parity, first, buf = 0, 0, []
                for no, line in enumerate(content.split("\n"), start=1):
                    if parity == 0:
                        if buf:
                            names.append(name)
                            starts.append(first)
                            texts.append("\n".join(buf))
                        first, buf = no, [line]
                    else:
                        buf.append(line)
                    parity = (parity + line.count('"')) % 2
                if buf:
                    names.append(name)
                    starts.append(first)
                    texts.append("\n".join(buf))
            yield pd.DataFrame(
                {"file_name": names, "line_no": pd.Series(starts, dtype="int32"), "record": texts}
            )

    return split


def landed_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """A stream of whole landed files: ``file_name`` (relative to the landing
    folder) and ``content``."""
    # The listed path names the store too; the folder's own name may also occur above it.
    store = r"[^/:]+:(?://[^/]*)?"
    folder = re.sub(f"^{store}", "", landing_dir).rstrip("/")
    stream = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(landing_dir)
    )
    relative = F.regexp_extract(
        F.col("_metadata.file_path"), f"^{store}{re.escape(folder)}/(.*)$", 1
    )
    return stream.select(relative.alias("file_name"), F.col("value").alias("content"))


def ingest_exports(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    fmt: ex.ExportFormat = ex.LISTINGS,
) -> None:
    """Process every file landed so far, then stop (``availableNow``).

    Call again after more files land: the checkpoint remembers which files
    were done. Both outputs are file sinks read back with ``spark.read``.
    """
    files = landed_files(spark, landing_dir).where(
        ex.kind_of(F.col("file_name")) == fmt.kind
    )
    records = files.mapInPandas(record_splitter(), RECORD_SCHEMA)
    classified = ex.classify_records(records).where(
        ~F.col("is_header") & ~F.col("is_empty") & F.col("expected").isNotNull()
    )
    good = ex.parse_records(classified.where(F.col("fields") == F.col("expected")), fmt)
    bad = classified.where(F.col("fields") != F.col("expected")).select(
        "file_name", "line_no", "fields", "record"
    )
    queries = [
        good.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/typed")
        .trigger(availableNow=True)
        .start(),
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()
