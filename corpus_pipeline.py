"""Prepares a corpus for training: five stages from raw documents to a weighted mix.

Every stage takes the documents its predecessor kept and the folder with the other
tables. All but the last return the columns they were given. ``run`` writes each
stage's result as Parquet and reads it back, so that a later failure repeats one
stage and not the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import decontamination, jaccard_join, language_id, mixing, secrets
from tabflow.llm.joins import join_texts
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language the labelled ones teach."""
    return language_id.keep_identified(docs, language_id.train(*language_id.labelled_sample(docs)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows without an id stay, as do rows that repeat a kept id.
    """
    found = jaccard_join.similar_documents(docs)
    copies = write_table(found.filter("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return join_texts(docs, copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    found = decontamination.leaked_items(docs, read_table(spark, data_dir, "benchmark"))
    leaks = write_table(found.select("doc_id").distinct(), "leaks")
    return join_texts(docs, leaks, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be used."""
    mix = mixing.pareto_mix(mixing.document_sizes(docs))
    copies = mix.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return join_texts(docs.drop("copies"), write_table(copies, "mix-copies"), "doc_id")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
