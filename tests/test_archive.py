"""Delimited archives return every value as it was written."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabflow.operators import features as feat
from tabflow.operators import models
from tabflow.operators.comparison import _suspects, copy_report
from tabflow.sources.csv import read_back, write_delimited

SCHEMA = "key long, text string, number double, more string"


def rows():
    """Texts made up of what delimited files trip over."""
    pick = random.Random(2)
    texts = [None, "", " ", '""', "\\", "\\N", "null", "\r\n", "﻿", "#", "NaN", "x" * 100_000]
    texts += ["".join(pick.choices('a,;" \\\n\r\té\U0001F600\x00', k=pick.randint(0, 8))) for _ in range(800)]
    numbers = [None, float("nan"), float("-inf"), -0.0, 1 / 3, 5e-324]
    return [(i, t, numbers[i % 6], t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("sep", [",", ";"])
def test_every_value_returns(spark, tmp_path, sep):
    table = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    write_delimited(table, str(tmp_path / "archive"), sep, rows_per_file=100)
    back = read_back(spark, str(tmp_path / "archive"), table.schema, sep)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert len(list((tmp_path / "archive").glob("*.csv"))) >= 9
    assert all(r.changed == 0 for r in copy_report(back, table, "key").collect())


def test_other_readers_understand_the_files(spark, tmp_path):
    given = [r for r in rows() if "\x00" not in (r[1] or "")]
    write_delimited(spark.createDataFrame(given, SCHEMA).coalesce(1), str(tmp_path / "archive"))
    (path,) = Path(tmp_path / "archive").glob("*.csv")
    with open(path, encoding="utf-8", newline="") as file:
        header, *found = csv.reader(file)
    assert header == ["key", "text", "number", "more"]
    assert [(int(r[0]), r[1]) for r in found] == [(r[0], r[1] or "") for r in given]


def test_report_counts_changes(spark):
    stored = spark.createDataFrame([(1, "a", 1.0, "x"), (1, "a", 1.0, "x"), (2, None, None, "")], SCHEMA)
    copy = spark.createDataFrame([(1, "a", 1.0, "x"), (1, "b", 1.0, None), (2, "", None, ""), (3, "a", 1.0, "x")], SCHEMA)
    got = {r.column_name: tuple(r)[2:] for r in copy_report(copy, stored, "key").collect()}
    assert got == {"key": (4, 0, 0, 1), "text": (4, 0, 1, 3), "number": (4, 1, 0, 1), "more": (4, 1, 1, 2)}


def test_only_changed_rows_are_compared_value_by_value(spark):
    stored = spark.createDataFrame([(1, "a", 1.0, None), (1, "a", 1.0, None), (2, "b", 0.0, ""), (None, "c", None, "x"), (5, "d", 1.0, "x")], SCHEMA)
    copy = spark.createDataFrame([(1, None, 1.0, "a"), (2, "b", -0.0, ""), (None, "c", None, "x"), (4, "d", 1.0, "x")], SCHEMA)
    suspects = _suspects(copy, stored, "key")
    assert {r[0] for r in suspects.collect()} == {1, 4}
    assert _suspects(stored, stored, "key").count() == 0


def test_logistic_models_score_after_an_observed_query(spark):
    seen = Observation()
    spark.range(9).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 9
    table = spark.createDataFrame([(float(i % 7), i % 2) for i in range(60)], "x double, y int")
    prepared = feat.assemble_features(table, ["x"])
    model = models.fit_logistic(prepared, "y", "features")
    assert models.predict_logistic(model, prepared).count() == 60
    assert models.predict_logistic(model, prepared).groupBy("prediction").count().count() >= 1
