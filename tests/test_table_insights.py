"""Correlations, segments, travel parties and table refreshes against plain Python versions."""

from __future__ import annotations

import csv
import hashlib
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabflow.operators.clustering import _sums, cluster_centres
from tabflow.operators.correlation import correlations
from tabflow.plans import contact_structure, listing_updates, parties
from tabflow.plans.campaign import NUMERIC_FEATURES, TRIMMED, campaign_sequential_trim
from tabflow.sources.export_files import LISTINGS


def test_correlations_match_pandas(spark, sf001):
    got = contact_structure.campaign_feature_correlations(spark, sf001).toPandas()
    cols = [*NUMERIC_FEATURES, "Response"]
    table = pd.read_parquet(f"{sf001}/campaign_contacts.parquet").dropna(subset=["Income"])[cols].astype(float)
    assert len(got) == 153
    for name in ("pearson", "spearman"):
        want = table.corr(method=name)
        expected = [want.loc[a, b] for a, b in zip(got.first_column, got.second_column)]
        assert np.allclose(got[name].astype(float), expected, atol=1e-9, equal_nan=True)


def test_correlations_of_tiny_constant_and_missing_values(spark):
    rows = [(float(i) * 1e-12, float(i % 7), 5.0, None) for i in range(50)]
    found = correlations(spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"]).collect()
    table = pd.DataFrame(rows)[[0, 1]].astype(float)
    assert found[0].pearson == pytest.approx(table.corr().iloc[0, 1])
    assert found[0].spearman == pytest.approx(table.corr("spearman").iloc[0, 1])
    assert all(r.pearson is None and r.spearman is None for r in found[1:])
    none = correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [tuple(r) for r in none] == [("a", "b", None, None)]


def test_segments_are_stable_and_nearest(spark, sf001):
    got = contact_structure.campaign_customer_segments(spark, sf001).toPandas().set_index("ID")
    table = pd.read_parquet(f"{sf001}/campaign_contacts.parquet").dropna(subset=["Income"]).drop_duplicates("ID").set_index("ID")
    assert got.index.is_unique and set(got.index) == set(table.index)
    learnt = campaign_sequential_trim(spark, sf001).select("ID").distinct().toPandas().ID
    x = table[TRIMMED].astype(float)
    own = x.loc[learnt]
    deviation = own.std().replace(0, np.inf)
    centres = (own / deviation).groupby(got.segment.loc[learnt]).mean()
    assert list(centres.index) == [1, 2, 3, 4] and centres.Income.is_monotonic_increasing
    away = np.sqrt((((x / deviation).to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2))
    assert (away.argmin(axis=1) + 1 == got.segment.loc[x.index]).mean() > 0.99
    assert np.allclose(away.min(axis=1), got.distance.loc[x.index], atol=0.05)


def test_clusters_are_as_tight_as_those_of_single_starts(spark, sf001):
    columns = [F.col(c).cast("double").alias(c) for c in TRIMMED[:6]]
    points = campaign_sequential_trim(spark, sf001).select(*columns).limit(3000).localCheckpoint()
    x = points.toPandas().to_numpy()
    vectors = VectorAssembler(inputCols=points.columns, outputCol="features").transform(points)
    least = min(KMeans(k=4, seed=seed, maxIter=100, tol=1e-5).fit(vectors).summary.trainingCost for seed in range(3))
    assert _sums(x, cluster_centres(points, 4, 10)[None])[:, :, -1].sum() <= 1.02 * least


def test_fewer_clusters_where_fewer_rows_differ(spark):
    points = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)] * 5, "a double, b double")
    assert sorted(cluster_centres(points, 4, 3).tolist()) == [[1.0, 2.0], [3.0, 4.0]]
    assert cluster_centres(points.limit(0), 4, 3).shape == (0, 2)


def _parties(people):
    """Party of every passenger by merging sets."""
    root = {i: i for i in people.passenger_id}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, ticket, cabin in zip(people.passenger_id, people.ticket, people.cabin):
        items = [("ticket", ticket)] if ticket and ticket.strip() else []
        for item in items + [("cabin", c) for c in (cabin or "").split()]:
            a, b = find(i), find(seen.setdefault(item, i))
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_travel_parties_match_merged_sets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    people = pd.read_parquet(f"{folder}/passengers.parquet").dropna(subset=["passenger_id"]).drop_duplicates("passenger_id")
    people = people.astype({"passenger_id": "int64"})
    people[["ticket", "cabin"]] = people[["ticket", "cabin"]].astype(object).where(people[["ticket", "cabin"]].notna(), None)
    party = _parties(people)
    members = {}
    for i, survived in zip(people.passenger_id, people.survived):
        train = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8
        members.setdefault(party[i], {})[i] = survived if train and pd.notna(survived) else None
    rows = parties.passenger_travel_parties(spark, folder).collect()
    assert len(rows) == len(people)
    for r in rows:
        own = members[party[r.passenger_id]]
        others = [s for i, s in own.items() if i != r.passenger_id and s is not None]
        assert (r.party_id, r.party_size, r.known_others) == (party[r.passenger_id], len(own), len(others))
        assert r.others_survival_rate == (pytest.approx(sum(others) / len(others)) if others else None)


def test_refreshed_listings_hold_the_last_version_of_each(spark, sf001):
    lines = pd.read_parquet(f"{sf001}/export_lines.parquet")
    last = {}
    for name, own in lines[lines.file_name.str.startswith("listings/")].sort_values("line_no").groupby("file_name"):
        reader, before = csv.reader(io.StringIO("\n".join(own.line), newline="")), 0
        for fields in reader:
            number, before = before + 1, reader.line_num
            if number > 1 and len(fields) == LISTINGS.width and fields[0].isdigit():
                last[int(fields[0])] = (name, number, fields[1] or None)
    old = pd.read_parquet(f"{sf001}/listings.parquet").drop_duplicates("id").set_index("id")
    rows = {r.id: r for r in listing_updates.listing_table_refresh(spark, sf001).collect()}
    assert set(rows) == set(old.index) | set(last)
    for i, r in rows.items():
        if i in last:
            assert (r.file_name, r.line_no, r.name) == last[i]
        else:
            assert (r.file_name, r.line_no, r.name) == (None, None, old["name"][i])
            assert (r.host_id, r.availability_365) == (old["host_id"][i], old["availability_365"][i])


def test_a_new_version_replaces_the_whole_row(spark):
    columns = "id long, name string, file_name string, line_no int"
    old = spark.createDataFrame([(1, "old", None, None), (1, "old", None, None), (2, "kept", None, None)], columns)
    new = spark.createDataFrame([(1, "early", "a.csv", 9), (1, None, "b.csv", 2), (3, "x", "b.csv", 10), (3, "y", "b.csv", 9)], columns)
    once = listing_updates.newest_versions(old, new)
    want = {(1, None, "b.csv", 2), (2, "kept", None, None), (3, "x", "b.csv", 10)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in listing_updates.newest_versions(once, new).collect()} == want
