"""Values of whole jobs, worked out again in pandas or plain Python."""

from __future__ import annotations

import csv
import io
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabflow.plans import campaign, exports, listings, passengers
from tabflow.sources import export_files


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def complete(data_dir: str) -> pd.DataFrame:
    return table(data_dir, "passengers").dropna(subset=passengers.REQUIRED)


def frequency_index(values: pd.Series) -> dict:
    counts = values.dropna().value_counts()
    return {v: i for i, v in enumerate(sorted(counts.index, key=lambda v: (-counts[v], v)))}


def rank_distance(values: pd.Series, found: float, p: float) -> int:
    """How many ranks the found value is away from the exact one; 0 if it holds that rank."""
    clean, rank = np.sort(values.dropna().to_numpy(float)), max(1, math.ceil(p * values.notna().sum()))
    assert found in clean
    low, high = np.searchsorted(clean, found, "left") + 1, np.searchsorted(clean, found, "right")
    return max(low - rank, rank - high, 0)


def test_approximate_quartiles_of_contacts(spark, sf0001):
    raw = table(sf0001, "campaign_contacts")
    rows = campaign.campaign_approx_quartiles(spark, sf0001).collect()
    assert [r.column_name for r in rows] == campaign.TRIMMED
    for r in rows:
        assert r.n == raw[r.column_name].notna().sum()
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            assert rank_distance(raw[r.column_name], q, p) <= 0.01 * r.n


def test_summary_quartiles_stay_within_their_rank_error(spark, sf001):
    raw = table(sf001, "campaign_contacts")
    for r in campaign.campaign_summary(spark, sf001).filter("mean IS NOT NULL").collect():
        values = raw[r.column_name]
        assert (r.n, r.min_value, r.max_value) == (values.notna().sum(), values.min(), values.max())
        assert r.mean == pytest.approx(values.mean()) and r.stddev == pytest.approx(values.std())
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert rank_distance(values, q, p) <= 1e-4 * r.n


def test_auc_of_spend_score(spark, sf0001):
    raw = table(sf0001, "campaign_contacts").dropna(subset=["Income"])
    score, positive = raw[campaign.SPEND].sum(axis=1) - 10 * raw["Recency"], raw["Response"] == 1
    n = positive.sum()
    exact = (score.rank()[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum())
    row = campaign.campaign_auc_binned(spark, sf0001).first()
    assert row.auc_exact == pytest.approx(exact) and row.auc == pytest.approx(exact, abs=0.005)


def test_campaign_features_are_divided_by_their_deviation(spark, sf0001):
    every = table(sf0001, "campaign_contacts").dropna(subset=["Income"])
    columns = [every[c].astype(float) for c in campaign.NUMERIC_FEATURES]
    columns += [every[c].map(frequency_index(every[c])).astype(float) for c in campaign.CATEGORICAL]
    want = pd.DataFrame({i: c / c.std() if c.std() else 0.0 for i, c in enumerate(columns)}).set_index(every["ID"])
    got = campaign.campaign_feature_table(spark, sf0001).collect()
    assert len(got) == len(every) and {r.ID for r in got} == set(every["ID"])
    first = want[~want.index.duplicated()]
    for r in got:
        assert r.features == pytest.approx(first.loc[r.ID].tolist())


def test_age_gaps_get_a_median(spark, sf0001):
    kept = complete(sf0001)
    got = passengers.passenger_median_age_fill(spark, sf0001).toPandas()
    assert len(got) == len(kept)
    ages = kept.drop_duplicates("passenger_id").set_index("passenger_id")["age"]
    joined = got.set_index("passenger_id")["age"]
    gaps = joined.index.isin(ages[ages.isna()].index)
    assert (joined[~gaps] == ages.loc[joined[~gaps].index]).all()
    assert joined[gaps].nunique() == 1 and rank_distance(kept["age"], joined[gaps].iloc[0], 0.5) <= 1


def test_user_function_caps_fares(spark, sf0001):
    fares = complete(sf0001)["fare"].sort_values().to_numpy()
    cap = fares[math.ceil(0.95 * len(fares)) - 1]
    want = table(sf0001, "passengers").drop_duplicates("passenger_id").set_index("passenger_id")["fare"].clip(upper=cap)
    for r in passengers.passenger_fare_cap_user_function(spark, sf0001).collect():
        assert r.fare == pytest.approx(want[r.passenger_id], rel=1e-6) or (r.fare is None and math.isnan(want[r.passenger_id]))


def test_random_split_keeps_every_passenger(spark, sf0001):
    got = passengers.passenger_random_split(spark, sf0001).toPandas()
    assert sorted(got["passenger_id"]) == sorted(table(sf0001, "passengers")["passenger_id"])
    assert set(got["split"]) == {"train", "test"} and (got["split"] == "train").mean() == pytest.approx(0.8, abs=0.08)


def test_one_hot_slots_of_passengers(spark, sf0001):
    kept = complete(sf0001)
    rows = kept.drop_duplicates("passenger_id").set_index("passenger_id")
    index = {c: frequency_index(kept[c]) for c in passengers.CATEGORICAL}
    for r in passengers.one_hot_encoding(spark, sf0001).collect():
        for c in passengers.CATEGORICAL:
            i = index[c][rows.loc[r.passenger_id, c]]
            assert r[f"{c}_index"] == i
            assert r[f"{c}_encoded"] == [float(i == k) for k in range(len(index[c]) - 1)]


def test_assembled_features_and_their_scale(spark, sf0001):
    rows = passengers.feature_assembly(spark, sf0001).collect()
    scaled = {r.passenger_id: r.scaled_features for r in passengers.feature_scaling(spark, sf0001).collect()}
    kept = complete(sf0001).drop_duplicates("passenger_id").set_index("passenger_id")
    deviation = np.std([r.features for r in rows], axis=0, ddof=1)
    for r in rows:
        slots, source = dict(zip(r.feature_names, r.features)), kept.loc[r.passenger_id]
        assert [slots[c] for c in ("pclass", "sibsp", "parch")] == [source[c] for c in ("pclass", "sibsp", "parch")]
        for name, value in slots.items():
            for c in passengers.CATEGORICAL:
                if name.startswith(f"{c}_"):
                    assert value == float(source[c] == name[len(c) + 1 :])
        assert scaled[r.passenger_id] == pytest.approx([x / d if d else 0.0 for x, d in zip(r.features, deviation)])


def test_categories_unseen_in_training_have_no_slot(spark, sf0001):
    raw = table(sf0001, "listings")
    got = listings.one_hot_keep_unseen(spark, sf0001).collect()
    ids = {r.id for r in got}
    train, source = raw[~raw["id"].isin(ids)], raw.drop_duplicates("id").set_index("id")
    for c in listings.CATEGORICAL:
        index = frequency_index(train[c])
        for r in got:
            at = index.get(source.loc[r.id, c])
            assert r[f"{c}_encoded"] == [float(at == k) for k in range(len(index))]


@pytest.mark.parametrize("fmt, read", [(export_files.LISTINGS, exports.listing_export_read), (export_files.CAMPAIGN, exports.campaign_export_read)])
def test_export_rows_match_the_csv_module(spark, sf0001, fmt, read):
    lines = table(sf0001, "export_lines").sort_values(["file_name", "line_no"])
    want = []
    for name, own in lines.groupby("file_name"):
        if name.startswith(fmt.kind + "/"):
            records = list(csv.reader(io.StringIO("\n".join(own["line"]), newline=""), delimiter=fmt.sep))
            want += [r for r in records[1:] if len(r) == fmt.width]
    text = [i for i, (_, kind) in enumerate(fmt.columns) if kind in ("string", "bigint")]
    got = read(spark, sf0001).select(*[f"`{fmt.names[i]}`" for i in text]).collect()
    plain = lambda row: tuple("" if v is None else str(v) for v in row)
    assert len(want) > 20 and sorted(map(plain, got)) == sorted(plain([r[i] for i in text]) for r in want)
