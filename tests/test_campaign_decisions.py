"""Campaign scoring, tuning, drift and mailing against the same steps in numpy and pandas."""

from __future__ import annotations

import csv
import hashlib
import io

import numpy as np
import pandas as pd
import pytest

from tabflow.plans import landed_contacts, mailing
from tabflow.plans.campaign import CATEGORICAL, NUMERIC_FEATURES
from tabflow.sources.export_files import CAMPAIGN


@pytest.fixture(scope="module")
def contacts(sf001):
    return pd.read_parquet(f"{sf001}/campaign_contacts.parquet")


@pytest.fixture(scope="module")
def landed(sf001):
    """Contacts of the landed files, parsed without Spark."""
    lines = pd.read_parquet(f"{sf001}/export_lines.parquet")
    rows = []
    for name, own in lines[lines.file_name.str.startswith("campaign/")].sort_values("line_no").groupby("file_name"):
        assert not own.line.str.contains('"').any()
        for number, fields in zip(own.line_no, csv.reader(io.StringIO("\n".join(own.line)), delimiter=";")):
            if number > 1 and len(fields) == CAMPAIGN.width:
                rows.append([name, number, *fields])
    table = pd.DataFrame(rows, columns=["file_name", "line_no", *CAMPAIGN.names])
    for c in NUMERIC_FEATURES:
        table[c] = pd.to_numeric(table[c], errors="coerce")
    return table.replace({c: {"": None} for c in CATEGORICAL})


def indexed(table, fitted_on):
    """Model features before scaling; unseen categories come after the known ones."""
    columns = [table[c].astype(float) for c in NUMERIC_FEATURES]
    for c in CATEGORICAL:
        counts = fitted_on[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        columns.append(table[c].map(lambda v: order.index(v) if v in order else len(order)).astype(float))
    return np.column_stack(columns)


def newton(x, y, penalty=0.0):
    """Logistic regression; returns coefficients and intercept of the penalised optimum."""
    middle = x.mean(axis=0)
    xb = np.hstack([x - middle, np.ones((len(x), 1))])
    ridge = np.append(np.full(x.shape[1], penalty * len(x)), 0)
    w = np.zeros(xb.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-xb @ w))
        w += np.linalg.lstsq((xb * (p * (1 - p))[:, None]).T @ xb + np.diag(ridge), xb.T @ (y - p) - ridge * w, rcond=None)[0]
    return w[:-1], w[-1] - middle @ w[:-1]


def area(score, y):
    ranks = pd.Series(score).rank().to_numpy()
    ones = int(y.sum())
    return (ranks[y == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(y) - ones))


def unit(keys, seed):
    return np.array([int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys])


def test_landed_scores_match_numpy(spark, sf001, contacts, landed):
    known = contacts[contacts.Income.notna()]
    x, y = indexed(known, known), known.Response.to_numpy()
    deviation = x.std(axis=0, ddof=1)
    weights, intercept = newton(x / deviation, y)
    # A category with one label only has no finite optimum; its rows are not compared.
    one_label = {v for c in CATEGORICAL for v, n in known.groupby(c).Response.nunique().items() if n < 2}
    got = {(r.file_name, r.line_no): r.probability for r in landed_contacts.landed_contact_scores(spark, sf001).collect()}
    assert len(got) == len(landed)
    want = 1 / (1 + np.exp(-(indexed(landed, known) / deviation @ weights + intercept)))
    compared = 0
    for row, p in zip(landed.itertuples(), want):
        found = got[row.file_name, row.line_no]
        if np.isnan(p) or row.Education is None or row.Marital_Status is None:
            assert found is None
        elif not {row.Education, row.Marital_Status} & one_label:
            assert found == pytest.approx(p, abs=2e-3)
            compared += 1
    assert compared > 0.9 * len(landed)


def test_drift_matches_pandas(spark, sf001, contacts, landed):
    got = {r.feature: r for r in landed_contacts.landed_contact_drift(spark, sf001).collect()}
    assert set(got) == {*NUMERIC_FEATURES, *CATEGORICAL}
    for feature, row in got.items():
        old, new = contacts[feature], landed[feature]
        if feature in NUMERIC_FEATURES:
            present = np.sort(old.dropna().to_numpy())
            cuts = np.unique([present[-(-k * len(present) // 10) - 1] for k in range(1, 10)])
            old, new = (s.map(lambda v: "missing" if pd.isna(v) else int((cuts < v).sum())) for s in (old, new))
        else:
            old, new = old.fillna("missing"), new.fillna("missing")
        p, q = (s.value_counts(normalize=True) for s in (old, new))
        bins = p.index.union(q.index)
        p, q = (s.reindex(bins, fill_value=0).clip(lower=1e-4) for s in (p, q))
        assert row.psi == pytest.approx(((q - p) * np.log(q / p)).sum(), abs=1e-9)
        assert row.missing_old == pytest.approx((old == "missing").mean()) and row.missing_new == pytest.approx((new == "missing").mean())


def test_drift_against_no_rows(spark):
    from tabflow.operators.drift import drift_report

    old = spark.createDataFrame([(1.0, "a"), (None, "b")], "x double, t string")
    got = {r.feature: (r.psi, r.missing_old, r.missing_new) for r in drift_report(old, old.limit(0), ["x"], ["t"]).collect()}
    assert got == {"x": (None, 0.5, None), "t": (None, 0.0, None)}
    assert {r.psi for r in drift_report(old, old, ["x"], ["t"]).collect()} == {0.0}


def test_penalties_match_numpy(spark, sf001, contacts):
    known = contacts[contacts.Income.notna()]
    x, y = indexed(known, known), known.Response.to_numpy()
    x = x / x.std(axis=0, ddof=1)
    test, fold = unit(known.ID, 1234) >= 0.8, np.floor(unit(known.ID, 1235) * 5)

    def holdout(penalty, train, held):
        weights, _ = newton(x[train], y[train], penalty)
        return area(x[held] @ weights, y[held])

    got = {r.penalty: r for r in mailing.campaign_penalty_tuning(spark, sf001).collect()}
    means = {}
    for penalty in (0.0, 0.01, 0.1, 1.0):
        areas = [holdout(penalty, ~test & (fold != f), ~test & (fold == f)) for f in range(5)]
        means[penalty] = np.mean(areas)
        row = got[penalty]
        assert (row.mean_auc, row.min_auc, row.test_auc) == pytest.approx((np.mean(areas), min(areas), holdout(penalty, ~test, test)), abs=1e-3)
    assert [p for p, r in got.items() if r.chosen] == [max(means, key=lambda p: (means[p], p))]


def test_mailing_deciles_of_a_ranked_list(spark):
    pick = np.random.default_rng(4)
    # Made-up scores with many ties.
    rows = [(int(i), float(p), int(r), 3, 11) for i, p, r in zip(pick.permutation(237), pick.integers(0, 9, 237) / 10, pick.integers(0, 2, 237))]
    frame = spark.createDataFrame(rows, "ID long, probability double, Response int, Z_CostContact int, Z_Revenue int").repartition(7)
    got = sorted(tuple(r) for r in mailing.mailing_deciles(frame).collect())
    rows.sort(key=lambda r: (-r[1], r[0]))
    profit, want = 0, []
    for d in range(1, 11):
        own = [r for i, r in enumerate(rows) if -(-10 * (i + 1) // len(rows)) == d]
        profit += sum(r[2] * 11 - 3 for r in own)
        want.append((d, len(own), sum(r[2] for r in own), profit))
    assert [(g[0], g[1], g[2], g[5]) for g in got] == want
    best = max(want, key=lambda w: (w[3], -w[0]))[0]
    assert [g[0] for g in got if g[6]] == [best]


def test_mailing_covers_the_test_rows(spark, sf001, contacts):
    known = contacts[contacts.Income.notna()]
    test = known[unit(known.ID, 1234) >= 0.8]
    rows = sorted(mailing.campaign_mailing_profit(spark, sf001).collect())
    assert sum(r.contacts for r in rows) == len(test) and sum(r.responders for r in rows) == test.Response.sum()
    assert rows[-1].profit_so_far == (test.Response * test.Z_Revenue - test.Z_CostContact).sum()
    means = [r.mean_probability for r in rows]
    assert means == sorted(means, reverse=True) and sum(r.best for r in rows) == 1
