"""Model checks: logistic coefficients against a Newton solver, forest laws,
and the end-to-end jobs' quality floors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import features as feat
from tabflow.operators import models
from tabflow.plans import campaign, listings, passengers


def _newton(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (y - p)
        hess = xb.T @ (xb * (p * (1 - p))[:, None])
        w += np.linalg.lstsq(hess, grad, rcond=None)[0]
    return w


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 3))
    y = (rng.random(2000) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.5] + 0.3)))).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    df = feat.assemble_features(spark.createDataFrame(rows, "a double, b double, c double, y int"), ["a", "b", "c"])
    model = models.fit_logistic(df, "y", "features")
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, _newton(x, y), atol=1e-3)


def test_passenger_model_quality_and_laws(spark, sf001):
    run = passengers.passenger_survival(passengers.raw_passengers(spark, sf001), write_outputs=False)
    m = run["metrics"].first()
    assert m.auc > 0.75
    assert m.weighted_recall == pytest.approx(m.accuracy)
    assert all(0 <= v <= 1 for v in [m.auc, m.accuracy, m.weighted_precision, m.weighted_f1])
    scores = run["predictions"]
    assert scores.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_survival_coefficients_match_newton(spark, sf001):
    raw = passengers.raw_passengers(spark, sf001)
    run = passengers.passenger_survival(raw, write_outputs=False)
    train = run["preparation"].transform(
        passengers.keyed_split(passengers.clean_passengers(raw)[0], "passenger_id", 42)
    ).where(F.col("split") == "train")
    rows = train.select(feat.to_array("scaled_features").alias("x"), "survived").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.survived for r in rows])
    want = _newton(x, y)
    got = np.append(run["model"].coefficients.toArray(), run["model"].intercept)
    # A rare category seen with one label only has no finite optimum along the
    # sex slots and the intercept; every other slot is identifiable.
    names = run["feature_names"]
    free = [i for i, n in enumerate(names) if not n.startswith("sex_")]
    assert np.allclose(got[free], want[free], atol=2e-3)


def test_campaign_model_floor(spark, sf001):
    m = campaign.campaign_response(campaign.contacts(spark, sf001), write_outputs=False)["metrics"].first()
    assert m.auc > 0.75 and m.weighted_recall == pytest.approx(m.accuracy)


def test_forest_beats_mean_and_repeats(spark, sf001):
    raw = listings.raw_listings(spark, sf001)
    a = listings.listing_price(raw, write_outputs=False)
    m = a["metrics"].first()
    assert m.rmse < 0.8 * m.label_stddev
    preds = a["predictions"]
    lo, hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo >= 0
    b = listings.listing_price(raw, write_outputs=False)
    pa = {r.id: r.prediction for r in preds.collect()}
    pb = {r.id: r.prediction for r in b["predictions"].collect()}
    assert pa == pb


def test_workflow_variant_laws(spark, sf001):
    base = campaign.campaign_response(campaign.contacts(spark, sf001), write_outputs=False)["metrics"].first()
    on_train = campaign.campaign_response(
        campaign.contacts(spark, sf001), fit_on="train", write_outputs=False
    )["metrics"].first()
    assert (on_train.train_rows, on_train.test_rows) == (base.train_rows, base.test_rows)
    assert on_train.weighted_recall == pytest.approx(on_train.accuracy) and on_train.auc > 0.75

    trimmed = campaign.campaign_response(
        campaign.contacts(spark, sf001), trim_outliers=True, encoding="onehot", write_outputs=False
    )
    kept = campaign.outliers.remove_outliers_iqr(
        campaign.with_income(campaign.contacts(spark, sf001)), campaign.TRIMMED
    )[0].count()
    m = trimmed["metrics"].first()
    assert m.train_rows + m.test_rows == kept

    raw = passengers.raw_passengers(spark, sf001)
    p = passengers.passenger_survival(raw, fit_on="train", write_outputs=False)["metrics"].first()
    assert p.train_rows + p.test_rows == passengers.complete_rows(passengers.renamed(raw)).count()

    lraw = listings.raw_listings(spark, sf001)
    lm = listings.listing_price(lraw, fit_on="train", write_outputs=False)["metrics"].first()
    selected = listings.keyed_split(lraw, "id", 1234).where(F.col("split") == "test").count()
    assert lm.test_rows == selected


def test_forest_input_does_not_depend_on_partitions(spark):
    rows = spark.range(500).selectExpr("id", "id % 7 as label")
    placed = lambda df: [r.id for r in models.spread(df, 4).collect()]
    assert placed(rows.repartition(3)) == placed(rows.repartition(11))


def test_forest_tasks_grow_with_the_rows():
    sizes = [models.tree_partitions(n) for n in (0, 10_000, 1_000_000, 10**9, 10**12)]
    assert sizes == [1, 5, 41, 1265, 40001]
