"""Hand-sized cases for the operators, each with an answer worked out by hand
or by brute force in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tabflow.functions.casts import text_to_int
from tabflow.operators import columns as cols_ops
from tabflow.operators import features as feat
from tabflow.operators import impute, outliers
from tabflow.operators.quantiles import (
    approx_quantiles,
    discrete_rank,
    exact_quantiles,
    grouped_exact_quantiles,
    interpolated_quantiles,
    present_values,
)
from tabflow.operators.split import keyed_split, random_split_label, train_test_split
from tabflow.sources.csv import read_csv


def test_text_to_int_keeps_integer_part(spark):
    df = spark.createDataFrame(
        [("abc",), ("12.7",), (" 7 ",), ("99999999999",), ("",), ("-3.9",), ("$1,234",), (None,), (".5",)],
        "s string",
    )
    got = [r[0] for r in df.select(text_to_int(F.col("s"))).collect()]
    assert got == [None, 12, 7, None, None, -3, None, None, 0]


def test_present_rows_drop_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r.x for r in cols_ops.present_rows(df, "x").collect()] == [1.0]
    assert cols_ops.null_rows(df, "x").count() == 1


def test_joint_mode_differs_from_column_modes(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("a", "z"), ("b", "w"), ("b", "w")], "g string, h string"
    )
    row = impute.joint_mode(df, ["g", "h"]).first()
    assert (row.g, row.h, row["count"]) == ("b", "w", 2)


def test_joint_mode_ties_go_to_smallest_values_nulls_last(spark):
    df = spark.createDataFrame([(None, "x"), ("b", "y"), ("a", "z")], "g string, h string")
    row = impute.joint_mode(df, ["g", "h"]).first()
    assert (row.g, row.h) == ("a", "z")
    filled, mode = impute.impute_joint_mode(df, ["g", "h"])
    assert mode == {"g": "a", "h": "z"}
    assert sorted(r.g for r in filled.collect()) == ["a", "a", "b"]


def test_constant_fill_keeps_integer_type(spark):
    df = spark.createDataFrame([(None,), (5,)], "n int")
    got = [r.n for r in impute.fill_constants(df, {"n": 2.7}).collect()]
    assert got == [2, 5]


def test_mean_impute_widens_and_keeps_present_values(spark):
    df = spark.createDataFrame([(1,), (None,), (4,)], "n int")
    filled, means = impute.impute_mean(df, ["n"])
    assert means["n"] == 2.5
    assert [r.n for r in filled.collect()] == [1.0, 2.5, 4.0]


# Made-up pairs where the trimming order changes the result.
TRIM_ROWS = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 14), (100, 15), (200, 16)]


def test_sequential_trim_depends_on_order(spark):
    df = spark.createDataFrame(TRIM_ROWS, "a int, b int")
    first_a, _ = outliers.remove_outliers_iqr(df, ["a", "b"])
    first_b, _ = outliers.remove_outliers_iqr(df, ["b", "a"])
    assert first_a.count() == 6
    assert first_b.count() == 7
    assert (7, 14) in [tuple(r) for r in first_b.collect()]


def test_trim_of_empty_input_is_empty(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    out, fences = outliers.remove_outliers_iqr(df, ["a"])
    assert out.count() == 0 and fences[0].lower is None


def test_cap_keeps_null_and_caps_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (9.0,)], "x double")
    capped, cap = outliers.cap_at_quantile(df, "x", cap=5.0)
    assert [r.x for r in capped.collect()] == [1.0, None, 5.0, 5.0]
    assert dict(capped.dtypes)["x"] == "float"


def test_map_column_matches_native_cap(spark):
    df = spark.createDataFrame([(1.0,), (None,), (9.0,)], "x double")
    got = cols_ops.map_column(df, "x", lambda v: min(v, 5.0), "float").collect()
    assert [r.x for r in got] == [1.0, None, 5.0]


def test_index_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "v string")
    indexed, _ = feat.string_index(df, ["v"], "_i")
    encoded, _ = feat.one_hot(indexed, ["v_i"], ["v_e"])
    got = {r.v: (r.v_i, r.e) for r in encoded.select("v", "v_i", feat.to_array("v_e").alias("e")).collect()}
    assert got == {"b": (0.0, [1.0, 0.0]), "a": (1.0, [0.0, 1.0]), "c": (2.0, [0.0, 0.0])}


def test_unseen_categories_become_all_zero(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",)], "v string")
    test = spark.createDataFrame([("a",), ("z",), (None,)], "v string")
    indexer = feat.string_indexer(["v"], "_i", "keep").fit(train)
    encoder = feat.one_hot_encoder(["v_i"], ["v_e"]).fit(indexer.transform(train))
    out = encoder.transform(indexer.transform(test)).select(feat.to_array("v_e").alias("e"))
    assert [r.e for r in out.collect()] == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_scaling_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "a double, b double")
    scaled, _ = feat.standard_scale(feat.assemble_features(df, ["a", "b"]), "features", "s")
    got = [r.s for r in scaled.select(feat.to_array("s").alias("s")).collect()]
    assert got == [[0.5, 0.0], [1.5, 0.0], [2.5, 0.0]]


def test_assembly_rejects_missing_values(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        feat.assemble_features(df, ["a", "b"]).collect()


METRIC_ROWS = [
    (0.9, 1, 1), (0.8, 0, 1), (0.8, 1, 1), (0.6, 0, 1),
    (0.4, 1, 0), (0.3, 0, 0), (0.2, 0, 0), (0.1, 0, 0),
]


def _brute_rank(values, p):
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    return clean[discrete_rank(p, len(clean)) - 1] if clean else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    hot = rng.uniform(-5, 5)
    # Made-up values: a hot value holding a third of the rows, wide doubles,
    # ties, NULL and NaN.
    rows = []
    for i in range(3000):
        r = rng.random()
        if r < 0.33:
            v = hot
        elif r < 0.36:
            v = None
        elif r < 0.38:
            v = float("nan")
        elif r < 0.6:
            v = float(rng.randint(-20, 20))
        else:
            v = rng.lognormvariate(0, 3) * rng.choice([-1, 1])
        rows.append((v, rng.randint(0, 2)))
    df = spark.createDataFrame(rows, "x double, g int")
    probs = [0.0001, 0.01, 0.25, 0.5, 0.75, 0.95, 1.0]
    n, got = exact_quantiles(df, ["x"], probs, buckets=64)["x"]
    values = [r[0] for r in rows]
    assert n == sum(1 for v in values if v is not None and not math.isnan(v))
    assert got == [_brute_rank(values, p) for p in probs]
    for g, gn, gvals in grouped_exact_quantiles(df, "x", "g", [0.25, 0.5]).collect():
        sub = [v for v, k in rows if k == g]
        assert gvals == [_brute_rank(sub, 0.25), _brute_rank(sub, 0.5)]


def test_interpolated_quantiles_match_linear_rule(spark):
    data = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in data], "x double")
    (n, qs), = interpolated_quantiles(df, [present_values(df, "x")], [0.25, 0.5, 0.75])
    s = sorted(data)

    def lin(p):
        pos = (len(s) - 1) * p
        lo = math.floor(pos)
        return s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (pos - lo)

    assert n == 8 and qs == pytest.approx([lin(0.25), lin(0.5), lin(0.75)])


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = random.Random(7)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = approx_quantiles(df, ["x"], [0.25, 0.75], 0.01).first()
    s = sorted(values)
    for p, q in zip([0.25, 0.75], row.quantiles):
        rank = s.index(q) + 1
        assert abs(rank - discrete_rank(p, len(s))) <= 0.01 * len(s)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in keyed_split(df, "k", 42).collect()}
    b = {r.k: r.split for r in keyed_split(df.repartition(7), "k", 42).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.17 < share < 0.23


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 3000).repartition(4)
    labelled = random_split_label(df, (0.8, 0.2), 42)
    assert labelled.count() == 3000
    train, test = train_test_split(df, (0.8, 0.2), 42)
    ids_train = {r.id for r in train.collect()}
    ids_test = {r.id for r in test.collect()}
    assert not ids_train & ids_test and len(ids_train | ids_test) == 3000


def test_csv_quoting_needs_multi_line(spark, tmp_path):
    # Made-up CSV text with a quoted line break and doubled quotes.
    path = tmp_path / "q.csv"
    path.write_text('a,b,c\n1,"two\nlines",3\n2,"say ""hi"", ok",4\n')
    good = read_csv(spark, str(path), multi_line=True).collect()
    assert [r.b for r in good] == ["two\nlines", 'say "hi", ok']
    assert [r.c for r in good] == [3, 4]
    assert read_csv(spark, str(path)).count() != 2


def test_column_catalog_and_rename(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, `home.dest` string, c string")
    renamed = cols_ops.rename_columns(df, {"home.dest": "destination", "missing": "y"})
    assert renamed.columns == ["a", "destination", "c"]
    cat = [tuple(r) for r in cols_ops.column_catalog(df).collect()]
    assert cat == [(1, "a", "int", 1), (2, "home.dest", "string", 0), (3, "c", "string", 1)]


def test_exact_quantiles_with_infinities(spark, monkeypatch):
    import tabflow.operators.quantiles as q

    inf = float("inf")
    rng = random.Random(5)
    # Made-up values: both infinities, huge and tiny magnitudes, ties, many rows.
    values = [-inf, -1e300, -5.0, 0.0, 0.0, 1e-300, 3.0, 7.5, 1e200, inf, inf] * 3
    values += [rng.uniform(-100, 100) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    passes = []
    real = q._histograms
    monkeypatch.setattr(q, "_histograms", lambda *a, **k: passes.append(1) or real(*a, **k))
    n, got = exact_quantiles(df, ["x"], probs, buckets=8)["x"]
    assert n == len(values) and got == [_brute_rank(values, p) for p in probs]
    assert len(passes) <= 8
    out, fences = outliers.remove_outliers_iqr(df, ["x"])
    assert fences[0].q1 == _brute_rank(values, 0.25) and fences[0].q3 == _brute_rank(values, 0.75)


def test_grouped_quantiles_with_infinities(spark):
    inf = float("inf")
    rng = random.Random(9)
    # Made-up grouped values with infinities in one group.
    rows = [(g, v) for g in ("a", "b") for v in ([-inf, inf, inf, 1e300] if g == "a" else [])]
    rows += [(rng.choice(["a", "b", None]), rng.uniform(-50, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double")
    for g, n, vals in grouped_exact_quantiles(df, "x", "g", [0.001, 0.5, 0.999, 1.0]).collect():
        sub = [v for k, v in rows if k == g]
        assert n == len(sub) and vals == [_brute_rank(sub, p) for p in [0.001, 0.5, 0.999, 1.0]]


def test_quantiles_of_many_groups(spark):
    df = spark.range(40000).selectExpr("id % 5000 AS g", "CAST(id DIV 5000 AS DOUBLE) AS x")
    found = grouped_exact_quantiles(df, "x", "g", [0.25, 1.0]).collect()
    assert len(found) == 5000 and all((r.n, r.quantiles) == (8, [1.0, 7.0]) for r in found)


def test_index_of_very_many_categories(spark):
    df = spark.range(200001).selectExpr("IF(id = 200000, 'c7', 'c' || id) AS v").union(spark.sql("SELECT CAST(NULL AS STRING)"))
    got = {r.v: r.v_i for r in feat.index_categories(df, ["v"], "_i").collect()}
    names = sorted(f"c{i}" for i in range(200000) if i != 7)
    assert got == {"c7": 0.0, None: None} | {name: i + 1.0 for i, name in enumerate(names)}


def test_indexing_refuses_unbounded_categories(spark):
    df = spark.range(0, 500).selectExpr("CAST(id AS STRING) AS v")
    with pytest.raises(ValueError, match="too many categories"):
        feat.check_category_counts(df, ["v"], max_categories=100)
    feat.check_category_counts(df, ["v"], max_categories=1000)


def test_joint_mode_of_one_complete_column(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "c string")
    assert impute.joint_mode(df, ["c"], complete_only=True).first().c == "a"
