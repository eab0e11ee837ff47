"""Property checks with generated inputs (few examples each: every one runs Spark jobs)."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.functions.casts import text_to_int
from tabflow.operators import impute
from tabflow.operators.quantiles import discrete_rank, exact_quantiles

SETTINGS = settings(
    max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _python_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d+\.?\d*|\.\d+)\s*", text, flags=re.ASCII)
    if not m:
        return None
    whole = m.group(2).split(".")[0] or "0"
    value = int(m.group(1) + whole)
    return value if -(2**31) <= value < 2**31 else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?\d{0,12}(\.\d{0,4})? *\Z"),
    st.text(alphabet=" 0123456789.,$-+eEna/", max_size=12),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_text_to_int_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text_to_int(F.col("s"))).collect()]
    assert got == [_python_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1, max_size=40))
def test_fills_leave_present_values_alone(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    filled, means = impute.impute_mean(df, ["x"])
    got = {r.i: r.x for r in filled.collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == v
        elif present:
            assert math.isclose(got[i], means["x"], rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert got[i] is None


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e9, 1e9)), min_size=1, max_size=80),
    st.lists(st.floats(0.0, 1.0), min_size=1, max_size=4),
)
def test_exact_quantiles_equal_sorting(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n, got = exact_quantiles(df, ["x"], probs, buckets=16)["x"]
    clean = sorted(v for v in values if v is not None)
    assert n == len(clean)
    want = [clean[discrete_rank(p, len(clean)) - 1] if clean else None for p in probs]
    assert got == want
