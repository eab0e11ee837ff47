"""Approximate and exact quantiles.

Approximate quantiles use Spark's mergeable Greenwald-Khanna sketch
(``percentile_approx``) in one aggregation for all columns.

Exact quantiles are values taken from the input, never interpolated: the
``p`` quantile of ``n`` values is the value at ascending 1-based rank
``ceil(p * n)``. Keeping every value in one sketch (relative error 0) or in a
per-group value map does not scale to large continuous columns, so exact
ranks are found by distributed bucket refinement:

1. one aggregation gives each series' count and value range;
2. each pass splits every unresolved target's current range into
   ``buckets`` equal-width buckets and counts rows per bucket, for all
   targets at once, with partial (map-side) aggregation; only
   ``targets x buckets`` small rows reach the driver;
3. the bucket holding the wanted rank becomes the next range, tightened to
   the bucket's own min and max; once a range holds at most ``16 x buckets``
   rows, the next pass groups by the values themselves and resolves it.

Integer columns with a modest spread resolve in the first pass, doubles in
two or three. A first range may also be a bracket around an approximate
quantile (:func:`first_brackets`): that pass also counts the values on
either side of the bracket, so a bracket that misses its target costs one
more pass, never a wrong value. Memory never depends on the number of rows,
and a value repeated in a third of the rows is simply one bucket with a
large count.

Grouped quantiles (:func:`quantiles_of_counts`) count equal values per group
and sort them in parallel ranges, whatever the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from tabflow.functions.missing import is_present
from tabflow.functions.names import qcol
from tabflow.operators.ordering import sorted_ranges, with_positions

DEFAULT_BUCKETS = 2048
_MAX_PASSES = 48
# Log-scale position of +/-infinity: just beyond log1p of the largest double.
_LOG_EDGE = 711.0


def _log_key(x: Column) -> Column:
    """Monotone map of every double (infinities included) into [-711, 711]."""
    return (
        F.when(x == F.lit(math.inf), F.lit(_LOG_EDGE))
        .when(x == F.lit(-math.inf), F.lit(-_LOG_EDGE))
        .otherwise(F.signum(x) * F.log1p(F.abs(x)))
    )


def _log_value(v: float) -> float:
    if math.isinf(v):
        return math.copysign(_LOG_EDGE, v)
    return math.copysign(math.log1p(abs(v)), v)


def _bucket_key(x: Column, lo: float, hi: float, buckets: int) -> Column | None:
    """Bucket of ``x`` within [lo, hi], or None when the range cannot be split.

    Ranges with an infinite end (or too wide for a double) are split on a
    log scale, so refinement still progresses; the next pass returns to
    equal-width buckets once the range is finite.
    """
    if hi <= lo:
        return None
    if math.isfinite(hi - lo):
        base, start, width = x, lo, hi - lo
    else:
        base, start, width = _log_key(x), _log_value(lo), _log_value(hi) - _log_value(lo)
    if not width > 0:
        return None
    scale = buckets / width
    if not math.isfinite(scale):
        return None
    position = F.floor((base - F.lit(start)) * F.lit(scale))
    return F.greatest(F.lit(0), F.least(position, F.lit(buckets - 1))).cast("double")


def discrete_rank(p: float, n: int) -> int:
    """1-based rank ``ceil(p * n)`` (at least 1), computed without rounding error."""
    return max(1, math.ceil(Fraction(repr(float(p))) * n))


def present_values(df: DataFrame, col: str) -> Column:
    """The column as double, NULL where the value is NULL or NaN."""
    c = qcol(col)
    return F.when(is_present(c, df.schema[col].dataType), c.cast("double"))


@dataclass
class _Target:
    series: int
    rank: int
    lo: float
    hi: float
    below: int = 0
    value: float | None = None
    done: bool = False
    rows: int | None = None
    spill: bool = False


def series_stats(df: DataFrame, series: Sequence[Column]) -> list[tuple[int, float | None, float | None]]:
    """Count, min and max of each series in one aggregation."""
    aggs = []
    for i, s in enumerate(series):
        aggs += [F.count(s).alias(f"n{i}"), F.min(s).alias(f"lo{i}"), F.max(s).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [(row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i in range(len(series))]


def select_ranks(
    df: DataFrame,
    series: Sequence[Column],
    ranks: Sequence[Sequence[int] | Callable[[int], Sequence[int]]],
    stats: Sequence[tuple[int | None, float | None, float | None]] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    seeds: Sequence[Sequence[tuple[float, float, int]] | None] | None = None,
) -> tuple[list[int], list[list[float | None]]]:
    """Exact values at 1-based ascending ranks of each series.

    ``series`` are double expressions over ``df`` that are NULL where a row
    does not belong to the series. ``stats`` gives per series a count (or
    None when unknown) and bounds ``lo <= every value <= hi``; wider bounds
    than the true min and max are fine. Ranks may be a function of the count,
    which the first pass then measures. Ranks outside ``1..n`` give None.

    ``seeds`` optionally gives, per series, one first bracket per wanted
    rank, as (lo, hi, estimated rows inside), for instance from an
    approximate sketch. A bracket may miss its target: the first pass also
    counts the values on either side, so a miss only costs a pass.
    Returns the counts and the values.
    """
    if stats is None:
        stats = series_stats(df, series)
    counts: list[int] = []
    targets: list[_Target] = []
    pending: list[int] = []
    for i, (n, lo, hi) in enumerate(stats):
        counts.append(n or 0)
        if lo is None or hi is None or n == 0:
            continue
        if n is None or callable(ranks[i]) or (seeds is not None and seeds[i]):
            pending.append(i)
        else:
            targets += _new_targets(i, ranks[i], n, lo, hi)
    first: list[_Target] = []
    for i in pending:
        brackets = seeds[i] if seeds is not None and seeds[i] else None
        if brackets:
            first += [
                _Target(series=i, rank=j, lo=blo, hi=bhi, rows=est, spill=True)
                for j, (blo, bhi, est) in enumerate(brackets)
            ]
        else:
            first.append(_Target(series=i, rank=-1, lo=stats[i][1], hi=stats[i][2]))
    if first:
        hist = _histograms(df, series, first, buckets, exact_values=False)
        by_series: dict[int, list[_Target]] = {}
        for t in first:
            by_series.setdefault(t.series, []).append(t)
        for i, probes in by_series.items():
            n = sum(r["c"] for r in hist.get(_probe_key(probes[0]), []))
            counts[i] = n
            wanted = ranks[i](n) if callable(ranks[i]) else ranks[i]
            if probes[0].rank == -1:
                fresh = _new_targets(i, wanted, n, probes[0].lo, probes[0].hi)
                for f in fresh:
                    if not f.done:
                        _narrow(f, hist.get(_probe_key(probes[0]), []))
                targets += fresh
                continue
            seen_ranks = set()
            for j, r in enumerate(wanted):
                if not 1 <= r <= n or r in seen_ranks:
                    continue
                seen_ranks.add(r)
                probe = probes[min(j, len(probes) - 1)]
                t = _Target(series=i, rank=r, lo=probe.lo, hi=probe.hi, spill=True)
                _narrow(t, hist.get(_probe_key(probe), []))
                targets.append(t)
    passes = 0
    while any(not t.done for t in targets):
        passes += 1
        open_targets = [t for t in targets if not t.done]
        hist = _histograms(df, series, open_targets, buckets, exact_values=passes > _MAX_PASSES)
        for t in open_targets:
            _narrow(t, hist.get(_probe_key(t), []))
    found = {(t.series, t.rank): t.value for t in targets}
    values = []
    for i, n in enumerate(counts):
        wanted = ranks[i](n) if callable(ranks[i]) else ranks[i]
        values.append([found.get((i, r)) for r in wanted])
    return counts, values


def first_brackets(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], width: float = 0.005
) -> tuple[list[tuple[None, float | None, float | None]], list[list[tuple[float, float, int]] | None]]:
    """One pass giving every column's value range, and sketch brackets for
    floating columns.

    Integer columns keep min/max bucketing: their values are whole, so a
    range of up to ``DEFAULT_BUCKETS`` resolves in the first pass. Floating
    columns, whose min and max may be far outliers, start from brackets
    around approximate quantiles (see :func:`select_ranks`).
    """
    series = [present_values(df, c) for c in cols]
    floating = [isinstance(df.schema[c].dataType, (DoubleType, FloatType)) for c in cols]
    accuracy = max(100, int(round(4.0 / width)))
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-width, width)})
    aggs = []
    for i, x in enumerate(series):
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if floating[i]:
            aggs.append(F.percentile_approx(x, edges, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    stats, seeds = [], []
    for i in range(len(series)):
        n, lo, hi = row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]
        stats.append((None, lo, hi) if n else (0, None, None))
        if not floating[i] or not n:
            seeds.append(None)
            continue
        at = dict(zip(edges, row[f"q{i}"]))
        brackets = []
        for p in probs:
            lo_p, hi_p = min(1.0, max(0.0, p - width)), min(1.0, max(0.0, p + width))
            brackets.append((float(at[lo_p]), float(at[hi_p]), int((hi_p - lo_p) * n) + 1))
        seeds.append(brackets)
    return stats, seeds


def _new_targets(i: int, wanted: Sequence[int], n: int, lo: float, hi: float) -> list[_Target]:
    out = []
    for r in sorted(set(wanted)):
        if 1 <= r <= n:
            t = _Target(series=i, rank=r, lo=lo, hi=hi)
            if lo == hi:
                t.value, t.done = lo, True
            out.append(t)
    return out


def _narrow(t: _Target, rows: list) -> None:
    need = t.rank - t.below
    seen = 0
    for row in rows:
        if seen + row["c"] >= need:
            t.below += seen
            t.lo, t.hi, t.rows, t.spill = row["lo"], row["hi"], row["c"], False
            if t.lo == t.hi:
                t.value, t.done = t.lo, True
            return
        seen += row["c"]
    raise RuntimeError("rank selection lost its target; is the input deterministic?")


def _probe_key(t: _Target) -> tuple[int, float, float, bool]:
    return (t.series, t.lo, t.hi, t.spill)


def _histograms(
    df: DataFrame,
    series: Sequence[Column],
    targets: list[_Target],
    buckets: int,
    exact_values: bool,
) -> dict[tuple[int, float, float, bool], list]:
    """One pass: per distinct (series, range), bucket counts with min and max.

    A spilling probe (a first bracket that may miss its target) also counts
    the values below and above its range, as one bucket each, so the pass
    sees every value of the series. Rows come back sorted by position.
    """
    probes: dict[tuple[int, float, float, bool], int] = {}
    few: dict[tuple[int, float, float, bool], bool] = {}
    for t in targets:
        key = _probe_key(t)
        probes.setdefault(key, len(probes))
        # A range holding few rows is resolved by grouping on the values themselves.
        small = t.rows is not None and t.rows <= 16 * buckets
        few[key] = few.get(key, True) and small
    entries = []
    for (i, lo, hi, spill), pid in probes.items():
        x = series[i]
        inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
        split = None if exact_values or few[(i, lo, hi, spill)] else _bucket_key(x, lo, hi, buckets)
        key = x if split is None else split
        if spill:
            side = F.when(x < F.lit(lo), -1).when(x > F.lit(hi), 1).when(inside, 0)
            bucket = F.when(side == 0, key).when(side.isNotNull(), F.lit(0.0))
        else:
            side = F.lit(0)
            bucket = F.when(inside, key)
        entries.append((F.lit(pid).alias("p"), side.alias("s"), bucket.alias("b"), x.alias("x")))
    if len(entries) == 1:
        keyed = df.select(*entries[0])
    else:
        stacked = F.explode(F.array(*[F.struct(*e) for e in entries])).alias("e")
        keyed = df.select(stacked).select("e.p", "e.s", "e.b", "e.x")
    rows = (
        keyed.where(F.col("b").isNotNull())
        .groupBy("p", "s", "b")
        .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    )
    by_pid: dict[int, list] = {}
    for row in rows:
        by_pid.setdefault(row["p"], []).append(row)
    out = {}
    for key, pid in probes.items():
        out[key] = sorted(by_pid.get(pid, []), key=lambda r: (r["s"], r["b"]))
    return out


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    bounds: Sequence[tuple[float | None, float | None]] | None = None,
    seeds: Sequence[Sequence[tuple[float, float, int]] | None] | None = None,
) -> dict[str, tuple[int, list[float | None]]]:
    """Per column: (count of present values, exact quantiles at ``probs``).

    NULL and NaN are skipped; repeated values count each time. The first
    ranges come from ``bounds`` (per column, covering every value) or from
    one min/max pass; ``seeds`` (see :func:`first_brackets`) replace them by
    sketch brackets where given. Seeds pay off when few columns are resolved
    at a time, as in sequential trimming; for many columns at once the plain
    ranges are cheaper, since spilling brackets count every row.
    """
    series = [present_values(df, c) for c in cols]
    if bounds is not None or seeds is None:
        stats = _bounds(df, series, bounds)
    else:
        stats = [(None, b[0][0], b[-1][1]) if b else (0, None, None) for b in seeds]
    counts, values = select_ranks(
        df, series, [_rank_fn(probs)] * len(cols), stats, buckets, seeds
    )
    return {c: (counts[i], values[i] if counts[i] else [None] * len(probs)) for i, c in enumerate(cols)}


def _rank_fn(probs: Sequence[float]) -> Callable[[int], list[int]]:
    return lambda n: [discrete_rank(p, n) if n else 0 for p in probs]


def _bounds(
    df: DataFrame, series: Sequence[Column], bounds: Sequence[tuple[float | None, float | None]] | None
) -> list[tuple[int | None, float | None, float | None]]:
    if bounds is None:
        return [(None, lo, hi) for _, lo, hi in series_stats(df, series)]
    return [(None, lo, hi) for lo, hi in bounds]


def interpolated_from_ranks(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """For linear interpolation at position ``(n - 1) * p``: (rank, next rank, weight)."""
    out = []
    for p in probs:
        pos = Fraction(repr(float(p))) * (n - 1)
        base = math.floor(pos)
        frac = float(pos - base)
        out.append((base + 1, min(base + 2, n), frac))
    return out


def interpolated_quantiles(
    df: DataFrame, series: Sequence[Column], probs: Sequence[float], buckets: int = DEFAULT_BUCKETS
) -> list[tuple[int, list[float | None]]]:
    """Linearly interpolated quantiles (position ``(n - 1) * p``) of each series."""
    def wanted(n: int) -> list[int]:
        return sorted({r for a, b, _ in interpolated_from_ranks(n, probs) for r in (a, b)}) if n else []

    counts, values = select_ranks(df, series, [wanted] * len(series), _bounds(df, series, None), buckets)
    out = []
    for i, n in enumerate(counts):
        plan = interpolated_from_ranks(n, probs) if n else []
        got = dict(zip(wanted(n), values[i]))
        qs: list[float | None] = []
        for a, b, w in plan:
            lo, hi = got[a], got[b]
            qs.append(lo + (hi - lo) * w if w else lo)
        out.append((n, qs if plan else [None] * len(probs)))
    return out


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float = 0.01
) -> DataFrame:
    """Rank-approximate quantiles of several columns in one aggregation.

    One row per column: ``column_name``, ``n`` (present values) and
    ``quantiles`` (array of doubles, input values whose rank is within
    ``relative_error * n`` of the exact rank). NULL and NaN are skipped.
    """
    # The sketch rounds ranks up, which can cost one more; half the error leaves room for it.
    accuracy = max(1, math.ceil(2.0 / relative_error))
    aggs = []
    for i, c in enumerate(cols):
        x = present_values(df, c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.percentile_approx(x, list(probs), accuracy).alias(f"q{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"q{i}").cast("array<double>").alias("quantiles"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*structs)))


def exact_quantile_table(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Iterable[str] | None = None
) -> DataFrame:
    """Exact quantiles as a small table: ``column_name``, ``n``, one column per prob."""
    labels = list(names) if names is not None else [f"p{int(round(p * 100)):02d}" for p in probs]
    result = exact_quantiles(df, cols, probs)
    schema = StructType(
        [StructField("column_name", StringType()), StructField("n", LongType())]
        + [StructField(label, DoubleType()) for label in labels]
    )
    rows = [(c, n, *vals) for c, (n, vals) in result.items()]
    return df.sparkSession.createDataFrame(rows, schema)


__all__ = [
    "approx_quantiles",
    "discrete_rank",
    "exact_quantile_table",
    "exact_quantiles",
    "group_value_counts",
    "grouped_exact_quantiles",
    "interpolated_quantiles",
    "present_values",
    "quantiles_of_counts",
    "select_ranks",
    "series_stats",
]


def group_value_counts(df: DataFrame, values: Sequence[Column], by: Column) -> DataFrame:
    """``g, series, x, c``: how often each value ``x`` of each series occurs in each group.

    A missing value is kept with count 0, so that groups without values stay.
    """
    cells = F.array(*[F.struct(F.lit(j).alias("series"), x.alias("x")) for j, x in enumerate(values)])
    return df.select(by.alias("g"), F.inline(cells)).groupBy("g", "series", "x").agg(F.count("x").alias("c"))


def _ranks(p: float, n: Column, interpolated: bool) -> tuple[Column, Column, Column]:
    """Lower rank, upper rank and the upper one's weight, in decimals and so without rounding error."""
    share = F.lit(f"{Decimal(repr(float(p))):f}").cast("decimal(18,17)")
    if not interpolated:
        rank = F.greatest(F.lit(1), F.ceil(share * n.cast("decimal(18,0)")).cast("long"))
        return rank, rank, F.lit(0.0)
    place = share * (n - 1).cast("decimal(18,0)")
    base = F.floor(place).cast("long")
    return base + 1, F.least(base + 2, n), (place - F.floor(place)).cast("double")


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float], interpolated: bool = False) -> DataFrame:
    """``g, series, n, quantiles`` from :func:`group_value_counts`, for any number of groups.

    Values are sorted in parallel ranges, and only the ranges that hold a wanted
    rank are looked at again. A group of any size is spread over many tasks.
    """
    order = [F.col("x")]
    rows, places = sorted_ranges(counts, ["g", "series"], order, "c")
    ranks = [r for p in probs for r in _ranks(p, F.col("total"), interpolated)[:2]]
    holds = F.exists(F.array(*ranks), lambda r: (r > F.col("start")) & (r <= F.col("start") + F.col("own")))
    placed = with_positions(rows, places.filter((F.col("total") == 0) | holds), order, "c")
    here = lambda r: F.max(F.when((r > F.col("before")) & (r <= F.col("before") + F.col("c")), F.col("x")))
    found = placed.groupBy("g", "series", "total").agg(*[here(r).alias(f"r{i}") for i, r in enumerate(ranks)])
    quantiles = []
    for i, p in enumerate(probs):
        low, high, weight = F.col(f"r{2 * i}"), F.col(f"r{2 * i + 1}"), _ranks(p, F.col("total"), interpolated)[2]
        quantiles.append(F.when(weight == 0, low).otherwise(low + (high - low) * weight))
    return found.select("g", "series", F.col("total").alias("n"), F.array(*quantiles).alias("quantiles"))


def grouped_exact_quantiles(df: DataFrame, col: str, by: str, probs: Sequence[float]) -> DataFrame:
    """``g, n, quantiles``: exact quantiles of ``col`` per value of ``by``; NULL is a group of its own."""
    counts = group_value_counts(df, [present_values(df, col)], qcol(by))
    return quantiles_of_counts(counts, probs).drop("series")
