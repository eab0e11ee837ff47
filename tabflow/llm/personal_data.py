"""Personal data: known formats plus boosted trees over candidate spans.

Generous patterns propose spans that may overlap. Each candidate is described by
coarse format and context features. Boosted trees learn from all candidates
which descriptions belong to personal data; a candidate counts as such if it
overlaps a span of a known format. A threshold per kind, set so that nine in ten
accepted candidates are right, then selects what else to redact, such as a phone
number written without its country code.

A known phone number starts with a plus sign, which the trees must not learn, or they
would never find another. So they see known phone numbers without sign and country
code. Other numbers that stand free in a form usual among known phone numbers may be
phone numbers as well; they count neither for nor against that form.

The features are small integers, so all candidates fit into one table of counts
per combination. Only that table reaches the driver, where the trees are fitted;
they are applied as plain column expressions.

Null texts are empty and hold no personal data. Repeated rows are scanned each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.spans import joined, labelled, match_spans, overlaps, spans_where
from tabflow.sources.tables import read_table

EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

MAIL_LIKE = r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++"
NUMBER_LIKE = r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+"
CUES = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|address|\bip\b)[^0-9@]{0,12}$"

#: Each feature's largest value; the counts table has at most the product of (value + 1) rows.
FEATURES = {"kind": 3, "digits": 20, "groups": 6, "last_group": 5, "dots": 4, "before": 3, "after": 3, "cue": 1}
#: What makes up a phone number's form, and the share of known phone numbers from which a form is usual.
FORM, USUAL_FORM = ("kind", "digits", "groups", "last_group", "dots"), 0.02
COUNTRY_CODE = r"^[0-9]{1,3}[\x20().-]+"
TREES, RATE, PRECISION = 20, 0.3, 0.9


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the known formats by kind."""
    digits = lambda s: F.regexp_replace(s["text"], "[^0-9]", "")

    def luhn(s: Column) -> Column:
        doubled = F.transform(
            F.split(F.reverse(digits(s)), ""),
            lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c >= "5", 9).otherwise(0)),
        )
        return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0

    return {
        "email": spans_where(text.contains("@"), match_spans(text, EMAIL)),
        "ip": F.filter(
            match_spans(text, IP), lambda s: F.forall(F.split(s["text"], r"\."), lambda part: part.rlike(IP_PART))
        ),
        "card": F.filter(match_spans(text, CARD), lambda s: (F.length(digits(s)) <= 19) & luhn(s)),
        "phone": spans_where(
            text.contains("+"),
            F.filter(match_spans(text, PHONE), lambda s: F.length(digits(s)).between(8, 15)),
        ),
    }


def _candidates(text: Column) -> Column:
    """Proposed spans with their features."""
    proposed = F.concat(
        spans_where(text.contains("@"), match_spans(text, MAIL_LIKE)), match_spans(text, NUMBER_LIKE)
    )

    def char_class(at: Column) -> Column:
        char = F.when(at > 0, F.substring(text, at, F.lit(1))).otherwise("")
        return (
            F.when(char.rlike(r"^\p{L}"), 1).when(char.rlike("^[0-9]"), 2).when(char.rlike(r"^[^\x20\x09-\x0D]"), 3).otherwise(0)
        )

    def without_country(s: Column) -> Column:
        signed = (s["start"] > 0) & (F.substring(text, s["start"], F.lit(1)) == "+")
        body = F.when(signed, F.regexp_replace(s["text"], COUNTRY_CODE, "")).otherwise(s["text"])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), body.alias("text"))

    def describe(s: Column) -> Column:
        digits = F.length(F.regexp_replace(s["text"], "[^0-9]", ""))
        dots = F.length(F.regexp_replace(s["text"], r"[^.]", ""))
        groups = F.regexp_count(s["text"], F.lit("[0-9]+"))
        last = F.length(F.regexp_replace(F.substring(s["text"], -5, 5), "^.*[^0-9]", ""))
        kind = F.when(s["text"].contains("@"), 0).when((dots == 3) & (groups == 4), 1).when(digits >= 13, 2).otherwise(3)
        before = char_class(s["start"])
        cue = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).rlike(CUES)
        # For mail the digits say nothing; they would only spread the counts.
        values = {
            "kind": kind, "digits": F.when(kind == 0, 0).otherwise(digits), "groups": F.when(kind == 0, 0).otherwise(groups),
            "last_group": F.when(kind == 3, last).otherwise(0), "dots": dots,
            "before": F.when((kind == 3) & (before == 3), 0).otherwise(before), "after": char_class(s["end"] + 1), "cue": cue.cast("int"),
        }
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            *[F.least(values[f], F.lit(most)).alias(f) for f, most in FEATURES.items()],
        )

    return F.transform(F.transform(proposed, without_country), describe)


def _with_candidates(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {**{f"_{kind}": labelled(kind, spans) for kind, spans in base_spans(text).items()}, "_candidates": _candidates(text)}
    ).withColumn("_known", F.concat(*[f"_{kind}" for kind in KINDS]))


class BoostedTrees:
    """Gradient-boosted trees of depth two over weighted rows of small integers."""

    def __init__(self, rows: list[tuple[tuple[int, ...], int, int]], trees: int = TREES, rate: float = RATE):
        """``rows``: feature values, number of positives, number of all."""
        positives, total = sum(r[1] for r in rows), sum(r[2] for r in rows)
        self.start = math.log((positives + 1) / (total - positives + 1))
        self.trees: list[tuple] = []
        scores = [self.start] * len(rows)
        for _ in range(trees):
            slopes = []
            for (_, good, n), score in zip(rows, scores):
                p = 1 / (1 + math.exp(-score))
                slopes.append((good - n * p, n * p * (1 - p)))
            tree = self._grow(rows, slopes, list(range(len(rows))), 2, rate)
            self.trees.append(tree)
            scores = [s + self._value(tree, r[0]) for s, r in zip(scores, rows)]
        self.scores = scores

    def _grow(self, rows, slopes, own, depth, rate):
        """A leaf value, or (feature, largest value on the left, left, right)."""
        g, h = sum(slopes[i][0] for i in own), sum(slopes[i][1] for i in own)
        best = (1e-6, None, None)
        for f in range(len(FEATURES)) if depth else ():
            by_value: dict[int, list[float]] = {}
            for i in own:
                at = by_value.setdefault(rows[i][0][f], [0.0, 0.0])
                at[0] += slopes[i][0]
                at[1] += slopes[i][1]
            left_g = left_h = 0.0
            for value in sorted(by_value)[:-1]:
                left_g, left_h = left_g + by_value[value][0], left_h + by_value[value][1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                if gain > best[0]:
                    best = (gain, f, value)
        _, f, value = best
        if f is None:
            return rate * g / (h + 1)
        sides = [i for i in own if rows[i][0][f] <= value], [i for i in own if rows[i][0][f] > value]
        return (f, value, *[self._grow(rows, slopes, side, depth - 1, rate) for side in sides])

    def _value(self, tree, features) -> float:
        while isinstance(tree, tuple):
            tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
        return tree

    def column(self, candidate: Column) -> Column:
        """The score of a candidate as a column expression."""
        names = list(FEATURES)

        def nested(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            return F.when(candidate[names[tree[0]]] <= tree[1], nested(tree[2])).otherwise(nested(tree[3]))

        total = F.lit(self.start)
        for tree in self.trees:
            total = total + nested(tree)
        return total


def _without_doubtful(rows: list[tuple[tuple[int, ...], int, int]]) -> list[tuple[tuple[int, ...], int, int]]:
    """``rows`` of (features, known, all) without the unknown numbers that look like known phone numbers."""
    names = list(FEATURES)
    form = lambda features: tuple(features[names.index(f)] for f in FORM)
    known: dict[tuple[int, ...], int] = {}
    for features, good, _ in rows:
        # A run of digits without any grouping can be anything.
        if features[names.index("kind")] == KINDS.index("phone") and features[names.index("groups")] > 1:
            known[form(features)] = known.get(form(features), 0) + good
    least = max(1, USUAL_FORM * sum(known.values()))
    free = lambda features: features[names.index("before")] == 0 and features[names.index("after")] in (0, 3)
    return [(f, good, good if free(f) and known.get(form(f), 0) >= least else n) for f, good, n in rows]


def learn_formats(docs: DataFrame, precision: float = PRECISION) -> tuple[BoostedTrees, dict[int, float]]:
    """Trees over all candidates of ``docs``, and the least score accepted per kind."""
    found = _with_candidates(docs.select("text")).select(
        F.explode_outer(
            F.transform("_candidates", lambda c: F.struct(c.alias("c"), overlaps(c, F.col("_known")).cast("int").alias("good")))
        ).alias("x")
    )
    counts = (
        found.filter(F.col("x").isNotNull())
        .groupBy(*[F.col("x.c")[f].alias(f) for f in FEATURES])
        .agg(F.sum("x.good").alias("good"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    rows = _without_doubtful(sorted((tuple(r[f] for f in FEATURES), r.good, r.n) for r in counts))
    model = BoostedTrees(rows)
    least: dict[int, float] = {}
    for kind in range(len(KINDS)):
        good = n = 0
        for score, (_, g, m) in sorted(((s, r) for s, r in zip(model.scores, rows) if r[0][0] == kind), reverse=True):
            good, n = good + g, n + m
            if good >= precision * n and score >= math.log(precision / (1 - precision)):
                least[kind] = score
    return model, least


def with_personal_data(docs: DataFrame, model: BoostedTrees, least: dict[int, float]) -> DataFrame:
    """``docs`` plus ``_known`` and ``_added``: labelled spans by kind, then start."""
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def accepted(c: Column) -> Column:
        limit = F.lit(math.inf)
        for kind, score in least.items():
            limit = F.when(c["kind"] == kind, score - 1e-9).otherwise(limit)
        return model.column(c) >= limit

    fits = F.filter("_candidates", lambda c: ~overlaps(c, F.col("_known")) & accepted(c))
    apart = F.filter(
        "_fits",
        lambda c: ~F.exists("_fits", lambda o: (o["start"] < c["end"]) & (c["start"] < o["end"]) & (
            (o["start"] < c["start"]) | ((o["start"] == c["start"]) & (o["end"] > c["end"])))),
    )
    return (
        _with_candidates(docs)
        .withColumn("_fits", fits)
        .withColumn("_added", F.transform(apart, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.get(kinds, c["kind"]).alias("kind"))))
        .drop("_candidates", "_fits")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of known formats, a digest of them, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, *learn_formats(docs))
    by_start = lambda kind: F.sort_array(F.concat(f"_{kind}", F.filter("_added", lambda s: s["kind"] == kind)))
    return found.select(
        "doc_id",
        *[F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.col("_known")).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat(*[by_start(kind) for kind in KINDS])).alias("spans"),
    )
