"""Secret scanning: known formats plus a battery of randomness tests.

Known formats are found by pattern. Other long tokens that mix letters and
digits are tested for randomness: a key drawn at random uses its alphabet
evenly (chi-squared), crosses the alphabet's middle at the expected rate (runs)
and shows no correlation between neighbours. The alphabet is inferred from the
token. Tokens whose randomness is rejected are ordinary text; the rejections are
held to a false-discovery rate per alphabet and length band, because the tests'
power grows with length. What is not rejected is reported as ``random``.

Null texts are empty and hold no secrets. Repeated rows are scanned each.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.spans import joined, labelled, match_spans, overlaps, redact, spans_where
from tabflow.sources.tables import read_table

NAME = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = NAME + r"[A-Za-z0-9+/_.=-]++"
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

#: Alphabets a token may be drawn from; the first that holds all its characters counts.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_DISCOVERIES = 0.05
#: p-values are counted in bins of 1/STEPS of a power of ten, down to 10^-LOWEST.
STEPS, LOWEST = 4, 30


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the known formats by kind."""
    value = lambda s: F.regexp_replace(s["text"], "^" + NAME, "")
    return {
        "assign": spans_where(
            text.contains("=") | text.contains(":"),
            F.filter(match_spans(text, ASSIGN), lambda s: F.length(value(s)) >= 8),
        ),
        "access": spans_where(text.contains("AKIA"), match_spans(text, ACCESS)),
        "hex": match_spans(text, HEX),
    }


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a rational approximation."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _tokens(text: Column) -> Column:
    """Long tokens of letters and digits, each with its inferred alphabet."""
    mixed = F.filter(match_spans(text, TOKEN), lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]"))

    def infer(s: Column) -> Column:
        named = F.lit("base64")
        for name in reversed(list(ALPHABETS)[:-1]):
            named = F.when(F.translate(s["text"], ALPHABETS[name], "") == "", name).otherwise(named)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), named.alias("alphabet")
        )

    return F.transform(mixed, infer)


def _bin(token: Column) -> Column:
    """Bin of the p-value that the token is random: 0 for likely, higher for less so."""
    text = token["text"]
    chars = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), token["alphabet"])
    n, k = F.length(text).cast("double"), F.length(chars).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(text, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)),
    )
    uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    start = F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("product"))
    middle = (k + 1) / 2

    def step(state: Column, char: Column) -> Column:
        value = F.position(char, chars).cast("double")
        first = state["last"] < 0
        crossed = (state["last"] > middle) != (value > middle)
        return F.struct(
            value.alias("last"),
            (state["turns"] + F.when(~first & crossed, 1.0).otherwise(0.0)).alias("turns"),
            (state["product"] + F.when(first, 0.0).otherwise((state["last"] - middle) * (value - middle))).alias("product"),
        )

    def combine(state: Column) -> Column:
        runs = F.abs(state["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.abs(state["product"]) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        least = F.least(_upper_tail(uniform), 2 * _upper_tail(runs), 2 * _upper_tail(serial))
        p = F.greatest(F.lit(10.0**-LOWEST), F.least(F.lit(1.0), 3 * least))
        return F.floor(-F.log10(p) * STEPS).cast("int")

    return F.aggregate(F.split(text, ""), start, step, combine)


def _group(token: Column) -> Column:
    """Alphabet and length band (powers of two) that a token is judged within."""
    band = F.floor(F.log2(F.length(token["text"]).cast("double"))).cast("string")
    return F.concat_ws(":", token["alphabet"], band)


def ordinary_from(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[str, int]:
    """Per alphabet and length band, the first p-value bin that counts as ordinary text.

    Benjamini-Hochberg over binned p-values of all tokens: the rejected bins are
    the most that keep wrongly rejected tokens below ``rate`` of all rejected.
    Only the counts per bin reach the driver.
    """
    token = F.col("token")
    counts = (
        docs.select(F.explode_outer(_tokens(F.coalesce("text", F.lit("")))).alias("token"))
        .filter(token.isNotNull())
        .groupBy(_group(token).alias("of"), _bin(token).alias("bin"))
        .count()
        .collect()
    )
    groups: dict[str, dict[int, int]] = defaultdict(dict)
    for row in counts:
        groups[row.of][row.bin] = row["count"]
    cuts = {}
    for name, bins in groups.items():
        total, rejected = sum(bins.values()), 0
        cuts[name] = LOWEST * STEPS + 1
        for b in sorted(bins, reverse=True):
            rejected += bins[b]
            if 10 ** (-b / STEPS) <= rate * rejected / total:
                cuts[name] = b
    return cuts


def with_secrets(docs: DataFrame, cuts: dict[str, int]) -> DataFrame:
    """``docs`` plus ``_base`` and ``_all``: sorted ``struct<start, rank, end, kind>`` arrays."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumns(
        {**{f"_{kind}": labelled(kind, spans) for kind, spans in base_spans(text).items()}, "_tokens": _tokens(text)}
    ).withColumn("_known", F.concat("_assign", "_access", "_hex"))
    limits = F.create_map(*[F.lit(x) for pair in (cuts or {"": 0}).items() for x in pair])
    random = F.filter(
        "_tokens", lambda t: ~overlaps(t, F.col("_known")) & (_bin(t) < F.coalesce(F.try_element_at(limits, _group(t)), F.lit(0)))
    )
    ranks = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    ranked = lambda spans: F.sort_array(
        F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return (
        found.withColumn("_random", labelled("random", random))
        .withColumn("_base", ranked(F.col("_known")))
        .withColumn("_all", ranked(F.concat("_known", "_random")))
        .drop("_tokens", "_known", "_random")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of known formats, a digest of them, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_secrets(docs, ordinary_from(docs)).select(
        "doc_id",
        *[F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.col("_base")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("_all")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay."""
    found = with_secrets(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text"), ordinary_from(docs))
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != "text"]
    clean = F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("_all"), placeholder)).alias("text")
    return found.select(*kept, clean).select(*[f"`{c}`" for c in docs.columns])
