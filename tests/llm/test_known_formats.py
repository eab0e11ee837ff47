"""Known formats of secrets, personal data and license phrases against plain Python, on texts of colliding fragments."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tabflow.llm import licenses, personal_data, secrets
from tabflow.llm.spans import joined

# Made-up pieces of credentials and personal data that touch, overlap and nearly match.
PIECES = [
    "password", "Token", "api_key", "apikey", '"', "'", ":", "=", " ", "  ", "\n", " ", "é", "\U0001F600", "hunter2hunter2", "short",
    "AKIA", "ABCDEFGH12345678", "AKIAABCDEFGH1234", "0123456789abcdef", "deadbeef" * 4, "a.b", "@", "mail", ".example", ".", "-",
    "10.0.0.25", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "411111111111111100", "+", "+1 (555) 010-9999", "(", ")", "7",
]
NOTICES = ["under", "the", "MIT", "license", "License:", "apache", "version", "2", "cc", "by", "nc", "cc-by-nc", "é", "a", "under the mit license", "\n"]


def texts(pieces, glue, most):
    pick = random.Random(11)
    return [None, "", *[glue.join(pick.choices(pieces, k=pick.randint(1, most))) for _ in range(1500)]]


def frame(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)


def passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


def spans(text, kinds):
    return {
        kind: [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)] for kind, (pattern, valid) in kinds.items()
    }


SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}


def test_known_secrets(spark):
    rows = texts(PIECES, "", 14)
    found = secrets.with_secrets(frame(spark, rows), {}).select("doc_id", joined(F.col("_base")).alias("base"))
    for r in found.collect():
        own = spans(rows[r.doc_id] or "", SECRETS)
        want = sorted((a, list(SECRETS).index(kind), b, kind) for kind, places in own.items() for a, b in places)
        assert r.base == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want), rows[r.doc_id]


@pytest.mark.parametrize("kind", PERSONAL)
def test_known_personal_data(spark, kind):
    rows = texts(PIECES, "", 14)
    docs = frame(spark, rows)
    text = F.coalesce("text", F.lit(""))
    for r in docs.select("doc_id", personal_data.base_spans(text)[kind].alias("found")).collect():
        want = spans(rows[r.doc_id] or "", {kind: PERSONAL[kind]})[kind]
        assert [(s.start, s.end) for s in r.found] == want, rows[r.doc_id]


def test_known_license_phrases(spark):
    rows = texts(NOTICES, " ", 40)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.scan_licenses(frame(spark, rows)).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        first, last = (min(at)[0], max(at)[0]) if at else (None, None)
        labels = sorted({label for _, label in at})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(at), first, last, ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_standard_notices_name_their_version(spark):
    notice = (
        "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    cases = {
        notice.format("", "3"): "gpl-3", notice.format("", "2"): "gpl-2", notice.format("Lesser", "2.1"): "lgpl-2.1", notice.format("Affero", "3"): "agpl-3",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "boost-1.0",
        "This work is licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    }
    for r in licenses.scan_licenses(frame(spark, list(cases))).collect():
        assert list(cases.values())[r.doc_id] in r.labels.split(","), (list(cases)[r.doc_id], r.labels)


def test_keywords_tell_texts_apart():
    ordinary = "a text about the common things that people do when they write to each other in the open"
    rules = licenses.signature_rules()
    assert not [rule.label for rule in rules if any(word in ordinary for word in rule.keywords)]
