"""License scanning with ordered signature rules.

Each rule is a regular expression over a text's words, lower-cased and joined by
single spaces, with a keyword that must be present before the expression runs.
Rules carry a priority. Where two detections overlap, the one with the higher
priority stays; at equal priority a detection inside a longer one goes.

The three base phrases are always counted and labelled, whatever else is found.
Null and empty texts have no words and no labels. Repeated rows are scanned each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabflow.llm.textblocks import PUNCTUATION, blocks, words
from tabflow.sources.tables import read_table

#: Phrases that are counted at every place, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: License families: label, expression for the name, keywords of which every such name holds one, versions ("" where there is one).
FAMILIES = [
    ("agpl", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", "affero|agpl", ("1", "3")),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", "lesser general|library general|lgpl", ("2", "2.1", "3")),
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", "general public|gpl", ("1", "2", "3")),
    ("gfdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)", "free documentation|gfdl", ("1.1", "1.2", "1.3")),
    ("apache", r"(?:apache(?: software)? licen[sc]e|apache)", "apache", ("1.0", "1.1", "2.0")),
    ("mpl", r"(?:mozilla public licen[sc]e|mpl)", "mozilla public|mpl", ("1.0", "1.1", "2.0")),
    ("epl", r"(?:eclipse public licen[sc]e|epl)", "eclipse public|epl", ("1.0", "2.0")),
    ("eupl", r"(?:european union public licen[sc]e|eupl)", "european union public|eupl", ("1.0", "1.1", "1.2")),
    ("cddl", r"(?:common development and distribution licen[sc]e|cddl)", "common development|cddl", ("1.0", "1.1")),
    ("osl", r"(?:open software licen[sc]e|osl)", "open software|osl", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", r"(?:academic free licen[sc]e|afl)", "academic free|afl", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", r"artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    ("boost", r"(?:boost software licen[sc]e|bsl)", "boost software|bsl", ("1.0",)),
    ("zpl", r"(?:zope public licen[sc]e|zpl)", "zope public|zpl", ("1.1", "2.0", "2.1")),
    ("lppl", r"(?:latex project public licen[sc]e|lppl)", "latex project|lppl", ("1.0", "1.1", "1.2", "1.3")),
    ("php", r"php licen[sc]e", "php", ("3.0", "3.01")),
    ("cecill", r"cecill(?: licen[sc]e)?", "cecill", ("1.0", "1.1", "2.0", "2.1")),
    ("ofl", r"(?:sil )?(?:open font licen[sc]e|ofl)", "open font|ofl", ("1.0", "1.1")),
    ("odbl", r"(?:open database licen[sc]e|odbl)", "open database|odbl", ("1.0",)),
    ("cpl", r"(?:common public licen[sc]e|cpl)", "common public|cpl", ("1.0",)),
    ("ms-pl", r"microsoft public licen[sc]e", "microsoft", ("",)),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "microsoft", ("",)),
    ("mit", r"(?:mit|expat|x11) licen[sc]e", "mit licen|expat licen|x11 licen", ("",)),
    ("isc", r"isc licen[sc]e", "isc", ("",)),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", "zlib", ("",)),
    ("wtfpl", r"wtfpl", "wtfpl", ("",)),
    ("unlicense", r"(?:the )?unlicen[sc]e", "unlicen", ("",)),
    ("ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e", "ncsa", ("",)),
    ("psf", r"python software foundation licen[sc]e", "python", ("", "2")),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", "bsd", ("",)),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?", "bsd", ("",)),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?", "bsd", ("",)),
    ("bsd", r"bsd(?: style)? licen[sc]e", "bsd", ("",)),
]
#: Creative Commons terms by label, as spoken; each exists in several versions.
CREATIVE = {
    "cc-by": "attribution", "cc-by-sa": "attribution sharealike", "cc-by-nd": "attribution noderivatives",
    "cc-by-nc": "attribution noncommercial", "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
CREATIVE_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Sentences that identify a license without naming it: label, expression, keyword.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission to use"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event", "express or implied"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain", "public domain"),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?", "cc0|cc zero|creative commons zero"),
    ("all-rights-reserved", r"all rights reserved", "rights reserved"),
    ("proprietary", r"(?:proprietary and confidential|confidential and proprietary)", "proprietary"),
]
#: One of these occurs in every detection; texts without any are not searched.
GATE = [
    b"licen", b"gpl", b"fdl", b"mpl", b"epl", b"eupl", b"cddl", b"osl", b"afl", b"bsl", b"zpl", b"lppl", b"ofl", b"odbl",
    b"cpl", b"apache", b"cecill", b"bsd", b"cc ", b"cc0", b"creative", b"permission", b"redistribution", b"warranty",
    b"public", b"reserved", b"proprietary", b"wtfpl",
]


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keywords: tuple[str, ...]
    expression: re.Pattern


def signature_rules() -> list[Rule]:
    """All rules, highest priority first.

    Every family gives a rule per version and way of stating it (grant, tag,
    plain name) and one for the bare name. A stated version outranks a bare name.
    """
    rules = []

    def add(priority: int, label: str, keyword: str, expression: str) -> None:
        rules.append(Rule(priority, label, tuple(keyword.split("|")), re.compile(rf"(?<![^ ]){expression}(?![^ ])")))

    for label, name, keyword, versions in FAMILIES:
        for version in versions:
            number = re.sub(r"\.0$", "", version)
            spoken = number.replace(".", " ") + ("(?: 0)?" if version.endswith(".0") or version.isdigit() else "")
            full = f"{label}-{version}" if version else label
            if version:
                add(90, full, keyword, rf"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name} (?:version |v ?){spoken}")
                add(80, full, keyword, rf"{name} (?:version |v ?)?{spoken}(?: or (?:any )?later(?: version)?)?")
                if label in ("gpl", "lgpl", "agpl"):
                    # The notice that these licenses ask for names the version after their publisher.
                    add(95, full, keyword, rf"{name} as published by the free software foundation (?:either )?version {spoken}")
            add(85, full, "spdx", rf"spdx license identifier {label.replace('-', ' ')}" + (rf" {spoken}(?: only| or later)?" if version else ""))
        add(50, label, keyword, rf"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name}")
        if "licen" in name:
            add(40, label, keyword, name)
    for label, spoken in CREATIVE.items():
        short = label.replace("-", " ")
        for version in CREATIVE_VERSIONS:
            add(80, f"{label}-{version}", f"{short}|creative commons", rf"(?:{short}|creative commons {spoken}) {version.replace('.', ' ')}")
        add(45 + len(label), label, f"{short}|creative commons", rf"(?:{short}|creative commons {spoken})")
    for label, expression, keyword in SENTENCES:
        add(70, label, keyword, expression)
    return sorted(rules, key=lambda r: -r.priority)


def detect(text: str, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections in a text of single-spaced words that survive overlap resolution."""
    found = [
        (m.start(), m.end(), rule)
        for rule in rules
        if any(word in text for word in rule.keywords)
        for m in rule.expression.finditer(text)
    ]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    kept: list[tuple[int, int, Rule]] = []
    taken = np.zeros(len(text) + 1, bool)
    for start, end, rule in found:
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((start, end, rule))
    return sorted(kept, key=lambda d: d[0])


def _places(text: str, phrase: str) -> Iterator[int]:
    """Word numbers where ``phrase`` starts in single-spaced ``text``, overlaps included."""
    padded, sought = f" {text} ", f" {phrase} "
    at, seen, word = padded.find(sought), 0, 0
    while at >= 0:
        word += padded.count(" ", seen, at)
        seen = at
        yield word
        at = padded.find(sought, at + 1)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every text of ``docs`` (``doc_id, text``)."""
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text")):
                starts, ends, first = words(block, PUNCTUATION)
                # Every separator becomes a space; runs are squeezed only where a text is searched.
                spaced = np.where(PUNCTUATION[block.data], np.uint8(32), block.data)
                for i, (a, b) in enumerate(zip(block.starts, block.ends)):
                    n = int(first[i + 1] - first[i])
                    raw = spaced[a:b].tobytes()
                    if not any(word in raw for word in GATE):
                        rows.append((n, 0, None, None, "", "", 0.0))
                        continue
                    text = re.sub(" +", " ", raw.decode("utf-8")).strip(" ")
                    base = {label: list(_places(text, phrase)) for phrase, label in PHRASES.items()}
                    places = sorted(p for found in base.values() for p in found)
                    labels = {label for label, found in base.items() if found}
                    others = detect(text, rules)
                    best = max([100 if places else 0, *(rule.priority for _, _, rule in others)])
                    rows.append(
                        (n, len(places), places[0] if places else None, places[-1] if places else None,
                         ",".join(sorted(labels)), ",".join(sorted(labels | {rule.label for _, _, rule in others})), best / 100)
                    )
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
