"""Spelling variants against a search by edits, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tabflow.llm import spelling


def forms_by_hand(counts, times=5):
    letters = {c for w in counts for c in w}
    near, form = {}, {}
    for w in counts:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = (edits - {w}) & set(counts)
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_forms_match_a_search_by_edits(spark):
    pick = random.Random(6)
    # Few letters and repeated ones give many neighbours, ties and chains.
    words = ["".join(pick.choices("aabé\U0001F600", k=pick.randint(5, 9))) for _ in range(1500)]
    words += [w for w in words[:40] for _ in range(pick.choice([5, 30, 160]))] + ["x" * 3000] * 6 + ["x" * 3001] * 40 + ["short"] * 9
    words += ["baaaba"] * 2 + ["baaabaa"] * 12 + ["baaabaab"] * 90 + ["baaabaabb"] * 800
    frame = spark.createDataFrame([(w, "clash") for w in [*words, None, ""]], "word string, n string").repartition(4)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 2}
    got = [tuple(r) for r in spelling.spelling_forms(frame, min_count=2).collect()]
    assert len(got) == len(counts) and set(got) == forms_by_hand(counts)
    assert any(form and root != form for _, form, root, *_ in got)
    assert spelling.spelling_forms(frame.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = ["Élan VITAL, naïveĀx don't", "", None, "ÀB12cD" + "Z" * 50000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in frame.select(spelling.letter_runs(frame["text"])).collect()]
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    assert got == [t if t is None else [lower(w) for w in re.findall("[A-Za-zÀ-ÿ]+", t)] for t in texts]
