"""Digests of formatted conversations against plain Python, straight from the rows."""

import hashlib
import random

from tabflow.llm.chat_format import conversation_digests


def test_digests_equal_those_of_the_rows(spark):
    pick = random.Random(9)
    # Made-up turns that hold turn marks and escapes of their own.
    parts = ["</s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>", "\\", "<\\", "\n", "plain ", "é\U0001F600", "<<SYS>>", "$1"]
    rows = []
    for conv in range(60):
        for turn in range(pick.randint(1, 9)):
            text = pick.choice([None, "", "same", "".join(pick.choices(parts, k=pick.randint(1, 12)))])
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text))
    rows += [(100, 0, "user", "[INST] " * 30000), (100, 1, "assistant", "\\" * 100000)]
    rows += [(101, 0, "assistant", "twice")] * 2
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in conversation_digests(frame).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, row in found.items():
        turns = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row.formatted_chars > sum(len(text) for _, text in turns)
