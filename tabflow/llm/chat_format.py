"""Chat formatting from an event log.

A log holds events of conversations: whole messages, streamed deltas, edits and
regenerations. Each conversation is put together by one partitioned pass over
its log, in sequence order, and rendered with a template that marks turns:

    <|im_start|>role
    text<|im_end|>

Control strings inside texts get a backslash after their first character, and
backslashes are doubled, so a text can never open or close a turn and the
original comes back exactly.

A conversation is one output row, so its own text must fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Turn marks of common chat templates: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Text that holds no control string; ``unescape`` restores it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation: ``conv_id, turns``.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. Kinds: ``message``
    opens a message with its text; ``delta`` appends; ``edit`` and
    ``regenerate`` start the text anew (a null text empties it). Events of a turn
    apply in ``seq`` order, ties by role and text. A second ``message`` in a turn
    is a message of its own, after the first. Null texts are empty; null roles
    become empty roles; null turns come first. Deltas without a message open one.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = (
        events.repartition("conv_id")
        .groupBy("conv_id", "turn")
        .agg(F.sort_array(F.collect_list(event)).alias("log"))
    )
    opens = F.filter(
        F.transform("log", lambda e, i: F.when((i == 0) | (e["kind"] == "message"), i)),
        lambda i: i.isNotNull(),
    )

    def message(first: Column, following: Column) -> Column:
        own = F.slice("log", first + 1, F.coalesce(following, F.size("log")) - first)
        resets = F.transform(own, lambda e, i: F.when(e["kind"] != "delta", i))
        final = F.slice(own, F.coalesce(F.array_max(resets), F.lit(0)) + 1, F.size("log"))
        role = F.coalesce(F.get(F.filter(own, lambda e: e["role"].isNotNull()), F.lit(0))["role"], F.lit(""))
        text = F.array_join(F.transform(final, lambda e: e["text"]), "")
        return F.struct(role.alias("role"), text.alias("text"))

    messages = F.zip_with("opens", F.slice("opens", 2, F.size("log")), message)
    return (
        log.withColumn("opens", opens)
        .select("conv_id", F.struct("turn", messages.alias("messages")).alias("part"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select("conv_id", F.flatten(F.transform("parts", lambda p: p["messages"])).alias("turns"))
    )


def render(conversations: DataFrame) -> DataFrame:
    """Training text of ``conv_id, turns``: ``conv_id, segments, formatted``.

    ``segments`` cut ``formatted`` into pieces with ``in_loss``: true for the
    texts of assistant turns, which are what a model is trained to write.
    """

    def segments(turn: Column) -> Column:
        # Role names are URL-encoded: plain names stay as they are, odd ones can't break the header.
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        piece = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(
            piece(head, F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    return conversations.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments")).select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")
    )


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        return F.struct(
            F.url_decode(F.substring(head, len(START) + 1, F.length(head))).alias("role"),
            unescape(F.substring(block, F.length(head) + 2, F.length(block))).alias("text"),
        )

    return F.transform(blocks, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole-message rows (``conv_id, turn, role, text``) and digest the output.

    Everything is read back from the formatted text and its loss segments.
    """
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    learnt = F.filter("segments", lambda s: s["in_loss"])
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        render(fold_events(events))
        .select(
            "conv_id",
            "formatted",
            parse(F.col("formatted")).alias("turns"),
            F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "").alias("learnt"),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            sha(F.col("learnt")).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
