"""Chat training texts from reply trees.

Messages reply to messages.  Every path from a first message to one without
replies is a conversation; the best of each tree are written with one template
that marks turns, and with the spans that a model is trained on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, text_udf, written

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that must not stand in a text as they are: this template's marks
#: and those that common tokenizers read as control tokens.
CONTROL_STRINGS = (
    TURN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<|eot_id|>",
)
TO_ESCAPE = re.compile(r"\\|" + "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS))
ESCAPED = re.compile(r"\\(.?)", re.S)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Double each backslash and put one after the first character of every
    control string, so that none is left whole."""
    return TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of what the trained role says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{BODY}", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``format_turns`` was given."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(TURN).partition(BODY)
        turns.append((unescape(role), unescape(text)))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a first message to a message without replies.

    ``messages`` has ``message_id`` (unique) and ``parent_id`` (null for a
    first message).  Returns ``leaf``, ``message_id`` and ``above`` (steps from
    the leaf).  Self-joins double the reach of each message's link to its
    ancestor, so a path of n messages takes about log2(n) of them and its rows
    appear once each.  A parent that isn't in the table makes its reply a first
    message."""
    known = messages.select(F.col("message_id").alias("parent"))
    jumps = written(
        messages.select("message_id", F.col("parent_id").alias("parent"))
        .join(known, "parent")
        .select("message_id", F.col("parent").alias("ancestor")),
        "replies",
    )
    leaves = messages.join(jumps.select(F.col("ancestor").alias("message_id")), "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above"))
    reach = 1
    while not jumps.isEmpty():
        longer = paths.join(jumps, "message_id").select("leaf", F.col("ancestor").alias("message_id"), F.col("above") + reach)
        paths = written(paths.union(longer), "paths")
        onward = jumps.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"))
        jumps = written(jumps.join(onward, "ancestor").select("message_id", F.col("next").alias("ancestor")), "replies")
        reach *= 2
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the reply paths of every tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique), ``parent_id``,
    ``role``, ``text`` and ``score``.  Returns ``tree_id``, ``branch`` (from 1,
    highest mean score first, ties to the smaller leaf), ``formatted`` and
    ``spans`` (start and end, in code points, of what is trained on).  With
    ``best`` only so many branches of a tree stay.  Null roles and texts are
    empty ones; a null score counts as 0."""
    content = messages.select(
        "tree_id",
        "message_id",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    paths = reply_paths(messages.select("message_id", "parent_id"))
    ranked = (
        paths.join(content.select("message_id", "tree_id", "score"), "message_id")
        .groupBy("tree_id", "leaf")
        .agg(F.avg("score").alias("score"))
        .withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
    )
    if best is not None:
        ranked = ranked.where(F.col("branch") <= best)

    @text_udf("formatted string, spans array<struct<start:long,end:long>>")
    def write(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for paths_of_turns in batches:
            rows = []
            for turns in paths_of_turns:
                text, spans = format_turns([(t["role"], t["text"]) for t in turns])
                rows.append((text, [{"start": a, "end": b} for a, b in spans]))
            yield pd.DataFrame(rows, columns=["formatted", "spans"])

    turns = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text")))
    return (
        paths.join(ranked.select("leaf", "branch"), "leaf")
        .join(content, "message_id")
        .groupBy("tree_id", "branch")
        .agg(turns.alias("turns"))
        .select("tree_id", "branch", write("turns").alias("chat"))
        .select("tree_id", "branch", "chat.formatted", "chat.spans")
    )


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Conversation rows as reply trees without branches: each row replies to
    the one before it by turn, a null turn last.  Rows of one turn are ordered
    by role and text; repeated rows are separate messages."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    at = lambda n: F.concat_ws("/", F.col("conv_id").cast("string"), n.cast("string"))
    return conversations.withColumn("_n", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"),
        at(F.col("_n")).alias("message_id"),
        F.when(F.col("_n") > 1, at(F.col("_n") - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and
    the text that a model is trained on."""

    @text_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        digest = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
        for texts, all_spans in batches:
            rows = []
            for text, spans in zip(texts, all_spans, strict=True):
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), digest(said), len(trained), digest(trained), len(text)))
            yield pd.DataFrame(
                rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            )

    return formatted.select(F.col("tree_id").alias("conv_id"), read("formatted", "spans").alias("d")).select(
        "conv_id", "d.*"
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversation rows and sum up each result."""
    return conversation_digests(format_reply_trees(linear_replies(conversations), best=1))


def chat_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The formatted text and trained spans of every conversation."""
    return format_reply_trees(linear_replies(read_table(spark, source_dir, "conversations")))
