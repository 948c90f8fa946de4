"""Formatting conversations with any chat template, and finding each turn in the output.

A template is a black box that turns a list of turns into one text.  Rendering
ever longer beginnings of a conversation shows what each turn adds; where an
earlier part of the output changes, the template rewrites history, and that turn
is found by rendering the whole conversation with its text changed instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

SPANS = "array<struct<start:int,end:int,text_start:int,text_end:int>>"
PROBES = range(0xF0000, 0x10FFFE)  # private characters, of which one that a conversation lacks marks a text's place


def escape(text: str) -> str:
    """Put a backslash before backslashes and before the characters that start a control string."""
    return text.replace("\\", "\\\\").replace("<", "\\<").replace("[", "\\[").replace("]", "\\]")


def marked_turn(role: str, text: str) -> str:
    """``<s>[role] text</s>``, with control characters in role and text escaped."""
    return f"<s>[{escape(role)}] {escape(text)}</s>"


short_turn = lru_cache(maxsize=20_000)(marked_turn)  # each turn is written again in every longer beginning


def marked_turns(turns: list[Turn]) -> str:
    """All turns, each as from :func:`marked_turn`."""
    return "".join([short_turn(*turn) if len(turn[1]) < 500 else marked_turn(*turn) for turn in turns])


def unescaped(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def shared_start(a: str, b: str, known: int = 0) -> int:
    """Length of the longest common beginning, of which ``known`` characters need no comparison."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def shared_end(a: str, b: str, start: int) -> int:
    """Length of the longest common ending behind ``start``."""
    low, high = 0, min(len(a), len(b)) - start
    while low < high:
        middle = (low + high + 1) // 2
        if a[len(a) - middle:len(a) - low] == b[len(b) - middle:len(b) - low]:
            low = middle
        else:
            high = middle - 1
    return low


def locate(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The output, the span of each turn and of its text, and whether the template rewrites history.

    A text's span is where the output changes if a single unused character stands in its place.
    """
    used = set().union(*(text for _, text in turns))
    probe = next(chr(c) for c in PROBES if chr(c) not in used)
    spans, before, rewrites = [], template([]), False
    for i, (role, _) in enumerate(turns):
        output = template(turns[:i + 1])
        kept = output.startswith(before)
        rewrites |= not kept
        if not rewrites:
            start = len(before)
            probed = template([*turns[:i], (role, probe)])
            head = shared_start(output, probed, start if probed.startswith(before) else 0)
            spans.append((start, len(output), head, len(output) - shared_end(output, probed, head)))
        before = output
    if rewrites:
        spans = []
        for i, (role, _) in enumerate(turns):
            probed = template([*turns[:i], (role, probe), *turns[i + 1:]])
            head = shared_start(before, probed)
            end = len(before) - shared_end(before, probed, head)
            spans.append((head, end, head, end))
    return before, spans, rewrites


def format_conversations(rows: DataFrame, template: Template = marked_turns, id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: ``formatted``, ``spans``, ``roles`` and ``rewrites_history``.

    Turns are ordered by number, then role and text; null roles and texts are
    empty, and rows without an id form one conversation.  A span gives the code
    points that a turn takes up, and within them those of its text.  A
    conversation is one text and so is put together in one task.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(id_column).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf(f"formatted string, spans {SPANS}, rewrites_history boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [locate([(t["role"], t["text"]) for t in turns], template) for turns in batch]
            yield pd.DataFrame({
                "formatted": pd.Series([f[0] for f in found], dtype=object),
                "spans": pd.Series([[dict(zip(("start", "end", "text_start", "text_end"), s)) for s in f[1]] for f in found], dtype=object),
                "rewrites_history": pd.Series([f[2] for f in found], dtype=bool)})

    return whole.select("id", run("turns").alias("found"), F.transform("turns", lambda t: t["role"]).alias("roles")).select(
        F.col("id").alias(id_column), "found.formatted", "found.spans", "roles", "found.rewrites_history")


def cut(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What can be read back from conversations in the form of :func:`marked_turns`.

    Roles and texts come from the output alone.  The loss mask covers the texts of
    assistant turns.
    """
    output = F.col("formatted")
    turns = F.transform("spans", lambda s: F.struct(
        unescaped(F.regexp_extract(cut(output, s["start"], s["text_start"]), r"(?s)^<s>\[(.*)\] $", 1)).alias("role"),
        unescaped(cut(output, s["text_start"], s["text_end"])).alias("text")))
    read = formatted.select(id_column, "formatted", turns.alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return read.select(
        id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
