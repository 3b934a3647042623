"""Conversations from different layouts as one marked-up text each.

Data sets keep chats as prompt and response columns, as instruction columns or
as lists of messages.  The nested field paths that hold values in a row are
hashed into a fingerprint, and the fingerprint selects a declared mapping to
canonical turns (role and text).  Everything is a DataFrame expression.

The template marks each turn's start, role and end.  Control strings inside
roles and texts are replaced by two-character codes, so they cannot act as
markup, and reading a formatted text back restores them exactly.

Null roles and texts count as empty.  Rows whose fields fit no layout get null
turns and a null text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that some chat template or tokenizer treats as control marks.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPE = "~"
TURNS_TYPE = "array<struct<role:string,text:string>>"
#: Role names of other layouts and what they are called here.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct(_text(F.lit(role) if isinstance(role, str) else role).alias("role"), _text(text).alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[set[str]], Column]:
    def turns(present: set[str]) -> Column:
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(F.col(column), lambda m: _turn(F.coalesce(names[m[role]], m[role]), m[text]))

    return turns


def _columns(**roles: tuple[str, ...]) -> Callable[[set[str]], Column]:
    def turns(present: set[str]) -> Column:
        return F.array(*[_turn(role, F.concat_ws("\n", *[F.col(c) for c in names if c in present])) for role, names in roles.items() if present & set(names)])

    return turns


@dataclass(frozen=True)
class Layout:
    """Field paths that make a layout, paths it may have besides, and how the
    ones present become turns."""

    paths: tuple[str, ...]
    turns: Callable[[set[str]], Column]
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(("turns[].role", "turns[].text"), _listed("turns", "role", "text")),
    Layout(("messages[].content", "messages[].role"), _listed("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _listed("conversations", "from", "value")),
    Layout(("prompt", "response"), _columns(system=("system",), user=("prompt",), assistant=("response",)), ("system",)),
    Layout(("completion", "prompt"), _columns(system=("system",), user=("prompt",), assistant=("completion",)), ("system",)),
    Layout(("instruction", "output"), _columns(system=("system",), user=("instruction", "input"), assistant=("output",)), ("input", "system")),
)


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all nested fields, in order of name; ``[]`` marks a list."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, at + "[]")
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name))
    return [at]


def to_turns(rows: DataFrame, turns: str = "canonical_turns", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``rows`` with their chat as canonical turns in column ``turns``, which
    replaces a column of that name."""
    known = {re.split(r"[.\[]", p)[0] for x in layouts for p in (*x.paths, *x.optional)}
    held = {f.name: field_paths(f.dataType, f.name) for f in rows.schema if f.name in known}
    present = [F.when(F.col(c).isNotNull(), F.lit(",".join(held[c]))) for c in sorted(held)]
    fingerprint = F.xxhash64(F.concat_ws(",", *present)) if present else F.lit(0)
    chosen = F.lit(None).cast(TURNS_TYPE)
    every = {p for paths in held.values() for p in paths}
    for layout in layouts:
        for count in range(len(layout.optional) + 1):
            for extra in combinations(layout.optional, count):
                paths = {*layout.paths, *extra}
                if paths <= every:
                    chosen = F.when(F.col("_layout") == F.xxhash64(F.lit(",".join(sorted(paths)))), layout.turns(paths).cast(TURNS_TYPE)).otherwise(chosen)
    return rows.withColumn("_layout", fingerprint).withColumn(turns, chosen).drop("_layout")


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation from one row per turn.  Turns with the same
    number follow each other by role and text; repeated rows all count."""
    own = F.struct(F.col(turn).alias("turn"), _text(F.col(role)).alias("role"), _text(F.col(text)).alias("text"))
    return rows.groupBy(conversation).agg(F.sort_array(F.collect_list(own)).alias("turns")).withColumn("turns", F.col("turns").cast("array<struct<turn:bigint,role:string,text:string>>")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    )


def escape(text: Column) -> Column:
    """Control strings as codes: the escape character and a letter."""
    out = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0"))
    for k, control in enumerate(CONTROL):
        out = F.replace(out, F.lit(control), F.lit(ESCAPE + chr(ord("a") + k)))
    return out


def unescape(text: Column) -> Column:
    for k, control in enumerate(CONTROL):
        text = F.replace(text, F.lit(ESCAPE + chr(ord("a") + k)), F.lit(control))
    return F.replace(text, F.lit(ESCAPE + "0"), F.lit(ESCAPE))


def format_chats(chats: DataFrame, turns: str = "canonical_turns", trained: str = "assistant") -> DataFrame:
    """``chats`` with the marked-up text in ``formatted`` and, in
    ``loss_spans``, the code points (end exclusive) of the texts by role
    ``trained``, on which a model is trained.  Both replace such columns."""
    safe = F.transform(turns, lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == trained).alias("trained")))
    marked = F.transform("_safe", lambda t: F.concat(F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END)))
    before = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(done: Column, t: Column) -> Column:
        start = done["at"] + F.lit(len(START + MIDDLE)) + F.length(t["role"])
        end = start + F.length(t["text"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + F.lit(len(END))).alias("at"), F.when(t["trained"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return (
        chats.withColumn("_safe", safe)
        .withColumn("formatted", F.when(F.col("_safe").isNotNull(), F.concat_ws("", marked)))
        .withColumn("loss_spans", F.aggregate("_safe", before, place)["spans"])
        .drop("_safe")
    )


def read_turns(formatted: Column) -> Column:
    """Canonical turns from a formatted text."""
    parts = F.filter(F.split(formatted, re.escape(END)), lambda p: p != "")

    def turn(part: Column) -> Column:
        sides = F.split(F.replace(part, F.lit(START), F.lit("")), re.escape(MIDDLE))
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, with control strings restored."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))))


def chat_digests(turn_rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Format conversations given by turn and describe what reading the output
    back gives: turns, text under the loss mask, and sizes."""
    chats = format_chats(to_turns(gather_turns(turn_rows, conversation)))
    back = chats.withColumn("_back", read_turns(F.col("formatted"))).withColumn("_loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        conversation,
        F.size("_back").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
