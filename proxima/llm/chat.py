"""Conversations in many layouts as one chat format with a loss mask.

Training sets keep conversations as lists of messages, as prompt and completion, or
as instruction, input and output. The names of a record's fields, nested ones
included, are hashed to a fingerprint, and the fingerprint selects a declared
mapping to canonical turns. New layouts are new entries of :data:`LAYOUTS`, not new
code. Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import free_name

#: Marks around a turn's role and text. None of them can occur inside a text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts are learnt.
LEARNT = "assistant"
#: Where strings start that chat templates use as control strings; a backslash is doubled.
_CONTROL = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"
#: Other names of the canonical roles.
_ROLES = {"human": "user", "gpt": LEARNT, "chatgpt": LEARNT, "bing": LEARNT, "bard": LEARNT}

_FIELDS = (
    "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>, "
    "system string, prompt string, completion string, response string, question string, answer string, "
    "instruction string, input string, output string"
)


#: Texts may be as long as a string can be; the JSON reader stops at 20 million characters otherwise.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


class Layout(NamedTuple):
    """Field paths that make up a layout, and the turns they stand for."""

    paths: list[str]
    turns: Callable[[Column], Column]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _exchange(asked: str, answered: str) -> Callable[[Column], Column]:
    return lambda r: F.array(_turn("user", r[asked]), _turn(LEARNT, r[answered]))


def _canonical(role: Column) -> Column:
    named = F.create_map(*(F.lit(x) for pair in _ROLES.items() for x in pair))
    return F.coalesce(named[role], role)


def _with_input(r: Column) -> Column:
    asked = F.when(F.coalesce(r["input"], F.lit("")) == "", r["instruction"]).otherwise(F.concat_ws("\n\n", r["instruction"], r["input"]))
    return F.array(_turn("user", asked), _turn(LEARNT, r["output"]))


LAYOUTS = [
    Layout(["messages[].content", "messages[].role"], lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"]))),
    Layout(["messages"], lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"]))),
    Layout(["conversations[].from", "conversations[].value"], lambda r: F.transform(r["conversations"], lambda m: _turn(_canonical(m["from"]), m["value"]))),
    Layout(["completion", "prompt"], _exchange("prompt", "completion")),
    Layout(["prompt", "response"], _exchange("prompt", "response")),
    Layout(["answer", "question"], _exchange("question", "answer")),
    Layout(["instruction", "output"], _exchange("instruction", "output")),
    Layout(["input", "instruction", "output"], _with_input),
]
# Each layout may come with a system text of its own.
LAYOUTS += [
    Layout(sorted([*x.paths, "system"]), lambda r, x=x: F.concat(F.array(_turn("system", r["system"])), x.turns(r))) for x in LAYOUTS
]


def field_paths(record: Column) -> Column:
    """The sorted names of a JSON record's fields; for the two lists of messages,
    those of their first entry. Null for anything but a JSON object."""
    fields = F.from_json(record, "map<string,string>", _ANY_LENGTH)
    paths = F.transform(F.map_keys(fields), lambda key: F.array(key))
    for name in ("messages", "conversations"):
        entries = F.from_json(F.try_element_at(fields, F.lit(name)), "array<map<string,string>>", _ANY_LENGTH)
        inner = F.transform(F.map_keys(F.get(entries, F.lit(0))), lambda key: F.concat(F.lit(f"{name}[]."), key))
        paths = F.transform(paths, lambda path: F.when(path[0] == name, F.coalesce(inner, path)).otherwise(path))
    return F.array_sort(F.flatten(paths))


def schema_paths(record: T.StructType) -> list[str]:
    """The same for records that come as typed rows: the names in their schema."""
    paths = []
    for field in record:
        inner = getattr(field.dataType, "elementType", None)
        listed = field.name in ("messages", "conversations") and isinstance(inner, T.StructType)
        paths += [f"{field.name}[].{x}" for x in inner.names] if listed else [field.name]
    return sorted(paths)


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records``, JSON texts or typed rows, with ``layout`` (the fingerprint of the field paths) and ``turns``,
    an array of ``role`` and ``text`` in order. ``turns`` is null where no declared
    layout has the fingerprint; such rows stay, so that unknown layouts can be
    counted. Null roles and texts become empty strings."""
    kind, own = records.schema[record].dataType, free_name("parsed", records.columns)
    if isinstance(kind, T.StructType):
        paths = schema_paths(kind)
        layouts = [x for x in LAYOUTS if x.paths == paths]
        parsed = records.withColumns({"layout": fingerprint(F.array(*map(F.lit, paths))), own: F.col(record)})
    else:
        layouts = LAYOUTS
        parsed = records.withColumns({"layout": fingerprint(field_paths(F.col(record))), own: F.from_json(record, _FIELDS, _ANY_LENGTH)})
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for known in reversed(layouts):
        same = F.col("layout") == fingerprint(F.array(*map(F.lit, known.paths)))
        turns = F.when(same, known.turns(F.col(own))).otherwise(turns)
    return parsed.withColumn("turns", turns).drop(own)


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string, so none is left."""
    return F.regexp_replace(text, _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (see :func:`canonical_turns`) with ``segments``, the formatted
    conversation in pieces of ``text`` with the flag ``loss``, and ``formatted``,
    their concatenation. Exactly the assistant's texts are flagged; roles and marks
    are not. A conversation without turns gives an empty string, null turns null."""
    piece = lambda text, loss: F.struct(text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
                piece(escape(t["text"]), t["role"] == LEARNT),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    formatted = turns.withColumn("segments", segments)
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    literal = lambda mark: mark.replace("|", r"\|")
    parts = F.split(formatted, literal(TURN), -1)
    turn = lambda x: F.split(x, f"{literal(TEXT)}|{literal(END)}", -1)
    return F.transform(
        F.slice(parts, F.lit(2), F.size(parts)),
        lambda x: F.struct(unescape(turn(x)[0]).alias("role"), unescape(turn(x)[1]).alias("text")),
    )


def learnt_text(segments: Column) -> Column:
    """The text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def as_records(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``record``, a struct with the list ``messages``, from one row per
    turn (``conv_id``, ``turn``, ``role``, ``text``). Turns of equal number are ordered
    by role and text; repeated rows are repeated turns."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    message = lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))
    return turns.select("conv_id", F.struct(F.transform("turns", message).alias("messages")).alias("record"))
