"""Chat formatting: records of many layouts become canonical turns, then one marked-up text each.

Every record's fingerprint is a hash of its nested field paths. It selects a declarative layout that
says where roles and texts lie, so one table may mix prompt, instruction and message records. A record with
further fields is read by the first layout whose fields it has. Turns are
then joined per conversation, marked with control strings, and the texts of the assistant carry a loss
mask. Control strings inside texts are escaped, so the formatted text can be read back exactly.

All steps are built-in column functions. A null text counts as empty, a null role as an empty role.
Rows of one conversation are ordered by turn, nulls first, then by role and text, so repeated rows and
tied turns have a defined place; repeated rows stay. A null record gives no turns. One that no layout fits
fails the job unless such records are to be skipped; ``unknown_layouts`` lists them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"
SCALARS = r": (VOID|STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|DATE|TIMESTAMP_NTZ|TIMESTAMP|BINARY|DECIMAL\(\d+,\d+\))"


class Layout(NamedTuple):
    """One record layout: its nested fields and how its turns are read.

    ``shape`` names the fields in alphabetical order, as ``schema_of_variant`` does, without scalar types.
    """

    name: str
    shape: str
    turns: Callable[[Column], Column]


    def fields_in(self, record: Column) -> Column:
        """Whether a record has all fields of the layout, whatever else it has; of a list, the first item counts."""
        items = re.search(r"(\w+): ARRAY<OBJECT<", self.shape)
        start = f"$.{items[1]}[0]." if items else "$."
        names = re.search(r"<([\w, ]+)>", self.shape)[1].split(", ")
        return F.forall(F.array(*[F.try_variant_get(record, start + n, "variant").isNotNull() for n in names]), lambda found: found)


def _messages(path: str, role: str, text: str) -> Callable[[Column], Column]:
    def turns(record: Column) -> Column:
        items = F.try_variant_get(record, path, f"array<struct<{role}:string,{text}:string>>")
        return F.transform(items, lambda x: _turn(_renamed(x[role]), x[text]))
    return turns


def _fields(**paths: str) -> Callable[[Column], Column]:
    """Turns from single fields, as role=path; several paths, split by blanks, are joined by line ends."""
    def turns(record: Column) -> Column:
        text = lambda path: F.concat_ws("\n", *[F.nullif(F.try_variant_get(record, p, "string"), F.lit("")) for p in path.split()])
        return F.array(*[_turn(F.lit(role), text(path)) for role, path in paths.items()])
    return turns


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _renamed(role: Column) -> Column:
    """Role names of shared chat logs in the canonical ones."""
    return F.when(role == "human", "user").when(role == "gpt", "assistant").otherwise(role)


LAYOUTS = (
    Layout("turn", "OBJECT<role, text>", lambda r: F.array(_turn(F.try_variant_get(r, "$.role", "string"), F.try_variant_get(r, "$.text", "string")))),
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", _messages("$.messages", "role", "content")),
    Layout("shared", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", _messages("$.conversations", "from", "value")),
    Layout("instruction", "OBJECT<input, instruction, output>", _fields(user="$.instruction $.input", assistant="$.output")),
    Layout("short instruction", "OBJECT<instruction, output>", _fields(user="$.instruction", assistant="$.output")),
    Layout("prompt", "OBJECT<completion, prompt>", _fields(user="$.prompt", assistant="$.completion")),
    Layout("question", "OBJECT<answer, question>", _fields(user="$.question", assistant="$.answer")),
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant value, whatever the types of its scalars."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALARS, ""))


def _chosen(record: Column, layouts: tuple[Layout, ...], of_layout: Callable[[Layout], Column]) -> Column:
    """``of_layout`` of the layout that has the record's fingerprint, else of the first whose fields it has, else null."""
    shape = fingerprint(record)
    choice = F.when(F.lit(False), of_layout(layouts[0]))
    for fits in (lambda x: x.fields_in(record), lambda x: shape == F.xxhash64(F.lit(x.shape))):
        for layout in reversed(layouts):
            choice = F.when(fits(layout), of_layout(layout)).otherwise(choice)
    return choice


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS, skip_unknown: bool = False) -> Column:
    """The turns of one record, an array of (role, text)."""
    none = F.array().cast(TURNS)
    turns = F.coalesce(_chosen(record, layouts, lambda x: F.coalesce(x.turns(record), none)), none)
    if skip_unknown:
        return turns
    unknown = record.isNotNull() & _chosen(record, layouts, lambda x: F.lit(x.name)).isNull()
    return F.when(unknown, F.raise_error(F.concat(F.lit("no chat layout fits "), F.schema_of_variant(record)))).otherwise(turns)


def unknown_layouts(records: DataFrame, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The fingerprints of records that no layout fits, with one of their schemas and their number."""
    unknown = records.where(F.col(record).isNotNull() & _chosen(F.col(record), layouts, lambda x: F.lit(x.name)).isNull())
    each = unknown.select(fingerprint(F.col(record)).alias("fingerprint"), F.schema_of_variant(F.col(record)).alias("fields"))
    return each.groupBy("fingerprint").agg(F.min("fields").alias("fields"), F.count("*").alias("records"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\c"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def format_chats(records: DataFrame, conversation: str, record: str, turn: str | None = None, trained_role: str = "assistant", skip_unknown: bool = False) -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``segments`` of (text, loss).

    ``record`` is a variant column. The segments joined are the formatted text; ``loss`` marks those that
    a model is trained on. ``turn`` orders the records of a conversation.
    """
    place = F.col(turn) if turn else F.lit(0)
    rows = records.select(F.col(conversation).alias(conversation), F.struct(place.alias("turn"), canonical_turns(F.col(record), skip_unknown=skip_unknown).alias("turns")).alias("__part"))
    chats = rows.groupBy(conversation).agg(F.flatten(F.sort_array(F.collect_list("__part"))["turns"]).alias("__turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("__turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == trained_role),
        piece(F.lit(TURN_END), F.lit(False)),
    )))
    return chats.select(conversation, segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped: the inverse of the markup."""
    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(TURN_START) + 1))
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.struct(unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
