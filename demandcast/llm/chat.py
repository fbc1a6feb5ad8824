"""Bring chat records of many layouts into one, and write them as training text.

A record's layout shows in the paths of its filled fields.  Their hash picks
the declared mapping that turns the record into turns of a role and a text.
Turns are then written with tags.  Where a text holds such a tag itself, a
backslash goes into it, and one more into tags that have some already, so that
reading the text back takes exactly one out again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TURN = "named_struct('role', {role}, 'text', {text})"

#: Sorted field paths of a layout, and the SQL that makes turns of its columns.
LAYOUTS = {
    ("messages.role", "messages.text"): "transform(messages, m -> " + _TURN.format(role="m.role", text="m.text") + ")",
    ("messages.content", "messages.role"): "transform(messages, m -> " + _TURN.format(role="m.role", text="m.content") + ")",
    ("conversations.from", "conversations.value"): "transform(conversations, m -> "
    + _TURN.format(role="CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END", text="m.value")
    + ")",
    ("completion", "prompt"): f"array({_TURN.format(role="'user'", text='prompt')}, {_TURN.format(role="'assistant'", text='completion')})",
    ("prompt", "response"): f"array({_TURN.format(role="'user'", text='prompt')}, {_TURN.format(role="'assistant'", text='response')})",
    ("instruction", "output"): f"array({_TURN.format(role="'user'", text='instruction')}, {_TURN.format(role="'assistant'", text='output')})",
    ("input", "instruction", "output"): "array("
    + _TURN.format(role="'user'", text="concat_ws('\\n\\n', instruction, nullif(input, ''))")
    + f", {_TURN.format(role="'assistant'", text='output')})",
}

_TAG = r"<(\\*)(/?turn)"
_ESCAPED_TAG = r"<(\\*)\\(/?turn)"


def filled_paths(schema: T.StructType) -> dict[str, Column]:
    """Each nested field's path, and whether a row has it filled: within an array, in any element.

    Arrays and structs have a path of their own, filled unless they are null.
    """

    def inner(path: str, kind: T.DataType, value: Column) -> dict[str, Column]:
        found = {path: value.isNotNull()}
        if isinstance(kind, T.StructType):
            for f in kind:
                found |= inner(f"{path}.{f.name}", f.dataType, value.getField(f.name))
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            for f in kind.elementType:
                found[f"{path}.{f.name}"] = F.coalesce(F.exists(value.getField(f.name), lambda v: v.isNotNull()), F.lit(False))
        return found

    return {path: filled for f in schema for path, filled in inner(f.name, f.dataType, F.col(f"`{f.name}`")).items()}


def layout_hash(paths: Iterable[str | Column]) -> Column:
    """Hash of field paths in sorted order; those that are null are left out."""
    return F.xxhash64(F.concat_ws("\n", *[p if isinstance(p, Column) else F.lit(p) for p in paths]))


def _fingerprints(paths: tuple[str, ...]) -> list[Column]:
    """The hashes that records of a layout can have: a nested field may be null in all turns of a record."""
    nested = [p for p in paths if "." in p]
    always = {p.split(".")[0] for p in paths}
    return [layout_hash(sorted({*always, *some})) for n in range(len(nested) + 1) for some in itertools.combinations(nested, n)]


def canonical_turns(records: DataFrame, key: str, layouts: dict[tuple[str, ...], str] | None = None) -> DataFrame:
    """``key`` and ``turns``, an array of ``role`` and ``text``, whatever layout a record has.

    The fields that a row has filled decide, so records of several layouts may
    share a schema.  Fields that no layout knows are ignored, also within
    turns.  A record whose filled fields match no layout has null turns; where
    several match, since their fields are null in all turns, the first counts.
    Null roles and texts within turns become empty.
    """
    layouts = layouts or LAYOUTS
    known = {part for paths in layouts for p in paths for part in (p, p.split(".")[0])}
    there = {p: filled for p, filled in filled_paths(records.drop(key).schema).items() if p in known}
    layout = layout_hash(F.when(there[p], F.lit(p)) for p in sorted(there))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in reversed(layouts.items()):
        if all(p in there for p in paths):
            turns = F.when(layout.isin(*_fingerprints(paths)), F.expr(mapping)).otherwise(turns)
    empty = F.lit("")
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t.role, empty).alias("role"), F.coalesce(t.text, empty).alias("text")))
    return records.select(F.col(key), filled.alias("turns"))


def escape(text: Column) -> Column:
    """Put one backslash into everything that looks like a turn tag."""
    return F.regexp_replace(text, _TAG, r"<$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED_TAG, "<$1$2")


def format_turns(chats: DataFrame, key: str, learn: str = "assistant") -> DataFrame:
    """``key``, the training text as ``formatted``, and ``loss_spans`` for the texts of the role to learn.

    A span has the ``start`` (from 1) and ``length`` of an escaped text in
    characters, without its tags.
    """
    parts = chats.select(
        key,
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit("<turn "), F.url_encode(t.role), F.lit(">\n")).alias("head"), escape(t.text).alias("body"), (t.role == learn).alias("learn")
            ),
        ).alias("parts"),
    )
    end = "</turn>\n"
    spans = f"""aggregate(parts,
        named_struct('at', 1L, 'spans', cast(array() as array<struct<start: bigint, length: bigint>>)),
        (s, p) -> named_struct(
            'at', s.at + char_length(p.head) + char_length(p.body) + {len(end)},
            'spans', if(p.learn, array_append(s.spans, named_struct(
                'start', s.at + char_length(p.head), 'length', cast(char_length(p.body) as bigint))), s.spans))).spans"""
    text = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(end))), "")
    return parts.select(key, text.alias("formatted"), F.expr(spans).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that a training text was made of."""
    blocks = F.split(formatted, "</turn>\n")
    return F.transform(
        F.slice(blocks, 1, F.size(blocks) - 1),
        lambda b: F.struct(
            F.url_decode(F.substring_index(F.substring(b, len("<turn ") + 1, 2**31 - 1), ">\n", 1)).alias("role"),
            unescape(F.element_at(F.split(b, ">\n", 2), 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order."""
    texts = F.transform(spans, lambda s: unescape(F.substring(formatted, s.start.cast("int"), s.length.cast("int"))))
    return F.array_join(texts, "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` from a table with a row for each turn.

    Turns are in the order of ``turn``, then of role and text; repeated rows
    stay.  A conversation is one row of the result, so it must fit into memory.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", text)))
    return rows.groupBy("conv_id").agg(ordered.alias("messages")).select(
        "conv_id", F.transform("messages", lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))).alias("messages")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return sizes and digests of what was read."""
    chats = format_turns(canonical_turns(conversation_records(rows), "conv_id"), "conv_id")
    read = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    newline = F.lit("\n")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, newline, t.text, newline)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
