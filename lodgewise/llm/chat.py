"""Formatting chat data of many layouts as training text with a loss mask.

Sources store conversations differently: one row per turn, an array of
messages, or prompt and answer columns.  The nested field paths of a source are
hashed, and the hash selects a declared mapping into canonical turns.  A
template then marks the turns and escapes its own control strings inside texts,
so the formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN = "struct<turn: bigint, role: string, text: string>"


@dataclass(frozen=True)
class Layout:
    """A source layout: its key column, its field paths, and SQL for its turns."""

    paths: tuple[str, ...]
    turns: str
    row_per_turn: bool = False


def _pair(user: str, assistant: str) -> str:
    return (f"array(named_struct('turn', 0L, 'role', 'user', 'text', {user}), "
            f"named_struct('turn', 1L, 'role', 'assistant', 'text', {assistant}))")


def _messages(column: str, role: str, text: str) -> str:
    return (f"transform({column}, (m, i) -> named_struct('turn', cast(i as bigint), "
            f"'role', {role}, 'text', m.{text}))")


LAYOUTS = (
    Layout(("role", "text", "turn"),
           "named_struct('turn', cast(turn as bigint), 'role', role, 'text', text)", row_per_turn=True),
    Layout(("messages[].content", "messages[].role"), _messages("messages", "m.role", "content")),
    Layout(("conversations[].from", "conversations[].value"),
           _messages("conversations", "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
                                      "ELSE m.`from` END", "value")),
    Layout(("input", "instruction", "output"),
           _pair("concat_ws('\\n', instruction, nullif(input, ''))", "output")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("answer", "question"), _pair("question", "answer")),
)


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        dot = f"{prefix}." if prefix else ""
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{dot}{f.name}")}
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def find_layout(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema has.

    Fields that no layout names do not count; if more than one layout's fields
    are there, the first declared is taken.
    """
    known = {fingerprint(layout.paths): layout for layout in reversed(layouts)}
    paths = field_paths(schema)
    for fields in (paths, *(paths & set(layout.paths) for layout in layouts)):
        if layout := known.get(fingerprint(fields)):
            return layout
    raise ValueError(f"no declared layout has the fields {sorted(paths)}")


def canonical_turns(source: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per conversation: its key and ``turns``, an array of (turn, role, text) in order.

    A missing role or text is an empty one.  Rows that repeat a turn are all
    kept; turns with equal numbers are ordered by role, then text.
    """
    layout = find_layout(source.schema, layouts)
    turns = F.expr(layout.turns)
    if layout.row_per_turn:
        rows = source.select(F.col(key), turns.alias("t")).select(key, F.struct(
            F.col("t.turn").alias("turn"), F.coalesce("t.role", F.lit("")).alias("role"),
            F.coalesce("t.text", F.lit("")).alias("text")).alias("t"))
        return rows.groupBy(key).agg(F.sort_array(F.collect_list("t")).cast(f"array<{TURN}>").alias("turns"))
    filled = F.transform(F.coalesce(turns.cast(f"array<{TURN}>"), F.array().cast(f"array<{TURN}>")), lambda t: F.struct(
        t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    return source.select(F.col(key), filled.cast(f"array<{TURN}>").alias("turns"))


# A turn reads "### role:\ntext</turn>\n".
TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"


def _escape(text: Column) -> Column:
    """Break up control strings with backslashes, after doubling those already there."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("###"), F.lit("#\\#\\#"))


def _escape_role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit("\\\n"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame, key: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """Render canonical turns as one text per conversation, with its loss mask.

    ``loss_mask`` has one entry per turn: the first character under the loss,
    counted from the turn's own start, and the number of characters, which is 0
    for turns of other roles than ``learn_from``.
    """
    parts = conversations.select(key, F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit(ROLE_END)).alias("head"),
        _escape(t["text"]).alias("text"), (t["role"] == learn_from).alias("learn"))).alias("parts"))
    return parts.select(
        key,
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(TURN_END))), "")
        .alias("formatted"),
        F.transform("parts", lambda p: F.struct(
            F.length(p["head"]).alias("start"),
            F.when(p["learn"], F.length(p["text"])).otherwise(0).alias("length"))).alias("loss_mask"))


def _rendered_turns(formatted: Column) -> Column:
    pieces = F.split(formatted, TURN_END, -1)
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text holds."""
    def turn(piece: Column) -> Column:
        halves = F.split(piece, ROLE_END, 2)
        return F.struct(_unescape(F.substr(halves[0], F.lit(len(TURN_START) + 1))).alias("role"),
                        _unescape(halves[1]).alias("text"))
    return F.transform(_rendered_turns(formatted), turn)


def text_under_loss(formatted: Column, loss_mask: Column) -> Column:
    """All text that the mask covers, unescaped and joined."""
    return F.array_join(F.zip_with(_rendered_turns(formatted), loss_mask, lambda piece, mask: _unescape(
        F.substr(piece, mask["start"] + 1, mask["length"]))), "")


def digest_formatted(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and report their size and content hashes."""
    read = formatted.select(key, F.length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            text_under_loss(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(key, F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
