"""Chat formatting: bring differing conversation layouts to turns, and turns to marked-up text.

A table's layout is recognised by a hash of its nested field paths, which selects a
mapping written as SQL.  Formatted text comes with the spans that a model should be
trained on, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|br|>"  # in roles, which end at the first line break


class Layout(NamedTuple):
    """``turns``: SQL for an array of (role, text); None if each row is one turn."""

    paths: tuple[str, ...]
    turns: str | None


def _exchange(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


_SPEAKER = "case x.from when 'human' then 'user' when 'gpt' then 'assistant' else x.from end"
LAYOUTS = (
    Layout(("turn", "role", "text"), None),
    Layout(("messages[].role", "messages[].content"), "transform(messages, x -> named_struct('role', x.role, 'text', x.content))"),
    Layout(("conversations[].from", "conversations[].value"), f"transform(conversations, x -> named_struct('role', {_SPEAKER}, 'text', x.value))"),
    Layout(("instruction", "input", "output"), _exchange("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
    Layout(("prompt", "completion"), _exchange("prompt", "completion")),
)


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; [] stands for the items of an array."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip("."))]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType) -> Layout:
    """The first known layout whose fields the schema has; further fields don't matter."""
    paths = set(field_paths(schema))
    for layout in LAYOUTS:
        if fingerprint(tuple(paths & set(layout.paths))) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")


def to_turns(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row (``id_column``, ``turn``, ``role``, ``text``) for each turn, whatever the layout.

    Null roles and texts become empty ones."""
    layout = layout_of(table.schema)
    ident = F.col(f"`{id_column}`")
    rows = table
    if layout.turns:
        rows = table.select(ident, F.posexplode(F.expr(layout.turns)).alias("turn", "_t")).select(ident, "turn", "_t.role", "_t.text")
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return rows.select(ident, F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))


def escape(text: Column) -> Column:
    """``text`` without <| : a backslash goes between, and one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame, id_column: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """Per conversation ``formatted`` text and ``loss_spans``: where the trained role's texts lie,
    in code points with the end exclusive.

    Turns are ordered by number, then role and text; those without a number come first,
    and repeated turns stay.  Rows without an id are conversations of one turn; equal ones are merged into one."""
    ident = F.col(f"`{id_column}`")
    alone = F.when(ident.isNull(), F.xxhash64("turn", "role", "text"))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK))
    pieces = turns.select(
        ident, alone.alias("alone"), "turn", "role", "text", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body")
    ).withColumn("size", F.length("head") + F.length("body") + len(END) + 1)
    order = Window.partitionBy(ident, "alone").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumn("stop", F.sum("size").over(order) - len(END) - 1)
    span = F.when(F.col("role") == trained_role, F.struct((F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end")))
    part = F.struct("stop", F.concat("head", "body", F.lit(f"{END}\n")).alias("part"), span.alias("span"))
    whole = placed.groupBy(ident, "alone").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select(
        ident, F.array_join("parts.part", "").alias("formatted"), F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) from formatted text."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def trained_text(formatted: Column, spans: Column) -> Column:
    """Array of the texts under the loss spans."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
