"""Chat formatting: conversations of any known layout become one template with a loss mask.

The layout of a table or of a JSON record is recognised by a fingerprint, a hash of its nested
field paths, which selects a declarative mapping to canonical turns (conversation, turn, role,
text). Turns are then written as

    <|turn|>role<|text|>text<|end|>

A marker inside a role or text is escaped by a backslash after its ``<``, so the output can
always be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one layout's fields become turns.

    ``each`` names an array with one element per turn, whose fields are ``role`` and ``text``.
    Without it, ``parts`` lists the turns as (role, fields whose texts are joined by a blank
    line). A layout of one row per turn sets ``turn``.
    """

    name: str
    each: str | None = None
    role: str = ""
    text: str = ""
    turn: str | None = None
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        if self.each:
            return frozenset({f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"})
        if self.turn:
            return frozenset({self.turn, self.role, self.text})
        return frozenset(f for _, fields in self.parts for f in fields)


#: Known layouts; where several fit, the first one counts.
LAYOUTS = (
    Layout("turn_rows", turn="turn", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value"),
    Layout("instruction_with_input", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("system_prompt", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt_response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt_completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question_answer", parts=(("user", ("question",)), ("assistant", ("answer",)))),
)


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in reversed(LAYOUTS)}


def select_layout(paths: Iterable[str]) -> Layout | None:
    """The mapping for these field paths: by the fingerprint of all of them or, where there are
    further fields, by that of the paths that a layout knows. None if no layout fits."""
    paths = frozenset(paths)
    exact = _BY_FINGERPRINT.get(fingerprint(paths))
    return exact or next((x for x in LAYOUTS if _BY_FINGERPRINT.get(fingerprint(paths & x.paths)) is x), None)


def schema_paths(kind: DataType, prefix: str = "") -> set[str]:
    """The paths of all leaf fields of a schema; ``[]`` marks an array's elements."""
    if isinstance(kind, StructType):
        return {p for f in kind for p in schema_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, ArrayType):
        return schema_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def record_paths(value: object, prefix: str = "") -> set[str]:
    """The same for a parsed JSON value."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in record_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in record_paths(v, f"{prefix}[]")} or {f"{prefix}[]"}
    return {prefix}


def canonical_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conversation, turn, role, text) of a table whose layout is known.

    The layout is told by a hash of all field paths but the id's. Missing roles and texts are
    empty. A table of an unknown layout raises a ValueError.
    """
    layout = select_layout(schema_paths(rows.schema) - {id_col})
    if layout is None:
        raise ValueError(f"no known conversation layout has the fields {sorted(schema_paths(rows.schema))}")
    own = F.col(id_col).alias("conversation")
    clean = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    if layout.turn:
        return rows.select(own, F.col(layout.turn).cast("bigint").alias("turn"),
                           clean(F.col(layout.role)).alias("role"), clean(F.col(layout.text)).alias("text"))
    if layout.each:
        turns = rows.select(own, F.posexplode(layout.each).alias("turn", "_turn"))
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        role = clean(F.col("_turn")[layout.role])
        return turns.select("conversation", F.col("turn").cast("bigint").alias("turn"),
                            F.coalesce(names[role], role).alias("role"), clean(F.col("_turn")[layout.text]).alias("text"))
    parts = [F.struct(F.lit(role).alias("role"), _joined([clean(F.col(f)) for f in fields]).alias("text"))
             for role, fields in layout.parts]
    return (rows.select(own, F.posexplode(F.array(*parts)).alias("turn", "_turn"))
            .select("conversation", F.col("turn").cast("bigint").alias("turn"), "_turn.role", "_turn.text"))


def _joined(texts: list[Column]) -> Column:
    """The texts that aren't empty, joined by a blank line."""
    return F.array_join(F.filter(F.array(*texts), lambda x: x != ""), "\n\n")


def turns_of_record(record: str | None) -> list[dict[str, str]] | None:
    """The turns of one JSON record, or None if it is no JSON or its layout is unknown."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = select_layout(record_paths(value)) if isinstance(value, dict) else None
    if layout is None or layout.turn:
        return None
    clean = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    if layout.each:
        turns = [x for x in value[layout.each] if isinstance(x, dict)]
        role = lambda x: ROLE_NAMES.get(clean(x.get(layout.role)), clean(x.get(layout.role)))
        return [{"role": role(x), "text": clean(x.get(layout.text))} for x in turns]
    return [{"role": role, "text": "\n\n".join(t for f in fields if (t := clean(value.get(f))))}
            for role, fields in layout.parts]


def canonical_turns_of_records(rows: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """(conversation, turn, role, text) of JSON records that may each have another layout.

    A record that is no JSON or of an unknown layout gives a single row without turn, role and
    text, so it can be counted and looked into.
    """

    @F.arrow_udf(_TURNS)
    def turns(records: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([turns_of_record(x) for x in records.to_pylist()], kind)

    found = rows.select(F.col(id_col).alias("conversation"), turns(F.col(record_col).cast("string")).alias("_turns"))
    return (found.select("conversation", F.posexplode_outer("_turns").alias("turn", "_turn"))
            .select("conversation", F.col("turn").cast("bigint").alias("turn"), "_turn.role", "_turn.text"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\\\|".replace(r"\\\\", r"\\"))


def unescaped(text: str) -> str:
    """A role or text as it was before formatting."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Canonical turns as pieces of the template, with the part of each that is learned.

    Returns one row per turn: conversation, turn, formatted, loss_start and loss_length (code
    points within ``formatted``; length 0 where nothing is learned). A conversation's formatted
    text is its pieces in order of (turn, formatted); as a piece depends on its own turn only,
    a conversation may be of any length.
    """
    role, text = _escaped(F.coalesce("role", F.lit(""))), _escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    return (turns.select("conversation", "turn", head.alias("_head"), text.alias("_text"), learned.alias("_learned"))
            .select("conversation", "turn", F.concat("_head", "_text", F.lit(END)).alias("formatted"),
                    F.length("_head").cast("bigint").alias("loss_start"),
                    F.when(F.col("_learned"), F.length("_text")).otherwise(0).cast("bigint").alias("loss_length")))


_PIECE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def read_formatted(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text."""
    return [(unescaped(role), unescaped(text)) for role, text in _PIECE.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from formatted pieces, to compare corpora by.

    conversation, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (all text under the loss mask) and formatted_chars. Pieces stream through their
    partition in order, so memory doesn't grow with a conversation.
    """
    kind = formatted.schema["conversation"].dataType
    schema = (StructType().add("conversation", kind).add("n_turns", "long").add("turns_sha256", "string")
              .add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def closed() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * 6
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True)],
                names=schema.names)

        def finish(x: list) -> None:
            done.append((x[0], x[1], x[2].hexdigest(), x[3], x[4].hexdigest(), x[5]))

        for batch in batches:
            key_type = batch.schema.field("conversation").type
            for row in batch.to_pylist():
                if current is None or current[0] != row["conversation"]:
                    if current:
                        finish(current)
                    current = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_formatted(row["formatted"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                start = row["loss_start"]
                learned = unescaped(row["formatted"][start:start + row["loss_length"]])
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(row["formatted"])
            yield closed()
        if current:
            finish(current)
            yield closed()

    ordered = (formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
               .select("conversation", "formatted", "loss_start", "loss_length"))
    return ordered.mapInArrow(digest, schema)
