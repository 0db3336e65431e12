"""Chat records of any known layout as one training template.

The nested field paths of a record's schema are hashed to a fingerprint.  The
fingerprint selects a declarative mapping that turns the record into canonical
turns of a role and a text.  The turns are written with markers around each
one; marker characters inside texts are escaped, so that a reader gets back
exactly what went in.  A loss mask tells the assistant's texts from the rest.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Sorted paths of all fields of a schema; `[]` marks the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        return sorted(path for field in kind for path in field_paths(field.dataType, f"{prefix}.{field.name}".lstrip(".")))
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def turn(role: str | Column, text: str | Column) -> Column:
    """A canonical turn; null roles and texts count as empty."""
    role = F.lit(role) if isinstance(role, str) else role
    text = F.col(text) if isinstance(text, str) else text
    empty = F.lit("")
    return F.struct(F.coalesce(role.cast("string"), empty).alias("role"), F.coalesce(text.cast("string"), empty).alias("text"))


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout and the mapping to an array of turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


def _messages(field: str, role: str, text: str) -> Layout:
    return Layout((f"{field}[].{role}", f"{field}[].{text}"), lambda: F.transform(field, lambda m: turn(m[role], m[text])))


def _from_and_value() -> Column:
    """Messages whose senders are called human and gpt."""

    def role(sender: Column) -> Column:
        return F.when(sender == "human", "user").when(sender == "gpt", TRAINED_ROLE).otherwise(sender)

    return F.transform("conversations", lambda m: turn(role(m["from"]), m["value"]))


def _with_input() -> Column:
    has_input = F.length(F.coalesce("input", F.lit(""))) > 0
    question = F.when(has_input, F.concat_ws("\n", "instruction", "input")).otherwise(F.col("instruction"))
    return F.array(turn("user", question), turn(TRAINED_ROLE, "output"))


LAYOUTS = {
    fingerprint(list(layout.paths)): layout
    for layout in (
        _messages("messages", "role", "content"),
        _messages("messages", "role", "text"),
        Layout(("conversations[].from", "conversations[].value"), _from_and_value),
        Layout(("completion", "prompt"), lambda: F.array(turn("user", "prompt"), turn(TRAINED_ROLE, "completion"))),
        Layout(("prompt", "response"), lambda: F.array(turn("user", "prompt"), turn(TRAINED_ROLE, "response"))),
        Layout(("instruction", "output"), lambda: F.array(turn("user", "instruction"), turn(TRAINED_ROLE, "output"))),
        Layout(("input", "instruction", "output"), _with_input),
        Layout(("role", "text"), lambda: F.array(turn(F.col("role"), "text"))),
    )
}


def canonical_turns(records: DataFrame, keys: list[str]) -> DataFrame:
    """`keys` and `turns` (an array of role and text) of each record.

    All columns but `keys` form the record, and their field paths select the
    mapping.  An unknown layout raises a ValueError that lists its paths.  A null
    array of messages gives no turns; a null message an empty turn.
    """
    paths = field_paths(StructType([field for field in records.schema if field.name not in keys]))
    layout = LAYOUTS.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no chat layout has the fields {', '.join(paths)}")
    turns = F.coalesce(layout.turns(), F.array().cast("array<struct<role: string, text: string>>"))
    return records.select(*keys, turns.alias("turns"))


def escaped(text: Column) -> Column:
    """Text in which no marker can appear: every `<|` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _role_line(role: Column) -> Column:
    """A role on one line, its backslashes and line ends escaped."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    # Doubled backslashes are held as `<|!`, which no escaped role contains.
    held = F.replace(line, F.lit("\\\\"), F.lit("<|!"))
    plain = F.replace(F.replace(held, F.lit("\\n"), F.lit("\n")), F.lit("<|!"), F.lit("\\"))
    return unescaped(plain)


def format_turns(turns: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """One formatted text per conversation from rows of one or more turns.

    `turns` has `conversation`, the columns of `order` and the array `turns`; rows
    of a conversation follow each other by `order`, nulls first, ties by their
    content.  Returns `conversation`, `formatted` and `loss_mask`: for each turn
    `skip`, the characters from its start to its text, and `take`, how many after
    them are trained on (0 for all roles but the assistant).  A conversation
    without turns has an empty text.
    """
    segment = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN_START), _role_line(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(TURN_END)).alias("text"),
            (F.length(_role_line(t["role"])) + len(TURN_START) + 1).alias("skip"),
            F.when(t["role"] == TRAINED_ROLE, F.length(escaped(t["text"]))).otherwise(0).alias("take"),
        ),
    )
    rows = turns.groupBy(conversation).agg(F.array_sort(F.collect_list(F.struct(*order, segment.alias("segments")))).alias("rows"))
    segments = rows.select(conversation, F.flatten("rows.segments").alias("segments"))
    return segments.select(
        conversation,
        F.concat_ws("", "segments.text").alias("formatted"),
        F.transform("segments", lambda s: F.struct(s["skip"].alias("skip"), s["take"].alias("take"))).alias("loss_mask"),
    )


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Turns and trained texts read back from `formatted` and `loss_mask`.

    Adds `turns` (role and text of each turn) and `trained` (the unescaped text
    under the loss mask, one element for each trained turn).
    """
    parts = F.expr(f"filter(split(formatted, '{TURN_END.replace('|', '[|]')}'), p -> p != '')")
    split = formatted.withColumn("parts", parts)

    def read(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(line) + 2)
        return F.struct(_role_of(F.substr(line, F.lit(len(TURN_START) + 1))).alias("role"), unescaped(text).alias("text"))

    masked = F.filter(F.arrays_zip("parts", "loss_mask"), lambda p: p["loss_mask"]["take"] > 0)
    trained = F.transform(masked, lambda p: unescaped(F.substr(p["parts"], p["loss_mask"]["skip"] + 1, p["loss_mask"]["take"])))
    return split.select("*", F.transform("parts", read).alias("turns"), trained.alias("trained")).drop("parts")
