"""Write conversations as training text with a loss mask.

A template names, for each role, the control strings around a turn and whether its text is learned.
A finite-state machine follows the roles and marks turns that are out of order. Each turn becomes
segments of text with a loss flag: its opening string, its text, its closing string.

Control strings inside a text are broken up by an escape character, so that no text can end its own
turn, and ``read_turn`` restores the original exactly.

Turns are formatted in a stream, sorted within partitions: memory does not grow with a conversation.

Defined cases: a null text or role is empty; other roles than the template's are written with their
name; turns of equal number are ordered by role and text; repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How turns of one role are written; ``after`` lists the roles that may come before ("" is the start)."""

    opens: str
    closes: str
    loss: bool
    after: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Turns by role, and the strings around the name and text of any other role."""

    roles: Mapping[str, Turn]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    escape: str = "\\"
    _control: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        strings = {s for t in self.roles.values() for s in (t.opens, t.closes)} | set(self.other)
        pattern = "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        object.__setattr__(self, "_control", re.compile(f"{re.escape(self.escape)}|(?={pattern})(?s:.)"))

    def escaped(self, text: str) -> str:
        """``text`` with the escape character doubled, and added after the first character of control strings."""
        return self._control.sub(lambda m: m[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + r"((?s:.))?", lambda m: m[1] if m[1] == self.escape else m[1] or "", text)


CHAT = Template(
    {
        "system": Turn("<<SYS>>", "<</SYS>>", False, ("",)),
        "user": Turn("[INST]", "[/INST]", False, ("", "system", "assistant")),
        "assistant": Turn("<s>", "</s>", True, ("user",)),
    }
)


def turn_segments(role: str, text: str, template: Template = CHAT) -> list[tuple[str, bool]]:
    """The segments of one turn, each with its loss flag."""
    if role in template.roles:
        turn = template.roles[role]
        return [(turn.opens, False), (template.escaped(text), turn.loss), (turn.closes, False)]
    opens, between, closes = template.other
    return [(opens + template.escaped(role) + between, False), (template.escaped(text), False), (closes, False)]


def read_turn(written: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of a turn as written."""
    for role, turn in template.roles.items():
        if written.startswith(turn.opens):
            return role, template.unescaped(written[len(turn.opens) : -len(turn.closes)])
    opens, between, closes = template.other
    role, _, text = written[len(opens) : -len(closes)].partition(between)
    return template.unescaped(role), template.unescaped(text)


FORMATTED = "conv_id long, turn long, in_order boolean, segments array<struct<text: string, loss: boolean>>"


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn, in order within each partition: ``conv_id``, ``turn``, ``in_order``, ``segments``.

    All turns of a conversation are in one partition.
    """

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), ""
        for batch in rows:
            order, segments = [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != current:
                    current, state = conv, ""
                role = role or ""
                order.append(role in template.roles and state in template.roles[role].after)
                state = role or "?"
                segments.append([{"text": t, "loss": loss} for t, loss in turn_segments(role, text or "", template)])
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            columns = [batch.column(0), batch.column(1), pa.array(order, pa.bool_()), pa.array(segments, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "in_order", "segments"])

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    )
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, FORMATTED)


def conversation_digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format all conversations and sum up what can be read back from the text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (the text under the loss mask), ``formatted_chars``, ``in_order``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, None

        def closed() -> list:
            n, turns, chars, loss, size, in_order = open_
            return [current, n, turns.hexdigest(), chars, loss.hexdigest(), size, in_order]

        for batch in rows:
            done = []
            for conv, in_order, segments in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if open_ is None or conv != current:
                    if open_ is not None:
                        done.append(closed())
                    current, open_ = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                role, text = read_turn(written, template)
                learned = "".join(template.unescaped(s["text"]) for s in segments if s["loss"])
                open_[0] += 1
                open_[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                open_[2] += len(learned)
                open_[3].update(learned.encode("utf-8", "surrogatepass"))
                open_[4] += len(written)
                open_[5] &= in_order
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if open_ is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in closed()], names)

    kinds = ["long", "long", "string", "long", "string", "long", "boolean"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return format_conversations(conversations, template).mapInArrow(read, schema)
