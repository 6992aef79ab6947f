"""Turn conversations into training text with a declarative template.

A finite-state machine over the roles says whether a conversation keeps the
expected order of turns. Every turn becomes three segments (opening mark, text,
closing mark), each with a flag that says whether training should learn it.

Control strings of the template inside a text are escaped by a backslash after
their first character. Texts that already look escaped get one more, so
removing one backslash restores every text.

A null text or role counts as empty. Turns are ordered by number; equal numbers
by role and text. Rows may repeat: each is a turn. A conversation is formatted
even if its order is wrong, and marked so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked. ``order`` maps a state to the roles it accepts and
    the states they lead to; ``complete`` are the states to end in."""

    begin: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    complete: frozenset[str] = frozenset({"answered"})

    def _controls(self, escaped: str) -> re.Pattern[str]:
        marks = {self.begin, self.end.strip()}
        return re.compile("|".join(f"(?<={re.escape(m[0])}){escaped}(?=\\\\*{re.escape(m[1:])})" for m in sorted(marks)))

    def escape(self, text: str) -> str:
        return self._controls("").sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._controls(r"\\").sub("", text)


SEGMENTS = "conv_id bigint, turn_no bigint, segment string, learn boolean, well_ordered boolean, last boolean"


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per segment of text, in order within each conversation; their
    ``segment``s make up its training text. ``well_ordered`` says whether the turns
    so far keep to the template's order (on the ``last`` segment: all of them, and
    the conversation is complete)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        rows: list[tuple] = []
        state: str | None = "start"
        here, number = next(turns, None), 0
        while here:
            after = next(turns, None)
            conv, role, text = here[0], here[2] or "", here[3] or ""
            last = after is None or after[0] != conv
            state = template.order.get(state, {}).get(role)
            good = state is not None
            head = template.begin + template.escape(role.encode("unicode_escape").decode()) + template.middle
            rows += [(conv, number, head, False, good, False),
                     (conv, number, template.escape(text), role in template.learned, good, False),
                     (conv, number, template.end, False, state in template.complete if last else good, last)]
            here, number = after, number + 1
            if last:
                state, number = "start", 0
            if len(rows) >= 3000 or after is None:
                yield _batch(rows, SEGMENT_TYPES)
                rows = []

    ordered = (conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(segments, SEGMENTS)


SEGMENT_TYPES = {"conv_id": pa.int64(), "turn_no": pa.int64(), "segment": pa.string(), "learn": pa.bool_(),
                 "well_ordered": pa.bool_(), "last": pa.bool_()}
DIGEST_TYPES = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "well_ordered": pa.bool_()}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def digest_conversations(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back, turn by turn, from their text alone, and
    sum them up: number of turns, SHA-256 of all roles and texts, length and SHA-256
    of what is learned, and length of the formatted text. ``segments`` is what
    ``format_conversations`` returns, unshuffled."""
    turn = re.compile(f"{re.escape(template.begin)}(.*?){re.escape(template.middle)}(.*){re.escape(template.end)}", re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = loss = length = 0
        turns, learned, text = hashlib.sha256(), hashlib.sha256(), ""
        for batch in batches:
            rows = []
            for conv, _, segment, learn, good, last in zip(*(c.to_pylist() for c in batch.columns)):
                length += len(segment)
                text += segment
                if learn:
                    plain = template.unescape(segment)
                    loss += len(plain)
                    learned.update(plain.encode())
                if text.endswith(template.end):
                    role, said = turn.fullmatch(text).groups()
                    role = template.unescape(role).encode().decode("unicode_escape")
                    turns.update(f"{role}\n{template.unescape(said)}\n".encode())
                    n, text = n + 1, ""
                if last:
                    rows.append((conv, n, turns.hexdigest(), loss, learned.hexdigest(), length, good))
                    n = loss = length = 0
                    turns, learned = hashlib.sha256(), hashlib.sha256()
            if rows:
                yield _batch(rows, DIGEST_TYPES)

    return segments.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint, well_ordered boolean")
