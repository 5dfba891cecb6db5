"""Conversations as training text, with a loss flag for every segment.

A finite-state machine over the roles follows each conversation.  A template
states its moves, the marks around a turn and the roles to learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored

SEGMENT_ROWS = 20_000


@dataclass(frozen=True)
class Template:
    """How turns are written. Marks begin with "<|", which never appears inside a written text."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    moves: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", "tool"}), "tool": frozenset({"assistant", "tool"})})


def escape(text: str) -> str:
    """``text`` with one more backslash between every "<" and "|" that only backslashes part."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of all conversations: conv_id, position, segment, text, loss and in_order.

    Each turn gives three segments: its head, its text and its end.  Only the
    texts of learned roles carry loss.  in_order says whether the roles up to
    here follow the template's moves; turns out of order are written all the
    same.  Turns are ordered by turn, then role and text; position counts them.
    A null text or role is empty, and rows without a conv_id form one
    conversation.  Conversations are streamed, so one may be of any length.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = object(), 0, "", True
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if conversation != current:
                    current, position, state, in_order = conversation, 0, "", True
                in_order = in_order and role in template.moves.get(state, ())
                head = template.before + escape(role.replace("%", "%25").replace("\n", "%0A")) + template.between
                rows += [(conversation, position, 0, head, False, in_order),
                         (conversation, position, 1, escape(text), role in template.learned, in_order),
                         (conversation, position, 2, template.after, False, in_order)]
                position, state = position + 1, role
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)

    names = ["conv_id", "position", "segment", "text", "loss", "in_order"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]
    ordered = (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        write, "conv_id bigint, position bigint, segment int, text string, loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of each conversation, parsed from its formatted text.

    turns_sha256 is of role, line end, text and line end of every turn;
    loss_sha256 and loss_chars are of the unescaped text that carries loss;
    formatted_chars counts the whole formatted text.
    """
    pattern = re.compile(re.escape(template.before) + "(.*?)" + re.escape(template.between) + "(.*)" + re.escape(template.after), re.S)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        turn: list[str] = []
        for batch in batches:
            for conversation, segment, text, loss, in_order in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or conversation != current[0]:
                    if current:
                        done.append(current)
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                current[5] += len(text)
                current[6] = in_order
                if loss:
                    learned = unescape(text)
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                turn.append(text)
                if text == template.after and segment == 2:
                    role, said = pattern.fullmatch("".join(turn)).groups()
                    role = unescape(role).replace("%0A", "\n").replace("%25", "%")
                    current[2].update(f"{role}\n{unescape(said)}\n".encode())
                    current[1] += 1
                    turn = []
            if len(done) >= SEGMENT_ROWS:
                yield rows(done)
                done = []
        yield rows(done + [current] * (current is not None))

    def rows(done: list) -> pa.RecordBatch:
        done = [(c, n, t.hexdigest(), chars, loss.hexdigest(), size, valid) for c, n, t, chars, loss, size, valid in done]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [()] * 7, kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment")
            .select("conv_id", "segment", "text", "loss", "in_order")
            .mapInArrow(parse, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                               "formatted_chars bigint, valid boolean"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Writes all conversations as training text and returns what can be read back from it."""
    return read_back(stored(format_conversations(turns), "conversations"))
