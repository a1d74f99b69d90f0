"""Conversations as training text: turn marks, token-budgeted windows and loss spans.

A conversation that exceeds the token budget becomes several windows. Each begins with the system
turn, then repeats the last turns before it as far as the history budget allows, then brings new
turns. Only the assistant texts that are new in a window count towards the loss, so every assistant
text is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.storage import bounded_batches
from runledger.llm.tokens import piece_encoder

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat tokenizers read as control tokens; they never stand in a formatted text unbroken.
CONTROL = (BEGIN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
_BREAK = "([" + re.escape("".join(sorted({c[0] for c in CONTROL}))) + "])(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_TURN = re.compile(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escaped(text: str) -> str:
    """Doubles backslashes and puts one behind the first character of each control string."""
    return re.sub(_BREAK, r"\1\\", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _marked(role, text):
    broken = F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _BREAK, r"$1\\")
    return F.concat(F.lit(BEGIN), F.url_encode(role), F.lit("\n"), broken, F.lit(END + "\n"))


def _count_tokens(definition: str, schema: pa.Schema):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in batches:
            counts = [c for _, _, c in encoder.encode(batch.column("marked"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(counts))], schema=schema)

    return count


class _Packer:
    """Packs the turns of one conversation after another; holds the turns of one window at most."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history, self.rows = budget, history, []
        self.start(None)

    def start(self, conversation) -> None:
        self.conversation, self.number, self.seen = conversation, 0, 0
        self.system, self.turns, self.repeated, self.used = None, [], 0, 0

    def add(self, turn: tuple[str, str, int]) -> None:
        """turn: role, marked text, tokens."""
        if len(self.turns) > self.repeated and self.used + turn[2] > self.budget:
            self.close()
            keep = [self.system] if self.system else []
            room = min(self.history, self.budget - turn[2] - sum(t[2] for t in keep))
            last = self.turns[1:] if self.system and self.turns[0] is self.system else self.turns
            sums = list(accumulate(t[2] for t in reversed(last)))
            fit = int(np.searchsorted(sums, room, "right"))
            self.turns = keep + last[len(last) - fit :]
            self.repeated, self.used = len(self.turns), sum(t[2] for t in self.turns)
        if self.seen == 0 and turn[0] == "system":
            self.system = turn
        self.turns.append(turn)
        self.used += turn[2]
        self.seen += 1

    def close(self) -> None:
        new = len(self.turns) - self.repeated
        if not new:
            return
        starts, ends, at = [], [], 0
        for i, (role, marked, _) in enumerate(self.turns):
            if i >= self.repeated and role == "assistant":
                starts.append(at + marked.index("\n") + 1)
                ends.append(at + len(marked) - len(END) - 1)
            at += len(marked)
        text = "".join(t[1] for t in self.turns)
        self.rows.append((self.conversation, self.number, self.seen - new, self.repeated, self.used, text, starts, ends))
        self.number += 1


def format_chats(
    turns: DataFrame,
    definition: str,
    budget: int = 1024,
    history: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per window: the conversation's id, ``window``, ``first_turn`` (number of turns before
    the new ones), ``repeated`` (leading turns that earlier windows hold too), ``n_tokens``,
    ``formatted``, and the ``loss_starts`` and ``loss_ends`` of the characters that are targets.

    Turns are taken in the order of their number, nulls first, then by role and text; repeated rows
    are turns of their own. A null text or role counts as empty. A turn over the budget has a window
    without history to itself. A system turn is repeated if it comes first. Rows stream through a
    task in that order, so a conversation of any length needs the memory of one window.
    """
    bounded_batches(turns.sparkSession)
    rows = turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select("conv", "turn", "role", _marked(F.col("role"), F.col("text")).alias("marked"))
    counted = T.StructType(rows.schema.fields + [T.StructField("n", T.LongType())])
    schema = T.StructType(
        [
            T.StructField(id_col, rows.schema["conv"].dataType),
            T.StructField("window", T.IntegerType()),
            T.StructField("first_turn", T.LongType()),
            T.StructField("repeated", T.IntegerType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss_starts", T.ArrayType(T.IntegerType())),
            T.StructField("loss_ends", T.ArrayType(T.IntegerType())),
        ]
    )
    arrow = to_arrow_schema(schema)

    def emit(packer: _Packer) -> pa.RecordBatch:
        columns, packer.rows = zip(*packer.rows), []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, begun = _Packer(budget, history), False
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("conv", "role", "marked", "n"))
            for conversation, role, marked, n in zip(*columns):
                if not begun or conversation != packer.conversation:
                    packer.close()
                    packer.start(conversation)
                    begun = True
                packer.add((role, marked, n))
            if packer.rows:
                yield emit(packer)
        packer.close()
        if packer.rows:
            yield emit(packer)

    return (
        rows.mapInArrow(_count_tokens(definition, to_arrow_schema(counted)), counted)
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "marked")
        .mapInArrow(pack, schema)
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unquote_plus(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def chat_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its formatted windows hold when parsed: the number of turns, a digest of
    all roles and texts, length and digest of the loss text, and the characters of all windows."""
    schema = T.StructType(
        [
            T.StructField(id_col, windows.schema[id_col].dataType),
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
            T.StructField("n_windows", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)
    names = (id_col, "repeated", "formatted", "loss_starts", "loss_ends")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None

        def finish() -> tuple:
            turns, all_turns, loss, loss_text, size, n = state
            return conversation, turns, all_turns.hexdigest(), loss, loss_text.hexdigest(), size, n

        for batch in batches:
            done = []
            for conv, repeated, text, starts, ends in zip(*(batch.column(n).to_pylist() for n in names)):
                if state is None or conv != conversation:
                    if state:
                        done.append(finish())
                    conversation, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said in parse_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for a, b in zip(starts, ends):
                    said = unescaped(text[a:b])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
                state[5] += 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(finish(), arrow.types)], schema=arrow)

    return windows.select(*names, "window").repartition(id_col).sortWithinPartitions(id_col, "window").mapInArrow(digest, schema)
