"""Chat formatting by incremental rendering of a template that is a black box.

The template turns a list of messages into text.  It renders a conversation turn
by turn, and what each turn adds to the text before is that turn's span.  A
template that changes earlier text when a turn is added is noticed.  A message is
found inside its span by rendering a mark in its place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict[str, str]]], str]
START, END = "<|im_start|>", "<|im_end|>"
_MARK = "\x01"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also where backslashes stand between already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that escape was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_markup(messages: list[dict[str, str]]) -> str:
    """Every message between a start mark with its role and an end mark.  Texts are
    escaped, so the marks occur nowhere else."""
    return "".join(f"{START}{escape(m['role']).replace(chr(10), '<|n|>')}\n{escape(m['text'])}{END}\n" for m in messages)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in the output of chat_markup."""
    return [(unescape(role.replace("<|n|>", "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


class Renderer:
    """Renders one conversation turn by turn.

    The template sees all turns so far.  ``context`` is for templates whose text for
    a turn doesn't depend on earlier turns: they see at most so many turns, and at
    least half as many of a longer conversation, so the work for a turn doesn't
    grow with the conversation."""

    def __init__(self, template: Template, context: int | None = None):
        self._template, self._context = template, context
        self._history: list[dict[str, str]] = []
        self._before = ""

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """What the turn adds, where its text begins and ends in that, and whether
        the template changed the text before it."""
        if self._context and len(self._history) >= self._context:
            self._history = self._history[-(self._context // 2):]
            self._before = self._template(self._history)
        message = {"role": role, "text": text}
        after = self._template([*self._history, message])
        same = len(self._before)
        rewritten = not after.startswith(self._before)
        if rewritten:
            same = next((i for i, (a, b) in enumerate(zip(self._before, after, strict=False)) if a != b), len(after))
        marked = self._template([*self._history, message | {"text": _MARK}])
        start = marked.find(_MARK, same)
        end = len(after) - (len(marked) - start - 1) if start >= 0 else 0
        self._history.append(message)
        self._before = after
        return after[same:], max(start - same, 0), max(end - same, 0), rewritten


_TURNS = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
                    ("text_start", pa.int32()), ("text_end", pa.int32()), ("rewritten", pa.bool_())])


def format_turns(turns: DataFrame, template: Template = chat_markup, context: int | None = None) -> DataFrame:
    """Each turn's part of the formatted conversation, with the span of its text.

    Takes conv_id, turn, role and text, where a null role or text counts as empty.
    Turns are ordered by turn, null first, then role and text; rows without conv_id
    are one conversation.  A conversation's rows come out one after another, and
    their ``formatted`` parts joined are the whole.  ``rewritten`` marks turns at
    which the template changed earlier text: their parts can't be joined.  Only a
    template that formats each turn independently of earlier ones may be given a
    ``context``, the number of turns that it sees at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer = object(), Renderer(template, context)
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")],
                                           strict=True):
                if conv_id != current:
                    current, renderer = conv_id, Renderer(template, context)
                out.append((conv_id, role or "", *renderer.add(role or "", text or "")))
            columns = zip(*out, strict=True) if out else [[]] * len(_TURNS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TURNS, strict=True)],
                                             schema=_TURNS)

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id bigint, role string, formatted string, text_start int, text_end int, rewritten boolean")


class _Digest:
    """Sums of one conversation, fed with its parts in order."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, part: str, start: int, end: int) -> None:
        self.chars += len(part)
        for told, text in read_turns(part):
            self.turns += 1
            self.all.update(f"{told}\n{text}\n".encode())
        if role == "assistant":
            learnt = unescape(part[start:end])
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())

    def row(self, conv_id: int | None) -> dict:
        return {"conv_id": conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def summarise_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read each conversation back from the output.

    One row per conversation: its turns with a digest of their roles and texts, and
    the characters that a model learns from (the assistant's texts) with theirs.
    Parts are read in order, one at a time, however long the conversation is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != current:
                    if digest:
                        out.append(digest.row(current))
                    current, digest = row["conv_id"], _Digest()
                digest.add(row["role"], row["formatted"], row["text_start"], row["text_end"])
            yield pa.RecordBatch.from_pylist(out, schema=_SUMMARY)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row(current)], schema=_SUMMARY)

    return format_turns(turns).mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                               "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
