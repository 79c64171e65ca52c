"""Chat turns as training windows with a loss mask.

A conversation becomes windows of a token budget.  Prefix sums of the turns'
tokens choose where a window begins and ends, always between turns.  Every
window opens with the conversation's system turn and repeats the last turns of
the window before, up to a share of the budget, as context.  The loss covers
each assistant text once: in repeated turns it is masked.

The template marks turns with control strings.  The same strings inside a text
are escaped, so the turns can be read back from a window exactly.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.packing import default_ranks, encoder

BUDGET = 1024
HISTORY = 256
TURN, ROLE_END, TEXT_END = "### ", "</role>\n", "</turn>\n"
ROWS = 256

SCHEMA = (
    "conv_id long, window long, text string, loss_spans array<struct<start:long,end:long>>, n_repeated long, tokens long"
)


def escape(text: str) -> str:
    r"""Puts a backslash into every ``##`` and ``</`` and doubles backslashes."""
    return re.sub("#(?=#)", r"#\\", text.replace("\\", "\\\\").replace("</", "<\\/"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn in the template and where its text begins."""
    head = f"{TURN}{escape(role)}{ROLE_END}"
    return f"{head}{escape(text)}{TEXT_END}", len(head)


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a window."""
    for turn in window.split(TEXT_END)[:-1]:
        role, _, text = turn.partition(ROLE_END)
        yield unescape(role.removeprefix(TURN)), unescape(text)


def windows(turns: Iterator[tuple[str, str]], count, budget: int = BUDGET, history: int = HISTORY) -> Iterator[dict]:
    """The windows of one conversation.  A turn above the budget has a window
    to itself, whole, after the system turn.  Only the open window is in memory."""
    system: list[tuple] = []
    held: list[tuple] = []  # (formatted, text start, role), repeated turns first
    sums = [0]  # tokens before each held turn
    repeated = number = 0

    def window() -> dict:
        text, spans, length = [], [], 0
        for i, (turn, begin, role) in enumerate(system + held):
            if role == "assistant" and i >= len(system) + repeated:
                spans.append({"start": length + begin, "end": length + len(turn) - len(TEXT_END)})
            text.append(turn)
            length += len(turn)
        return {
            "window": number, "text": "".join(text), "loss_spans": spans,
            "n_repeated": repeated + (len(system) if number else 0), "tokens": sums[-1] + system_tokens,
        }

    system_tokens = 0
    for i, (role, text) in enumerate(turns):
        turn, begin = format_turn(role, text)
        tokens = count(turn)
        if i == 0 and role == "system":
            system, system_tokens = [(turn, begin, role)], tokens
            continue
        if len(held) > repeated and system_tokens + sums[-1] + tokens > budget:
            yield window()
            number += 1
            room = max(0, min(history, budget - system_tokens - tokens))
            first = bisect_left(sums, sums[-1] - room)
            held, sums = held[first:], [s - sums[first] for s in sums[first:]]
            repeated = len(held)
        held.append((turn, begin, role))
        sums.append(sums[-1] + tokens)
    if len(held) > repeated or (system and not number):
        yield window()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            yield from batch.slice(row, ROWS).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(
    turns: DataFrame, ranks_file: str | None = None, budget: int = BUDGET, history: int = HISTORY
) -> DataFrame:
    """Training windows of all conversations, ordered within each partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Rows go by turn; rows with the same turn by role, then text,
    and repeated rows are repeated turns.  A null role or text is empty, a null
    turn comes first, and rows without a conversation are one conversation.
    ``loss_spans`` are code points of ``text``; ``n_repeated`` turns at its
    start stood in an earlier window.
    """
    ranks_file = ranks_file or default_ranks()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([
        ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss_spans", spans),
        ("n_repeated", pa.int64()), ("tokens", pa.int64()),
    ])

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        rows = (
            {"conv_id": conv_id, **window}
            for conv_id, group in groupby(_rows(batches), key=lambda r: r["conv_id"])
            for window in windows(((r["role"], r["text"]) for r in group), lambda t: len(encode(t)), budget, history)
        )
        yield from _batches(rows, schema)

    return (
        turns.selectExpr("cast(conv_id as long) conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(format_batches, SCHEMA)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the windows of ``format_conversations`` say about each conversation:
    its turns and the texts under the loss mask, read back and hashed."""

    def digest(group: Iterator[dict]) -> dict:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for window in group:
            chars += len(window["text"])
            for i, (role, text) in enumerate(read_turns(window["text"])):
                if i >= window["n_repeated"]:
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
            for span in window["loss_spans"]:
                text = unescape(window["text"][span["start"] : span["end"]])
                loss_chars += len(text)
                loss.update(text.encode())
        return {
            "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
        }

    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({"conv_id": c, **digest(group)} for c, group in groupby(_rows(batches), key=lambda r: r["conv_id"]))
        yield from _batches(rows, schema)

    return formatted.mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
