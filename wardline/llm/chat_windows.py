"""Conversations as training texts of bounded length, with a loss mask.

A conversation longer than the token budget becomes several windows.  Running
sums of turn tokens choose spans that begin and end with whole turns.  Every
window opens with the system turn and repeats a little history before its new
turns; the loss mask covers each assistant text once, in the window where it is
new, and never where it is repeated.

A turn is written as <|turn|>role<|text|>text<|end|>.  Control strings inside
roles and texts are escaped with a backslash after their first character, and
strings that look escaped already get one more, so reading back is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tokens import text_encoder, tokenizer_path

TOKEN_BUDGET = 2048
HISTORY_TOKENS = 512
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Control strings of this template and of other common chat templates.
CONTROL = [TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>"]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))

WINDOWS = ("conv_id long, window long, first_turn long, n_new long, n_tokens long, formatted string, "
           "loss_spans array<array<int>>")


def escape(text: str) -> str:
    """The text with a backslash inside every control string."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted window."""
    turns = [part.partition(TEXT) for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text.removesuffix(END))) for role, _, text in turns]


def _window(conv_id, number: int, first: int, shown: list[tuple], new: list[tuple]) -> dict:
    """One output row; turns are (role, escaped role, escaped text, tokens)."""
    parts, spans, at = [], [], 0
    for k, (role, shown_role, text, _) in enumerate(shown + new):
        head = f"{TURN}{shown_role}{TEXT}"
        if role == "assistant" and k >= len(shown):
            spans.append([at + len(head), at + len(head) + len(text)])
        parts.append(f"{head}{text}{END}")
        at += len(parts[-1])
    return {"conv_id": conv_id, "window": number, "first_turn": first, "n_new": len(new),
            "n_tokens": sum(t[3] for t in shown + new), "formatted": "".join(parts), "loss_spans": spans}


def _windows(path: str, budget: int, history: int):
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("first_turn", pa.int64()),
                        ("n_new", pa.int64()), ("n_tokens", pa.int64()), ("formatted", pa.string()),
                        ("loss_spans", pa.list_(pa.list_(pa.int32())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        current, number, first = None, 0, 0
        system, shown, new, rows = [], [], [], []
        started = False
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                role, text = role or "", text or ""
                if not started or conv_id != current:
                    if new:
                        rows.append(_window(current, number, first, system + shown, new))
                    started, current, number, first = True, conv_id, 0, 0
                    system, shown, new = [], [], []
                turn = (role, escape(role), escape(text))
                turn += (len(encoder.encode(f"{TURN}{turn[1]}{TEXT}{turn[2]}{END}")) // 4,)
                used = sum(t[3] for t in system + shown + new)
                if new and used + turn[3] > budget:
                    rows.append(_window(current, number, first, system + shown, new))
                    # Repeat the latest turns that fit the history budget beside the next turn.
                    recent, kept = shown + new, []
                    if first == 0 and not system and new[0][0] == "system":
                        system, recent = [new[0]], recent[1:]
                    room = min(history, budget - turn[3] - sum(t[3] for t in system))
                    for old in reversed(recent):
                        room -= old[3]
                        if room < 0:
                            break
                        kept.insert(0, old)
                    first, number = first + len(new), number + 1
                    shown, new = kept, []
                new.append(turn)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if new:
            yield pa.RecordBatch.from_pylist([_window(current, number, first, system + shown, new)], schema=schema)

    return run


def format_conversations(turns: DataFrame, tokenizer: str | None = None, budget: int = TOKEN_BUDGET,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of each conversation, windows in order within their partition.

    Needs conv_id, turn, role and text; null roles and texts count as empty, a
    null conv_id is a conversation of its own, turns with equal numbers follow role
    and text, repeated rows are repeated turns.  A turn longer than the budget
    stays whole, in a window with no history.  ``loss_spans`` are [start, end)
    code points of ``formatted``.
    """
    path = tokenizer or tokenizer_path()
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("role").cast("string").alias("role"),
                        F.col("text").cast("string").alias("text"), "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_windows(path, budget, history), WINDOWS)
