"""Chat conversations as training texts of bounded length, with a mask of what to learn.

A long conversation becomes several windows. Each starts with the system turn and a few turns repeated
from before, so that its answers can be understood; only turns new to the window are learned.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import staged
from marketlake.llm.tokens import encoder, tokenizer_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# The template's own marks, and those that chat models commonly read as control tokens.
CONTROL = r"(\|(?:turn|text|end)\|>|/?s>|/?INST\])"

WINDOW_TOKENS = 4096
HISTORY_TOKENS = 1024
# Turn numbers dealt out together; a later block of a conversation gets the last turns before it as history.
BLOCK_TURNS = 1024
HISTORY_TURNS = 16

# A row's place in its block: the system turn (new or repeated), history, new turns.
SYSTEM, OLD_SYSTEM, HISTORY, NEW = range(4)

WINDOW_SCHEMA = ("conv_id long, block long, window long, repeated long, text string, "
                 "loss array<struct<start: long, end: long>>")
WINDOW_COLUMNS = pa.schema([
    ("conv_id", pa.int64()), ("block", pa.int64()), ("window", pa.int64()), ("repeated", pa.int64()),
    ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")
DIGEST_COLUMNS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left and none is lost."""
    return re.sub(r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in text.split(END)[:-1])
    return [(unescape(role), unescape(said)) for role, said in turns]


def spans(turns: Iterable[tuple[int, bool]], room: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Choose windows for turns ``(tokens, new)``: the numbers of the first shown, first new and next turn.

    Prefix sums of the tokens tell how far back a window may reach, up to ``history`` tokens before its
    first new turn, and when it is full. Windows hold at most ``room`` tokens; a longer turn is alone.
    """
    sums, shown, start = [0], 0, None
    for at, (tokens, new) in enumerate(turns):
        sums.append(sums[-1] + tokens)
        if start is not None and sums[-1] - sums[shown] > room:
            yield shown, start, at
            start = None
        if new and start is None:
            start, shown = at, min(at, bisect_left(sums, max(sums[at] - history, sums[-1] - room)))
    if start is not None:
        yield shown, start, len(sums) - 1


def format_windows(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
                   block: int = BLOCK_TURNS, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Conversations ``(conv_id, turn, role, text)`` as windows of at most ``budget`` tokens.

    Returns ``conv_id``, ``block`` and ``window`` (their order), ``repeated`` (how many of its first turns
    an earlier window has), ``text`` and ``loss``: where the texts of new assistant turns lie in it. The
    system turn is one of role ``system`` numbered 0; it opens each window. History is at most ``history``
    tokens and, at the start of a block, ``history_turns`` turn numbers. Only a system turn with a single
    new turn may exceed the budget. Turns are ordered by number (NULL as 0), role and text, and repeated
    rows are turns of their own; a NULL role or text is empty.
    """
    number = F.coalesce("turn", F.lit(0))
    rows = turns.select("conv_id", F.floor(number / block).alias("block"), number.alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    is_system = (F.col("role") == "system") & (F.col("turn") == 0)
    later = rows.where("block <> 0").select("conv_id", "block").distinct()
    carried = rows.where(is_system).drop("block").join(later, "conv_id").withColumn("place", F.lit(OLD_SYSTEM))
    before = (rows.where((F.pmod("turn", F.lit(block)) >= block - history_turns) & ~is_system)
              .withColumn("block", F.col("block") + 1).withColumn("place", F.lit(HISTORY)))
    own = rows.withColumn("place", F.when(is_system, SYSTEM).otherwise(NEW))
    order = ["conv_id", "block", "place", "turn", "role", "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def formatted() -> Iterator[tuple]:
            for row, text, tokens in counted_turns(batches, tokenizer):
                yield (row["conv_id"], row["block"]), row["place"], row["role"], text, tokens

        blocks = groupby(formatted(), lambda turn: turn[0])
        yield from in_batches(((*key, *window) for key, turns in blocks
                               for window in block_windows((turn[1:] for turn in turns), budget, history)),
                              WINDOW_COLUMNS)

    dealt = own.unionByName(carried).unionByName(before).select(order)
    return dealt.repartition("conv_id", "block").sortWithinPartitions(order).mapInArrow(cut, WINDOW_SCHEMA)


def counted_turns(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int = 2000) -> Iterator[tuple]:
    """Each row with its formatted text and that text's tokens, read a few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size).to_pylist()
            texts = [f"{TURN}{escape(row['role'])}{TEXT}{escape(row['text'])}{END}" for row in rows]
            _, ends = encoder(tokenizer).encode(pa.array(texts))
            yield from zip(rows, texts, np.diff(ends, prepend=0).tolist())


def block_windows(turns: Iterable[tuple[int, str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """The windows of one block's turns ``(place, role, text, tokens)``, of which one window's are kept."""
    system, system_place, number = [], None, 0
    for opens, part in groupby(turns, lambda turn: turn[0] <= OLD_SYSTEM):
        if opens:
            system = list(part)
            system_place = system[0][0]
            continue
        kept: dict[int, tuple[str, str]] = {}

        def sizes() -> Iterator[tuple[int, bool]]:
            for at, (place, role, text, tokens) in enumerate(part):
                kept[at] = role, text
                yield tokens, place == NEW

        for shown, start, end in spans(sizes(), budget - sum(turn[3] for turn in system), history):
            texts = [turn[1:3] for turn in system] + [kept[at] for at in range(shown, end)]
            known = 0 if system_place == SYSTEM and not number else len(system)
            yield window_row(number, known + start - shown, len(system) + start - shown, texts)
            number += 1
            for at in [at for at in kept if at < shown]:
                del kept[at]
    if system_place == SYSTEM and not number:
        yield window_row(0, 0, len(system), [turn[1:3] for turn in system])


def window_row(number: int, repeated: int, first_new: int, turns: list[tuple[str, str]]) -> tuple:
    """A window's number, repeated turns, text, and where the texts of its new assistant turns lie."""
    loss, at = [], 0
    for place, (role, text) in enumerate(turns):
        if place >= first_new and role == "assistant":
            loss.append({"start": at + text.index(TEXT) + len(TEXT), "end": at + len(text) - len(END)})
        at += len(text)
    return number, repeated, "".join(text for _, text in turns), loss


def in_batches(rows: Iterable[tuple], columns: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), columns)],
                                         schema=columns)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What windows hold, one row per conversation: turns, text under the loss mask, and formatted length.

    Turns are read from the formatted texts, without repeated ones. A conversation's windows are read in
    order by one task, since its checksums need them so; a task keeps one window at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from in_batches((one(conv_id, group) for conv_id, group in groupby(rows, lambda row: row["conv_id"])),
                              DIGEST_COLUMNS)

    def one(conv_id: int, group: Iterator[dict]) -> tuple:
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in group:
            for role, text in parse_turns(row["text"])[row["repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in row["loss"]:
                text = unescape(row["text"][span["start"]:span["end"]])
                learned.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(row["text"])
        return conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "block", "window")
    return ordered.mapInArrow(digest, DIGEST_SCHEMA)


def formatted_conversations(spark: SparkSession, turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Store the windows of all conversations and return what they hold, as read back."""
    return conversation_digests(staged(spark, format_windows(turns, tokenizer or tokenizer_path()), "chat_windows"))
