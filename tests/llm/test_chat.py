"""Chat windows give every turn back, within their budget. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from marketlake.llm import chat, tokens

TURNS = "conv_id long, turn long, role string, text string, block string, place int"
MARKS = ["<|turn|>", "<|text|>", "<|end|>\n", "</s>", "[INST]", "\\", "<\\/s>", "[\\\\/INST]", "plain", "é\n"]


def turns_of(spark, conversations):
    return spark.createDataFrame([(conv, n, role, text, "b", 9) for conv, turns in conversations.items()
                                  for n, (role, text) in enumerate(turns)], TURNS)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    out = {}
    for conv in range(12):
        turns = [("system", "be " * rng.randint(1, 20))] if conv % 2 else []
        for n in range(rng.choice([1, 2, 9, 70])):
            words = rng.choices(["word", "Wörd", *MARKS], k=rng.choice([0, 3, 12, 200]))
            turns.append((("user", "assistant")[n % 2], "".join(words) if n % 3 else " ".join(words)))
        out[conv] = turns
    out[98] = [("system", "alone")]
    return out


def test_escape_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices([*MARKS, "<", "[", "/", "s>", "|", "INST]", "\\"], k=rng.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<|turn|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]"))


@pytest.mark.parametrize("block", [8, 1024])
def test_windows_hold_every_turn_once(spark, conversations, block):
    budget, history = 120, 40
    windows = chat.format_windows(turns_of(spark, conversations), tokens.tokenizer_path(), budget, history, block, 2)
    tokenizer, seen, learned, count = Tokenizer.from_file(tokens.tokenizer_path()), defaultdict(list), defaultdict(list), 0
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for row in sorted(windows.collect(), key=lambda r: (r.conv_id, r.block, r.window)):
        turns = chat.parse_turns(row.text)
        system = turns[0][0] == "system"
        assert system == (conversations[row.conv_id][0][0] == "system")
        assert turns[system:row.repeated] == seen[row.conv_id][len(seen[row.conv_id]) - row.repeated + system:] or not row.repeated
        assert size(row.text) <= budget or len(turns) == system + 1
        count += row.repeated > system
        seen[row.conv_id] += turns[row.repeated:]
        learned[row.conv_id] += [chat.unescape(row.text[s.start:s.end]) for s in row.loss]
    assert count > 5 and seen == conversations
    assert learned == {c: [text for role, text in turns if role == "assistant"] for c, turns in conversations.items()}


def test_digests_read_back(spark, conversations):
    got = {r.conv_id: r for r in chat.formatted_conversations(spark, turns_of(spark, conversations)).collect()}
    for conv, turns in conversations.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        said = "".join(text for role, text in turns if role == "assistant")
        assert got[conv][1:5] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                                  hashlib.sha256(said.encode()).hexdigest())


def test_odd_rows(spark):
    rows = [(1, None, None, None, "b", 0), (1, 0, "user", "x", "b", 0), (1, 0, "user", "x", "b", 0), (1, 5000, "assistant", "y" * 90_000, "b", 0),
            (None, 1, "assistant", "z", "b", 0)]
    got = {r.conv_id: r for r in chat.formatted_conversations(spark, spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns, got[None].loss_chars) == (4, 90_000, 1, 1)
    assert got[1].turns_sha256 == hashlib.sha256(b"\n\nuser\nx\nuser\nx\nassistant\n" + b"y" * 90_000 + b"\n").hexdigest()
    assert chat.formatted_conversations(spark, spark.createDataFrame([], TURNS)).count() == 0
