"""Chat windows against turns put together row by row."""

from __future__ import annotations

import os

from claimlens.llm import chat
from tests.conftest import data_root

SCHEMA = "conv_id long, turn long, role string, text string, window int"


def plain(rows) -> dict:
    found: dict = {}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (
            r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def check(spark, turns, budget, history):
    windows = chat.format_windows(turns, budget, history).cache()
    want = plain(turns.select("conv_id", "turn", "role", "text").collect())
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == want
    assert {k: list(r.learned) for k, r in got.items()} == {
        k: [text for role, text in v if role == "assistant"] for k, v in want.items()}
    return windows


def test_all_turns_come_back_once_and_in_order(spark):
    turns = spark.read.parquet(os.path.join(data_root(), "odd", "conversations.parquet"))
    windows = check(spark, turns, 300, 60)
    assert windows.where("n_repeated > 1").count() > 0
    check(spark, turns, 2048, 256)


def test_windows_keep_to_the_budget_and_repeat_the_system_turn(spark):
    # Made-up turns of eight words each, so twelve tokens with their control strings.
    rows = [(1, 0, "system", "a b c d e f g h", 0)] + [
        (1, i, ("user", "assistant")[i % 2], f"w{'x' * i} b c d e f g h", 0) for i in range(1, 900)]
    windows = check(spark, spark.createDataFrame(rows, SCHEMA), 120, 30).orderBy("window").collect()
    assert all(12 * w.n_turns <= 120 for w in windows)
    assert all(w.text.startswith(chat.ROLE + "system") for w in windows)
    assert [w.n_repeated for w in windows] == [0] + [3] * (len(windows) - 1)


def test_control_strings_and_odd_rows(spark):
    # Made up: texts that look like control strings, NULLs, ties, a very long text.
    marks = ["<|eot_id|>", "<\\|eot_id|>", "</s>[INST] ok [/INST]", "<<SYS>>\\<</SYS>>", "<", "[", "\\", "<\\\\|"]
    rows = [(1, i, "assistant", m + n, 0) for i, (m, n) in enumerate((m, n) for m in marks for n in marks)]
    rows += [(2, None, None, None, 1), (2, 1, "user", "", 1), (2, 1, "user", "", 1), (None, 0, "a\n\nb<|", "x", 1),
             (3, 0, "system", "rules " * 5_000, 1), (3, 1, "assistant", "déjà 😀 " * 50_000, 1), (3, 2, "user", "b", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    windows = check(spark, turns, 256, 32)
    assert windows.where("conv_id = 1 and instr(substr(text, 20), '[INST]') > 0").count() == 0
    assert chat.conversation_digests(turns.limit(0)).count() == 0
