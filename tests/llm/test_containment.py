"""Benchmark items in documents against exact shingle sets."""

from __future__ import annotations

import os
import re

from claimlens.llm import containment
from tests.conftest import data_root


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_all_contained_items_are_found(spark):
    docs, items = (spark.read.parquet(os.path.join(data_root(), "sf0.01", f"{t}.parquet"))
                   for t in ("documents", "benchmark"))
    wanted = {r.item_id: shingles(r.text) for r in items.collect()}
    want = {}
    for r in docs.collect():
        have = shingles(r.text)
        want |= {(r.doc_id, i): len(s & have) / len(s) for i, s in wanted.items() if s and len(s & have) >= 0.8 * len(s)}
    got = {(r.doc_id, r.item_id): r.containment for r in containment.contained_items(docs, items).collect()}
    assert want and got == want


def test_items_of_few_words_are_all_found(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(5 + i % 6)) for i in range(600)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    filler = [" ".join(f"f{i}x{j}" for j in range(100)) for i in range(600)]
    docs = spark.createDataFrame([(i, f"{f} {t} {f}") for i, (f, t) in enumerate(zip(filler, texts))],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in containment.contained_items(docs, items).collect()}
    assert got == {(i, i) for i in range(600)}


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "ab cd"), (5, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "so " * 90_000 + item + " end" * 90_000, 0), (2, None, 0), (3, "", 0), (4, "AB, cd!", 0), (5, "ab cd ef", 0),
         (None, item.upper(), 0)], "doc_id long, text string, item_id int")
    got = sorted((r.doc_id or 0, r.item_id) for r in containment.contained_items(docs, items).collect())
    assert got == [(0, 1), (0, 5), (1, 1), (1, 5), (4, 4)]
    assert containment.contained_items(docs, items.limit(0)).count() == 0
    assert containment.contained_items(docs.limit(0), items).count() == 0
