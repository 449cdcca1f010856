"""Repeated passages are cut once they repeat, and nothing else is."""

from __future__ import annotations

import os

import numpy as np

from claimlens.llm import passages
from tests.conftest import data_root

RNG = np.random.default_rng(8)


def words(count: int) -> str:
    return " ".join("".join(chr(97 + c) for c in RNG.integers(0, 26, 6)) for _ in range(count))


def test_no_long_run_of_words_stays_in_two_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert len(left) == docs.count()
    seen: dict = {}
    for doc_id, text in sorted(left.items()):
        parts = text.lower().split()
        for i in range(len(parts) - 49):
            assert seen.setdefault(tuple(parts[i:i + 50]), doc_id) == doc_id


def test_planted_passages_go_and_the_rest_stays(spark):
    passage = words(55)
    own = [(words(70), words(70)) for _ in range(40)]
    rows = [(i, f"{a} {passage} {b}", 0) for i, (a, b) in enumerate(own)] + [(100, words(300), 0)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()}
    assert got[0].text == rows[0][1] and got[100].text == rows[-1][1]
    for i, (a, b) in list(enumerate(own))[1:]:
        assert got[i].text.startswith(a) and got[i].text.endswith(b)
        assert len(got[i].text.split()) <= 140 + 30 and got[i].n_removed > 0


def test_rows_without_an_id_or_with_a_shared_one(spark):
    passage, own = words(60), [words(60) for _ in range(4)]
    rows = [(3, f"{passage} {own[0]}"), (3, f"{passage} {own[1]}"), (None, f"{own[2]} {passage}"),
            (None, own[3]), (None, own[3])]
    got = [r.text for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(got) == len(rows) and sum(passage in text for text in got) == 1
    assert sum(own[3] in text for text in got) == 1 and all(sum(o[-60:] in t for t in got) == 1 for o in own[:2])


def test_odd_rows(spark):
    text = words(40) + "\n" + words(40)
    rows = [(1, None), (2, ""), (3, " \n "), (4, text), (4, text), (4, "short é"), (None, text), (5, text),
            (6, (words(60) + " ") * 2), (7, "ab. " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got: dict = {}
    for r in passages.remove_repeated_passages(docs).collect():
        got.setdefault(r.doc_id, []).append(r.text)
    assert got[1] == [""] and got[2] == [""] and got[3] == [" \n "] and len(got[None][0]) < 40
    assert sorted(got[4]) == sorted([text, text, "short é"])
    assert len(got[5][0]) < 40 and 60 <= len(got[6][0].split()) < 80 and len(got[7][0]) < 200
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
