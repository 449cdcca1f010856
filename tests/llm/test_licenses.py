"""License notices in texts that the tests build."""

from __future__ import annotations

from claimlens.llm import licenses


def test_notices_are_found_where_they_stand(spark):
    mit = licenses.TEMPLATES["MIT-grant"]
    changed = mit.replace("restriction", "any restriction").replace("free of charge", "at no charge")
    filler = "plain words about nothing at all, in any order and of any kind. " * 300
    rows = [(1, filler + mit + " " + filler), (2, filler + changed), (3, filler), (4, None), (5, ""), (6, mit[:200]),
            (7, "Ünïcode 😀 İİİ Licensed under the Apache License, Version 2.0. " * 2), (None, "All rights reserved.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    texts, got = dict(rows), {}
    for r in licenses.find_licenses(docs).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert set(got) == {1, 2, 7, None}
    assert [(r.license, r.coverage) for r in got[1]] == [("MIT-grant", 1.0)]
    assert texts[1][got[1][0].start:got[1][0].end] == mit
    assert got[2][0].license == "MIT-grant" and 0.9 < got[2][0].coverage < 1
    assert [texts[7][r.start:r.end] for r in got[7] if r.license == "Apache-2.0"] == [
        "Licensed under the Apache License, Version 2.0"] * 2
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_combining_marks_do_not_move_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    rows = [(1, "हिन्दी में लिखा हुआ पाठ " * 50 + notice), (2, "re\u0301sume\u0301s " * 200 + notice + ".")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).where("license = 'Apache-2.0'").collect()}
    assert [text[got[i].start:got[i].end] for i, text in rows] == [notice, notice]
