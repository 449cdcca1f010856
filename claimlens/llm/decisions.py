"""Dropping documents by decisions that were made on small tables.

A join of whole texts with the rows to drop would shuffle every text.  Instead
a bitmap of bounded size, small enough to broadcast, says which documents may
be among those rows; only these are joined, and the others pass.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text import row_id

MOST_BITS = 1 << 27


def _slot(words: int) -> tuple[Column, Column]:
    """Word and bit of a row in the bitmap."""
    return (F.pmod(F.xxhash64("row_id"), F.lit(words)).alias("word"),
            F.pmod(F.xxhash64("row_id", F.lit(1)), F.lit(64)).cast("int").alias("bit"))


def apply_decisions(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents without those that ``decided`` drops.

    ``decided`` has one row per ``row_id`` (see ``text.row_id``) with a boolean
    ``keep``: false drops all rows of that identity, true keeps one of them.
    Rows it doesn't name stay as they are.  Columns of ``docs`` may have any
    names.
    """
    bits = min(max(2 ** ceil(log2(16 * decided.count() + 1)), 64), MOST_BITS)
    word, bit = _slot(bits // 64)
    marks = decided.select(word, bit).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row_id().alias("row_id"))
    marked = rows.select("doc", "row_id", word, bit).join(F.broadcast(marks), "word", "left")
    maybe = F.coalesce(F.bit_get("marks", "bit") == 1, F.lit(False))
    looked_up = marked.where(maybe).select("doc", "row_id").join(decided, "row_id", "left")
    kept = marked.where(~maybe).select("doc.*").unionByName(looked_up.where("keep is null").select("doc.*"))
    if decided.where("keep").isEmpty():
        return kept
    return kept.unionByName(looked_up.where("keep").dropDuplicates(["row_id"]).select("doc.*"))
