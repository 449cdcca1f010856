"""From raw documents to training shards, one written stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and works on all that its
predecessor kept.  All but the last return the columns of ``docs``.  Rows are
told apart by doc_id and text, so a decision about one document leaves others
alone that share its doc_id or have none either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import containment, jobs, mixing, quality, simhash, tokens
from claimlens.llm.decisions import apply_decisions
from claimlens.llm.storage import new_folder, saved
from claimlens.llm.text import row_id
from claimlens.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS = 4, 4


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts, each with its ``row_id`` in place of the doc_id."""
    return docs.select(row_id().alias("doc_id"), "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all documents that the quality classifier rejects."""
    scores = quality.classify(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.where("predicted = 0").select("row_id", F.lit(False).alias("keep")).distinct()
    return apply_decisions(docs, saved(rejected, "rejected"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    One without a doc_id stays only where no other has one.  Rows that repeat
    both doc_id and text are one document given twice; one row stays.
    """
    groups = (simhash.near_duplicates(_by_row(docs), SHINGLE_WORDS, MOST_BITS)
              .select(F.col("doc_id").alias("row_id"), "component_id").distinct())
    rows = saved(docs.groupBy(row_id().alias("row_id")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")),
                 "identities")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")
    kept = (rows.join(groups, "row_id").groupBy("component_id").agg(first)
            .select("first.row_id", F.lit(True).alias("first")))
    decided = rows.join(kept, "row_id", "left").where("first is null or n > 1")
    return apply_decisions(docs, saved(decided.select("row_id", F.col("first").isNotNull().alias("keep")), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = containment.contained_items(_by_row(docs), read_table(spark, data_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("row_id"), F.lit(False).alias("keep")).distinct()
    return apply_decisions(docs, saved(leaking, "leaks"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources weigh less."""
    return mixing.mix_sources(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of all copies in training order, as files of fixed-stride binary shards."""
    return tokens.write_training_shards(docs, jobs.tokenizer_path(), new_folder(spark, "shards"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID / binary output", write_token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; the result of each is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" / ", "-").replace(" ", "-").lower())
    return docs
