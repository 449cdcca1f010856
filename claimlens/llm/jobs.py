"""Jobs of the training-data operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    containment,
    licenses,
    mixing,
    near_vectors,
    neighbours,
    passages,
    quality,
    ranking,
    secret_scan,
    simhash,
    tokens,
)
from claimlens.llm.storage import new_folder
from claimlens.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the labels stays out of the fit for testing."""
    return quality.classify(read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "labels")).drop("row_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return containment.contained_items(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources damped, every document repeated by its source's rate."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with all documents' token sequences in training order."""
    return tokens.write_training_shards(read_table(spark, data_dir, "documents"), tokenizer_path(),
                                        new_folder(spark, "shards"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the plain rules' findings.

    The ledger starts empty with each run, so that the result covers all texts.
    """
    docs = read_table(spark, data_dir, "documents")
    versions = docs.select(F.col("doc_id").alias("path"), F.lit(1).alias("version"),
                           F.col("text").alias("content"))
    found = secret_scan.scan_versions(versions, new_folder(spark, "secret-ledger"))
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(F.col("path").alias("doc_id"), count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with the share of the notice's words and its place."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id, searched among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors whose cosine is 0.9 or more."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the text of each benchmark item."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
