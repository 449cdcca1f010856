"""Readers for the Parquet tables a job works on.

Every job takes the folder that holds the tables, so the same code reads a
test folder or a production location; nothing here names a particular folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POLICY_RECORDS = "policy_records"
POLICY_FEED = "policy_feed"
QUOTE_REQUESTS = "quote_requests"
QUOTE_OUTCOMES = "quote_outcomes"
COLUMN_CATALOG = "column_catalog"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLICY_RECORDS)


def policy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLICY_FEED)


def quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_REQUESTS)


def quote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_OUTCOMES)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLUMN_CATALOG)
