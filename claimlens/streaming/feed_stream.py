"""Structured Streaming jobs over the raw policy feed.

Feed files are read as a file stream.  Two streaming queries cover the jobs:

* ``ingest_lines`` drops redelivered copies of a line with stateful
  ``dropDuplicates`` on (source_file, line_no) and appends each new line,
  with its arrival day, lateness, trimmed id, segment texts and converted
  claims, to a lines table.  Late lines are never dropped: no watermark
  bounds this state, since a line must count however late it arrives.
* ``upsert_latest`` merges each micro-batch into a keyed table that holds, per
  policy id, the last line by (received_at, source_file, line_no), which is the
  same whatever the order of delivery.  The table is the state: the stream
  keeps none of its own.

Both write every micro-batch once and keep their offsets
and state in a checkpoint folder, so a stopped query resumes without loss or
double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.convert import date_in_path, utc_date
from claimlens.schema import POLICY_COLUMNS
from claimlens.sources import feed as feed_src
from claimlens.sources.keyed_table import KeyedTable
from claimlens.sources.publish import is_folder, read_batches, write_batch

LINES_DDL = ("source_file string, line_no bigint, received_at timestamp, arrival_date date, "
             "late boolean, id_text string, policy_type string, location string, claims int")
CHANGES_DDL = feed_src.TYPED_SCHEMA_DDL + ", received_at timestamp, source_file string, line_no bigint"


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """The feed files of ``folder`` (matching ``file_glob``) as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as a stream, be it one file or a folder of part files."""
    if is_folder(spark, path):
        return feed_stream(spark, path)
    return feed_stream(spark, *os.path.split(path))


def _run(query_df: DataFrame, sink, checkpoint: str) -> None:
    q = (query_df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_lines(stream: DataFrame, work_dir: str) -> DataFrame:
    """Run the line ingestion to the end of the available input; return the lines table."""
    spark = stream.sparkSession
    lines_dir = os.path.join(work_dir, "lines")
    extract = date_in_path(F.col("source_file"))
    arrival = utc_date(F.col("received_at"))
    distinct = stream.dropDuplicates(feed_src.LINE_KEY).select(
        "source_file", "line_no", "received_at", arrival.alias("arrival_date"),
        (arrival > extract).alias("late"),
        F.trim(F.col("id")).alias("id_text"), "policy_type", "location",
        feed_src.convert_field("previous_claims", F.col("previous_claims")).alias("claims"))
    _run(distinct, lambda df, bid: write_batch(df, lines_dir, bid), os.path.join(work_dir, "checkpoint_lines"))
    return read_batches(spark, lines_dir, LINES_DDL)


def arrivals_by_day(lines: DataFrame) -> DataFrame:
    """Lines, distinct non-empty ids and late lines per UTC arrival day."""
    return lines.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("id_text") != "", F.col("id_text"))).alias("distinct_ids"),
        F.count_if(F.col("late")).alias("late_lines"))


def segment_line_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines and claim sums per segment text pair, as written."""
    return lines.groupBy("policy_type", "location").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("claims").cast("bigint").alias("claims"))


def upsert_latest(stream: DataFrame, work_dir: str) -> DataFrame:
    """Run the keyed upsert to the end of the available input; return the keyed table."""
    spark = stream.sparkSession
    table = KeyedTable(spark, os.path.join(work_dir, "latest_lines"), "id", CHANGES_DDL)
    typed = feed_src.typed_lines(stream).where(F.col("id").isNotNull())
    _run(typed, lambda df, bid: table.upsert(df, bid, lambda row: F.max_by(row, feed_src.arrival_key())),
         os.path.join(work_dir, "checkpoint_latest_lines"))
    return table.read().select(*POLICY_COLUMNS)


def extract_ledger(lines: DataFrame) -> DataFrame:
    """One row per extract file: its lines, those missing below its highest line number, and those rejected.

    Line 1 of a file is its header; a line without a whole-number id is rejected.
    """
    number = F.col("line_no")
    return lines.groupBy("source_file").agg(
        F.count("line_no").alias("lines"),
        (F.greatest(F.max(number) - 1, F.lit(0)) - F.count_if(number >= 2)).alias("missing_lines"),
        F.count_if(feed_src.convert_field("id", F.col("id_text")).isNull()).alias("rejected_lines"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
