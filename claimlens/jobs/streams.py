"""Streaming jobs over the feed and the quote requests.

Each job runs its stream over all available input (``availableNow``) with
a checkpoint in a stable folder for its input, so running it again resumes
where it stopped and reads only new files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.jobs import feed as feed_jobs
from claimlens.jobs.modelling import final_model
from claimlens.plans import reports
from claimlens.sources import feed as feed_src
from claimlens.sources.publish import publish, run_folder
from claimlens.sources.tables import table_path
from claimlens.streaming import feed_stream, quote_stream


def _work_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return run_folder(spark, "streams", hashlib.sha1(data_dir.encode()).hexdigest()[:12], name)


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = feed_stream.table_stream(spark, table_path(data_dir, "policy_feed"))
    return feed_stream.ingest_lines(stream, _work_dir(spark, data_dir, "feed_lines"))


def _keyed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = feed_stream.table_stream(spark, table_path(data_dir, "policy_feed"))
    return feed_stream.upsert_latest(stream, _work_dir(spark, data_dir, "feed_upsert"))


def stream_feed_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream.arrivals_by_day(_feed_lines(spark, data_dir))


def stream_segment_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream.segment_line_counts(_feed_lines(spark, data_dir))


def stream_extract_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of extract files, published anew after each run of the stream."""
    return publish(feed_stream.extract_ledger(_feed_lines(spark, data_dir)), "extract_ledger")


def feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed_feed(spark, data_dir)


def stream_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = feed_src.as_numbers(_keyed_feed(spark, data_dir))
    return reports.portfolio_kpis(reports.policy_base(keyed))


def stream_quote_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = final_model(spark, data_dir)
    quotes = feed_stream.table_stream(spark, table_path(data_dir, "quote_requests"))
    return quote_stream.price_stream(quotes, model, _work_dir(spark, data_dir, "quote_scoring"))


STREAM_FEED_ARRIVALS_BY_DAY_SQL = """WITH l AS (SELECT DISTINCT source_file, line_no, received_at, id FROM policy_feed),
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date,
  CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS extract_date,
  trim(id, ' ') AS id_text FROM l)
SELECT arrival_date, count(*) AS lines, count(DISTINCT CASE WHEN id_text <> '' THEN id_text END) AS distinct_ids,
  count(*) FILTER (WHERE arrival_date > extract_date) AS late_lines
FROM d GROUP BY arrival_date"""

STREAM_SEGMENT_LINE_COUNTS_SQL = """WITH l AS (SELECT DISTINCT source_file, line_no, policy_type, location,
  previous_claims FROM policy_feed)
SELECT policy_type, location, count(*) AS lines,
  CAST(sum(CASE WHEN regexp_full_match(trim(previous_claims, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
           THEN TRY_CAST(round(TRY_CAST(trim(previous_claims, ' ') AS DECIMAL(38,10)), 0) AS INTEGER) END)
       AS BIGINT) AS claims
FROM l GROUP BY ALL"""

STREAM_EXTRACT_LEDGER_SQL = """WITH l AS (SELECT DISTINCT source_file, line_no, received_at, trim(id, ' ') AS id FROM policy_feed)
SELECT source_file, count(*) AS lines,
  greatest(max(line_no) - 1, 0) - count(*) FILTER (WHERE line_no >= 2) AS missing_lines,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(id, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    THEN TRY_CAST(round(TRY_CAST(id AS DECIMAL(38,10)), 0) AS BIGINT) END) IS NULL) AS rejected_lines,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM l GROUP BY source_file"""

FEED_STREAM_UPSERT_SQL = feed_jobs.FEED_LATEST_PER_ID_SQL

STREAM_PORTFOLIO_KPIS_SQL = f"""WITH latest AS ({feed_jobs.FEED_LATEST_PER_ID_SQL}),
b AS (SELECT CAST(previous_claims AS BIGINT) AS c, CAST(premium_amount AS DOUBLE) AS p FROM latest
      WHERE insurance_duration >= 0 AND previous_claims >= 0 AND premium_amount > 0)
SELECT count(*) AS total_policies, sum(p) AS total_premium, CAST(sum(c) AS BIGINT) AS total_claims,
  sum(c) / nullif(count(*), 0) AS avg_claims_per_policy,
  1000.0 * sum(c) / nullif(sum(p), 0) AS claims_per_1k_premium,
  100.0 * count(*) FILTER (WHERE c = 0) / nullif(count(*), 0) AS pct_policies_0_claims,
  100.0 * count(*) FILTER (WHERE c >= 3) / nullif(count(*), 0) AS pct_policies_3plus_claims
FROM b"""
