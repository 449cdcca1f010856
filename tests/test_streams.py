"""Streaming jobs: final results equal the batch answers; restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import streams as jobs
from claimlens.streaming import feed_stream
from tests.conftest import assert_frames_match, assert_matches_sql, duck

CASES = [
    ("stream_feed_arrivals_by_day", jobs.STREAM_FEED_ARRIVALS_BY_DAY_SQL),
    ("stream_segment_line_counts", jobs.STREAM_SEGMENT_LINE_COUNTS_SQL),
    ("stream_extract_ledger", jobs.STREAM_EXTRACT_LEDGER_SQL),
    ("feed_stream_upsert", jobs.FEED_STREAM_UPSERT_SQL),
    ("stream_portfolio_kpis", jobs.STREAM_PORTFOLIO_KPIS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    first = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(first, data_dir, sql)
    # Running again resumes from the checkpoint: no new input, same answer.
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_late_and_repeated_delivery_in_several_files(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "policy_feed.parquet"))
    folder = str(tmp_path / "landing")
    # Deliver the newest half first, then the older half, then the first file again.
    cut = feed.approxQuantile("line_no", [0.5], 0.0)[0]
    feed.where(F.col("line_no") > cut).write.parquet(os.path.join(folder, "a"))
    work = str(tmp_path / "work")
    stream = feed_stream.feed_stream(spark, os.path.join(folder, "*"))
    feed_stream.upsert_latest(stream, work)
    feed.where(F.col("line_no") <= cut).write.parquet(os.path.join(folder, "b"))
    feed.where(F.col("line_no") > cut).write.parquet(os.path.join(folder, "c"))
    keyed = feed_stream.upsert_latest(feed_stream.feed_stream(spark, os.path.join(folder, "*")), work)
    assert_frames_match(keyed, duck(small_dir, jobs.FEED_STREAM_UPSERT_SQL))


def test_streams_read_tables_of_many_files_and_resume(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "policy_feed.parquet"))
    table = str(tmp_path / "policy_feed.parquet")
    early = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    feed.where(early).repartition(3).write.parquet(table)
    for name, _ in CASES:
        getattr(jobs, name)(spark, str(tmp_path))
    feed.where(~early).repartition(2).write.mode("append").parquet(table)
    for name, sql in CASES:
        assert_frames_match(getattr(jobs, name)(spark, str(tmp_path)), duck(small_dir, sql))
