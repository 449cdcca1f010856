"""Premium quartiles after each arrival day, from stored summaries of the days.

A day's summary is a mergeable quantile sketch of the premiums that first arrived
on it, with their number.  The keys of its lines are stored too, so that a line
delivered again on a later day counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.convert import utc_date
from claimlens.sources.feed import LINE_KEY, convert_field
from claimlens.sources.publish import committed_batches, read_batches, write_batch

# Ranks are off by less than 0.3% of the values, with a sketch of some 20 KB a day.
SKETCH_SIZE = 1000
SUMMARY_DDL = "arrival_date date, lines bigint, premiums bigint, sketch binary, run bigint"
SEEN_DDL = "source_file string, line_no bigint, arrival_date date"


def _stored_days(summaries: DataFrame) -> DataFrame:
    """The latest summary of each day."""
    row = F.struct(*[c for c in summaries.columns if c != "arrival_date"])
    return summaries.groupBy("arrival_date").agg(F.max_by(row, "run").alias("row")).select("arrival_date", "row.*")


def update_summaries(feed: DataFrame, store: str) -> DataFrame:
    """Summarise the days that are new or have more lines than when they were stored.

    Later days follow a changed one, as a line counts on the day it first arrived.
    Of earlier days only the arrival times are read.  Returns the summaries of all days.
    """
    spark, folder, seen_folder = feed.sparkSession, os.path.join(store, "summaries"), os.path.join(store, "lines")
    day = utc_date(F.col("received_at"))
    stored = _stored_days(read_batches(spark, folder, SUMMARY_DDL))
    counts = feed.where("received_at is not null").groupBy(day.alias("arrival_date")).agg(F.count("*").alias("n"))
    first = (counts.join(stored, "arrival_date", "left").where("lines is null or lines != n")
             .agg(F.min("arrival_date")).first()[0])
    if first is None:
        return stored
    run = committed_batches(spark, folder)
    new = feed.where((F.col("received_at") >= F.lit(f"{first} 00:00:00+00:00").cast("timestamp")))
    seen = read_batches(spark, seen_folder, SEEN_DDL).where(F.col("arrival_date") < F.lit(first))
    lines = (new.groupBy(*LINE_KEY).agg(F.min("received_at").alias("received_at"),
                                        F.min_by("premium_amount", "received_at").alias("premium_amount"))
             .join(seen, LINE_KEY, "left_anti")
             .select(*LINE_KEY, day.alias("arrival_date"),
                     convert_field("premium_amount", F.col("premium_amount")).cast("double").alias("premium")))
    sketches = lines.where("premium is not null").groupBy("arrival_date").agg(
        F.count("*").alias("premiums"), F.kll_sketch_agg_double("premium", SKETCH_SIZE).alias("sketch"))
    summaries = (counts.where(F.col("arrival_date") >= F.lit(first)).join(sketches, "arrival_date", "left")
                 .select("arrival_date", F.col("n").alias("lines"), F.coalesce("premiums", F.lit(0)).alias("premiums"),
                         "sketch", F.lit(run).cast("bigint").alias("run")))
    # Keys first: a run that stops in between is repeated whole, and its keys are then passed over.
    write_batch(lines.select(*LINE_KEY, "arrival_date"), seen_folder, committed_batches(spark, seen_folder))
    write_batch(summaries, folder, run)
    return _stored_days(read_batches(spark, folder, SUMMARY_DDL))


def quartile_history(feed: DataFrame, store: str) -> DataFrame:
    """Per arrival day, the number of premiums so far and their approximate quartiles.

    ``store`` is a folder for the days' summaries, which later runs use again.
    """
    # One row for each day, so one task is enough.
    so_far = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = update_summaries(feed, store).select(
        "arrival_date", F.sum("premiums").over(so_far).alias("premiums"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far).alias("sketch"))
    cuts = [F.when(F.col("premiums") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("arrival_date", "premiums", *cuts)
