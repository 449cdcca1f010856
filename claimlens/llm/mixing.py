"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved
from claimlens.llm.text import with_copy_numbers

BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies of a document per source, as ``mix_source`` and ``rate``.

    The mixed corpus has ``epochs`` times the characters of the input.  A source
    gets the share of it that ``weights`` gives (sources not named get none);
    without weights, the share grows with the source's size to the power
    ``temperature``.  Documents without a source form the source ''.
    """
    sizes = (docs.groupBy(F.coalesce("source", F.lit("")).alias("mix_source"))
             .agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).cast("double").alias("size")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "mix_source string, weight double")
        weighted = sizes.join(given, "mix_source", "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(F.broadcast(totals)).select(
        "mix_source",
        F.coalesce(F.try_divide(F.col("weight") * F.col("all_size") * epochs,
                                F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate"))


def poisson_steps(rate: float) -> tuple[int, np.ndarray]:
    """Where a Poisson distribution function steps: a first count and its probabilities from there.

    Entry i is the probability of at most ``first + i`` copies.  Twelve
    deviations on either side of the mean hold all that a double can tell.
    """
    if rate <= 0:
        return 0, np.ones(1)
    reach = 12 * math.sqrt(rate) + 12
    first, last = max(int(rate - reach), 0), int(rate + reach)
    counts = np.arange(first, last + 1)
    logs = np.concatenate(([0.0], np.cumsum(math.log(rate) - np.log(counts[1:]))))
    return first, np.cumsum(np.exp(logs - rate + first * math.log(rate) - math.lgamma(first + 1)))


def step_table(rates: DataFrame) -> DataFrame:
    """``mix_source``, ``mix_first`` and ``mix_steps`` for each source and rate."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            steps = [poisson_steps(rate) for rate in frame["rate"]]
            yield pd.DataFrame({"mix_source": frame["mix_source"],
                                "mix_first": [first for first, _ in steps],
                                "mix_steps": [sums for _, sums in steps]})

    return rates.mapInPandas(run, "mix_source string, mix_first int, mix_steps array<double>")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times and shuffle all copies.

    The count inverts the Poisson distribution of the source's rate at a number
    hashed from doc_id, text and ``seed``, so a rerun or a lost executor gives
    the same copies, and different texts under one doc_id draw apart.  Rows
    that repeat both share their count; without a doc_id, equal rows draw each
    for itself.  Zero copies happen by design.  Columns are those of the input; all copies together are
    dealt and ordered by a hash of document and copy number.
    """
    steps = saved(step_table(repetition_rates(docs, weights, temperature, epochs)), "mixing-steps")
    if steps.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("mix_source"), F.xxhash64("text").alias("mix_text"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("mix_row"))
    named = with_copy_numbers(rows).select("mix_row", "mix_source",
                                           F.xxhash64("doc_id", "mix_text", "copy_number").alias("mix_id"))
    unit = (F.shiftrightunsigned(F.xxhash64("mix_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return (named.join(steps, "mix_source")
            .withColumn("mix_unit", unit)
            .withColumn("mix_count", F.col("mix_first")
                        + F.size(F.filter("mix_steps", lambda s: s <= F.col("mix_unit"))))
            .where("mix_count > 0")
            .select("mix_row", "mix_id", F.explode(F.sequence(F.lit(1), F.col("mix_count"))).alias("mix_copy"))
            .withColumn("mix_order", F.xxhash64("mix_id", "mix_copy", F.lit(seed + 1)))
            .drop("mix_id", "mix_copy")
            .repartition("mix_order").sortWithinPartitions("mix_order")
            .select("mix_row.*"))
