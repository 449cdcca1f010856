"""Streaming quote pricing with a saved premium model.

Quotes are read as a file stream, and each micro-batch is priced with the fixed
model and merged into a table keyed by quote.  The checkpoint holds the offsets,
so a restart neither loses nor repeats a quote.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.models import PREDICTION
from claimlens.sources.keyed_table import KeyedTable


def price_stream(quotes: DataFrame, model: PipelineModel, work_dir: str) -> DataFrame:
    """Run the pricing stream to the end of the available input; return priced quotes."""
    spark = quotes.sparkSession
    cols = quotes.columns
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in quotes.schema.fields)
    table = KeyedTable(spark, os.path.join(work_dir, "priced_quotes"), "quote_id", ddl + f", {PREDICTION} double")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Of a quote that arrives again with other values the smaller row stays, whatever came first.
        table.upsert(model.transform(batch).select(*cols, PREDICTION), batch_id, F.min)

    q = (quotes.writeStream.outputMode("append")
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint_priced_quotes"))
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()
