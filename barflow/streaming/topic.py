"""Delivering the topic's transport rows unchanged to a sink, exactly once.

The source records delivered offsets (or files) in the checkpoint and the
file sink records committed batches in its own log, so a restart continues
after the last delivered position without repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.schemas import TRANSPORT_SCHEMA


def start_mirror(
    stream: DataFrame, sink_path: str, checkpoint: str, query_name: str = "topic_mirror", trigger: dict | None = None
) -> StreamingQuery:
    """Copy the transport rows to a Parquet sink as they arrive."""
    writer = (
        stream.writeStream.queryName(query_name)
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_mirror(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows the mirror has committed (the sink's log hides partial batches)."""
    return spark.read.schema(TRANSPORT_SCHEMA).parquet(sink_path)
