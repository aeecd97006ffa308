"""Staging-table operators: ingest-time defaults and change messages.

The staging table stamps rows that arrive without an ingest time with the
current time, to the second. Its changes are published as JSON messages keyed
by record id, with the row under ``payload``; a delete is followed by a
tombstone (a message whose value is NULL), as log-compacted topics expect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.messages import json_bytes, message_key, message_value
from barflow.functions.prices import to_epoch_ms
from barflow.operators.sequence import sequence


def stamp(df: DataFrame, now: dt.datetime | Column | None = None, col: str = "event_time") -> DataFrame:
    """Fill a missing ingest time with ``now`` truncated to whole seconds.

    Rows that have one keep it; if the column is absent every row gets it.
    ``now`` defaults to the query's current time.
    """
    if now is None:
        when = F.current_timestamp()
    elif isinstance(now, Column):
        when = now
    else:
        when = F.lit(now).cast("timestamp")
    truncated = F.date_trunc("second", when)
    if col in df.columns:
        return df.withColumn(col, F.coalesce(F.col(col), truncated))
    return df.withColumn(col, truncated)


def change_messages(
    changes: DataFrame,
    topic: str,
    partitions: int = 6,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Change rows (``op`` plus the row) as transport rows of a keyed topic.

    Inserts and updates carry the new row; a delete carries the old row with
    ``__deleted`` set, then a tombstone. A key always lands in the same
    partition, and offsets count up within each partition in record_id
    order, the delete before its tombstone.
    """
    deleted = F.col("op") == "delete"
    payload = F.struct(
        F.col("record_id"), to_epoch_ms("time").alias("time"), "open", "high", "low", "close", "volume",
        "symbol", to_epoch_ms("event_time").alias("event_time"),
        F.when(deleted, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
    )
    event = changes.select(
        "record_id",
        F.lit(0).alias("_step"),
        message_key("record_id").alias("key"),
        json_bytes(F.struct(payload.alias("payload"))).alias("value"),
    )
    tombstones = changes.where(deleted).select(
        "record_id", F.lit(1).alias("_step"), message_key("record_id").alias("key"),
        F.lit(None).cast("binary").alias("value"),
    )
    both = event.unionByName(tombstones).withColumn(
        "partition", F.pmod(F.xxhash64("record_id"), F.lit(partitions)).cast("int")
    )
    numbered = sequence(both, ["record_id", "_step"], by=["partition"], name="offset")
    when = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    return numbered.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
        F.date_trunc("millisecond", when).alias("timestamp"), F.lit(0).alias("timestamp_type"),
    )


def bar_messages(rows: DataFrame) -> DataFrame:
    """Each staging row as (record_id, key, value) in the topic's message shape."""
    return rows.select("record_id", message_key("record_id").alias("key"), message_value().alias("value"))
