"""Schemas of the bar pipeline's tables and messages.

A bar is the open, high, low, close and volume of one symbol over one
minute. It is staged in a relational table, published as a JSON change
message, and kept in a serving table keyed by (symbol, record_id) and
partitioned by symbol.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine data columns of the serving table, in its stored order.
SERVING_DATA_COLUMNS = [
    "close", "event_time", "high", "low", "open", "record_id", "time", "volume", "symbol",
]

# The five lineage columns that precede them.
LINEAGE_COLUMNS = ["_commit_id", "_commit_seqno", "_record_key", "_partition_path", "_file_name"]

SERVING_COLUMNS = LINEAGE_COLUMNS + SERVING_DATA_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Staging table order, from its DDL.
STAGING_COLUMNS = ["record_id", "time", "open", "high", "low", "close", "volume", "symbol", "event_time"]

# The six fields of a history CSV line, in header order.
HISTORY_FIELDS = ["time", "open", "high", "low", "close", "volume"]
HISTORY_HEADER = ",".join(HISTORY_FIELDS)

# The partition value Hive-style layouts use for a NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The folder value of an empty symbol, as file names cannot tell an empty value from a NULL.
EMPTY_PARTITION = "__EMPTY__"

SERVING_DATA_SCHEMA = T.StructType([
    T.StructField("close", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("volume", T.LongType()),
    T.StructField("symbol", T.StringType()),
])

SERVING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LINEAGE_COLUMNS] + SERVING_DATA_SCHEMA.fields
)

STAGING_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

# What a broker hands over for one message.
TRANSPORT_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# The row under "payload" as sent: epoch-millisecond times, volume as a
# number or as numeric text (so read as text), symbol with its JSON type, as
# only text counts.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.StringType()),
    T.StructField("symbol", T.VariantType()),
    T.StructField("event_time", T.LongType()),
])

MESSAGE_SCHEMA = T.StructType([T.StructField("payload", PAYLOAD_SCHEMA)])

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

HISTORY_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RULE_RESULT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("observed", T.StringType()),
    T.StructField("unexpected_count", T.LongType()),
])

VALIDATION_RUN_SCHEMA = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("suite", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("observed", T.StringType()),
    T.StructField("unexpected_count", T.LongType()),
])

CANDLE_MEASURES = [
    "n_rows", "avg_open", "spread_open_close", "body_end",
    "avg_low", "spread_high_low", "wick_end", "direction",
]
