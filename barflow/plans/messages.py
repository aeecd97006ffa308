"""Jobs over a dump of change messages: decode, normalise, quarantine, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators import messages as M
from barflow.operators.keyed import DEFAULT_KEYS, latest_per_key, version_periods
from barflow.operators.quality import SERVING_CORE, validate
from barflow.schemas import SERVING_DATA_COLUMNS
from barflow.session import use_utc
from barflow.sources.tables import read

VERSION_ORDER = ["event_time", "partition", "offset"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read(spark, data_dir, "change_messages")


def normalized_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised bar rows of the messages that carry a record id."""
    rows = M.normalize(_messages(spark, data_dir).select("value", "partition", "offset"))
    return rows.where(F.col("record_id").isNotNull())


def normalize_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bar rows, one per message, by the transform the stream applies."""
    return M.normalize(_messages(spark, data_dir).select("value", "partition", "offset"))


def decode_message_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload's fields as sent, one row per message."""
    return M.decode_payload(_messages(spark, data_dir).select("value", "partition", "offset"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the upsert cannot apply, each with the first reason that applies."""
    return M.quarantine(_messages(spark, data_dir).select("value", "partition", "offset"))


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload members the explicit schema would silently drop, with message counts."""
    return M.unknown_payload_fields(_messages(spark, data_dir).select("value"))


def message_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the messages with the widest JSON type seen."""
    return M.message_fields(_messages(spark, data_dir))


def latest_per_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each (symbol, record_id) among the messages."""
    newest = latest_per_key(normalized_versions(spark, data_dir), DEFAULT_KEYS, VERSION_ORDER)
    return newest.select(*SERVING_DATA_COLUMNS, "partition", "offset")


def stale_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that lose to a strictly newer version of their key, stored or sent."""
    versions = normalized_versions(spark, data_dir).select("partition", "offset", "symbol", "record_id", "event_time")
    stored = read(spark, data_dir, "serving_bars").groupBy(*DEFAULT_KEYS).agg(F.max("event_time").alias("_stored"))
    per_key = Window.partitionBy(*DEFAULT_KEYS)
    sent = versions.withColumn("_sent", F.max("event_time").over(per_key))
    same_key = [sent[k].eqNullSafe(stored[k]) for k in DEFAULT_KEYS]
    joined = sent.join(stored, same_key, "left")
    winner = F.greatest(F.col("_sent"), F.col("_stored"))
    mine = F.col("event_time")
    stale = winner.isNotNull() & (mine.isNull() | (winner > mine))
    return joined.where(stale).select(
        *[sent[c] for c in ("partition", "offset", "symbol", "record_id", "event_time")],
        winner.alias("winner_event_time"),
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar key in the change stream: messages, distinct versions, value changes, ingest-time span.

    A version is a distinct normalised row (redelivered copies are one); the
    value sets count distinct (open, high, low, close, volume). Keys are
    (symbol, record_id), a NULL symbol being a value. Distinct counts run as
    two-phase aggregates, so no key's messages are ever collected into a list.
    """
    rows = normalized_versions(spark, data_dir)
    version = F.struct("time", "open", "high", "low", "close", "volume", "event_time")
    values = F.struct("open", "high", "low", "close", "volume")
    per_key = rows.groupBy(*DEFAULT_KEYS).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(version).alias("n_versions"),
        F.count_distinct(values).alias("n_value_sets"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    span = F.unix_seconds(F.col("last_event_time")) - F.unix_seconds(F.col("first_event_time"))
    return per_key.withColumn("span_seconds", span)


BAR_VALUES = ["time", "open", "high", "low", "close", "volume", "event_time"]


def bar_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a bar has had, with the period it was in effect by broker time.

    A key starts with its stored row, valid since an unknown time. Rows whose period holds a moment
    are the serving table as of that moment.
    """
    stored = read(spark, data_dir, "serving_bars").select(*DEFAULT_KEYS, *BAR_VALUES)
    sent = M.normalize(_messages(spark, data_dir).select("value", "partition", "offset", "timestamp")).where(F.col("record_id").isNotNull())
    versions = stored.unionByName(sent.withColumnRenamed("timestamp", "valid_from"), allowMissingColumns=True)
    periods = version_periods(versions, DEFAULT_KEYS, BAR_VALUES, ["partition", "offset"])
    return periods.select(*DEFAULT_KEYS, "version", "valid_from", "valid_to", *BAR_VALUES)


def sample_schema_loss(spark: SparkSession, data_dir: str, sample_path: str) -> DataFrame:
    """Which payload values of the topic are lost to the schema that a stored sample file gives."""
    return M.schema_losses(_messages(spark, data_dir), M.schema_from_sample(spark, sample_path))


def cross_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that appear under more than one symbol across the table and the messages."""
    stored = read(spark, data_dir, "serving_bars").select("record_id", "symbol")
    sent = normalized_versions(spark, data_dir).select("record_id", "symbol")
    both = stored.unionByName(sent)
    per_id = both.groupBy("record_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("symbol").isNull().alias("n"), F.col("symbol").alias("s")))).alias("_s")
    )
    return per_id.where(F.size("_s") >= 2).select(
        "record_id",
        F.size("_s").cast("long").alias("n_symbols"),
        F.transform("_s", lambda x: x["s"]).alias("symbols"),
    )


def run_suite_normalized_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-rule suite on a normalised batch before it is upserted."""
    rows = M.normalize(_messages(spark, data_dir).select("value", "partition", "offset"))
    return validate(rows.select(*SERVING_DATA_COLUMNS, "partition", "offset"), SERVING_CORE)


# Plain-SQL statement of the normaliser: payload fields of the right JSON
# type, prices rounded to 4 decimals, volume truncated, times from epoch ms.
NORMALIZED_MESSAGES_CTE = """
WITH raw AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT'
                   AND json_type(decode(value), '$.payload') = 'OBJECT'
              THEN json_extract(decode(value), '$.payload') END AS p
  FROM change_messages
), typed AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(p, '$.record_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.record_id') AS BIGINT) END AS record_id,
    CASE WHEN json_type(p, '$.time') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract_string(p, '$.time') AS BIGINT)) END AS time,
    CASE WHEN json_type(p, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN round(CAST(json_extract_string(p, '$.open') AS DOUBLE), 4) END AS open,
    CASE WHEN json_type(p, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN round(CAST(json_extract_string(p, '$.high') AS DOUBLE), 4) END AS high,
    CASE WHEN json_type(p, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN round(CAST(json_extract_string(p, '$.low') AS DOUBLE), 4) END AS low,
    CASE WHEN json_type(p, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN round(CAST(json_extract_string(p, '$.close') AS DOUBLE), 4) END AS close,
    TRY_CAST(json_extract_string(p, '$.volume') AS DOUBLE) AS v,
    CASE WHEN json_type(p, '$.symbol') = 'VARCHAR' THEN json_extract_string(p, '$.symbol') END AS symbol,
    CASE WHEN json_type(p, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract_string(p, '$.event_time') AS BIGINT)) END AS event_time
  FROM raw
), normalized AS (
  SELECT "partition", "offset", record_id, time, open, high, low, close,
    CASE WHEN isfinite(v) AND abs(v) < 9.2e18 THEN CAST(trunc(v) AS BIGINT) END AS volume,
    symbol, event_time
  FROM typed
)
"""

NORMALIZE_MESSAGES_BATCH_SQL = NORMALIZED_MESSAGES_CTE + """
SELECT "partition", "offset", record_id, time, open, high, low, close, volume, symbol, event_time FROM normalized
"""

LATEST_PER_KEY_VERSIONS_SQL = NORMALIZED_MESSAGES_CTE + """
SELECT close, event_time, high, low, open, record_id, time, volume, symbol, "partition", "offset"
FROM normalized WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, record_id
                           ORDER BY event_time DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
"""

MESSAGE_CANDLES_HOT_SYMBOL_SQL = NORMALIZED_MESSAGES_CTE + """
, newest AS (
  SELECT * FROM normalized WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, record_id
                             ORDER BY event_time DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
)
SELECT time, count(*) AS n_rows,
  CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) / count(open) AS avg_open,
  CAST(sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) AS spread_open_close,
  CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) / count(open)
    + CAST(sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) AS body_end,
  CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) / count(low) AS avg_low,
  CAST(sum(CAST(high AS DECIMAL(20,4))) - sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) AS spread_high_low,
  CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) / count(low)
    + CAST(sum(CAST(high AS DECIMAL(20,4))) - sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) AS wick_end,
  CASE WHEN sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) > 0 THEN 'up'
       WHEN sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) < 0 THEN 'down'
       WHEN sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) = 0 THEN 'flat' END AS direction
FROM newest WHERE symbol = 'ZGAZ' GROUP BY time
"""

STALE_VERSION_REPORT_SQL = NORMALIZED_MESSAGES_CTE + """
, versions AS (SELECT * FROM normalized WHERE record_id IS NOT NULL),
best AS (
  SELECT symbol, record_id, max(event_time) AS winner_event_time FROM (
    SELECT symbol, record_id, event_time FROM versions
    UNION ALL
    SELECT s.symbol, s.record_id, s.event_time FROM serving_bars s
    WHERE EXISTS (SELECT 1 FROM versions v WHERE v.symbol IS NOT DISTINCT FROM s.symbol AND v.record_id = s.record_id)
  ) GROUP BY symbol, record_id
)
SELECT v."partition", v."offset", v.symbol, v.record_id, v.event_time, b.winner_event_time
FROM versions v JOIN best b ON v.symbol IS NOT DISTINCT FROM b.symbol AND v.record_id = b.record_id
WHERE b.winner_event_time IS NOT NULL AND (v.event_time IS NULL OR b.winner_event_time > v.event_time)
"""

CROSS_PARTITION_KEYS_SQL = NORMALIZED_MESSAGES_CTE + """
, ids AS (
  SELECT DISTINCT record_id, symbol FROM (
    SELECT record_id, symbol FROM serving_bars
    UNION ALL SELECT record_id, symbol FROM normalized WHERE record_id IS NOT NULL)
)
SELECT record_id, count(*) AS n_symbols,
       list(symbol ORDER BY symbol ASC NULLS LAST) AS symbols
FROM ids GROUP BY record_id HAVING count(*) >= 2
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH t AS (SELECT "partition", "offset", value,
                  CASE WHEN value IS NOT NULL THEN decode(value) END AS v FROM change_messages),
j0 AS (SELECT *, value IS NOT NULL AND json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' AS is_obj FROM t),
j AS (SELECT "partition", "offset", value, coalesce(is_obj, false) AS is_obj, CASE WHEN is_obj THEN v END AS v FROM j0)
SELECT "partition", "offset",
  CASE WHEN value IS NULL THEN 'tombstone'
       WHEN NOT is_obj THEN 'malformed'
       WHEN coalesce(json_type(v, '$.payload'), 'NULL') = 'NULL' THEN 'no_payload'
       WHEN coalesce(json_type(v, '$.payload.record_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_record_id'
  END AS reason, value
FROM j
WHERE value IS NULL OR NOT is_obj
   OR coalesce(json_type(v, '$.payload.record_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
"""

UNKNOWN_PAYLOAD_FIELDS_SQL = """
WITH t AS (SELECT "partition", "offset", decode(value) AS v FROM change_messages WHERE value IS NOT NULL),
o AS (SELECT * FROM t WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT'),
k AS (SELECT DISTINCT "partition", "offset", unnest(json_keys(v, '$.payload')) AS field FROM o)
SELECT field, count(*) AS n_messages FROM k
WHERE field NOT IN ('record_id', 'time', 'open', 'high', 'low', 'close', 'volume', 'symbol', 'event_time')
GROUP BY field
"""

DECODE_MESSAGE_PAYLOAD_SQL = """
WITH raw AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT'
                   AND json_type(decode(value), '$.payload') = 'OBJECT'
              THEN json_extract(decode(value), '$.payload') END AS p
  FROM change_messages
)
SELECT "partition", "offset",
  CASE WHEN json_type(p, '$.record_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.record_id') AS BIGINT) END AS record_id,
  CASE WHEN json_type(p, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.time') AS BIGINT) END AS time,
  CASE WHEN json_type(p, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.open') AS DOUBLE) END AS open,
  CASE WHEN json_type(p, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.high') AS DOUBLE) END AS high,
  CASE WHEN json_type(p, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.low') AS DOUBLE) END AS low,
  CASE WHEN json_type(p, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.close') AS DOUBLE) END AS close,
  CASE WHEN json_type(p, '$.volume') <> 'NULL' THEN json_extract_string(p, '$.volume') END AS volume,
  CASE WHEN json_type(p, '$.symbol') <> 'NULL' THEN json_extract_string(p, '$.symbol') END AS symbol,
  CASE WHEN json_type(p, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(p, '$.event_time') AS BIGINT) END AS event_time
FROM raw
"""

_SUITE_NOT_NULL = """
SELECT 'serving_core' AS suite, 'expect_column_values_to_not_be_null' AS rule, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) = 0 AS success,
       CASE WHEN count(*) > 0 THEN printf('%.6f', 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)) END AS observed,
       count(*) FILTER (WHERE {c} IS NULL) AS unexpected_count
FROM normalized"""

RUN_SUITE_NORMALIZED_BATCH_SQL = NORMALIZED_MESSAGES_CTE + f"""
SELECT 'serving_core' AS suite, 'expect_table_column_count_to_be_between' AS rule, NULL::VARCHAR AS column_name,
       true AS success, '11' AS observed, NULL::BIGINT AS unexpected_count
UNION ALL {_SUITE_NOT_NULL.format(c="record_id")}
UNION ALL SELECT 'serving_core', 'expect_column_to_exist', 'volume', true, 'true', NULL
UNION ALL {_SUITE_NOT_NULL.format(c="time")}
UNION ALL SELECT 'serving_core', 'expect_column_values_to_be_of_type', 'time', true, 'TimestampType', NULL
"""

# A subscription from the earliest offset delivers every transport row once.
TOPIC_ROWS_SQL = 'SELECT key, value, topic, "partition", "offset", timestamp, timestamp_type FROM change_messages'

BAR_REVISION_HISTORY_SQL = NORMALIZED_MESSAGES_CTE + """
SELECT symbol, record_id, count(*) AS n_messages,
       count(DISTINCT (time, open, high, low, close, volume, event_time)) AS n_versions,
       count(DISTINCT (open, high, low, close, volume)) AS n_value_sets,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       epoch(max(event_time)) - epoch(min(event_time)) AS span_seconds
FROM normalized WHERE record_id IS NOT NULL
GROUP BY symbol, record_id
"""
