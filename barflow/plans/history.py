"""Jobs over the history CSV files, given as their lines (file_name, line_no, line)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import history as H
from barflow.schemas import HISTORY_FIELDS, STAGING_COLUMNS
from barflow.session import new_work_dir, use_utc
from barflow.sources.tables import read

# Ingest time stamped on history rows, and the largest id already stored.
INGEST_TIME = dt.datetime(2024, 4, 29, 0, 0, 0, tzinfo=dt.timezone.utc)
STORED_MAX_ID = 0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read(spark, data_dir, "history_lines").select("file_name", "line_no", "line")


def history_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history files read as CSV: header-named text columns, file name carried."""
    rows = H.data_lines(_lines(spark, data_dir))
    return rows.select("file_name", *HISTORY_FIELDS)


def tag_and_union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's rows tagged with its symbol, all feeds in one table, duplicates kept."""
    return H.feed_rows(_lines(spark, data_dir)).select("symbol", *HISTORY_FIELDS)


def typed_staging_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text converted to staging types; unparsable values become NULL."""
    return H.typed_rows(_lines(spark, data_dir))


def enforce_staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break the staging rules, each with every rule it breaks.

    Both sides are stored: accepted rows for the staging table, and the
    rejected ones as the quarantine that this job returns.
    """
    _, rejected = store_judged(H.typed_rows(_lines(spark, data_dir)), f"{new_work_dir(spark, 'staging-rules')}/judged")
    return rejected


def store_judged(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Judge typed rows by the staging rules and store them in one pass, a folder each for accepted and rejected ones.

    Returns (accepted, rejected) as stored; rejected rows carry their ``reasons``.
    """
    judged = rows.withColumn("reasons", H.constraint_reasons()).withColumn("accepted", F.size("reasons") == 0)
    judged.write.partitionBy("accepted").parquet(folder)
    stored = rows.sparkSession.read.schema(judged.schema).parquet(folder)
    return stored.where("accepted").drop("accepted", "reasons"), stored.where("not accepted").drop("accepted")


def accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history rows that pass the staging rules."""
    accepted, _ = H.enforce(H.typed_rows(_lines(spark, data_dir)))
    return accepted


def history_ingest_staging(
    spark: SparkSession, data_dir: str, ingest_time: dt.datetime = INGEST_TIME, after: int = STORED_MAX_ID
) -> DataFrame:
    """History lines as new staging rows, with ids after ``after`` and the ingest time.

    Rejected lines are quarantined with their reasons and accepted rows are
    appended to the staging store, both under a fresh folder in the shared
    work area; the appended rows are returned.
    """
    work = new_work_dir(spark, "history-ingest")
    accepted, _ = store_judged(H.typed_rows(_lines(spark, data_dir)), f"{work}/judged")
    H.staging_rows(accepted, ingest_time, after).write.mode("append").parquet(f"{work}/staging")
    return spark.read.parquet(f"{work}/staging").select(*STAGING_COLUMNS)


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for accepted history lines that continue after the greatest staged id."""
    accepted = accepted_history(spark, data_dir)
    after = read(spark, data_dir, "staging_snapshots").agg(F.max("record_id")).first()[0] or 0
    return H.assign_ids(accepted, int(after), materialize=True).select("file_name", "line_no", "record_id")


def feed_replay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file served as a feed: oldest bar first, numbered from 0, as JSON text records."""
    return H.feed_replay(_lines(spark, data_dir))


_DATA_LINES_CTE = """
WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS l
  FROM history_lines
), d AS (
  SELECT file_name, line_no, string_split(l, ',') AS f FROM c
  WHERE length(trim(l, ' ')) > 0 AND l <> 'time,open,high,low,close,volume'
), rows AS (
  SELECT file_name, line_no, split_part(file_name, '_', 1) AS symbol,
         f[1] AS time, f[2] AS open, f[3] AS high, f[4] AS low, f[5] AS close, f[6] AS volume
  FROM d
)
"""

HISTORY_CSV_SCAN_SQL = _DATA_LINES_CTE + "SELECT file_name, time, open, high, low, close, volume FROM rows"

TAG_AND_UNION_FEEDS_SQL = _DATA_LINES_CTE + "SELECT symbol, time, open, high, low, close, volume FROM rows"

_NUM = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"

_TYPED_CTE = _DATA_LINES_CTE + f"""
, typed AS (
  SELECT file_name, line_no, symbol,
    CASE WHEN regexp_full_match(trim(time, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN timezone('UTC', try_strptime(trim(time, ' '), '%Y-%m-%d %H:%M:%S')) END AS time,
    {_NUM.format(c="open")} AS open, {_NUM.format(c="high")} AS high, {_NUM.format(c="low")} AS low,
    {_NUM.format(c="close")} AS close, {_NUM.format(c="volume")} AS volume
  FROM rows
), judged AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN time IS NULL THEN 'not_null:time' END,
      CASE WHEN open IS NULL THEN 'not_null:open' END,
      CASE WHEN high IS NULL THEN 'not_null:high' END,
      CASE WHEN low IS NULL THEN 'not_null:low' END,
      CASE WHEN close IS NULL THEN 'not_null:close' END,
      CASE WHEN volume IS NULL THEN 'not_null:volume' END,
      CASE WHEN length(symbol) > 40 THEN 'max_length:symbol' END], lambda x: x IS NOT NULL)) AS reasons
  FROM typed
)
"""

TYPED_STAGING_BARS_SQL = _TYPED_CTE + "SELECT file_name, line_no, symbol, time, open, high, low, close, volume FROM typed"

ENFORCE_STAGING_CONSTRAINTS_SQL = _TYPED_CTE + """
SELECT file_name, line_no, symbol, time, open, high, low, close, volume, reasons FROM judged WHERE len(reasons) > 0
"""

HISTORY_INGEST_STAGING_SQL = _TYPED_CTE + """
SELECT row_number() OVER (ORDER BY time, symbol, file_name, line_no DESC) AS record_id,
       time, open, high, low, close, volume, symbol, TIMESTAMPTZ '2024-04-29 00:00:00+00' AS event_time
FROM judged WHERE len(reasons) = 0
"""

ASSIGN_RECORD_IDS_SQL = _TYPED_CTE + """
SELECT file_name, line_no,
       (SELECT coalesce(max(record_id), 0) FROM staging_snapshots)
         + row_number() OVER (ORDER BY time, symbol, file_name, line_no DESC) AS record_id
FROM judged WHERE len(reasons) = 0
"""
