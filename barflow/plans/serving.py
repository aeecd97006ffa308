"""Jobs that read the serving table: filters, positions, reports and statistics.

``symbol`` filters are written so that they reach the scan; on a table
stored partitioned by symbol they prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import candles as C
from barflow.operators.filters import exclude, history_slice, include, members
from barflow.operators.profile import approx_cardinality, exact_cardinality
from barflow.operators.quality import validation_batch
from barflow.operators.sequence import position_at, sequence
from barflow.schemas import SERVING_COLUMNS, SERVING_DATA_COLUMNS
from barflow.session import use_utc
from barflow.sources.tables import read

CHART_SYMBOL = "ZGAZ"

# Commits after this one are what downstream readers have not seen yet.
INCREMENTAL_AFTER = "20240405000000000"

# The suite-authoring batch cap; checkpoint runs validate every row.
AUTHORING_BATCH_ROWS = 1000

# The regular session in UTC, as minutes after midnight: 13:30 to 20:00.
SESSION_OPEN_MINUTE = 13 * 60 + 30
SESSION_CLOSE_MINUTE = 20 * 60


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read(spark, data_dir, "serving_bars").select(*SERVING_COLUMNS)


def include_symbols_filter(spark: SparkSession, data_dir: str, members_: tuple = (CHART_SYMBOL,)) -> DataFrame:
    """Bars of the listed symbols only, the first chart's filter."""
    return include(_serving(spark, data_dir), "symbol", list(members_))


def exclude_symbols_filter(
    spark: SparkSession, data_dir: str, members_: tuple = (CHART_SYMBOL, None)
) -> DataFrame:
    """Bars of every other symbol, the second chart's filter; the NULL member drops NULL symbols."""
    return exclude(_serving(spark, data_dir), "symbol", list(members_))


def history_slice_bars(
    spark: SparkSession,
    data_dir: str,
    symbol: str = CHART_SYMBOL,
    start: str = "2024-04-02T00:00:00Z",
    end: str = "2024-04-05T00:00:00Z",
) -> DataFrame:
    """One symbol's bars in a half-open range of bar times."""
    return history_slice(_serving(spark, data_dir), symbol, start, end)


def symbol_domain_members(spark: SparkSession, data_dir: str, without: tuple = (CHART_SYMBOL,)) -> DataFrame:
    """The table's distinct symbols, NULL included, except the named members."""
    return members(_serving(spark, data_dir).select("symbol"), "symbol", list(without))


def feed_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's bars numbered from 0, oldest first (time, then record_id)."""
    bars = _serving(spark, data_dir).select("symbol", "record_id", "time").where(F.col("time").isNotNull())
    return sequence(bars, ["time", "record_id"], by=["symbol"], name="seq")


def bar_at_position(spark: SparkSession, data_dir: str, symbol: str = CHART_SYMBOL, n: int = 2) -> DataFrame:
    """The n-th oldest bar of a symbol (0-based), or no row when n is out of range."""
    bars = include(_serving(spark, data_dir), "symbol", [symbol]).where(F.col("time").isNotNull())
    return position_at(bars.select(*SERVING_DATA_COLUMNS), ["time", "record_id"], n)


def latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent bar: greatest time, then event_time, then record_id."""
    return C.latest_bar_per_symbol(_serving(spark, data_dir).select(*SERVING_DATA_COLUMNS))


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars stored more than once: the same (symbol, time) under several record ids."""
    bars = _serving(spark, data_dir).where(F.col("time").isNotNull())
    values = F.struct("open", "high", "low", "close", "volume")
    groups = bars.groupBy("symbol", "time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("record_id")).alias("record_ids"),
        F.size(F.collect_set(values)).alias("_variants"),
    )
    return groups.where(F.col("n_rows") >= 2).select(
        "symbol", "time", "n_rows", "record_ids", (F.col("_variants") == 1).alias("same_values")
    )


def incremental_commits_read(spark: SparkSession, data_dir: str, after: str = INCREMENTAL_AFTER) -> DataFrame:
    """Rows whose last write belongs to a commit after ``after``."""
    return _serving(spark, data_dir).where(F.col("_commit_id") > F.lit(after))


def commit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and partitions per commit, counting each row under its latest commit."""
    s = _serving(spark, data_dir)
    return s.groupBy("_commit_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_partition_path").alias("n_partitions")
    )


def partition_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data files and the latest commit of each symbol partition."""
    s = _serving(spark, data_dir)
    return s.groupBy("_partition_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_file_name").alias("n_files"),
        F.max("_commit_id").alias("latest_commit"),
    )


def bar_gap_report(
    spark: SparkSession, data_dir: str, open_minute: int = SESSION_OPEN_MINUTE, close_minute: int = SESSION_CLOSE_MINUTE
) -> DataFrame:
    """Per symbol and UTC day, how many regular-session minutes have a bar and how many lack one.

    Bars inside the session [open, close) are counted by distinct minute, so
    a bar stored twice covers its minute once; days without any session bar
    give no row. A plain aggregate: the expected minutes are a count, not a
    generated calendar joined to the bars.
    """
    bars = _serving(spark, data_dir).select("symbol", "time").where(F.col("time").isNotNull())
    minute = F.hour("time") * 60 + F.minute("time")
    in_session = bars.where((minute >= open_minute) & (minute < close_minute))
    expected = close_minute - open_minute
    per_day = in_session.groupBy("symbol", F.to_date("time").alias("day")).agg(
        F.count_distinct(F.date_trunc("minute", "time")).alias("n_minutes"),
        F.min("time").alias("first_bar"),
        F.max("time").alias("last_bar"),
    )
    return per_day.select(
        "symbol", "day", "n_minutes", (F.lit(expected) - F.col("n_minutes")).cast("long").alias("n_missing"),
        "first_bar", "last_bar",
    )


def session_minute_gaps(
    spark: SparkSession, data_dir: str, open_minute: int = SESSION_OPEN_MINUTE, close_minute: int = SESSION_CLOSE_MINUTE
) -> DataFrame:
    """The regular-session minutes without a bar, one row each, for every symbol and day that has bars.

    Each (symbol, day) with a session bar expands to its session's minutes
    -- a fixed number per group, generated in place -- and the minutes that
    have a bar are removed with an anti join on (symbol, minute).
    """
    bars = _serving(spark, data_dir).select("symbol", "time").where(F.col("time").isNotNull())
    minute_of_day = F.hour("time") * 60 + F.minute("time")
    present = (
        bars.where((minute_of_day >= open_minute) & (minute_of_day < close_minute))
        .select("symbol", F.date_trunc("minute", "time").alias("minute"))
        .distinct()
    )
    days = present.select("symbol", F.date_trunc("day", "minute").alias("_day")).distinct()
    first = F.col("_day") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(open_minute), F.lit(0))
    last = F.col("_day") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(close_minute - 1), F.lit(0))
    calendar = days.select(
        "symbol", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    )
    have = present.select(F.col("symbol").alias("_s"), F.col("minute").alias("_m"))
    same = F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("minute") == F.col("_m"))
    missing = calendar.join(have, same, "left_anti")
    return missing.select("symbol", F.to_date("minute").alias("day"), "minute")


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate distinct count per column, the extract's statistics."""
    return approx_cardinality(_serving(spark, data_dir))


def column_cardinality_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and NULL counts per column."""
    return exact_cardinality(_serving(spark, data_dir))


def validation_batch_rows(spark: SparkSession, data_dir: str, limit: int | None = AUTHORING_BATCH_ROWS) -> DataFrame:
    """The rows a capped validation batch sees: the first rows by time, symbol, record_id."""
    order = [F.col("time").asc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("record_id").asc()]
    return validation_batch(_serving(spark, data_dir), limit, order)


_SERVING_COLS = ", ".join(SERVING_COLUMNS)

INCLUDE_SYMBOLS_FILTER_SQL = f"SELECT {_SERVING_COLS} FROM serving_bars WHERE symbol IN ('ZGAZ')"

EXCLUDE_SYMBOLS_FILTER_SQL = f"SELECT {_SERVING_COLS} FROM serving_bars WHERE symbol IS NOT NULL AND symbol <> 'ZGAZ'"

HISTORY_SLICE_BARS_SQL = f"""
SELECT {_SERVING_COLS} FROM serving_bars
WHERE symbol = 'ZGAZ' AND time >= TIMESTAMPTZ '2024-04-02 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-05 00:00:00+00'
"""

SYMBOL_DOMAIN_MEMBERS_SQL = "SELECT DISTINCT symbol FROM serving_bars WHERE symbol IS NULL OR symbol <> 'ZGAZ'"

FEED_SEQUENCE_NUMBERS_SQL = """
SELECT symbol, record_id, time,
       row_number() OVER (PARTITION BY symbol ORDER BY time, record_id) - 1 AS seq
FROM serving_bars WHERE time IS NOT NULL
"""

BAR_AT_POSITION_SQL = """
SELECT close, event_time, high, low, open, record_id, time, volume, symbol
FROM serving_bars WHERE symbol = 'ZGAZ' AND time IS NOT NULL
ORDER BY time, record_id LIMIT 1 OFFSET 2
"""

LATEST_BAR_PER_SYMBOL_SQL = """
SELECT close, event_time, high, low, open, record_id, time, volume, symbol
FROM serving_bars WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol
                           ORDER BY time DESC, event_time DESC NULLS LAST, record_id DESC) = 1
"""

DUPLICATE_BAR_REPORT_SQL = """
SELECT symbol, time, count(*) AS n_rows,
       list_sort(list(DISTINCT record_id)) AS record_ids,
       count(DISTINCT (open, high, low, close, volume)) = 1 AS same_values
FROM serving_bars WHERE time IS NOT NULL
GROUP BY symbol, time HAVING count(*) >= 2
"""

INCREMENTAL_COMMITS_READ_SQL = f"SELECT {_SERVING_COLS} FROM serving_bars WHERE _commit_id > '20240405000000000'"

COMMIT_ROW_COUNTS_SQL = """
SELECT _commit_id, count(*) AS n_rows, count(DISTINCT _partition_path) AS n_partitions
FROM serving_bars GROUP BY _commit_id
"""

PARTITION_FILE_COUNTS_SQL = """
SELECT _partition_path, count(*) AS n_rows, count(DISTINCT _file_name) AS n_files,
       max(_commit_id) AS latest_commit
FROM serving_bars GROUP BY _partition_path
"""

COLUMN_CARDINALITY_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_null FROM serving_bars"
    for c in SERVING_COLUMNS
)

VALIDATION_BATCH_ROWS_SQL = f"""
SELECT {_SERVING_COLS} FROM serving_bars
ORDER BY time ASC NULLS LAST, symbol ASC NULLS LAST, record_id ASC LIMIT 1000
"""

BAR_GAP_REPORT_SQL = """
WITH b AS (
  SELECT symbol, time, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         hour(time AT TIME ZONE 'UTC') * 60 + minute(time AT TIME ZONE 'UTC') AS m
  FROM serving_bars WHERE time IS NOT NULL
)
SELECT symbol, day, count(DISTINCT date_trunc('minute', time)) AS n_minutes,
       390 - count(DISTINCT date_trunc('minute', time)) AS n_missing,
       min(time) AS first_bar, max(time) AS last_bar
FROM b WHERE m >= 810 AND m < 1200
GROUP BY symbol, day
"""

SESSION_MINUTE_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT symbol, date_trunc('minute', time) AS minute FROM serving_bars
  WHERE time IS NOT NULL
    AND hour(time AT TIME ZONE 'UTC') * 60 + minute(time AT TIME ZONE 'UTC') >= 810
    AND hour(time AT TIME ZONE 'UTC') * 60 + minute(time AT TIME ZONE 'UTC') < 1200
), days AS (
  SELECT DISTINCT symbol, date_trunc('day', minute) AS d FROM present
), calendar AS (
  SELECT symbol, unnest(range(d + INTERVAL 810 MINUTE, d + INTERVAL 1200 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM days
)
SELECT c.symbol, CAST(c.minute AT TIME ZONE 'UTC' AS DATE) AS day, c.minute
FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol IS NOT DISTINCT FROM c.symbol AND p.minute = c.minute)
"""
