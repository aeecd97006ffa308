"""Chart jobs over the serving table, the staging reads and the change topic.

Each job takes the Spark session and the folder that holds the tables, and
returns a lazy DataFrame. The SQL constants state the same results in plain
SQL over the tables, as a cross-check of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.prices import round_price, time_then_id
from barflow.operators import candles as C
from barflow.operators.bars import longer_bars
from barflow.operators.filters import exclude, include
from barflow.operators.keyed import latest_per_key
from barflow.operators.messages import normalize
from barflow.operators.sequence import sequence
from barflow.schemas import PRICE_COLUMNS
from barflow.session import use_utc
from barflow.sources.tables import latest_snapshot, read

# The first chart's ticker; the second chart shows every other symbol.
CHART_SYMBOL = "ZGAZ"

BAR_COLUMNS = ["symbol", "time", "open", "high", "low", "close"]


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read(spark, data_dir, "serving_bars").select(*BAR_COLUMNS)


def ohlc_sums_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charts' sum measures per bar time, over all symbols together."""
    return C.price_sums(_bars(spark, data_dir), ["time"])


def ohlc_averages_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charts' average measures per bar time, over all symbols together."""
    return C.price_averages(_bars(spark, data_dir), ["time"])


def candlestick_by_symbol_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle measures per (symbol, time) over the whole serving table."""
    return C.candles(_bars(spark, data_dir), ["symbol", "time"])


def true_candles_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles after keeping the newest bar per (symbol, time), so bars stored twice count once."""
    use_utc(spark)
    bars = read(spark, data_dir, "serving_bars").select(*BAR_COLUMNS, "event_time", "record_id")
    return C.true_candles(bars)


def candle_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up, down, flat and unknown candles per symbol."""
    return C.direction_counts(_bars(spark, data_dir), ["symbol"], ["time"])


def measure_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight sum and average measures per bar time as (measure, value) pairs."""
    return C.measures_long(_bars(spark, data_dir), ["time"])


def candle_chart_hot_symbol(spark: SparkSession, data_dir: str, members: tuple = (CHART_SYMBOL,)) -> DataFrame:
    """The first chart: the chosen symbol's candles per bar time, in time order."""
    picked = include(_bars(spark, data_dir), "symbol", list(members))
    return C.series_order(C.candles(picked, ["time"]), ["time"])


def candle_chart_other_symbols(
    spark: SparkSession, data_dir: str, members: tuple = (CHART_SYMBOL, None)
) -> DataFrame:
    """The second chart: every other non-NULL symbol blended per bar time, in time order."""
    rest = exclude(_bars(spark, data_dir), "symbol", list(members))
    return C.series_order(C.candles(rest, ["time"]), ["time"])


def staging_candles_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles from the latest staging read, prices rounded as the stream rounds them."""
    use_utc(spark)
    snaps = read(spark, data_dir, "staging_snapshots").select("snapshot_at", *BAR_COLUMNS)
    latest = latest_snapshot(snaps).select(
        "symbol", "time", *[round_price(p).alias(p) for p in PRICE_COLUMNS]
    )
    return C.candles(latest, ["symbol", "time"])


def message_candles_hot_symbol(spark: SparkSession, data_dir: str, symbol: str = CHART_SYMBOL) -> DataFrame:
    """One symbol's candles straight from its change messages.

    Normalise, keep each key's newest version (event_time, then message
    position), keep the symbol, aggregate per bar time.
    """
    use_utc(spark)
    messages = read(spark, data_dir, "change_messages").select("value", "partition", "offset")
    rows = normalize(messages).where(F.col("record_id").isNotNull())
    newest = latest_per_key(rows, ["symbol", "record_id"], ["event_time", "partition", "offset"])
    return C.candles(include(newest, "symbol", [symbol]), ["time"])


def longer_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table's bars rolled up to 5, 15, 30 and 60 minutes and whole days."""
    use_utc(spark)
    return longer_bars(read(spark, data_dir, "serving_bars"))


def symbol_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: the first open, the last close and the day's return.

    The first open is that of the earliest bar with an open, the last close
    that of the latest bar with a close; first_time and last_time are the
    day's earliest and latest bars. Bars are first reduced to the newest per
    (symbol, time) (greatest
    event_time, then record_id), so a bar stored twice counts once. All
    steps are hash aggregates combined map-side, so a hot symbol's day is
    never gathered into one task.
    """
    use_utc(spark)
    bars = read(spark, data_dir, "serving_bars").where(F.col("time").isNotNull())
    newest = time_then_id("event_time", "record_id")
    one = bars.groupBy("symbol", "time").agg(F.max_by("open", newest).alias("open"), F.max_by("close", newest).alias("close"))
    days = one.groupBy("symbol", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("time").alias("first_time"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("time"))).alias("first_open"),
        F.max("time").alias("last_time"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("time"))).alias("last_close"),
    )
    day_return = F.try_divide(F.col("last_close"), F.col("first_open")) - F.lit(1.0)
    return days.withColumn("day_return", day_return)


def default_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's default aggregate per year of bar time."""
    use_utc(spark)
    bars = read(spark, data_dir, "serving_bars").select("time", "symbol", *PRICE_COLUMNS, "volume", "record_id")
    return C.default_summary(bars, "time")


def time_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle groups numbered along the time axis (time, then symbol, NULLs first)."""
    groups = _bars(spark, data_dir).groupBy("symbol", "time").agg(F.count(F.lit(1)).alias("n_rows"))
    numbered = sequence(groups, ["time", "symbol"], name="position", materialize=True)
    return numbered.select("position", "symbol", "time", "n_rows")


_CANDLE_SELECT = """
  count(*) AS n_rows,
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
"""

OHLC_SUMS_BY_TIME_SQL = """
SELECT time, count(*) AS n_rows,
  CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) AS sum_open,
  CAST(sum(CAST(high AS DECIMAL(20,4))) AS DOUBLE) AS sum_high,
  CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) AS sum_low,
  CAST(sum(CAST(close AS DECIMAL(20,4))) AS DOUBLE) AS sum_close
FROM serving_bars GROUP BY time
"""

OHLC_AVERAGES_BY_TIME_SQL = """
SELECT time, count(*) AS n_rows,
  CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) / count(open) AS avg_open,
  CAST(sum(CAST(high AS DECIMAL(20,4))) AS DOUBLE) / count(high) AS avg_high,
  CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) / count(low) AS avg_low,
  CAST(sum(CAST(close AS DECIMAL(20,4))) AS DOUBLE) / count(close) AS avg_close
FROM serving_bars GROUP BY time
"""

CANDLESTICK_BY_SYMBOL_TIME_SQL = f"""
SELECT symbol, time, {_CANDLE_SELECT}
FROM serving_bars GROUP BY symbol, time
"""

TRUE_CANDLES_DEDUP_SQL = f"""
WITH one AS (
  SELECT * FROM serving_bars WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, time
                             ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
)
SELECT symbol, time, {_CANDLE_SELECT}
FROM one GROUP BY symbol, time
"""

CANDLE_DIRECTION_COUNTS_SQL = """
WITH c AS (
  SELECT symbol, time,
         sum(CAST(close AS DECIMAL(20,4))) - sum(CAST(open AS DECIMAL(20,4))) AS s
  FROM serving_bars GROUP BY symbol, time
)
SELECT symbol, count(*) AS n_candles,
  count(*) FILTER (WHERE s > 0) AS n_up,
  count(*) FILTER (WHERE s < 0) AS n_down,
  count(*) FILTER (WHERE s = 0) AS n_flat,
  count(*) FILTER (WHERE s IS NULL) AS n_unknown
FROM c GROUP BY symbol
"""

MEASURE_VALUES_LONG_SQL = """
WITH w AS (
  SELECT time,
    CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) AS sum_open,
    CAST(sum(CAST(high AS DECIMAL(20,4))) AS DOUBLE) AS sum_high,
    CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) AS sum_low,
    CAST(sum(CAST(close AS DECIMAL(20,4))) AS DOUBLE) AS sum_close,
    CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) / count(open) AS avg_open,
    CAST(sum(CAST(high AS DECIMAL(20,4))) AS DOUBLE) / count(high) AS avg_high,
    CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) / count(low) AS avg_low,
    CAST(sum(CAST(close AS DECIMAL(20,4))) AS DOUBLE) / count(close) AS avg_close
  FROM serving_bars GROUP BY time
)
SELECT time, measure, value FROM w
UNPIVOT INCLUDE NULLS (value FOR measure IN
  (sum_open, sum_high, sum_low, sum_close, avg_open, avg_high, avg_low, avg_close))
"""

CANDLE_CHART_HOT_SYMBOL_SQL = f"""
SELECT time, {_CANDLE_SELECT}
FROM serving_bars WHERE symbol = 'ZGAZ' GROUP BY time ORDER BY time NULLS FIRST
"""

CANDLE_CHART_OTHER_SYMBOLS_SQL = f"""
SELECT time, {_CANDLE_SELECT}
FROM serving_bars WHERE symbol IS NOT NULL AND symbol <> 'ZGAZ' GROUP BY time ORDER BY time NULLS FIRST
"""

STAGING_CANDLES_LATEST_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT symbol, time,
         round(open, 4) AS open, round(high, 4) AS high, round(low, 4) AS low, round(close, 4) AS close
  FROM staging_snapshots
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM staging_snapshots)
)
SELECT symbol, time, {_CANDLE_SELECT}
FROM s GROUP BY symbol, time
"""

DEFAULT_FIELD_SUMMARY_SQL = """
SELECT CAST(year(time AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_rows,
  count(symbol) AS count_symbol,
  CAST(sum(CAST(open AS DECIMAL(20,4))) AS DOUBLE) AS sum_open,
  CAST(sum(CAST(high AS DECIMAL(20,4))) AS DOUBLE) AS sum_high,
  CAST(sum(CAST(low AS DECIMAL(20,4))) AS DOUBLE) AS sum_low,
  CAST(sum(CAST(close AS DECIMAL(20,4))) AS DOUBLE) AS sum_close,
  CAST(sum(volume) AS BIGINT) AS sum_volume,
  CAST(sum(record_id) AS BIGINT) AS sum_record_id
FROM serving_bars GROUP BY 1
"""

TIME_ORDERED_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY time ASC NULLS FIRST, symbol ASC NULLS FIRST) - 1 AS position,
       symbol, time, n_rows
FROM (SELECT symbol, time, count(*) AS n_rows FROM serving_bars GROUP BY symbol, time)
"""

LONGER_INTERVAL_BARS_SQL = """
WITH one AS (
  SELECT symbol, time, open, high, low, close, volume FROM serving_bars WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
), b AS (
  SELECT m AS interval_minutes, one.* REPLACE (make_timestamp(epoch_us(time) // (m * 60000000) * (m * 60000000)) AS time), time AS bar_time
  FROM one, (SELECT CAST(unnest([5, 15, 30, 60, 1440]) AS BIGINT) AS m)
)
SELECT interval_minutes, symbol, time, arg_min(open, bar_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM b GROUP BY interval_minutes, symbol, time
"""

SYMBOL_DAY_RETURNS_SQL = """
WITH one AS (
  SELECT symbol, time, open, close FROM serving_bars WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
)
SELECT symbol, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_bars,
       min(time) AS first_time, arg_min(open, time) AS first_open,
       max(time) AS last_time, arg_max(close, time) AS last_close,
       arg_max(close, time) / arg_min(open, time) - 1.0 AS day_return
FROM one GROUP BY 1, 2
"""
