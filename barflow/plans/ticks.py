"""Jobs over raw trades: deduplication, one-minute bars and bar messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.messages import message_key, message_value
from barflow.functions.prices import time_then_id
from barflow.operators.bars import dedupe_trades, ohlcv, vwap
from barflow.operators.sequence import sequence
from barflow.session import use_utc
from barflow.sources.tables import read

# Ingest time stamped on bars published from trades.
BAR_INGEST_TIME = dt.datetime(2024, 4, 29, 0, 0, 0, tzinfo=dt.timezone.utc)


def dedupe_trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade once: retransmitted copies removed, late rows and bad prints kept."""
    use_utc(spark)
    return dedupe_trades(read(spark, data_dir, "trade_ticks"))


def ohlcv_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from trades, by trade time."""
    use_utc(spark)
    bars = ohlcv(read(spark, data_dir, "trade_ticks"), "1 minute")
    return bars.select("symbol", "time", "open", "high", "low", "close", "volume", "n_trades")


def vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute volume-weighted average price per symbol, from distinct trades with a size."""
    use_utc(spark)
    return vwap(read(spark, data_dir, "trade_ticks"), "1 minute")


def bars_vs_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars built from trades against the serving table's bars, per symbol and minute.

    The serving side keeps the newest bar per (symbol, time) (greatest
    event_time, then record_id). Both sides are aggregates keyed by
    (symbol, time), so the full outer join needs no further shuffle. One row
    per minute where only one side has a bar or where any value differs, NULL on one side included;
    differences are serving minus trades, prices exact to 4 decimals.
    """
    use_utc(spark)
    traded = ohlcv(read(spark, data_dir, "trade_ticks"), "1 minute").select(
        "symbol", "time", *[F.col(c).alias(f"t_{c}") for c in ("open", "high", "low", "close", "volume")], F.lit(True).alias("traded")
    )
    served = read(spark, data_dir, "serving_bars").where(F.col("time").isNotNull())
    newest = time_then_id("event_time", "record_id")
    served = served.groupBy("symbol", "time").agg(
        *[F.max_by(c, newest).alias(f"s_{c}") for c in ("open", "high", "low", "close", "volume")]
    ).withColumn("served", F.lit(True))
    joined = traded.join(served, ["symbol", "time"], "full_outer")
    has_t, has_s = F.col("traded").isNotNull(), F.col("served").isNotNull()
    same = F.col("s_volume").eqNullSafe(F.col("t_volume"))
    for c in ("open", "high", "low", "close"):
        same = same & F.col(f"s_{c}").cast("decimal(20,4)").eqNullSafe(F.col(f"t_{c}").cast("decimal(20,4)"))

    def diff(c: str):
        return (F.col(f"s_{c}").cast("decimal(20,4)") - F.col(f"t_{c}").cast("decimal(20,4)")).cast("double")

    return joined.where(~(has_t & has_s & same)).select(
        "symbol", "time",
        F.when(has_t & has_s, "both").when(has_t, "trades_only").otherwise("serving_only").alias("status"),
        *[diff(c).alias(f"d_{c}") for c in ("open", "high", "low", "close")],
        (F.col("s_volume") - F.col("t_volume")).alias("d_volume"),
    )


def ticks_to_bar_messages(
    spark: SparkSession, data_dir: str, ingest_time: dt.datetime = BAR_INGEST_TIME
) -> DataFrame:
    """Trades to one-minute bars published as change messages with fresh record ids.

    Ids run 1, 2, ... in order of bar time, then symbol, numbered without a
    single-task window (see :func:`barflow.operators.sequence.sequence`).
    """
    use_utc(spark)
    bars = ohlcv(read(spark, data_dir, "trade_ticks"), "1 minute")
    numbered = sequence(bars, ["time", "symbol"], name="record_id", start=1, materialize=True)
    stamped = numbered.withColumn("event_time", F.lit(ingest_time).cast("timestamp"))
    return stamped.select(
        "record_id", "symbol", "time",
        message_key("record_id").alias("key"),
        message_value().alias("value"),
    )


DEDUPE_TRADE_TICKS_SQL = """
SELECT DISTINCT * FROM trade_ticks
"""

# The price board once all trades have arrived.
PRICE_BOARD_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, trade_time, price, size, CAST(trade_time AT TIME ZONE 'UTC' AS DATE) AS day FROM trade_ticks),
d AS (
  SELECT symbol, day, max(trade_time) AS last_time, arg_max(price, (trade_time, trade_id)) AS last_price,
         max(price) AS day_high, min(price) AS day_low, CAST(sum(size) AS BIGINT) AS day_volume
  FROM t GROUP BY symbol, day
), p AS (SELECT *, lag(last_price) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM d)
SELECT symbol, day, last_time, last_price, prev_close, last_price - prev_close AS change,
       100 * (last_price - prev_close) / nullif(prev_close, 0) AS change_pct, day_high, day_low, day_volume
FROM p QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day DESC) = 1
"""

OHLCV_BARS_FROM_TICKS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks)
SELECT symbol, date_trunc('minute', trade_time) AS time,
  arg_min(price, (trade_time, trade_id)) AS open,
  max(price) AS high, min(price) AS low,
  arg_max(price, (trade_time, trade_id)) AS close,
  CAST(sum(size) AS BIGINT) AS volume,
  count(*) AS n_trades
FROM t GROUP BY symbol, date_trunc('minute', trade_time)
"""

VWAP_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks)
SELECT symbol, date_trunc('minute', trade_time) AS time,
  CAST(sum(CAST(price AS DECIMAL(20,4)) * CAST(size AS DECIMAL(20,0))) AS DOUBLE) / sum(size) AS vwap,
  CAST(sum(size) AS BIGINT) AS volume, count(*) AS n_trades
FROM t WHERE size IS NOT NULL AND price IS NOT NULL
GROUP BY symbol, date_trunc('minute', trade_time)
"""

BARS_VS_SERVING_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
tb AS (
  SELECT symbol, date_trunc('minute', trade_time) AS time,
    arg_min(price, (trade_time, trade_id)) AS t_open, max(price) AS t_high, min(price) AS t_low,
    arg_max(price, (trade_time, trade_id)) AS t_close, CAST(sum(size) AS BIGINT) AS t_volume
  FROM t GROUP BY 1, 2
),
sb AS (
  SELECT symbol, time, open AS s_open, high AS s_high, low AS s_low, close AS s_close, volume AS s_volume
  FROM serving_bars WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
),
j AS (
  SELECT coalesce(tb.symbol, sb.symbol) AS symbol, coalesce(tb.time, sb.time) AS time,
    CASE WHEN tb.time IS NOT NULL AND sb.time IS NOT NULL THEN 'both'
         WHEN tb.time IS NOT NULL THEN 'trades_only' ELSE 'serving_only' END AS status,
    CAST(CAST(s_open AS DECIMAL(20,4)) - CAST(t_open AS DECIMAL(20,4)) AS DOUBLE) AS d_open,
    CAST(CAST(s_high AS DECIMAL(20,4)) - CAST(t_high AS DECIMAL(20,4)) AS DOUBLE) AS d_high,
    CAST(CAST(s_low AS DECIMAL(20,4)) - CAST(t_low AS DECIMAL(20,4)) AS DOUBLE) AS d_low,
    CAST(CAST(s_close AS DECIMAL(20,4)) - CAST(t_close AS DECIMAL(20,4)) AS DOUBLE) AS d_close,
    s_volume - t_volume AS d_volume,
    (CAST(s_open AS DECIMAL(20,4)), CAST(s_high AS DECIMAL(20,4)), CAST(s_low AS DECIMAL(20,4)), CAST(s_close AS DECIMAL(20,4)), s_volume)
      IS DISTINCT FROM
    (CAST(t_open AS DECIMAL(20,4)), CAST(t_high AS DECIMAL(20,4)), CAST(t_low AS DECIMAL(20,4)), CAST(t_close AS DECIMAL(20,4)), t_volume) AS differs
  FROM tb FULL OUTER JOIN sb ON tb.symbol = sb.symbol AND tb.time = sb.time
)
SELECT * EXCLUDE (differs) FROM j WHERE status <> 'both' OR differs
"""
