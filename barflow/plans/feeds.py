"""Feed health reports: bad prints, late arrivals and change-stream lag.

These read the raw feeds before anything is built from them. Reference
prices use ``percentile_approx``, a mergeable sketch of bounded size, so a
busy symbol's day is never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.messages import decode_message
from barflow.functions.prices import from_epoch_ms
from barflow.operators.bars import dedupe_trades
from barflow.plans.serving import SESSION_CLOSE_MINUTE, SESSION_OPEN_MINUTE
from barflow.session import use_utc
from barflow.sources.tables import read

# A print this many times above or below its symbol's median that day is a bad print.
BAD_PRINT_FACTOR = 5.0

# Trades arriving later than this after execution count as late.
LATE_AFTER_SECONDS = 60

# Accuracy of the median sketch (relative rank error about 1 / accuracy).
MEDIAN_ACCURACY = 10_000


def bad_print_trades(spark: SparkSession, data_dir: str, factor: float = BAD_PRINT_FACTOR) -> DataFrame:
    """Distinct trades priced at least ``factor`` times above or below their symbol's median that day.

    A day's price range is far narrower than a factor of five, while a
    minute may hold too few trades to tell a bad print from a good one. One
    row per flagged trade with the day's approximate median and the side it
    errs on.
    """
    use_utc(spark)
    trades = dedupe_trades(read(spark, data_dir, "trade_ticks")).select(
        "trade_id", "symbol", "trade_time", "price", F.to_date("trade_time").alias("day")
    )
    medians = trades.groupBy("symbol", "day").agg(
        F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("day_median")
    )
    joined = trades.join(medians, ["symbol", "day"])
    high = F.col("price") >= F.col("day_median") * factor
    low = F.col("price") * factor <= F.col("day_median")
    return joined.where((F.col("day_median") > 0) & (high | low)).select(
        "trade_id", "symbol", "trade_time", "price", "day_median",
        F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("side"),
    )


def late_trade_arrivals(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per symbol and UTC trade day: distinct trades, how many arrived late, and the worst delay."""
    use_utc(spark)
    trades = dedupe_trades(read(spark, data_dir, "trade_ticks")).select("symbol", "trade_time", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("trade_time")
    return trades.groupBy("symbol", F.to_date("trade_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(delay > late_after * 1_000_000).alias("n_late"),
        (F.max(delay) / 1_000_000).alias("max_delay_seconds"),
    )


def symbol_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and minute of the trading day (UTC), its share of the symbol's traded volume.

    Distinct trades with a size are summed per (symbol, minute of day) --
    at most 1440 rows per symbol -- and only then divided by the symbol's
    total with a window over those few rows, so even a hot symbol's window
    is small.
    """
    use_utc(spark)
    trades = dedupe_trades(read(spark, data_dir, "trade_ticks")).where(F.col("size").isNotNull())
    minute_of_day = (F.hour("trade_time") * 60 + F.minute("trade_time")).alias("minute_of_day")
    per_minute = trades.groupBy("symbol", minute_of_day).agg(F.sum("size").cast("long").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    return per_minute.withColumn("volume_share", F.try_divide(F.col("volume").cast("double"), total))


def trade_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, UTC day and sale condition: distinct trades, their volume and its share of the day's volume.

    A trade with several conditions counts once under each; a trade with none
    counts under a NULL condition. The day's volume sums each distinct trade
    once, so shares of multi-condition trades overlap.
    """
    use_utc(spark)
    trades = dedupe_trades(read(spark, data_dir, "trade_ticks")).withColumn("day", F.to_date("trade_time"))
    by_condition = trades.select("symbol", "day", "size", F.explode_outer(F.array_distinct("conditions")).alias("condition")).groupBy(
        "symbol", "day", "condition"
    ).agg(F.count(F.lit(1)).alias("n_trades"), F.sum("size").cast("long").alias("volume"))
    days = trades.groupBy(F.col("symbol").alias("_s"), F.col("day").alias("_d")).agg(
        F.sum("size").cast("long").alias("_day_volume")
    )
    same = F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("day") == F.col("_d"))
    joined = by_condition.join(days, same, "left")
    return joined.select(
        "symbol", "day", "condition", "n_trades", "volume",
        F.try_divide(F.col("volume").cast("double"), F.col("_day_volume")).alias("volume_share"),
    )


def symbol_tick_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trades priced off their tick: more than 2 decimals, or more than 4 below 5.

    The price is compared as an exact 6-decimal value with itself rounded
    to its tick's decimals. A narrow filter, no shuffle beyond the
    deduplication.
    """
    use_utc(spark)
    trades = dedupe_trades(read(spark, data_dir, "trade_ticks")).where(F.col("price").isNotNull())
    exact = F.col("price").cast("decimal(24,6)")
    decimals = F.when(F.col("price") < 5, F.lit(4)).otherwise(F.lit(2))
    on_tick = F.when(F.col("price") < 5, F.round(exact, 4)).otherwise(F.round(exact, 2))
    return trades.where(exact != on_tick).select(
        "trade_id", "symbol", "trade_time", "price", decimals.alias("tick_decimals")
    )


def _stretch(start: Column, end: Column) -> Column:
    """The time between two moments, ordered by its length and, among equally long ones, the earliest last."""
    return F.struct((F.unix_micros(end) - F.unix_micros(start)).alias("length"), (-F.unix_micros(start)).alias("early"), start.alias("start"), end.alias("end"))


def feed_heartbeat_gaps(
    spark: SparkSession, data_dir: str, opens: int = SESSION_OPEN_MINUTE, closes: int = SESSION_CLOSE_MINUTE
) -> DataFrame:
    """Per symbol and session, the longest stretch without a trade, to tell feed outages from quiet markets.

    A day is a session when any symbol trades in it, and every symbol gets a
    row for it: a symbol without trades was silent all session. Trades are
    first reduced to one row per (symbol, minute), so the window over a
    symbol's day holds no more rows than the session has minutes.
    """
    use_utc(spark)
    ticks = read(spark, data_dir, "trade_ticks")
    minute_of_day = F.hour("trade_time") * 60 + F.minute("trade_time")
    trades = dedupe_trades(ticks).where((minute_of_day >= opens) & (minute_of_day < closes))
    trades = trades.select("symbol", "trade_time", F.date_trunc("minute", "trade_time").alias("minute"))
    before = F.lag("trade_time").over(Window.partitionBy("symbol", "minute").orderBy("trade_time"))
    minutes = trades.withColumn("before", before).groupBy("symbol", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.min("trade_time").alias("first"), F.max("trade_time").alias("last"),
        F.max(F.when(F.col("before").isNotNull(), _stretch(F.col("before"), F.col("trade_time")))).alias("inside"),
    ).withColumn("day", F.to_date("minute"))
    midnight = F.col("day").cast("timestamp")
    start, end = (midnight + F.make_dt_interval(mins=F.lit(m)) for m in (opens, closes))
    order = Window.partitionBy("symbol", "day").orderBy("minute")
    ahead = _stretch(F.coalesce(F.lag("last").over(order), start), F.col("first"))
    after = F.when(F.lead("last").over(order).isNull(), _stretch(F.col("last"), end))
    longest = minutes.select("symbol", "day", "n", F.greatest("inside", ahead, after).alias("gap"))
    traded = longest.groupBy(F.col("symbol").alias("_s"), F.col("day").alias("_d")).agg(F.sum("n").alias("n"), F.max("gap").alias("gap"))
    # The result itself is every symbol in every session; sessions are at most one a day.
    calendar = ticks.select("symbol").distinct().crossJoin(F.broadcast(minutes.select("day").distinct()))
    rows = calendar.join(traded, F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("day") == F.col("_d")), "left")
    gap = F.coalesce("gap", _stretch(start, end))
    return rows.select("symbol", "day", F.coalesce("n", F.lit(0)).alias("n_trades"), gap.alias("gap")).select(
        "symbol", "day", "n_trades", F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"), (F.col("gap.length") / 1_000_000).alias("gap_seconds")
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offsets, and how far broker time runs behind ingest time."""
    use_utc(spark)
    msgs = read(spark, data_dir, "change_messages")
    event_time = from_epoch_ms(decode_message("value").getField("payload").getField("event_time"))
    lag = F.unix_millis("timestamp") - F.unix_millis(event_time)
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(lag).alias("n_with_event_time"),
        (F.avg(lag) / 1000).alias("avg_lag_seconds"),
        (F.max(lag) / 1000).alias("max_lag_seconds"),
    )


LATE_TRADE_ARRIVALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks)
SELECT symbol, CAST(trade_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_trades,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(trade_time) > 60000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(trade_time)) / 1000000 AS max_delay_seconds
FROM t GROUP BY 1, 2
"""

CONSUMER_LAG_REPORT_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                   AND json_type(decode(value), '$.payload') = 'OBJECT'
                   AND json_type(decode(value), '$.payload.event_time') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(decode(value), '$.payload.event_time') AS BIGINT) END AS e
  FROM change_messages
)
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS first_offset, max("offset") AS last_offset,
       count(e) AS n_with_event_time,
       avg(epoch_ms(timestamp) - e) / 1000 AS avg_lag_seconds,
       max(epoch_ms(timestamp) - e) / 1000 AS max_lag_seconds
FROM m GROUP BY topic, "partition"
"""

SYMBOL_VOLUME_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
m AS (
  SELECT symbol, hour(trade_time AT TIME ZONE 'UTC') * 60 + minute(trade_time AT TIME ZONE 'UTC') AS minute_of_day,
         CAST(sum(size) AS BIGINT) AS volume
  FROM t WHERE size IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, CAST(minute_of_day AS INTEGER) AS minute_of_day, volume,
       CAST(volume AS DOUBLE) / sum(volume) OVER (PARTITION BY symbol) AS volume_share
FROM m
"""

TRADE_CONDITION_MIX_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
d AS (SELECT symbol, CAST(trade_time AT TIME ZONE 'UTC' AS DATE) AS day, size, conditions FROM t),
x AS (
  SELECT symbol, day, size, unnest(CASE WHEN len(conditions) = 0 OR conditions IS NULL THEN [NULL] ELSE list_distinct(conditions) END) AS condition
  FROM d
),
c AS (SELECT symbol, day, condition, count(*) AS n_trades, CAST(sum(size) AS BIGINT) AS volume FROM x GROUP BY 1, 2, 3),
tot AS (SELECT symbol, day, CAST(sum(size) AS BIGINT) AS day_volume FROM d GROUP BY 1, 2)
SELECT c.symbol, c.day, c.condition, c.n_trades, c.volume, CAST(c.volume AS DOUBLE) / tot.day_volume AS volume_share
FROM c LEFT JOIN tot ON c.symbol IS NOT DISTINCT FROM tot.symbol AND c.day = tot.day
"""

SYMBOL_TICK_SIZE_CHECK_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL)
SELECT trade_id, symbol, trade_time, price, CASE WHEN price < 5 THEN 4 ELSE 2 END AS tick_decimals
FROM t
WHERE CAST(price AS DECIMAL(24,6)) <> CASE WHEN price < 5 THEN round(CAST(price AS DECIMAL(24,6)), 4)
                                           ELSE round(CAST(price AS DECIMAL(24,6)), 2) END
"""

FEED_HEARTBEAT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ticks),
s AS (
  SELECT symbol, trade_time AT TIME ZONE 'UTC' AS moment, CAST(trade_time AT TIME ZONE 'UTC' AS DATE) AS day FROM t
  WHERE CAST(trade_time AT TIME ZONE 'UTC' AS TIME) >= TIME '13:30:00' AND CAST(trade_time AT TIME ZONE 'UTC' AS TIME) < TIME '20:00:00'
),
calendar AS (SELECT * FROM (SELECT DISTINCT symbol FROM trade_ticks), (SELECT DISTINCT day FROM s)),
marks AS (
  SELECT symbol, day, moment, 1 AS n FROM s
  UNION ALL SELECT symbol, day, day + INTERVAL 810 MINUTE, 0 FROM calendar
  UNION ALL SELECT symbol, day, day + INTERVAL 1200 MINUTE, 0 FROM calendar
),
gaps AS (SELECT symbol, day, n, moment AS gap_start, lead(moment) OVER (PARTITION BY symbol, day ORDER BY moment) AS gap_end FROM marks),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY symbol, day) AS n_trades,
         row_number() OVER (PARTITION BY symbol, day ORDER BY gap_end - gap_start DESC NULLS LAST, gap_start) AS place
  FROM gaps
)
SELECT symbol, day, CAST(n_trades AS BIGINT) AS n_trades, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds
FROM ranked WHERE place = 1
"""
