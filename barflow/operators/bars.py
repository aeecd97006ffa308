"""Bars from trades: deduplication and OHLCV per symbol and interval.

A feed retransmits some trades as exact copies, delivers others late and
out of order, and now and then prints a bad price. Bars count every distinct
trade by its trade time, whenever it arrived, and keep bad prints.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.prices import time_then_id

# Lengths in minutes of the bars that charts show; each is a multiple of the one before.
CHART_INTERVALS = (5, 15, 30, 60, 1440)


def dedupe_trades(ticks: DataFrame) -> DataFrame:
    """One row per distinct trade: rows equal in every column are one trade.

    A plain ``distinct`` is a hash aggregate keyed by the whole row, so copies
    are collapsed map-side before the shuffle.
    """
    return ticks.distinct()


def ohlcv(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and interval of ``trade_time``.

    ``time`` is the interval's start. open and close are the prices of the
    earliest and latest trade, ties to the smaller and greater trade_id;
    volume sums the sizes that are present (NULL when none are); n_trades
    counts distinct trades. Intervals without trades give no row.

    One shuffle: trades are hash-partitioned on (symbol, interval start);
    copies are then dropped and bars built inside each partition, since both
    steps group by keys that contain the partitioning. Partitioning on the
    interval too spreads a hot symbol over as many tasks as it has bars.
    """
    start = F.date_trunc("minute", "trade_time") if interval == "1 minute" else F.window("trade_time", interval).start
    cols = [c for c in ticks.columns]
    placed = ticks.select(*cols, start.alias("_start")).repartition("symbol", "_start")
    trades = placed.dropDuplicates(cols + ["_start"])
    first = time_then_id("trade_time", "trade_id")
    bars = trades.groupBy("symbol", "_start").agg(
        F.min_by("price", first).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", first).alias("close"),
        F.sum("size").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    return bars.withColumnRenamed("_start", "time")


def interval_start(time: Column | str, minutes: int) -> Column:
    """The start of the interval that holds ``time``, counted from midnight UTC."""
    micros = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(minutes * 60_000_000)))


def merged_bars(bars: DataFrame, minutes: int) -> DataFrame:
    """Bars of a symbol joined into bars of ``minutes``, from bars no longer than that.

    open and close come from the earliest and latest bar that has one. As every measure of a bar can be
    worked out from the measures of its parts, longer bars can be merged from shorter ones.
    """
    def at(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("time"))

    merged = bars.groupBy("symbol", interval_start("time", minutes).alias("_start")).agg(
        F.min_by("open", at("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    )
    return merged.withColumnRenamed("_start", "time")


def longer_bars(bars: DataFrame, intervals: Sequence[int] = CHART_INTERVALS) -> DataFrame:
    """One row per interval length, symbol and interval that holds a bar.

    Bars stored twice count once: the newest version per (symbol, time). Every length is merged from the
    next shorter one, so the bars are read and shuffled once, and each further length moves only the
    bars of the one before. Rows without a time are dropped.
    """
    newest = time_then_id("event_time", "record_id")
    columns = ["open", "high", "low", "close", "volume"]
    one = bars.where(F.col("time").isNotNull()).groupBy("symbol", "time").agg(*[F.max_by(c, newest).alias(c) for c in columns])
    merged, all_lengths = one.withColumn("n_bars", F.lit(1).cast("long")), []
    for minutes in intervals:
        merged = merged_bars(merged, minutes)
        all_lengths.append(merged.select(F.lit(minutes).alias("interval_minutes"), "symbol", "time", *columns, "n_bars"))
    return reduce(DataFrame.unionByName, all_lengths)


def vwap(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Volume-weighted average price per symbol and interval of ``trade_time``.

    Over distinct trades with a size: sum(price * size) / sum(size), with the
    products summed as exact decimals. Same single shuffle on (symbol,
    interval start) as :func:`ohlcv`.
    """
    start = F.date_trunc("minute", "trade_time") if interval == "1 minute" else F.window("trade_time", interval).start
    cols = list(ticks.columns)
    placed = ticks.select(*cols, start.alias("_start")).repartition("symbol", "_start")
    trades = placed.dropDuplicates(cols + ["_start"]).where(F.col("size").isNotNull() & F.col("price").isNotNull())
    notional = F.sum(F.col("price").cast("decimal(20,4)") * F.col("size").cast("decimal(20,0)"))
    bars = trades.groupBy("symbol", "_start").agg(
        notional.alias("_notional"), F.sum("size").cast("long").alias("volume"), F.count(F.lit(1)).alias("n_trades")
    )
    return bars.select(
        "symbol", F.col("_start").alias("time"),
        F.try_divide(F.col("_notional").cast("double"), F.col("volume")).alias("vwap"),
        "volume", "n_trades",
    )
