"""Chart measures over bars: candles, price sums and averages, summaries.

The charts draw a candle per bar time: a body that starts at the average open
and is as long as sum(close) - sum(open), and a wick that starts at the
average low and is as long as sum(high) - sum(low). Spreads use sums while
starting points use averages, so a bar stored twice draws a longer candle;
``n_rows`` makes that visible, and :func:`true_candles` removes it.

Every measure is one hash aggregate: partial sums are combined map-side
before the shuffle, and sums run in exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.prices import direction, exact_mean, exact_sum, time_then_id
from barflow.schemas import PRICE_COLUMNS


def spread_high_low() -> Column:
    """sum(high) - sum(low), exact."""
    return exact_sum("high") - exact_sum("low")


def spread_open_close() -> Column:
    """sum(close) - sum(open), exact and signed."""
    return exact_sum("close") - exact_sum("open")


def candles(df: DataFrame, by: Sequence[str] = ("symbol", "time")) -> DataFrame:
    """Candle measures per group; NULL group values are groups of their own."""
    by = list(by)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("open").alias("avg_open"),
        spread_open_close().alias("_soc"),
        exact_mean("low").alias("avg_low"),
        spread_high_low().alias("_shl"),
    )
    return agg.select(
        *by,
        "n_rows",
        "avg_open",
        F.col("_soc").cast("double").alias("spread_open_close"),
        (F.col("avg_open") + F.col("_soc").cast("double")).alias("body_end"),
        "avg_low",
        F.col("_shl").cast("double").alias("spread_high_low"),
        (F.col("avg_low") + F.col("_shl").cast("double")).alias("wick_end"),
        direction(F.col("_soc")).alias("direction"),
    )


def latest_bar_per_group(
    df: DataFrame, by: Sequence[str] = ("symbol", "time"), order: Sequence[Column] | None = None
) -> DataFrame:
    """One row per group: the greatest ``order`` (default event_time, then record_id).

    Written as ``max_by`` over a struct of the ordering columns, so rows are
    reduced map-side before the shuffle instead of sorted per group.
    """
    order = order or [F.col("event_time"), F.col("record_id")]
    by = list(by)
    rest = [c for c in df.columns if c not in by]
    rank = F.struct(*[F.struct(o.isNotNull(), o) for o in order])
    picked = df.groupBy(*by).agg(F.max_by(F.struct(*rest), rank).alias("_row"))
    return picked.select(*[F.col(c) if c in by else F.col(f"_row.{c}") for c in df.columns])


def true_candles(df: DataFrame) -> DataFrame:
    """Candles after keeping one bar per (symbol, time): the newest version.

    Rows without a time are dropped; the kept row has the greatest
    event_time (NULL lowest), ties to the greater record_id. Each price of
    the kept row is a ``max_by`` over one exact decimal key, so the choice is
    a hash aggregate; the candle aggregate that follows groups by the same
    keys and needs no second shuffle.
    """
    newest = time_then_id("event_time", "record_id")
    one = df.where(F.col("time").isNotNull()).groupBy("symbol", "time").agg(
        *[F.max_by(p, newest).alias(p) for p in PRICE_COLUMNS]
    )
    return candles(one, ("symbol", "time"))


def latest_bar_per_symbol(df: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest time; ties to the greater event_time, then record_id.

    The latest time per symbol is a hash aggregate; only the rows at that
    time (a handful per symbol) then compete on (event_time, record_id).
    Rows without a time are ignored.
    """
    timed = df.where(F.col("time").isNotNull())
    latest = timed.groupBy("symbol").agg(F.max("time").alias("_latest")).withColumnRenamed("symbol", "_symbol")
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("time") == F.col("_latest"))
    rows = timed.join(latest, same).select(*df.columns)
    return latest_bar_per_group(rows, ["symbol"], [F.col("event_time"), F.col("record_id")])


def price_sums(df: DataFrame, by: Sequence[str] = ("time",)) -> DataFrame:
    """Row count and the exact sum of each price per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[exact_sum(p).cast("double").alias(f"sum_{p}") for p in PRICE_COLUMNS],
    )


def price_averages(df: DataFrame, by: Sequence[str] = ("time",)) -> DataFrame:
    """Row count and the exact mean of each price per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[exact_mean(p).alias(f"avg_{p}") for p in PRICE_COLUMNS],
    )


def measures_long(df: DataFrame, by: Sequence[str] = ("time",)) -> DataFrame:
    """The eight sum and average measures per group as (measure, value) pairs."""
    by = list(by)
    wide = df.groupBy(*by).agg(
        *[exact_sum(p).cast("double").alias(f"sum_{p}") for p in PRICE_COLUMNS],
        *[exact_mean(p).alias(f"avg_{p}") for p in PRICE_COLUMNS],
    )
    names = [f"sum_{p}" for p in PRICE_COLUMNS] + [f"avg_{p}" for p in PRICE_COLUMNS]
    return wide.unpivot(by, names, "measure", "value")


def direction_counts(df: DataFrame, by: Sequence[str] = ("symbol",), within: Sequence[str] = ("time",)) -> DataFrame:
    """Per ``by`` group, how many candles (per ``by`` + ``within``) go up, down or flat."""
    by, within = list(by), list(within)
    per_candle = df.groupBy(*by, *within).agg(spread_open_close().alias("_soc"))
    d = direction(F.col("_soc"))
    return per_candle.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_candles"),
        F.count_if(d == "up").alias("n_up"),
        F.count_if(d == "down").alias("n_down"),
        F.count_if(d == "flat").alias("n_flat"),
        F.count_if(d.isNull()).alias("n_unknown"),
    )


def default_summary(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Each field's default aggregate, per year of ``time_col`` (UTC).

    Text is counted, numbers are summed (record_id included, as a default
    summary does) and date-times are grouped by year.
    """
    return df.groupBy(F.year(time_col).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("symbol").alias("count_symbol"),
        *[exact_sum(p).cast("double").alias(f"sum_{p}") for p in PRICE_COLUMNS],
        F.sum("volume").cast("long").alias("sum_volume"),
        F.sum("record_id").cast("long").alias("sum_record_id"),
    )


def series_order(df: DataFrame, order_by: Sequence[str] = ("time",)) -> DataFrame:
    """Rows along the time axis, the order the charts draw them in (NULL first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])


__all__ = [
    "candles", "true_candles", "latest_bar_per_group", "latest_bar_per_symbol", "price_sums", "price_averages",
    "measures_long", "direction_counts", "default_summary", "series_order",
    "spread_high_low", "spread_open_close",
]
