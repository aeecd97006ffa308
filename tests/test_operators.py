"""Operators that the registered jobs use only in one form, tried in their others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barflow.operators.bars import ohlcv
from barflow.operators.history import union_feeds
from barflow.operators.staging import stamp
from barflow.schemas import TRADE_SCHEMA


def test_union_feeds_tags_and_keeps_duplicates(spark):
    a = spark.createDataFrame([("2023-01-01 00:00:00", "1"), ("2023-01-01 00:00:00", "1")], "time string, open string")
    b = spark.createDataFrame([("2023-01-02 00:00:00", "2", "X")], "time string, open string, symbol string")
    got = sorted(tuple(r) for r in union_feeds({"AAA": a, "BBB": b}).select("symbol", "time", "open").collect())
    assert got == [("AAA", "2023-01-01 00:00:00", "1"), ("AAA", "2023-01-01 00:00:00", "1"),
                   ("BBB", "2023-01-02 00:00:00", "2")]


def test_ohlcv_five_minute_bars(spark):
    t0 = dt.datetime(2024, 4, 1, 14, 0, 10)
    rows = [
        (1, "AAA", t0, 10.0, 5, "X", [], t0),
        (2, "AAA", t0 + dt.timedelta(minutes=3), 12.0, None, "X", [], t0),
        (3, "AAA", t0 + dt.timedelta(minutes=6), 11.0, 7, "X", [], t0),
    ]
    bars = ohlcv(spark.createDataFrame(rows, TRADE_SCHEMA), "5 minutes").orderBy("time").collect()
    assert [(b.open, b.high, b.low, b.close, b.volume, b.n_trades) for b in bars] == [
        (10.0, 12.0, 10.0, 12.0, 5, 2), (11.0, 11.0, 11.0, 11.0, 7, 1)]
    assert bars[0].time == dt.datetime(2024, 4, 1, 14, 0)


def test_stamp_adds_a_missing_column(spark):
    now = dt.datetime(2024, 4, 29, 6, 0, 0, 750000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1,), (2,)], "record_id long")
    got = {r.event_time for r in stamp(df, now).collect()}
    assert got == {dt.datetime(2024, 4, 29, 6, 0, 0)}
    kept = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "record_id long, event_time timestamp")
    assert stamp(kept, now).first().event_time == dt.datetime(2024, 1, 1)
    assert stamp(df).where(F.col("event_time").isNull()).count() == 0
