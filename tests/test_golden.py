"""Hand-worked cases: feed order, normalisation, upsert policies, candles, the suite."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators import candles as C
from barflow.operators.filters import exclude, include
from barflow.operators.history import feed_replay
from barflow.operators.keyed import latest_per_key, upsert
from barflow.operators.messages import normalize
from barflow.operators.quality import SERVING_CORE, SERVING_EMPTY, Suite, not_empty, validate
from barflow.operators.sequence import position_at
from barflow.schemas import SERVING_DATA_COLUMNS, SERVING_DATA_SCHEMA

UTC = dt.timezone.utc


def ts(h, m, s=0, day=27, month=2, year=2023):
    return dt.datetime(year, month, day, h, m, s)


# A history file written for the test, newest bar first.
HISTORY = [
    "time,open,high,low,close,volume",
    "2023-02-27 09:32:00,101.0,101.5,100.5,101.0,300",
    "2023-02-27 09:31:00,102.0,102.5,100.75,101.0,200",
    "2023-02-27 09:30:00,100.0,102.25,99.5,102.0,100",
]


def test_feed_serves_oldest_first(spark):
    lines = spark.createDataFrame(
        [("AAPL_1min_x.csv", i + 1, line) for i, line in enumerate(HISTORY)], "file_name string, line_no long, line string"
    )
    rows = feed_replay(lines).orderBy("seq").collect()
    assert [r.seq for r in rows] == [0, 1, 2]
    assert [r.time for r in rows] == ["2023-02-27 09:30:00", "2023-02-27 09:31:00", "2023-02-27 09:32:00"]
    record = json.loads(rows[0].record)
    assert record["symbol"] == "AAPL" and record["open"] == "100.0"


@pytest.mark.parametrize("n,expected", [(-1, None), (0, 0), (1, 1), (2, 2), (3, None)])
def test_position_lookup_never_wraps(spark, n, expected):
    bars = spark.createDataFrame([(i, ts(9, 30 + i)) for i in range(3)], "record_id long, time timestamp")
    got = position_at(bars, ["time", "record_id"], n).collect()
    assert (got[0].record_id if got else None) == expected


def test_positions_run_on_over_days(spark):
    # Twenty hours apart, two bars each time.
    bars = spark.range(0, 50).select(F.col("id").alias("record_id"), (F.floor(F.col("id") / 2) * 72_000).cast("timestamp").alias("time"))
    assert [[r.record_id for r in position_at(bars, ["time", "record_id"], n).collect()] for n in (0, 3, 37, 49, 50)] == [[0], [3], [37], [49], []]


def _message(payload) -> bytes:
    return json.dumps({"payload": payload}).encode()


def test_normalize_golden_values(spark):
    good = _message({
        "record_id": 1, "time": 1677490200000, "open": 146.7100067138672, "high": 147.123456,
        "low": 100.00025, "close": 146.99996, "volume": 1200.9, "symbol": "AAPL", "event_time": 1677996000000,
    })
    # Deliberately broken messages, made up for the test.
    rows = [(good, 0, 0), (b'{"payload": {"record_id": 2, "ti', 0, 1), (None, 0, 2), (b'{"payload": null}', 0, 3)]
    out = normalize(spark.createDataFrame(rows, "value binary, partition int, offset long")).orderBy("offset").collect()
    first = out[0]
    assert first.time == ts(9, 30) and first.event_time == dt.datetime(2023, 3, 5, 6, 0)
    assert (first.open, first.high, first.low, first.close) == (146.71, 147.1235, 100.0003, 147.0)
    assert first.volume == 1200 and first.symbol == "AAPL"
    for r in out[1:]:
        assert all(r[c] is None for c in SERVING_DATA_COLUMNS)


def test_normalize_volume_text_and_mistyped_fields(spark):
    # Odd field types, made up for the test.
    payload = {"record_id": 1.5, "time": "x", "open": "1", "high": 2, "volume": "1.7860E+03", "symbol": "hibu "}
    rows = [(_message(payload), 0, 0), (_message({"record_id": 3, "volume": "NaN"}), 0, 1)]
    out = normalize(spark.createDataFrame(rows, "value binary, partition int, offset long")).orderBy("offset").collect()
    assert out[0].record_id is None and out[0].time is None and out[0].open is None
    assert out[0].high == 2.0 and out[0].volume == 1786 and out[0].symbol == "hibu "
    assert out[1].record_id == 3 and out[1].volume is None


def _bar(symbol, record_id, event_s, close):
    return (close, dt.datetime(2023, 3, 5, 0, 0, event_s), 1.0, 1.0, 1.0, record_id, ts(9, 30), 1, symbol)


STORED = [_bar("AAPL", 1, 5, 10.0), _bar("AAPL", 2, 5, 20.0)]
BATCH = [  # (offset, bar)
    (0, _bar("AAPL", 1, 1, 11.0)),
    (1, _bar("AAPL", 3, 7, 30.0)),
    (2, _bar("AAPL", 3, 6, 31.0)),
    (3, _bar("AAPL", 4, 8, 40.0)),
    (4, _bar("AAPL", 4, 8, 41.0)),
    (5, _bar("AMZN", 2, 9, 50.0)),
]


@pytest.mark.parametrize("policy,expected", [
    ("newest", {("AAPL", 1): 10.0, ("AAPL", 2): 20.0, ("AAPL", 3): 30.0, ("AAPL", 4): 41.0, ("AMZN", 2): 50.0}),
    ("incoming", {("AAPL", 1): 11.0, ("AAPL", 2): 20.0, ("AAPL", 3): 30.0, ("AAPL", 4): 41.0, ("AMZN", 2): 50.0}),
])
def test_upsert_policies(spark, policy, expected):
    target = spark.createDataFrame(STORED, SERVING_DATA_SCHEMA)
    batch = spark.createDataFrame(
        [b + (0, off) for off, b in BATCH],
        T.StructType(SERVING_DATA_SCHEMA.fields + [T.StructField("partition", T.IntegerType()),
                                                  T.StructField("offset", T.LongType())]),
    )
    newest = latest_per_key(batch, ["symbol", "record_id"], ["event_time", "partition", "offset"])
    merged = upsert(target, newest.select(*SERVING_DATA_COLUMNS), ["symbol", "record_id"], "event_time", policy)
    got = {(r.symbol, r.record_id): r.close for r in merged.collect()}
    assert got == expected


CANDLE_BARS = [
    ("AAPL", ts(9, 30), 100.0, 102.25, 99.5, 102.0),
    ("AAPL", ts(9, 31), 102.0, 102.5, 100.75, 101.0),
    ("AAPL", ts(9, 31), 102.0, 102.5, 100.75, 101.0),
    ("AMZN", ts(9, 30), 50.0, 51.0, 49.0, 50.0),
    ("MSFT", ts(9, 30), 10.0, 12.0, 9.0, 11.0),
    (None, ts(9, 30), 1.0, 2.0, 1.0, 2.0),
]


@pytest.mark.parametrize("how,members,expected", [
    ("include", ["AAPL"], [(ts(9, 30), 1, 100, 2, 102, 99.5, 2.75, 102.25, "up"),
                           (ts(9, 31), 2, 102, -2, 100, 100.75, 3.5, 104.25, "down")]),
    ("include", ["AMZN"], [(ts(9, 30), 1, 50, 0, 50, 49, 2, 51, "flat")]),
    ("exclude", ["AAPL", None], [(ts(9, 30), 2, 30, 1, 31, 29, 5, 34, "up")]),
])
def test_candles_by_time(spark, how, members, expected):
    bars = spark.createDataFrame(CANDLE_BARS, "symbol string, time timestamp, open double, high double, low double, close double")
    picked = include(bars, "symbol", members) if how == "include" else exclude(bars, "symbol", members)
    got = [tuple(r) for r in C.series_order(C.candles(picked, ["time"]), ["time"]).collect()]
    assert got == expected


def _serving_like(spark, rows, drop=(), time_as_text=False):
    df = spark.createDataFrame(rows, SERVING_DATA_SCHEMA)
    if time_as_text:
        df = df.withColumn("time", F.col("time").cast("string"))
    return df.drop(*drop)


def _results(df, suite=SERVING_CORE):
    return {(r.rule, r.column_name): (r.success, r.unexpected_count) for r in validate(df, suite).collect()}


def test_suite_clean_table_passes(spark):
    got = _results(_serving_like(spark, STORED))
    assert len(got) == 5 and all(ok for ok, _ in got.values())


def test_suite_counts_nulls(spark):
    rows = [_bar("A", None, 1, 1.0), _bar("A", 2, 1, 1.0)]
    rows = [r[:6] + (None,) + r[7:] for r in rows] + [_bar("A", 3, 1, 1.0)]
    got = _results(_serving_like(spark, rows))
    assert got[("expect_column_values_to_not_be_null", "record_id")] == (False, 1)
    assert got[("expect_column_values_to_not_be_null", "time")] == (False, 2)


def test_suite_missing_and_mistyped_columns(spark):
    no_volume = _results(_serving_like(spark, STORED, drop=("volume",)))
    assert [k for k, (ok, _) in no_volume.items() if not ok] == [("expect_column_to_exist", "volume")]
    text_time = _results(_serving_like(spark, STORED, time_as_text=True))
    assert [k for k, (ok, _) in text_time.items() if not ok] == [("expect_column_values_to_be_of_type", "time")]
    no_time = _results(_serving_like(spark, STORED, drop=("time",)))
    failed = sorted(k for k, (ok, _) in no_time.items() if not ok)
    assert failed == [("expect_column_values_to_be_of_type", "time"), ("expect_column_values_to_not_be_null", "time")]


def test_suite_on_empty_table(spark):
    empty = _serving_like(spark, [])
    assert all(ok for ok, _ in _results(empty).values())
    assert _results(empty, Suite("not_empty", (not_empty(),))) == {("expect_table_row_count_to_be_between", None): (False, None)}
    assert validate(empty, SERVING_EMPTY).count() == 0
