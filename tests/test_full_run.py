"""The run from history lines to candles, the restored staging table and the audit of a copy, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from barflow.operators.history import enforce
from barflow.operators.keyed import disagreements
from barflow.plans.full_run import run_all_stages
from barflow.schemas import STAGING_SCHEMA
from barflow.sources.serving import read_named

# A history file made up for the test, with every kind of line; newest bar first.
LINES = [
    "\ufefftime,open,high,low,close,volume", "2024-04-01 13:31:00,2,3,1,2.5,1E3\r", "2024-04-01 13:30:00,1.00005,4,1,1,5,extra", "2024-04-01 13:30:00,1.00005,4,1,1,5",
    "", "2024-04-01 13:29:00,1,1,1,1", "2024-04-01 13:28,1,1,1,1,1", " 2024-04-01 13:27:00 , 1,1e999,1,1,1",
]


def test_every_stage_leaves_its_output(spark, tmp_path):
    lines = spark.createDataFrame([("ABCD_1min_x.csv", n + 1, line) for n, line in enumerate(LINES)], "file_name string, line_no long, line string")
    run = run_all_stages(spark, lines, str(tmp_path))
    stored = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("judged", "staging", "topic", "validation", "validation_summaries", "candles")}
    rejected = {r.line_no: r.reasons for r in stored["judged"].where("NOT accepted").collect()}
    assert rejected == {6: ["not_null:volume"], 7: ["not_null:time"], 8: ["not_null:high"]}
    assert [r.record_id for r in stored["staging"].orderBy("record_id").collect()] == [1, 2, 3]
    assert stored["topic"].count() == 3 and read_named(spark, run.table_name).count() == 3
    assert [r.success for r in stored["validation"].collect()] == [True] * 5 and stored["validation_summaries"].count() == 1
    minute = dt.datetime(2024, 4, 1, 13, 30)
    assert [tuple(r) for r in stored["candles"].orderBy("time").collect()] == [
        ("ABCD", minute, 2, 1.0001, -0.0002, 1.0001 - 0.0002, 1.0, 6.0, 7.0, "down"),
        ("ABCD", minute + dt.timedelta(minutes=1), 1, 2.0, 0.5, 2.5, 1.0, 2.0, 3.0, "up"),
    ]


def test_rows_that_share_a_primary_key_are_rejected(spark):
    at = dt.datetime(2024, 4, 1)
    rows = spark.createDataFrame([(i, at, 1.0, 1.0, 1.0, 1.0, v, "A", at) for i, v in [(1, 1.0), (2, 1.0), (2, None), (None, 1.0), (None, 1.0)]], STAGING_SCHEMA)
    accepted, rejected = enforce(rows, key="record_id")
    assert [r.record_id for r in accepted.collect()] == [1]
    reasons = sorted(r.reasons for r in rejected.collect())
    assert reasons == [["not_null:record_id"], ["not_null:record_id"], ["not_null:volume", "unique:record_id"], ["unique:record_id"]]


def test_a_copy_is_audited_key_by_key(spark):
    schema = "symbol string, record_id long, close double, time long"
    copy = spark.createDataFrame([("A", 1, 1.0, None), (None, 1, 1.0, 1), ("B", 2, 1.0, 1), ("", 3, 1.0, 1)], schema)
    source = spark.createDataFrame([("A", 1, 1.0, None), (None, 1, 2.0, None), ("b", 2, 1.0, 1), ("", 3, None, 1)], schema)
    got = {tuple(r)[:3] + (tuple(r[3]),) for r in disagreements(copy, source, ["symbol", "record_id"]).collect()}
    assert got == {(None, 1, "different", ("close", "time")), ("B", 2, "orphan", ()), ("b", 2, "missing", ()), ("", 3, "different", ("close",))}
