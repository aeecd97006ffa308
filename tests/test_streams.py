"""Streams that write to the same store under different checkpoints."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from barflow.operators.candles import candles
from barflow.schemas import SERVING_SCHEMA, TRANSPORT_SCHEMA
from barflow.session import unique_name
from barflow.sources.history import stream_lines
from barflow.sources.serving import read_table, write_table
from barflow.sources.topic import read_landed_topic
from barflow.streaming.backfill import read_staging, start_backfill
from barflow.streaming import upsert
from barflow.streaming.upsert import quarantine_summary, read_candles, start_live_candles, start_upsert


def test_a_second_backfill_keeps_the_first_ones_rows(spark, tmp_path):
    # Bars made up for the test.
    for run, symbol in enumerate(("AAAA", "BBBB")):
        folder = tmp_path / f"files{run}"
        folder.mkdir()
        bars = [f"2024-04-01 13:3{minute}:00,1.5,2,1,1.5,100" for minute in (2, 1, 0)]
        (folder / f"{symbol}_1min_2024-04_001.csv").write_text("\n".join(["time,open,high,low,close,volume", *bars]))
        lines = stream_lines(spark.readStream, str(folder))
        start_backfill(lines, f"{tmp_path}/staging", f"{tmp_path}/rejected", f"{tmp_path}/checkpoint{run}", unique_name("backfill")).awaitTermination()
    rows = read_staging(spark, f"{tmp_path}/staging").orderBy("record_id").collect()
    assert [(r.record_id, r.symbol) for r in rows] == [(n, "AAAA" if n <= 3 else "BBBB") for n in range(1, 7)]


def test_a_second_upsert_stream_commits_after_the_first(spark, tmp_path):
    # Messages made up for the test; each stream also gets one that is not JSON.
    table = f"{tmp_path}/serving"
    stored = [("29990101000000000", None, "9", None, None, 1.0, None, 1.0, 1.0, 1.0, 9, None, 5, "A")]
    schema = "_commit_id string, _commit_seqno string, _record_key string, _partition_path string, _file_name string, close double, event_time timestamp, high double, low double, open double, record_id long, time timestamp, volume long, symbol string"
    write_table(spark.createDataFrame(stored, schema).select(*SERVING_SCHEMA.fieldNames()), table)
    for run in (1, 2):
        values = [json.dumps({"payload": {"record_id": run, "symbol": "A", "open": 1.0}}).encode(), b"not json"]
        rows = [(None, bytearray(value), "bars", 0, offset, None, 0) for offset, value in enumerate(values)]
        spark.createDataFrame(rows, TRANSPORT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/topic{run}")
        stream = read_landed_topic(spark, f"{tmp_path}/topic{run}")
        start_upsert(stream, table, f"{tmp_path}/checkpoint{run}", f"{tmp_path}/rejected", unique_name("upsert"), trigger={"availableNow": True}).awaitTermination()
    commits = {r.record_id: r["_commit_id"] for r in read_table(spark, table).collect()}
    assert sorted(commits) == [1, 2, 9]
    assert commits[9] < commits[1] < commits[2]
    assert [(r.batch_id, r.reason, r.n_messages) for r in quarantine_summary(spark, f"{tmp_path}/rejected").collect()] == [(0, "malformed", 1)] * 2


def folders(path: str) -> dict[str, frozenset]:
    """Data files by folder below ``path``."""
    names = glob.glob(f"{path}/*/*/*.parquet")
    return {os.path.relpath(f, path): frozenset(n for n in names if os.path.dirname(n) == f) for f in map(os.path.dirname, names)}


@pytest.mark.parametrize("fail_at", [None, 1])
def test_candles_are_recomputed_for_changed_days_only(spark, tmp_path, monkeypatch, fail_at):
    hour, day = 3_600_000, 86_400_000
    # Bars made up for the test: (id, symbol, time, open, event time); each list is one micro-batch.
    batches = [
        [(1, "A", 0, 1.0, 0), (2, "A", day, 2.0, 0), (3, None, 0, 3.0, 0), (4, "", 0, 4.0, 0), (5, "B", 0, 5.0, 0)],
        [(2, "A", 3 * day, 2.5, 1)],  # moves to another day and leaves its old one empty
        [(1, "A", hour, 1.5, 1), (6, "A", hour, 6.0, 1), (3, None, 0, 9.0, -1)],  # the last one is outdated
    ]
    table, candle_path = f"{tmp_path}/serving", f"{tmp_path}/candles"
    write_table(spark.createDataFrame([], SERVING_SCHEMA), table)
    refresh, failed = upsert.refresh_candles, []

    def failing(*args):
        """Fail once after the table was changed and before its candles are."""
        if fail_at and not failed:
            failed.append(1)
            raise RuntimeError("stopped between the table and its candles")
        refresh(*args)

    monkeypatch.setattr(upsert, "refresh_candles", failing)
    changed = []
    for n, batch in enumerate(batches):
        values = [{"record_id": i, "symbol": s, "time": t, "open": p, "high": p + 1, "low": p - 1, "close": p, "volume": 1, "event_time": e} for i, s, t, p, e in batch]
        rows = [(None, bytearray(json.dumps({"payload": v}).encode()), "bars", 0, 10 * n + k, None, 0) for k, v in enumerate(values)]
        spark.createDataFrame(rows, TRANSPORT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        before = folders(candle_path)
        for _ in range(2):
            stream = read_landed_topic(spark, f"{tmp_path}/topic")
            query = start_live_candles(stream, table, candle_path, f"{tmp_path}/checkpoint", f"{tmp_path}/rejected", unique_name("candles"), trigger={"availableNow": True})
            try:
                query.awaitTermination()
                break
            except StreamingQueryException:
                assert failed
        now = folders(candle_path)
        changed.append({f for f in now if now[f] != before.get(f)})
        want = candles(read_table(spark, table), ["symbol", "time"]).collect()
        assert sorted(map(tuple, read_candles(spark, candle_path).collect()), key=str) == sorted(map(tuple, want), key=str)
    assert changed[1] == {"symbol=A/day=1970-01-02", "symbol=A/day=1970-01-04"}
    assert changed[2] == {"symbol=A/day=1970-01-01", "symbol=__HIVE_DEFAULT_PARTITION__/day=1970-01-01"}
