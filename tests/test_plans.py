"""Plan shape: filters reach the scan, partitions are pruned, no Python runs per row,
and no whole table passes through a single-task window."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest

from barflow.operators.filters import include
from barflow.plans import candles, messages, serving, ticks
from barflow.schemas import SERVING_COLUMNS
from barflow.sources.serving import read_table, write_table
from barflow.sources.tables import read


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it; after a run, only the final adaptive plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_symbol_filter_prunes_partitions(spark, data_root, tmp_path):
    path = str(tmp_path / f"serving-{uuid.uuid4().hex[:8]}")
    write_table(read(spark, f"{data_root}/sf0.01", "serving_bars").select(*SERVING_COLUMNS), path)
    picked = include(read_table(spark, path), "symbol", ["ZGAZ"])
    plan = plan_of(picked)
    assert "PartitionFilters: [isnotnull(symbol" in plan and "ZGAZ" in plan
    assert {r.symbol for r in picked.select("symbol").distinct().collect()} == {"ZGAZ"}


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(candles.candlestick_by_symbol_time(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<close:double,high:double,low:double,open:double,time:timestamp,symbol:string>" in plan \
        or "ReadSchema: struct<symbol:string,time:timestamp,open:double,high:double,low:double,close:double>" in plan
    assert "_commit_id" not in plan


def test_history_slice_pushes_filters(spark, data_root):
    plan = plan_of(serving.history_slice_bars(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(time), EqualTo(symbol,ZGAZ)" in plan


@pytest.mark.parametrize("job", [
    candles.message_candles_hot_symbol, messages.normalize_messages_batch, messages.quarantine_bad_messages,
    ticks.ohlcv_bars_from_ticks, serving.feed_sequence_numbers, messages.latest_per_key_versions,
])
def test_no_python_in_the_plan(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_bars_shuffle_trades_once(spark, data_root):
    df = ticks.ohlcv_bars_from_ticks(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1


def test_numbering_never_uses_a_single_partition_for_rows(spark, data_root):
    df = serving.feed_sequence_numbers(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = plan_of(df)
    # Only the small per-bucket count table may be gathered into one partition.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "Exchange SinglePartition" in line
    assert "rangepartitioning" not in plan
