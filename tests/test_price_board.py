"""The price board for any order of arrival, any split into batches, and after a failed batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from barflow.schemas import TRADE_SCHEMA
from barflow.session import unique_name
from barflow.streaming import board

# Trades made up for the test: (id, symbol, minutes after the start, price, size).
TRADES = [
    (1, "A", 0, 10.0, 5), (2, "A", 5, 11.0, None), (3, "A", 1500, 12.0, 7), (4, "A", 1500, 12.5, 1), (5, "A", 1440, 15.0, 2), (6, "A", 4400, 0.0, None),
    (7, "B", 9, 3.0, 4), (8, "a", 0, 0.0, 1), (9, "a", 3000, 2.0, 1), (10, "A", 2900, 13.0, 9),
]


def row(trade: tuple) -> tuple:
    trade_id, symbol, minutes, price, size = trade
    at = dt.datetime(2024, 4, 1) + dt.timedelta(minutes=minutes)
    return (trade_id, symbol, at, price, size, None, [], at)


def expected() -> set[tuple]:
    out = set()
    for symbol in {t[1] for t in TRADES}:
        own = sorted((t[2], t[0], t[3], t[4]) for t in TRADES if t[1] == symbol)
        today = [t for t in own if t[0] // 1440 == own[-1][0] // 1440]
        earlier = own[: len(own) - len(today)]
        last, close = own[-1][2], earlier[-1][2] if earlier else None
        sizes = [t[3] for t in today if t[3] is not None]
        change = None if close is None else last - close
        at = dt.datetime(2024, 4, 1) + dt.timedelta(minutes=own[-1][0])
        out.add((symbol, at.date(), at, last, close, change, 100 * change / close if close else None, max(t[2] for t in today), min(t[2] for t in today), sum(sizes) if sizes else None))
    return out


@pytest.mark.parametrize("seed, fail_at", [(1, None), (2, 1), (3, 2)])
def test_the_board_does_not_depend_on_order_batches_or_restarts(spark, tmp_path, monkeypatch, seed, fail_at):
    arrivals = [t for t in TRADES for _ in range(2)]
    random.Random(seed).shuffle(arrivals)
    merge, failed = board._latest_two, []

    def failing(days):
        """Fail one batch after its days were written, before its offsets are committed."""
        if fail_at is not None and len(failed) < 1 and spark.sparkContext.getLocalProperty("streaming.sql.batchId") == str(fail_at):
            merge(days).drop("n").write.mode("overwrite").parquet(board._days_path(f"{tmp_path}/board", fail_at))
            failed.append(fail_at)
            raise RuntimeError("stopped between the write and the checkpoint")
        return merge(days)

    monkeypatch.setattr(board, "_latest_two", failing)
    for at in range(0, len(arrivals), 5):
        spark.createDataFrame([row(t) for t in arrivals[at : at + 5]], TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/trades")
        for _ in range(2):
            trades = spark.readStream.schema(TRADE_SCHEMA).parquet(f"{tmp_path}/trades")
            query = board.start_price_board(trades, f"{tmp_path}/board", f"{tmp_path}/checkpoint", unique_name("board"), trigger={"availableNow": True})
            try:
                query.awaitTermination()
                break
            except StreamingQueryException:
                assert failed
    assert len(failed) == (fail_at is not None)
    assert {tuple(r) for r in board.read_price_board(spark, f"{tmp_path}/board").collect()} == expected()


def test_a_board_without_trades_is_empty(spark, tmp_path):
    assert board.read_price_board(spark, f"{tmp_path}/none").collect() == []
