"""Feed reports against brute-force versions on small invented feeds."""

from __future__ import annotations

import datetime as dt
import statistics

from barflow.plans import feeds
from barflow.schemas import TRADE_SCHEMA


def _write_ticks(spark, tmp_path, rows):
    folder = str(tmp_path)
    spark.createDataFrame(rows, TRADE_SCHEMA).write.parquet(f"{folder}/trade_ticks.parquet")
    return folder


def test_bad_prints_match_brute_force(spark, tmp_path):
    base = dt.datetime(2024, 4, 1, 14, 0)
    rows = []
    # An invented feed: steady prices with two bad prints, one copy and a second day.
    for i in range(40):
        rows.append((i, "AAA", base + dt.timedelta(seconds=30 * i), 100.0 + (i % 5) * 0.1, 10, "X", [], base))
    rows.append((100, "AAA", base + dt.timedelta(minutes=3), 1000.5, 10, "X", ["odd"], base))
    rows.append((101, "AAA", base + dt.timedelta(minutes=7), 10.02, 10, None, [], base))
    rows.append(rows[-1])
    rows.append((102, "BBB", base + dt.timedelta(days=1), 5.0, None, "Y", [], base))
    folder = _write_ticks(spark, tmp_path, rows)
    got = {(r.trade_id, r.side) for r in feeds.bad_print_trades(spark, folder).collect()}

    distinct = sorted(set((r[0], r[1], r[2], r[3]) for r in rows))
    by_day = {}
    for tid, sym, t, price in distinct:
        by_day.setdefault((sym, t.date()), []).append(price)
    want = set()
    for tid, sym, t, price in distinct:
        prices = sorted(by_day[(sym, t.date())])
        median = prices[(len(prices) - 1) // 2]
        if price >= 5 * median:
            want.add((tid, "high"))
        elif price * 5 <= median:
            want.add((tid, "low"))
    assert got == want == {(100, "high"), (101, "low")}
    assert statistics.median([p for _, _, _, p in distinct[:40]]) > 0


def test_late_arrivals_count_distinct_trades(spark, tmp_path):
    t0 = dt.datetime(2024, 4, 2, 15, 0)
    rows = [
        (1, "AAA", t0, 10.0, 1, "X", [], t0 + dt.timedelta(seconds=1)),
        (2, "AAA", t0, 10.0, 1, "X", [], t0 + dt.timedelta(minutes=5)),
        (2, "AAA", t0, 10.0, 1, "X", [], t0 + dt.timedelta(minutes=5)),
    ]
    folder = _write_ticks(spark, tmp_path, rows)
    (row,) = feeds.late_trade_arrivals(spark, folder).collect()
    assert (row.n_trades, row.n_late, row.max_delay_seconds) == (2, 1, 300.0)


def test_longest_silence_of_each_symbol_and_session(spark, tmp_path):
    # An invented feed: AAA pauses within a minute and at the end, BBB trades on the second day only, CCC before hours.
    day, ticks = dt.datetime(2024, 4, 2), []
    at = [(13, 30, 0), (13, 30, 50), (19, 0, 0), (20, 0, 0)]
    for symbol, times in {"AAA": [day + dt.timedelta(hours=h, minutes=m, seconds=s) for h, m, s in at], "BBB": [day + dt.timedelta(days=1, hours=14)], "CCC": [day]}.items():
        ticks += [(len(ticks) + i, symbol, t, 10.0, 1, "X", [], t) for i, t in enumerate(times)]
    folder = _write_ticks(spark, tmp_path, [*ticks, ticks[0]])
    got = {(r.symbol, r.day.day): (r.n_trades, r.gap_start.strftime("%H:%M:%S"), r.gap_seconds) for r in feeds.feed_heartbeat_gaps(spark, folder).collect()}
    whole = (0, "13:30:00", 23400.0)
    assert got == {
        ("AAA", 2): (3, "13:30:50", 19750.0), ("AAA", 3): whole, ("BBB", 2): whole, ("BBB", 3): (1, "14:00:00", 21600.0), ("CCC", 2): whole, ("CCC", 3): whole,
    }
