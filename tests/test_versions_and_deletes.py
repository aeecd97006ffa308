"""Version periods against a fold in plain Python, deletes in the stored table, and bars merged from shorter ones."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from barflow.operators.bars import longer_bars
from barflow.operators.keyed import version_periods
from barflow.schemas import SERVING_DATA_SCHEMA, SERVING_SCHEMA
from barflow.session import unique_name
from barflow.sources.serving import delete_rows, read_table, sync_catalog, write_table


def test_periods_equal_a_fold_over_each_key(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, "", "A"]), draw.randrange(6), n if n > 12 else None, draw.choice([None, 1, 2, 3]), draw.choice([None, 5, 6])) for n in range(300)]
    # At most one row of a key may lack a place, as the stored one does.
    seen: set = set()
    rows = [r for r in rows if r[2] is not None or not ((r[0], r[1]) in seen or seen.add((r[0], r[1])))]
    versions = spark.createDataFrame(rows, "symbol string, record_id long, valid_from long, event_time long, close long").repartition(5)
    got = {tuple(r) for r in version_periods(versions, ["symbol", "record_id"], ["close", "event_time"], ["valid_from"]).collect()}
    want, current = {}, {}
    for symbol, record_id, since, event_time, close in sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0)):
        periods = want.setdefault((symbol, record_id), [])
        if periods:
            _, newest, last = periods[-1]
            if (event_time or 0) < (newest or 0) or (event_time, close) == (newest, last):
                continue
        periods.append((since, event_time, close))
    assert got == {
        (*key, since, event_time, close, n + 1, periods[n + 1][0] if n + 1 < len(periods) else None)
        for key, periods in want.items() for n, (since, event_time, close) in enumerate(periods)
    }


def files_of(path: str) -> dict[str, list[str]]:
    """Data files by folder."""
    found: dict[str, list[str]] = {}
    for name in glob.glob(f"{path}/*/*/*.parquet"):
        found.setdefault(os.path.relpath(os.path.dirname(name), path), []).append(os.path.basename(name))
    return found


def test_deletes_reach_every_symbol_and_leave_other_folders_alone(spark, tmp_path):
    keys = [("A", 1), ("A", 2), (None, 3), ("", 4), ("O'B\\x=/ ", 5), ("C", 20_000_000), ("C", 6), ("D", 1), ("D", 7), (None, None)]
    rows = spark.createDataFrame([(None, None, None, None, None, i, None, None, s) for s, i in keys], SERVING_DATA_SCHEMA)
    path, name = str(tmp_path / "t"), unique_name("deletes")
    write_table(spark.createDataFrame([], SERVING_SCHEMA).unionByName(rows, allowMissingColumns=True), path)
    sync_catalog(spark, name, path)
    before = files_of(path)
    gone = spark.createDataFrame([(i,) for i in (1, 1, 4, 5, 20_000_000, 99, None)], "id long")
    changed = delete_rows(spark, name, path, gone)
    assert sorted(changed) == [("", 0), ("A", 0), ("C", 2), ("D", 0), ("O'B\\x=/ ", 0)]
    left = {("A", 2), (None, 3), ("C", 6), ("D", 7), (None, None)}
    assert {(r.symbol, r.record_id) for r in read_table(spark, path).collect()} == left
    assert {(r.symbol, r.record_id) for r in spark.table(name).collect()} == left
    after = files_of(path)
    assert {f for f in before if after.get(f) == before[f]} == {"symbol=C/id_range=0", "symbol=__HIVE_DEFAULT_PARTITION__/id_range=0"}
    assert delete_rows(spark, name, path, gone) == [] and files_of(path) == after


def test_longer_bars_pass_over_missing_prices_and_keep_the_total(spark):
    start = dt.datetime(2024, 4, 1, 13, 58)
    # Bars made up for the test: one every minute, some without prices, one stored twice.
    prices = [(None, 9.0, 1.0, 5.0), (2.0, 8.0, None, None), (3.0, None, 2.0, 6.0), (4.0, 7.0, 3.0, None)]
    rows = [(p[2], start, p[1], p[2], p[0], n, start + dt.timedelta(minutes=n), 10 * n or None, "A") for n, p in enumerate(prices)]
    rows = [(p[3], *r[1:]) for p, r in zip(prices, rows)] + [(1.0, None, 99.0, 0.5, 1.0, 50, start, 1000, "A"), (1.0, start, 1.0, 1.0, 1.0, 60, None, 5, "A")]
    got = {(r.interval_minutes, r.time): tuple(r)[3:] for r in longer_bars(spark.createDataFrame(rows, SERVING_DATA_SCHEMA)).collect()}
    half = [(5, 55), (15, 45), (30, 30), (60, 0)]
    want = {(m, dt.datetime(2024, 4, 1, 13, at)): (2.0, 9.0, 1.0, 5.0, 10, 2) for m, at in half}
    want |= {(m, dt.datetime(2024, 4, 1, 14)): (3.0, 7.0, 2.0, 6.0, 50, 2) for m, _ in half}
    assert got == want | {(1440, dt.datetime(2024, 4, 1)): (2.0, 9.0, 1.0, 6.0, 60, 4)}
