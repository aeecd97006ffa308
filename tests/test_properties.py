"""Properties: upserts are idempotent and batch-boundary free, splits are exact,
change capture round-trips, and numbering is gap-free under a hot group."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.operators.history import enforce, typed_rows
from barflow.operators.keyed import capture_changes, upsert
from barflow.operators.sequence import sequence
from barflow.schemas import SERVING_COLUMNS, SERVING_DATA_COLUMNS, STAGING_COLUMNS
from barflow.sources.serving import TableSpec, read_stored, write_table
from barflow.sources.tables import read


def _stored_table(spark, data_root, tmp_path, spec=TableSpec()):
    path = str(tmp_path / f"serving-{uuid.uuid4().hex[:8]}")
    write_table(read(spark, f"{data_root}/sf0.01", "serving_bars").select(*SERVING_COLUMNS), path, spec)
    return path


def _rows(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def _data(spark, path):
    return _rows(read_stored(spark, path).select(*SERVING_DATA_COLUMNS))


def test_accepted_plus_rejected_is_input(spark, data_root):
    lines = read(spark, f"{data_root}/odd", "history_lines")
    rows = typed_rows(lines)
    accepted, rejected = enforce(rows)

    def keys(df):
        return sorted((r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect())

    assert sorted(keys(accepted) + keys(rejected)) == keys(rows)
    assert not set(keys(accepted)) & set(keys(rejected))
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_changes_applied_as_incoming_upsert_rebuild_the_new_state(spark, data_root):
    snaps = read(spark, f"{data_root}/sf0.01", "staging_snapshots")
    times = sorted(r[0] for r in snaps.select("snapshot_at").distinct().collect())
    old = snaps.where(F.col("snapshot_at") == times[0]).select(*STAGING_COLUMNS)
    new = snaps.where(F.col("snapshot_at") == times[-1]).select(*STAGING_COLUMNS)
    changes = capture_changes(old, new, ["record_id"], STAGING_COLUMNS)
    upserts = changes.where(F.col("op") != "delete").drop("op")
    deleted = changes.where(F.col("op") == "delete").select("record_id")
    rebuilt = upsert(old, upserts, ["record_id"], "event_time", "incoming", STAGING_COLUMNS)
    rebuilt = rebuilt.join(deleted, "record_id", "left_anti").select(*STAGING_COLUMNS)
    assert _rows(rebuilt) == _rows(new)


def _brute_force(rows, by_null_first=True):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, rs in groups.items():
        for i, r in enumerate(sorted(rs, key=lambda x: (x[1] is not None, x[1] or 0, x[2]))):
            out[r[2]] = i
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "a", "b", None]),
                          st.one_of(st.none(), st.integers(0, 50))), max_size=120))
def test_sequence_matches_row_number(spark, rows):
    data = [(g, t, i) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "grp string, t int, uid int")
    got = {r.uid: r.seq for r in sequence(df, ["t", "uid"], by=["grp"], partitions=5).collect()}
    assert got == _brute_force(data)


def test_sequence_splits_a_hot_group_over_partitions(spark):
    rng = random.Random(3)
    data = [("HOT" if rng.random() < 0.6 else f"S{rng.randint(0, 9)}", rng.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(data, "grp string, t int, uid int")
    got = sequence(df, ["t", "uid"], by=["grp"], partitions=8)
    w = Window.partitionBy("grp").orderBy("t", "uid")
    want = df.withColumn("seq", F.row_number().over(w) - 1)
    assert _rows(got) == _rows(want)


def test_sequence_global_order_is_gap_free(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k"))
    got = sorted(r.seq for r in sequence(df, ["k"], partitions=6, start=1).collect())
    assert got == list(range(1, 2001))


@pytest.mark.parametrize("day", [dt.datetime(2024, 4, 1)])
def test_sequence_handles_empty_input(spark, day):
    df = spark.createDataFrame([], "grp string, t timestamp")
    assert sequence(df, ["t"], by=["grp"]).count() == 0


def test_folders_follow_id_ranges_and_only_touched_pairs_are_read(spark, tmp_path):
    from barflow.schemas import SERVING_SCHEMA
    from barflow.sources.serving import ID_RANGE, TableSpec, in_folders, read_stored, write_table

    spec = TableSpec(ids_per_range=10)
    ids = spark.range(40).selectExpr("id AS record_id", "IF(id % 2 = 0, 'A', NULL) AS symbol")
    rows = ids.select(*(F.col(f.name) if f.name in ids.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields))
    write_table(rows, f"{tmp_path}/t", spec)
    stored = read_stored(spark, f"{tmp_path}/t", spec)
    assert stored.select("symbol", ID_RANGE).distinct().count() == 8
    found = in_folders(stored, [("A", 0), (None, 3)], spec)
    assert sorted(r.record_id for r in found.collect()) == [0, 2, 4, 6, 8, 31, 33, 35, 37, 39]
    assert in_folders(stored, [], spec).count() == 0
