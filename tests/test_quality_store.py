"""The result store: runs are named from their time, re-storing replaces, summaries are kept."""

from __future__ import annotations

import datetime as dt

from barflow.operators.quality import SERVING_CORE
from barflow.plans.quality import checkpoint_run, read_store
from barflow.schemas import SERVING_DATA_SCHEMA

RUN = dt.datetime(2024, 4, 29, 6, 0, 0, tzinfo=dt.timezone.utc)


def _bars(spark, with_null_time: bool):
    # Two invented bars; the second may lack its bar time.
    t = dt.datetime(2024, 4, 1, 14, 0)
    rows = [
        (1.0, t, 1.0, 1.0, 1.0, 1, t, 10, "AAA"),
        (1.0, t, 1.0, 1.0, 1.0, 2, None if with_null_time else t, 10, "AAA"),
    ]
    return spark.createDataFrame(rows, SERVING_DATA_SCHEMA)


def test_run_is_stored_once_and_summarised(spark, tmp_path):
    store = str(tmp_path / "store")
    checkpoint_run(spark, _bars(spark, False), SERVING_CORE, store, RUN)
    stored, summary = checkpoint_run(spark, _bars(spark, True), SERVING_CORE, store, RUN)
    assert read_store(spark, store).count() == 5
    assert {r.run_name for r in stored.collect()} == {"20240429-060000-checkpoint-run"}
    (row,) = summary.collect()
    assert (row.n_rules, row.n_passed, row.n_failed, row.success) == (5, 4, 1, False)


def test_other_runs_of_the_day_are_kept(spark, tmp_path):
    store = str(tmp_path / "store")
    checkpoint_run(spark, _bars(spark, False), SERVING_CORE, store, RUN)
    checkpoint_run(spark, _bars(spark, False), SERVING_CORE, store, RUN + dt.timedelta(hours=1))
    names = sorted({r.run_name for r in read_store(spark, store).collect()})
    assert names == ["20240429-060000-checkpoint-run", "20240429-070000-checkpoint-run"]


def test_extract_refresh_replaces_the_previous_copy(spark, data_root, tmp_path):
    from barflow.schemas import SERVING_COLUMNS
    from barflow.sources.serving import refresh_extract
    from barflow.sources.tables import read

    source = read(spark, f"{data_root}/sf0.01", "serving_bars").select(*SERVING_COLUMNS)
    path = str(tmp_path / "extract")
    first = refresh_extract(source, path)
    second = refresh_extract(source, path)
    assert first == second == {"rows": source.count()}
    assert spark.read.parquet(path).count() == source.count()
