"""One run from raw history files to the candles that the charts draw.

Every stage stores its output under one work folder, and the next stage reads
what was stored. After a failure, everything up to the last complete stage is
there to be looked at, and no stage is computed twice.

========== ==========================================================
judged     typed lines; rejected ones with their reasons
staging    accepted rows with record ids and an ingest time
topic      one JSON change message per staging row
serving    the table in one folder per symbol, registered by name
validation the results of the five rules, and their summary
candles    one candle per symbol and bar time
========== ==========================================================
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.candles import candles
from barflow.operators.history import staging_rows, typed_rows
from barflow.operators.messages import normalize
from barflow.operators.quality import SERVING_CORE
from barflow.operators.staging import change_messages
from barflow.plans.history import _TYPED_CTE, INGEST_TIME, store_judged
from barflow.plans.quality import checkpoint_run
from barflow.plans.staging import STAGING_TOPIC
from barflow.schemas import SERVING_SCHEMA
from barflow.session import new_work_dir, unique_name, use_utc
from barflow.sources.commits import next_commit_id
from barflow.sources.serving import TableSpec, read_named, sync_catalog, upsert_table, write_table
from barflow.sources.tables import read


@dataclass
class FullRun:
    """Where a run stored its stages, and the name its serving table is registered under."""

    work: str
    table_name: str


def run_all_stages(spark: SparkSession, lines: DataFrame, work: str, ingest_time: dt.datetime = INGEST_TIME) -> FullRun:
    """Carry history lines through every stage; all stores start empty."""
    accepted, _ = store_judged(typed_rows(lines), f"{work}/judged")
    staging_rows(accepted, ingest_time).write.parquet(f"{work}/staging")

    inserts = spark.read.parquet(f"{work}/staging").withColumn("op", F.lit("insert"))
    change_messages(inserts, STAGING_TOPIC).write.parquet(f"{work}/topic")

    path, spec, name = f"{work}/serving", TableSpec(), unique_name("serving")
    write_table(spark.createDataFrame([], SERVING_SCHEMA), path, spec)
    bars = normalize(spark.read.parquet(f"{work}/topic")).where(F.col("record_id").isNotNull())
    upsert_table(spark, bars, path, next_commit_id(None), spec)
    sync_catalog(spark, name, path, spec)

    checkpoint_run(spark, read_named(spark, name, spec), SERVING_CORE, f"{work}/validation", ingest_time)
    candles(read_named(spark, name, spec), ["symbol", "time"]).write.parquet(f"{work}/candles")
    return FullRun(work, name)


def history_to_chart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candles of all history files, carried through every store on the way."""
    use_utc(spark)
    lines = read(spark, data_dir, "history_lines").select("file_name", "line_no", "line")
    run = run_all_stages(spark, lines, new_work_dir(spark, "full-run"))
    return spark.read.parquet(f"{run.work}/candles")


_SPREAD = "CAST(sum(CAST({a} AS DECIMAL(20,4))) - sum(CAST({b} AS DECIMAL(20,4))) AS DOUBLE)"
_MEAN = "CAST(sum(CAST({a} AS DECIMAL(20,4))) AS DOUBLE) / count({a})"

HISTORY_TO_CHART_RUN_SQL = _TYPED_CTE + f"""
, b AS (
  SELECT symbol, time, round(open, 4) AS open, round(high, 4) AS high, round(low, 4) AS low, round(close, 4) AS close FROM judged WHERE len(reasons) = 0
), candle AS (
  SELECT symbol, time, count(*) AS n_rows, {_MEAN.format(a="open")} AS avg_open, {_SPREAD.format(a="close", b="open")} AS spread_open_close,
         {_MEAN.format(a="low")} AS avg_low, {_SPREAD.format(a="high", b="low")} AS spread_high_low
  FROM b GROUP BY symbol, time
)
SELECT symbol, time, n_rows, avg_open, spread_open_close, avg_open + spread_open_close AS body_end, avg_low, spread_high_low,
       avg_low + spread_high_low AS wick_end,
       CASE sign(spread_open_close) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
FROM candle
"""
