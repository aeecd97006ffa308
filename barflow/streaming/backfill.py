"""Backfilling the staging table from stored history files as a stream.

The file source hands over at most a set number of files per micro-batch
and records delivered files in the checkpoint, so a restart reads only
files not yet ingested. Each micro-batch parses and checks its lines,
quarantines rejected lines with their reasons, and appends accepted rows
with ids after the greatest id stored so far and the batch's ingest time.
Both outputs are partitioned by stream and batch id and written with dynamic
partition overwrite: a retried batch replaces its own rows, and a backfill
with a new checkpoint adds to what earlier ones stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.history import constraint_reasons, staging_rows, typed_rows
from barflow.schemas import STAGING_COLUMNS
from barflow.session import running_stream
from barflow.sources.tables import path_missing


def _write_batch_partition(df: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
    (
        df.withColumns({"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream_id", "batch_id")
        .parquet(path)
    )


def greatest_id(spark: SparkSession, staging_path: str, batches: Column) -> int:
    """The greatest id stored by ``batches``, a condition on stream_id and batch_id; 0 when there is none."""
    try:
        stored = spark.read.schema("record_id long, stream_id string, batch_id long").parquet(staging_path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return 0
    return stored.where(batches).agg(F.max("record_id")).first()[0] or 0


def ingest_lines(
    spark: SparkSession, lines: DataFrame, stream_id: str, batch_id: int, staging_path: str, quarantine_path: str,
    after: int | None = None, ingest_time: dt.datetime | None = None,
) -> int:
    """Parse, check, quarantine and append one batch of history lines; returns the greatest id given so far.

    Ids continue after ``after``, the greatest id so far, where the caller
    knows it; else the ids stored by all other batches are asked.
    """
    this_batch = (F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id)
    judged = typed_rows(lines).withColumn("reasons", constraint_reasons()).persist()
    try:
        _write_batch_partition(judged.where(F.size("reasons") > 0), quarantine_path, stream_id, batch_id)
        when = (ingest_time or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
        if after is None:
            after = greatest_id(spark, staging_path, ~this_batch)
        accepted = judged.where(F.size("reasons") == 0).drop("reasons")
        _write_batch_partition(staging_rows(accepted, when, after), staging_path, stream_id, batch_id)
        return max(after, greatest_id(spark, staging_path, this_batch))
    finally:
        judged.unpersist()


def start_backfill(
    lines: DataFrame,
    staging_path: str,
    quarantine_path: str,
    checkpoint: str,
    query_name: str = "history_backfill",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the backfill over a stream of history lines (see :func:`barflow.sources.history.stream_lines`)."""
    spark = lines.sparkSession
    greatest = None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal greatest
        greatest = ingest_lines(spark, batch, running_stream(spark), batch_id, staging_path, quarantine_path, greatest)

    writer = lines.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The backfilled staging rows."""
    return spark.read.parquet(staging_path).select(*STAGING_COLUMNS)
