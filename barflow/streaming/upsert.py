"""The upsert stream: change messages into the serving table, micro-batch by micro-batch.

Each micro-batch is handled by one ``foreachBatch`` call that

1. judges every message and appends those that cannot be applied
   (tombstones, malformed JSON, no payload, no integer record id) to a
   quarantine, partitioned by stream and batch id so that a retried batch
   replaces its own rows instead of adding copies;
2. normalises the rest and upserts them into the symbol-partitioned table
   (:func:`barflow.sources.serving.upsert_table`), rewriting only the
   partitions the batch touches, under a commit id recorded per batch id;
3. refreshes the catalog's partition list.

The query runs under a fixed name and checkpoint folder. Offsets are
committed only after the batch function returns, so a stop or crash at any
point replays at most the last batch, and replaying it is harmless: the
versions it carries tie with themselves, so the table ends the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.candles import candles
from barflow.operators.filters import member_of
from barflow.operators.messages import judged_bars
from barflow.schemas import CANDLE_MEASURES, SERVING_DATA_COLUMNS
from barflow.session import running_stream
from barflow.sources.commits import commit_for_batch
from barflow.sources.serving import TableSpec, balanced, folder_value, read_stored, read_table, sync_catalog, upsert_table, with_true_symbols
from barflow.sources.tables import path_missing

# Processing-time trigger of the live candle table.
CANDLE_REFRESH = "30 seconds"


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    stream_id: str,
    batch_id: int,
    commit_id: str,
    table_path: str,
    quarantine_path: str,
    spec: TableSpec = TableSpec(),
    catalog_name: str | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
) -> list[str | None]:
    """Quarantine, normalise and upsert one batch of transport rows; returns the symbols it touched.

    ``before_write`` is called with the usable bars before the table changes.
    """
    judged = judged_bars(batch).persist()
    try:
        (
            judged.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value", F.lit(stream_id).alias("stream_id"), F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("stream_id", "batch_id")
            .parquet(quarantine_path)
        )
        usable = judged.where(F.col("reason").isNull()).select(*SERVING_DATA_COLUMNS, "partition", "offset")
        if before_write is not None:
            before_write(usable)
        touched = upsert_table(spark, usable, table_path, commit_id, spec)
        if catalog_name:
            sync_catalog(spark, catalog_name, table_path, spec, written=touched)
        return sorted({folder[0] for folder in touched}, key=lambda v: (v is None, v or ""))
    finally:
        judged.unpersist()


def start_upsert(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    query_name: str = "serving_upsert",
    spec: TableSpec = TableSpec(),
    catalog_name: str | None = None,
    trigger: dict | None = None,
    after_batch: Callable[[int, list], None] | None = None,
    before_write: Callable[[int, DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the named upsert query over a stream of transport rows.

    ``before_write`` is called with the batch id and the usable bars before they are applied.
    ``after_batch`` is called with the batch id and the touched symbols once
    a batch is applied and before its offsets are committed.
    """
    spark = stream.sparkSession
    commit_id = None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal commit_id
        stream_id = running_stream(spark)
        commit_id = commit_for_batch(spark, f"{table_path}/_commits", stream_id, batch_id, table_path, latest=commit_id)
        before = partial(before_write, batch_id) if before_write else None
        touched = apply_batch(spark, batch, stream_id, batch_id, commit_id, table_path, quarantine_path, spec, catalog_name, before)
        if after_batch is not None:
            after_batch(batch_id, touched)

    writer = (
        stream.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    return writer.start()


def changed_days(spark: SparkSession, bars: DataFrame, table_path: str, spec: TableSpec = TableSpec()) -> DataFrame:
    """(symbol, day) of the bars and of the stored rows they may replace, which can lie on another day."""
    keys = bars.select(*[F.col(k).alias(f"_{k}") for k in spec.keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.keys]
    replaced = read_stored(spark, table_path, spec).join(keys, same, "left_semi")
    return bars.select("symbol", F.to_date("time").alias("day")).union(replaced.select("symbol", F.to_date("time"))).distinct()


def _store_candles(rows: DataFrame, candle_path: str, mode: str) -> None:
    """Write candles in a folder per symbol and day, replacing the whole table (static) or their folders (dynamic)."""
    placed = rows.withColumn("symbol", folder_value(F.col("symbol")))
    balanced(placed, ["symbol", "day"]).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("symbol", "day").parquet(candle_path)


def rebuild_candles(spark: SparkSession, table_path: str, candle_path: str, spec: TableSpec = TableSpec()) -> None:
    """Compute the candles of the whole upserted table."""
    rows = candles(read_table(spark, table_path, spec), ["symbol", "time"])
    _store_candles(rows.withColumn("day", F.to_date("time")), candle_path, "static")


def refresh_candles(
    spark: SparkSession, table_path: str, candle_path: str, days: Sequence[tuple], spec: TableSpec = TableSpec()
) -> None:
    """Recompute the candles of some (symbol, day) pairs from the upserted table and replace just their folders.

    A day that has no bars left is stored as one row without bars, which readers leave out.
    """
    if not days:
        return
    dated = sorted(day for _, day in days if day is not None)
    within = F.col("time").isNull()
    if dated:
        within = within | ((F.col("time") >= F.lit(dated[0])) & (F.col("time") < F.date_add(F.lit(dated[-1]), 1)))
    pairs = spark.createDataFrame(list(days), "_symbol string, _day date")
    near = read_table(spark, table_path, spec).where(member_of("symbol", list({symbol for symbol, _ in days})) & within)
    bars = near.join(pairs, F.col("symbol").eqNullSafe(F.col("_symbol")) & F.to_date("time").eqNullSafe(F.col("_day")), "left_semi")
    fresh = candles(bars, ["symbol", "time"]).withColumn("day", F.to_date("time"))
    emptied = pairs.select(F.col("_symbol").alias("symbol"), F.col("_day").alias("day"), F.lit(0).cast("long").alias("n_rows"))
    _store_candles(fresh.unionByName(emptied, allowMissingColumns=True), candle_path, "dynamic")


def start_live_candles(
    stream: DataFrame,
    table_path: str,
    candle_path: str,
    checkpoint: str,
    quarantine_path: str,
    query_name: str = "serving_live_candles",
    spec: TableSpec = TableSpec(),
    catalog_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch, then recompute candles for the symbols and days it changed.

    The first batch of a checkpoint builds the candles of the whole table.
    Candles are recomputed from the upserted table rather than kept as a
    running aggregate, so a revised bar counts once, with its winning
    version. The days are recorded before the table changes: a batch repeated
    after a failure no longer finds the day that a bar has left.
    """
    spark = stream.sparkSession

    def record(batch_id: int) -> str:
        return f"{candle_path.rstrip('/')}_days/stream_id={running_stream(spark)}/batch={batch_id}"

    def recorded(batch_id: int) -> list[tuple]:
        try:
            return [tuple(r) for r in spark.read.schema("symbol string, day date").parquet(record(batch_id)).distinct().collect()]
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return []

    def before(batch_id: int, bars: DataFrame) -> None:
        if batch_id and not recorded(batch_id):
            changed_days(spark, bars, table_path, spec).write.mode("overwrite").parquet(record(batch_id))

    def after(batch_id: int, touched: list) -> None:
        if batch_id:
            refresh_candles(spark, table_path, candle_path, recorded(batch_id), spec)
        else:
            rebuild_candles(spark, table_path, candle_path, spec)

    return start_upsert(
        stream, table_path, checkpoint, quarantine_path, query_name, spec, catalog_name,
        trigger=trigger or {"processingTime": CANDLE_REFRESH}, after_batch=after, before_write=before,
    )


def read_candles(spark: SparkSession, candle_path: str) -> DataFrame:
    """The live candle table, symbol restored as text from its folders."""
    schema = (
        "time timestamp, n_rows bigint, avg_open double, spread_open_close double, body_end double, "
        "avg_low double, spread_high_low double, wick_end double, direction string, symbol string, day date"
    )
    rows = spark.read.schema(schema).parquet(candle_path).where(F.col("n_rows") > 0)
    return with_true_symbols(rows.select("symbol", "time", *CANDLE_MEASURES))


def quarantine_summary(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Messages that upsert streams diverted, counted per stream, micro-batch and reason."""
    stored = spark.read.schema(
        "partition int, offset bigint, reason string, value binary, stream_id string, batch_id bigint"
    ).parquet(quarantine_path)
    return stored.groupBy("stream_id", "batch_id", "reason").agg(F.count(F.lit(1)).alias("n_messages"))


def commit_report(spark: SparkSession, table_path: str, spec: TableSpec = TableSpec()) -> DataFrame:
    """Per micro-batch commit in the table's commit log: the rows that still carry it and their partitions.

    Rows later rewritten by another commit count under that commit only, as
    the table holds one row per key.
    """
    log = spark.read.text(f"{table_path}/_commits").select(
        F.col("batch").cast("long").alias("batch_id"), F.col("value").alias("commit_id")
    )
    rows = read_table(spark, table_path, spec).groupBy("_commit_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_partition_path").alias("n_partitions")
    )
    joined = log.join(rows, log["commit_id"] == rows["_commit_id"], "left")
    return joined.select(
        "batch_id", "commit_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_partitions", F.lit(0)).alias("n_partitions"),
    )
