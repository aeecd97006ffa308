"""A board of current prices, kept while trades stream in.

Trades are first reduced to distinct ones and then summarised per symbol and day,
both in the stream's own state, so that a copy counts once and a late trade counts
on its day, in whichever micro-batch they arrive. State is kept for good, as there
is no limit to lateness: about one trade id for each trade. On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk.

The board needs two days per symbol: the latest with trades and the one before it.
Each micro-batch brings the full totals of the days it changed, so merging them
into the stored days gives the same result when a batch is repeated after a
failure. The days are stored twice in turn: a batch reads the copy of the batch
before it and replaces the other one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.prices import time_then_id
from barflow.sources.tables import path_missing

BOARD_REFRESH = "30 seconds"

DAYS = "symbol string, day date, last_time timestamp, last_price double, high double, low double, volume bigint, batch_id bigint"


def day_totals(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day of distinct trades: the last trade, the price range and the volume."""
    latest = time_then_id("trade_time", "trade_id")
    return trades.dropDuplicates(["symbol", "trade_id"]).groupBy("symbol", F.to_date("trade_time").alias("day")).agg(
        F.max("trade_time").alias("last_time"),
        F.max_by("price", latest).alias("last_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
    )


def _latest_two(days: DataFrame) -> DataFrame:
    """The newest totals of each symbol's two latest days, with the place of the day as ``n``."""
    columns = [F.col(c) for c in ("last_time", "last_price", "high", "low", "volume", "batch_id")]
    newest = days.groupBy("symbol", "day").agg(F.max_by(F.struct(*columns), "batch_id").alias("d")).select("symbol", "day", "d.*")
    return newest.withColumn("n", F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("day")))).where("n <= 2")


def _days_path(board_path: str, batch_id: int) -> str:
    return f"{board_path}/days-{batch_id % 2}"


def _stored_days(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(DAYS).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], DAYS)


def start_price_board(trades: DataFrame, board_path: str, checkpoint: str, query_name: str = "price_board", trigger: dict | None = None) -> StreamingQuery:
    """Keep the board at ``board_path`` current from a stream of trades.

    A board belongs to one checkpoint: a new checkpoint knows no earlier trades and needs a new path.
    """
    spark = trades.sparkSession

    def merge(changed: DataFrame, batch_id: int) -> None:
        days = changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if batch_id:
            days = days.unionByName(_stored_days(spark, _days_path(board_path, batch_id - 1)))
        _latest_two(days).drop("n").write.mode("overwrite").parquet(_days_path(board_path, batch_id))

    writer = day_totals(trades).writeStream.queryName(query_name).outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(merge).trigger(**(trigger or {"processingTime": BOARD_REFRESH})).start()


def read_price_board(spark: SparkSession, board_path: str) -> DataFrame:
    """One row per symbol: its last trade, that day's range and volume, and the change since the close of the day before."""
    copies = [_stored_days(spark, _days_path(board_path, k)) for k in range(2)]
    newest = [copy.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] for copy in copies]
    days = _latest_two(copies[newest.index(max(newest))])
    board = days.groupBy("symbol").agg(
        *[F.max(F.when(F.col("n") == 1, F.col(c))).alias(name) for c, name in [
            ("day", "day"), ("last_time", "last_time"), ("last_price", "last_price"), ("high", "day_high"), ("low", "day_low"), ("volume", "day_volume")]],
        F.max(F.when(F.col("n") == 2, F.col("last_price"))).alias("prev_close"),
    )
    change = F.col("last_price") - F.col("prev_close")
    percent = F.try_divide(100 * change, F.col("prev_close"))
    return board.select("symbol", "day", "last_time", "last_price", "prev_close", change.alias("change"), percent.alias("change_pct"), "day_high", "day_low", "day_volume")
