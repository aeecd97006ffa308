"""Reading the pipeline's stored tables.

Every table is one Parquet dataset under a data folder, named after the
table. Readers select only the columns a job needs, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_snapshot(snapshots: DataFrame, at: str = "snapshot_at") -> DataFrame:
    """The rows of the most recent read of a table that was read several times.

    The newest read time is found by a small aggregate and joined back as a
    broadcast of one row.
    """
    newest = snapshots.agg(F.max(at).alias("_at"))
    return snapshots.join(F.broadcast(newest), F.col(at) == F.col("_at"), "left_semi")


def earliest_snapshot(snapshots: DataFrame, at: str = "snapshot_at") -> DataFrame:
    """The rows of the first read."""
    oldest = snapshots.agg(F.min(at).alias("_at"))
    return snapshots.join(F.broadcast(oldest), F.col(at) == F.col("_at"), "left_semi")


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been stored at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"
