"""Appending to and reading from the relational staging table over JDBC.

The staging table's DDL (record_id primary key; time and the five numbers
NOT NULL; symbol at most 40 characters; event_time defaulting to the insert
time) belongs to the database. Spark appends into the existing table and
never creates it, so the database keeps enforcing those rules; doubles are
written as DOUBLE columns, not single precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import STAGING_COLUMNS


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to an existing table through a JDBC connection."""
    (
        df.select(*[c for c in STAGING_COLUMNS if c in df.columns])
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table through a JDBC connection, in parallel ranges of ``partition_column`` when given."""
    if partition_column and partitions and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
