"""Subscribing to the change topic.

On a cluster the topic is read from Kafka with ``readStream.format("kafka")``
(the Kafka connector must be on the classpath). The same transport columns
(key, value, topic, partition, offset, timestamp, timestamp_type) can also
be read from a folder of Parquet files that a mirror or an archiver lands,
which is how the streams here are exercised without a broker.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TRANSPORT_SCHEMA
from barflow.sources.tables import path_missing

TRANSPORT_COLUMNS = TRANSPORT_SCHEMA.fieldNames()


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the topic's transport rows, from ``start`` (earliest or latest).

    Offsets per partition are recorded in the query's checkpoint, so a
    restart continues after the last delivered offset of each partition.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return transport_rows(reader.load())


def transport_rows(records: DataFrame) -> DataFrame:
    """The transport columns of the broker source's records, which name the timestamp type in camel case."""
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*TRANSPORT_COLUMNS)


def _start_offsets(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The last offset of each partition when the stream first started.

    Taken once from the rows landed so far and kept beside the checkpoint,
    so a restart keeps the original start instead of skipping rows that
    landed while the stream was stopped. One row per topic partition.
    """
    marker = f"{checkpoint.rstrip('/')}/_start_offsets"
    try:
        return spark.read.parquet(marker)
    except AnalysisException as error:
        if not path_missing(error):
            raise
    from pyspark.sql import functions as F

    try:
        landed = spark.read.schema(TRANSPORT_SCHEMA).parquet(folder)
        start = landed.groupBy("topic", "partition").agg(F.max("offset").alias("_start"))
    except AnalysisException as error:
        if not path_missing(error):
            raise
        start = spark.createDataFrame([], "topic string, partition int, _start bigint")
    start.write.mode("errorifexists").parquet(marker)
    return spark.read.parquet(marker)


def read_landed_topic(
    spark: SparkSession,
    folder: str,
    start: str = "earliest",
    files_per_batch: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """A streaming DataFrame over landed files of transport rows.

    ``earliest`` delivers every row already landed and then new ones;
    ``latest`` delivers only rows past each partition's last offset at the
    first start, like a broker's latest offsets, and needs the query's
    ``checkpoint`` folder to keep that start across restarts. The file
    source records in the checkpoint which files it has delivered.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    reader = spark.readStream.format("parquet").schema(TRANSPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.load(folder).select(*TRANSPORT_COLUMNS)
    if start == "earliest":
        return rows
    if not checkpoint:
        raise ValueError("start='latest' needs the query's checkpoint folder")
    from pyspark.sql import functions as F

    offsets = F.broadcast(_start_offsets(spark, folder, checkpoint))
    joined = rows.join(offsets, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).select(*TRANSPORT_COLUMNS)
