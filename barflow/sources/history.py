"""Reading history CSV files.

A history file holds one symbol's bars for one month, newest first. Two
readers are offered:

* :func:`read_lines` keeps every line with its file and 1-based line
  number, which the feed order (bottom line first) and the ingest ids need.
  It reads each file whole, which suits files of bounded size such as a
  month of one-minute bars.
* :func:`read_csv` is the plain CSV scan: header-named columns, every value
  kept as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barflow.operators.history import data_lines
from barflow.schemas import HISTORY_FIELDS


def lines_of_files(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from rows of (file_name, whole file text).

    A final newline yields one empty last line, which the bar parser treats
    as blank.
    """
    parts = F.split(F.col("value"), "\n", -1)
    exploded = files.select("file_name", F.posexplode(parts).alias("_pos", "line"))
    return exploded.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV files under ``path`` with file name and line number."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )
    return lines_of_files(files)


def stream_lines(reader: DataStreamReader, path: str, files_per_batch: int = 1) -> DataFrame:
    """The lines of history files as they arrive, at most ``files_per_batch`` files per micro-batch."""
    files = (
        reader.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(path)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )
    return lines_of_files(files)


def stream_line_table(reader: DataStreamReader, path: str, files_per_batch: int = 1) -> DataFrame:
    """History lines stored as Parquet rows of file_name, line_no and line, as they arrive.

    Suits history files of any size, since no file is held as one value.
    """
    return reader.schema("file_name string, line_no long, line string").option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The bar lines of CSV files as text columns named by the header, with their file's name.

    Lines are split as they are everywhere else, since Spark's CSV reader cannot tell an empty field
    from a missing one. The files quote no values.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    return data_lines(lines).select(*HISTORY_FIELDS, "file_name")
