"""History CSV lines to feed rows, typed staging rows and record ids.

Input is a DataFrame of (file_name, line_no, line): the lines of the history
files, however they were read (see :mod:`barflow.sources.history`). Each
file is one symbol's feed; the symbol is the file name up to the first
underscore. Bars are stored newest first, so a feed serves them from the
bottom line up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.lines import clean_line, is_data_line, line_fields, parse_number, parse_time, symbol_of_file
from barflow.operators.sequence import sequence
from barflow.schemas import HISTORY_FIELDS, STAGING_COLUMNS

NUMERIC_FIELDS = HISTORY_FIELDS[1:]
MAX_SYMBOL_LENGTH = 40


def data_lines(lines: DataFrame) -> DataFrame:
    """The bar lines, split into six text fields, with file_name and line_no.

    A leading byte-order mark and a trailing carriage return are removed;
    blank lines and header lines are dropped. Values stay untrimmed text;
    missing fields are NULL and extra ones are dropped.
    """
    cleaned = clean_line("line")
    return (
        lines.select("file_name", "line_no", cleaned.alias("_line"))
        .where(is_data_line(F.col("_line")))
        .select("file_name", "line_no", *line_fields(F.col("_line")))
    )


def tag_symbol(df: DataFrame, symbol: Column | str) -> DataFrame:
    """Set ``symbol`` for every row, replacing any value it had."""
    value = F.lit(symbol) if isinstance(symbol, str) else symbol
    return df.withColumn("symbol", value)


def feed_rows(lines: DataFrame) -> DataFrame:
    """Every feed's text rows tagged with its symbol, all feeds in one table.

    This is the union of the per-file feeds by column name, duplicates kept.
    """
    rows = tag_symbol(data_lines(lines), symbol_of_file("file_name"))
    return rows.select("file_name", "line_no", "symbol", *HISTORY_FIELDS)


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Tag each named feed with its symbol and combine them, keeping duplicates."""
    out = None
    for symbol, df in feeds.items():
        tagged = tag_symbol(df, symbol)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds given")
    return out


def typed_rows(lines: DataFrame) -> DataFrame:
    """Feed fields trimmed and typed: time as UTC, numbers as doubles.

    Unparsable values become NULL and nothing raises; no row is dropped.
    """
    rows = feed_rows(lines)
    return rows.select(
        "file_name", "line_no", "symbol",
        parse_time(F.col("time")).alias("time"),
        *[parse_number(F.col(c)).alias(c) for c in NUMERIC_FIELDS],
    )


def constraint_reasons(max_symbol_length: int = MAX_SYMBOL_LENGTH, required: Sequence[str] = HISTORY_FIELDS) -> Column:
    """The sorted names of the staging rules a row breaks."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    checks.append(F.when(F.length("symbol") > max_symbol_length, F.lit("max_length:symbol")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def enforce(rows: DataFrame, max_symbol_length: int = MAX_SYMBOL_LENGTH, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into (accepted, rejected); rejected rows carry ``reasons``.

    Both come from one projection, so accepted plus rejected is the input and
    no row is in both. With a primary ``key``, rows without one and all rows
    that share one are rejected, as nothing says which of them is right.
    """
    required = HISTORY_FIELDS if key is None else [key, *HISTORY_FIELDS]
    judged = rows.withColumn("reasons", constraint_reasons(max_symbol_length, required))
    if key is not None:
        repeated = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
        judged = judged.join(repeated, F.col(key) == F.col("_key"), "left")
        judged = judged.withColumn("reasons", F.when(F.col("_key").isNotNull(), F.array_sort(F.array_append("reasons", F.lit(f"unique:{key}")))).otherwise(F.col("reasons"))).drop("_key")
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    rejected = judged.where(F.size("reasons") > 0)
    return accepted, rejected


# The order new staging rows take their ids in: time, symbol, file, bottom line first.
INGEST_ORDER = ["time", "symbol", "file_name", "-line_no"]


def assign_ids(rows: DataFrame, after: int | Column = 0, name: str = "record_id", materialize: bool = False) -> DataFrame:
    """Ids ``after+1, after+2, ...`` without gaps, in ``INGEST_ORDER``."""
    numbered = sequence(rows, INGEST_ORDER, name=name, start=1, materialize=materialize)
    if isinstance(after, int):
        return numbered.withColumn(name, F.col(name) + F.lit(after))
    return numbered.withColumn(name, F.col(name) + after)


def staging_rows(
    accepted: DataFrame, ingest_time: dt.datetime | str | Column, after: int | Column = 0, materialize: bool = False
) -> DataFrame:
    """Accepted typed rows as staging rows with fresh ids and the ingest time."""
    when = ingest_time if isinstance(ingest_time, Column) else F.lit(ingest_time).cast("timestamp")
    with_ids = assign_ids(accepted, after, materialize=materialize)
    return with_ids.select(*[c for c in STAGING_COLUMNS if c != "event_time"], when.alias("event_time"))


def feed_replay(lines: DataFrame) -> DataFrame:
    """Each file served as a feed: oldest bar first, numbered from 0, as JSON records."""
    rows = feed_rows(lines)
    numbered = sequence(rows, ["-line_no"], by=["file_name"], name="seq")
    record = F.to_json(
        F.struct(*[F.col(c) for c in HISTORY_FIELDS], F.col("symbol")), {"ignoreNullFields": "false"}
    )
    return numbered.select("file_name", "seq", "symbol", *HISTORY_FIELDS, record.alias("record"))


__all__ = [
    "data_lines", "tag_symbol", "feed_rows", "union_feeds", "typed_rows", "constraint_reasons",
    "enforce", "INGEST_ORDER", "assign_ids", "staging_rows", "feed_replay",
]
