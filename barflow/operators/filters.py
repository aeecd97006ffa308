"""Row filters of the charts and of history slices.

Member lists are matched exactly: case and spaces count. SQL's ``IN`` never
matches NULL and ``NOT IN`` with a NULL member matches nothing, so a NULL
member is handled on its own with ``IS NULL``. Filters on ``symbol`` prune
partitions when the table is stored partitioned by symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _split(members: Sequence[str | None]) -> tuple[list[str], bool]:
    values = [m for m in members if m is not None]
    return values, len(values) != len(members)


def member_of(col: str, members: Sequence[str | None]) -> Column:
    """True where ``col`` is one of ``members``; NULL matches only a NULL member.

    Written without ``coalesce`` so that the predicate still reaches the scan
    as a pushed or partition filter.
    """
    values, with_null = _split(members)
    c = F.col(col)
    if values and with_null:
        return c.isin(values) | c.isNull()
    if values:
        return c.isin(values)
    return c.isNull() if with_null else F.lit(False)


def not_member_of(col: str, members: Sequence[str | None]) -> Column:
    """True where ``col`` is none of ``members``; NULL stays unless a member is NULL."""
    values, with_null = _split(members)
    c = F.col(col)
    if values and with_null:
        return c.isNotNull() & ~c.isin(values)
    if values:
        return c.isNull() | ~c.isin(values)
    return c.isNotNull() if with_null else F.lit(True)


def include(df: DataFrame, col: str, members: Sequence[str | None]) -> DataFrame:
    """Keep rows whose ``col`` is a member."""
    return df.where(member_of(col, members))


def exclude(df: DataFrame, col: str, members: Sequence[str | None]) -> DataFrame:
    """Drop rows whose ``col`` is a member; other values, NULL included unless listed, stay."""
    return df.where(not_member_of(col, members))


def history_slice(
    df: DataFrame, symbol: str, start: datetime | str, end: datetime | str, time_col: str = "time"
) -> DataFrame:
    """One symbol's bars with ``start <= time < end``; NULLs never match."""
    t = F.col(time_col)
    return df.where(
        (F.col("symbol") == F.lit(symbol))
        & (t >= F.lit(start).cast("timestamp"))
        & (t < F.lit(end).cast("timestamp"))
    )


def members(df: DataFrame, col: str, without: Sequence[str | None] = ()) -> DataFrame:
    """The distinct values of ``col`` (NULL is one) except those named in ``without``."""
    return exclude(df.select(col).distinct(), col, without)
