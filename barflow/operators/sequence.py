"""Gap-free numbering of rows in a stated order, per group or overall.

``row_number()`` over ``Window.partitionBy(symbol)`` sends every row of a
symbol to one task, and over an unpartitioned window sends the whole table to
one task. A hot symbol holding a third of all rows would then be sorted by a
single task. :func:`sequence` instead

1. range-partitions the rows on (group, order) -- Spark samples the keys for
   the bounds, so a hot group is split over as many tasks as its size needs
   -- and sorts within each partition;
2. tags each row with its partition and its ordinal inside the partition
   (``monotonically_increasing_id`` holds both) and writes the tagged rows
   once to the shared work folder. Every later step reads that copy, so a
   lost executor or a second branch of the plan can never place a row
   differently;
3. counts rows per (partition, group) -- a table no larger than the number
   of partitions plus the number of groups -- and turns the counts into
   starting offsets with a window over that small table;
4. joins the offsets back, which adaptive execution broadcasts when the
   table is small and shuffles otherwise.

The order must be total (add a unique tie-break), or tied rows get distinct
numbers in an unspecified order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above this many bits.
_ORDINAL_BITS = 33


def _parse(order_by: Sequence[str]) -> list[tuple[str, bool]]:
    """``"col"`` is ascending with NULLs first; ``"-col"`` descending with NULLs last."""
    out = []
    for o in order_by:
        out.append((o[1:], True) if o.startswith("-") else (o, False))
    return out


def sort_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in order]


def sequence(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "seq",
    start: int = 0,
    partitions: int | None = None,
    work_dir: str | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order within each ``by`` group.

    ``order_by`` holds column names, ascending with NULLs first, or
    ``"-name"`` for descending with NULLs last. NULL group values are a group
    of their own. The tagged rows are written under ``work_dir`` (by default
    a fresh folder under the session's checkpoint folder). The input is read
    twice, once by the range sampler and once by the shuffle; when it is the
    result of expensive work, ``materialize`` keeps it cached until the
    tagged copy is written.
    """
    from barflow.session import new_work_dir

    spark = df.sparkSession
    by = list(by)
    key = sort_columns([(b, False) for b in by] + _parse(order_by))
    # Without a stated count adaptive execution may merge small ranges; the
    # tags are taken once, in the write, so merged ranges stay consistent.
    ranged = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    ranged = ranged.sortWithinPartitions(*key)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(*df.columns, mid.alias("_mid")).select(
        *df.columns,
        F.shiftright(F.col("_mid"), _ORDINAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _ORDINAL_BITS) - 1).alias("_ord"),
    )
    folder = work_dir or new_work_dir(spark, "sequence")
    if materialize:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.write.parquet(folder)
    finally:
        if materialize:
            df.unpersist()
    stored = spark.read.parquet(folder)

    counts = stored.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_ord").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_part") if by else Window.orderBy("_part")
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(b).alias(f"_o_{b}") for b in by],
        "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(b).eqNullSafe(F.col(f"_o_{b}")) for b in by]
    joined = stored.join(offsets, cond, "inner")
    seq = (F.col("_before") + F.col("_ord") - F.col("_first") + F.lit(start)).cast("long")
    return joined.select(*df.columns, seq.alias(name))


def position_at(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The row at 0-based position ``n`` in ``order_by`` order, or no row.

    The first column of the order is a timestamp. Rows are counted per day, a running sum over the
    days finds the one that holds the position, and only that day's rows are sorted. The plan is the
    same for every ``n``, and nothing is written.
    """
    day = F.date_trunc("day", order_by[0])
    days = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.col("_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    chosen = days.where((F.col("_before") <= n) & (F.col("_before") + F.col("_n") > n)).drop("_n")
    rows = df.join(F.broadcast(chosen), day.eqNullSafe(F.col("_day")))
    place = F.row_number().over(Window.partitionBy("_day").orderBy(*sort_columns(_parse(order_by))))
    return rows.withColumn("_pos", F.col("_before") + place - 1).where(F.col("_pos") == n).select(*df.columns)
