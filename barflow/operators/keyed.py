"""Keyed changes: latest version per key, upsert, change capture, lineage.

The serving table is keyed by (symbol, record_id); a NULL symbol is a key
value like any other, so every key comparison here is NULL-safe. Versions of
a key are ordered by ``event_time`` (NULL lowest) and then by the message's
position (partition, offset), which makes the order total even when
``event_time`` ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.schemas import NULL_PARTITION

DEFAULT_KEYS = ("symbol", "record_id")
DEFAULT_ORDER = ("event_time", "partition", "offset")


def _null_low(c: Column) -> Column:
    """A sortable struct where NULL ranks below every value."""
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


def version_rank(order_by: Sequence[str | Column]) -> Column:
    """A struct that orders versions: greater is newer."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[_null_low(c).alias(f"k{i}") for i, c in enumerate(cols)])


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, order_by: Sequence[str | Column] = DEFAULT_ORDER
) -> DataFrame:
    """Keep the newest version of each key.

    ``max_by`` over the ranking struct is a partial aggregate: each task
    keeps its newest version per key before the shuffle, so redelivered
    copies and old replays never cross the network. The keys come back as
    the grouping columns, so a later filter on a key is pushed below the
    aggregate and reaches the scan.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(row, version_rank(order_by)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in df.columns])


def _side(df: DataFrame, columns: Sequence[str], tag: str) -> DataFrame:
    """Columns renamed with a side prefix, plus a marker that the side had the key.

    Renaming keeps joins of two DataFrames read from the same table
    unambiguous.
    """
    return df.select(*[F.col(c).alias(f"{tag}{c}") for c in columns], F.lit(True).alias(f"{tag}_present"))


def _same_keys(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}"))
        cond = c if cond is None else cond & c
    return cond


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    order_by: str = "event_time",
    policy: str = "newest",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by key; whole rows are replaced.

    ``batch`` must hold at most one row per key (see :func:`latest_per_key`).
    Under ``newest`` a batch row wins a key match when its ``order_by`` value
    is greater or equal (NULL lowest, two NULLs equal); under ``incoming`` it
    always wins. Keys only in the target stay; nothing is deleted. The result
    carries ``_from_batch``, true where the batch row won, and ``_matched``,
    true where the key was already in the target.
    """
    if policy not in ("newest", "incoming"):
        raise ValueError(f"unknown policy {policy!r}")
    columns = list(columns or target.columns)
    joined = _side(target, columns, "t_").join(_side(batch, columns, "b_"), _same_keys(keys, "t_", "b_"), "full_outer")
    has_t, has_b = F.col("t__present").isNotNull(), F.col("b__present").isNotNull()
    if policy == "incoming":
        batch_wins = has_b
    else:
        te, be = F.col(f"t_{order_by}"), F.col(f"b_{order_by}")
        batch_wins = has_b & (~has_t | te.isNull() | (be.isNotNull() & (be >= te)))
    out = [F.when(batch_wins, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in columns]
    return joined.select(*out, batch_wins.alias("_from_batch"), has_t.alias("_matched"))


def capture_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Inserts, updates and deletes between two states of a keyed table.

    One row per key whose rows differ, with ``op`` first. Inserts and updates
    carry the new values, deletes the old ones. Values compare NULL-safely
    and exactly.
    """
    columns = list(columns or new.columns)
    joined = _side(old, columns, "o_").join(_side(new, columns, "n_"), _same_keys(keys, "o_", "n_"), "full_outer")
    has_o, has_n = F.col("o__present").isNotNull(), F.col("n__present").isNotNull()
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    op = F.when(~has_o, F.lit("insert")).when(~has_n, F.lit("delete")).when(~same, F.lit("update"))
    vals = [F.when(has_n, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in columns]
    return joined.select(op.alias("op"), *vals).where(F.col("op").isNotNull())


def disagreements(copy: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key on which a copy disagrees with its source, with the ``issue`` and the ``differing`` columns.

    A key is ``missing`` if only the source has it, an ``orphan`` if only the copy does, and otherwise
    ``different``. Keys and values compare NULL-safely.
    """
    columns = sorted(set(copy.columns) & set(source.columns))
    joined = _side(copy, columns, "c_").join(_side(source, columns, "s_"), _same_keys(keys, "c_", "s_"), "full_outer")
    in_copy, in_source = F.col("c__present").isNotNull(), F.col("s__present").isNotNull()
    differs = [F.when(~F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in columns if c not in keys]
    differing = F.when(in_copy & in_source, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    issue = F.when(~in_copy, "missing").when(~in_source, "orphan").when(F.size("differing") > 0, "different")
    key = [F.when(in_copy, F.col(f"c_{k}")).otherwise(F.col(f"s_{k}")).alias(k) for k in keys]
    return joined.withColumn("differing", differing).select(*key, issue.alias("issue"), "differing").where(F.col("issue").isNotNull())


def version_periods(
    versions: DataFrame, keys: Sequence[str], values: Sequence[str], arrival: Sequence[str], version: str = "event_time", since: str = "valid_from"
) -> DataFrame:
    """The versions of each key that took effect, numbered from 1, with the period each was in effect.

    Versions arrive in ``arrival`` order (NULL first). The first one of a key takes effect; a later one
    does if its ``version`` column is not below the current version's (NULL lowest) and any of ``values``
    differs from it. A period runs from the row's ``since`` to the next one's, as ``valid_to``.

    No step needs the state of an earlier one: the current version always carries the greatest value of
    ``version`` so far, and a row that is new enough either takes effect or equals the current version,
    so it can stand for it. Both tests are thus windows, which read a key's rows as a stream.
    """
    per_key = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in arrival])
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    values_now = F.struct(*values)
    aged = versions.select("*", F.max(version).over(before).alias("_newest"), F.row_number().over(per_key).alias("_n"))
    fresh = aged.where((F.col("_n") == 1) | F.col("_newest").isNull() | (F.col(version) >= F.col("_newest")))
    last = fresh.select("*", F.lag(values_now).over(per_key).alias("_last"))
    effective = last.where((F.col("_n") == 1) | ~values_now.eqNullSafe(F.col("_last")))
    return effective.select(
        *versions.columns, F.row_number().over(per_key).cast("long").alias("version"), F.lead(since).over(per_key).alias("valid_to")
    )


def partition_path(symbol: Column | str = "symbol", name: str = "symbol") -> Column:
    """The Hive-style folder of a row: ``symbol=<value>`` or the NULL folder."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(F.lit(f"{name}="), F.coalesce(c, F.lit(NULL_PARTITION)))


def with_lineage(df: DataFrame, commit_id: str, key: str = "record_id", partition_by: str = "symbol") -> DataFrame:
    """Stamp rows written by commit ``commit_id`` with their lineage.

    The sequence number is ``<commit>_<task>_<n>``, unique within the commit
    without any global ordering. ``_file_name`` is left NULL: the storage
    layer fills it with the name of the file that holds the row.
    """
    seq = F.concat_ws(
        "_", F.lit(commit_id), F.spark_partition_id().cast("string"),
        F.monotonically_increasing_id().cast("string"),
    )
    return df.select(
        F.lit(commit_id).alias("_commit_id"),
        seq.alias("_commit_seqno"),
        F.col(key).cast("string").alias("_record_key"),
        partition_path(partition_by, partition_by).alias("_partition_path"),
        F.lit(None).cast("string").alias("_file_name"),
        *[c for c in df.columns if not c.startswith("_")],
    )
