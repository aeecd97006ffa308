"""The serving table on plain Parquet: partitioned writes, upserts, catalog.

The table lives in one folder per symbol (``symbol=<value>``, NULL in the
default folder, an empty symbol in one named for it) and is keyed by (symbol, record_id). Inside each symbol
folder, rows are kept by ranges of record_id of a fixed width
(``id_range=<n>``). A key never changes its symbol or its record id, so it
never moves between folders, and an upsert reads and rewrites only the
(symbol, range) folders its batch touches -- a small share even of a symbol
that holds a third of the table. Ids grow with time, so new bars touch only
the newest ranges, and a growing table gains folders instead of larger ones.
Every other folder keeps its files.

There is no MERGE INTO on plain Parquet, so the table supports one writer at
a time, and a crash mid-commit can leave a folder half replaced; where a
transactional table format is available, use its MERGE instead.

Rows written by an upsert store ``_file_name`` as NULL; :func:`read_table`
fills it with the name of the file that holds the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.filters import member_of
from barflow.operators.keyed import DEFAULT_KEYS, latest_per_key, upsert, with_lineage
from barflow.schemas import EMPTY_PARTITION, SERVING_COLUMNS, SERVING_DATA_COLUMNS, SERVING_SCHEMA

ID_RANGE = "id_range"


@dataclass(frozen=True)
class TableSpec:
    """How a keyed table is laid out and how versions compete."""

    keys: tuple[str, ...] = DEFAULT_KEYS
    partition_by: str = "symbol"
    order_by: str = "event_time"
    policy: str = "newest"
    ids_per_range: int = 10_000_000
    range_key: str = "record_id"

    def folders(self) -> list[str]:
        return [self.partition_by, ID_RANGE]


def stored_schema(spec: TableSpec = TableSpec()) -> T.StructType:
    """The stored columns: the serving columns plus the id range."""
    return T.StructType([*SERVING_SCHEMA.fields, T.StructField(ID_RANGE, T.LongType())])


def with_range(df: DataFrame, spec: TableSpec = TableSpec()) -> DataFrame:
    """Add the range that each row's record id falls in; rows without an id share range 0."""
    return df.withColumn(ID_RANGE, F.coalesce(F.floor(F.col(spec.range_key) / spec.ids_per_range), F.lit(0)).cast("long"))


def folder_value(symbol: Column) -> Column:
    """The folder value that a symbol is stored under."""
    return F.when(symbol == "", EMPTY_PARTITION).otherwise(symbol)


def with_true_symbols(rows: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows read from folders, with the empty symbol in place of its folder value.

    Its folder is read on its own, so that a filter on symbols reaches the other ones as it is.
    """
    empty = F.col(column).eqNullSafe(EMPTY_PARTITION)
    return rows.where(~empty).unionByName(rows.where(empty).withColumn(column, F.lit("")))


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows arranged for a partitioned write: few files per folder, hot folders split.

    The rebalance hint lets adaptive execution merge small partitions and
    split a skewed one into files of the advisory size, so a hot symbol is
    written by many tasks and a quiet one by one.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, spec: TableSpec = TableSpec(), mode: str = "errorifexists") -> None:
    """Write serving rows in their folders (symbol, then id range)."""
    rows = with_range(df, spec).withColumn(spec.partition_by, folder_value(F.col(spec.partition_by)))
    balanced(rows, spec.folders()).write.mode(mode).partitionBy(*spec.folders()).parquet(path)


def replace_folders(rows: DataFrame, path: str, spec: TableSpec = TableSpec()) -> None:
    """Write stored rows in place of the folders they belong to; all other folders keep their files."""
    placed = rows.withColumn(spec.partition_by, folder_value(F.col(spec.partition_by)))
    writer = balanced(placed, spec.folders()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*spec.folders()).parquet(path)


def read_stored(spark: SparkSession, path: str, spec: TableSpec = TableSpec()) -> DataFrame:
    """The table's rows exactly as stored, with its explicit schema.

    The explicit schema keeps partition values as text: ``0700`` stays
    ``0700`` and the default folder reads back as NULL.
    """
    return with_true_symbols(spark.read.schema(stored_schema(spec)).parquet(path), spec.partition_by)


def read_named(spark: SparkSession, name: str, spec: TableSpec = TableSpec()) -> DataFrame:
    """The serving columns of the table registered under ``name``."""
    return with_true_symbols(spark.table(name).select(*SERVING_COLUMNS), spec.partition_by)


def read_table(spark: SparkSession, path: str, spec: TableSpec = TableSpec()) -> DataFrame:
    """The table as users see it: the 14 serving columns, ``_file_name`` filled in."""
    stored = spark.read.schema(stored_schema(spec)).parquet(path)
    rows = stored.select(
        *[
            F.coalesce(F.col("_file_name"), F.col("_metadata.file_name")).alias("_file_name")
            if c == "_file_name" else F.col(c)
            for c in SERVING_COLUMNS
        ]
    )
    return with_true_symbols(rows, spec.partition_by)


# Folders this process has already recorded in the catalog, per table.
_RECORDED: dict[str, set] = {}


def sync_catalog(
    spark: SparkSession, name: str, path: str, spec: TableSpec = TableSpec(), written: Sequence | None = None
) -> None:
    """Register the table under ``name`` and record all its partitions.

    Both timestamp columns are typed as timestamps by the explicit schema.
    The partition list is recovered from the folders unless every folder in
    ``written`` is one this process has already recorded; then only the
    cached file listing is refreshed.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(spec).fields)
    folders = ", ".join(f"`{c}`" for c in spec.folders())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({folders}) LOCATION '{path}'"
    )
    known = _RECORDED.get(name)
    if known is None or written is None or not set(written) <= known:
        spark.catalog.recoverPartitions(name)
        if written is not None:
            _RECORDED[name] = (known or set()) | set(written)
    spark.catalog.refreshTable(name)


def touched_folders(batch: DataFrame, spec: TableSpec = TableSpec()) -> list[tuple]:
    """The distinct folders (symbol, id range) a batch writes to.

    The list is bounded by the number of folders of the table, not by the
    number of rows, so it is safe to bring to the driver.
    """
    return [tuple(r) for r in batch.select(*spec.folders()).distinct().collect()]


def in_folders(rows: DataFrame, touched: Sequence[tuple], spec: TableSpec = TableSpec()) -> DataFrame:
    """The stored rows in the ``touched`` folders.

    Two short lists, of symbols and of ranges, prune the scan. Where they also
    name folders that share only one of the two, a semi-join on the pairs
    leaves those out.
    """
    ranges = sorted({id_range for _, id_range in touched})
    symbols = list({symbol for symbol, _ in touched})
    near = rows.where(member_of(spec.partition_by, symbols) & F.col(ID_RANGE).isin(ranges))
    if len(set(touched)) == len(symbols) * len(ranges):
        return near
    pairs = rows.sparkSession.createDataFrame(list(touched), "touched_symbol string, touched_range long")
    return near.join(pairs, near[spec.partition_by].eqNullSafe(pairs["touched_symbol"]) & (near[ID_RANGE] == pairs["touched_range"]), "left_semi")


def upsert_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    commit_id: str,
    spec: TableSpec = TableSpec(),
    version_order: Sequence[str] = ("event_time", "partition", "offset"),
) -> list[tuple]:
    """Apply a batch of bar versions to the stored table under commit ``commit_id``.

    ``batch`` holds the nine data columns and, optionally, columns that order
    versions within the batch (by default the message partition and offset).
    The newest version per key within the batch competes with the stored
    row by ``spec.policy``; a tie goes to the batch. Only the folders the
    batch touches are read and rewritten. Returns those folders as tuples
    (symbol, id range).
    """
    order = [c for c in version_order if c in batch.columns]
    newest = latest_per_key(batch.select(*SERVING_DATA_COLUMNS, *[c for c in order if c not in SERVING_DATA_COLUMNS]),
                            spec.keys, order)
    newest = with_range(newest.select(*SERVING_DATA_COLUMNS), spec).persist()
    try:
        touched = touched_folders(newest, spec)
        if not touched:
            return []
        stored = in_folders(read_stored(spark, path, spec), touched, spec)
        incoming = with_lineage(newest, commit_id, key="record_id", partition_by=spec.partition_by)
        columns = [*SERVING_COLUMNS, ID_RANGE]
        merged = upsert(stored, incoming, spec.keys, spec.order_by, spec.policy, columns=columns)
        replace_folders(merged.select(*columns), path, spec)
        return touched
    finally:
        newest.unpersist()


def delete_rows(spark: SparkSession, name: str, path: str, ids: DataFrame, spec: TableSpec = TableSpec()) -> list[tuple]:
    """Delete the rows whose record id is in the only column of ``ids``, whatever their symbol.

    An id names no symbol, so its row is looked for in the id's range under every symbol; only ids and
    folder values are read for that. Folders that hold a deleted row are rewritten without it, or
    emptied through the table's catalog ``name`` if nothing is left; all others keep their files. Ids
    that are not stored and repeated ids have no effect. Returns the changed folders as tuples
    (symbol, id range).
    """
    ids = with_range(ids.toDF(spec.range_key).dropna().distinct(), spec).persist()
    try:
        ranges = [r[0] for r in ids.select(ID_RANGE).distinct().collect()]
        stored = read_stored(spark, path, spec).where(F.col(ID_RANGE).isin(ranges))
        found = stored.join(ids.withColumn("_deleted", F.lit(True)), [ID_RANGE, spec.range_key], "left")
        folders = found.groupBy(*spec.folders()).agg(F.count("_deleted").alias("deleted"), F.count(F.lit(1)).alias("rows")).where("deleted > 0").collect()
        left = [(f[0], f[1]) for f in folders if f["deleted"] < f["rows"]]
        emptied = [(f[0], f[1]) for f in folders if f["deleted"] == f["rows"]]
        if left:
            rows = in_folders(read_stored(spark, path, spec), left, spec)
            replace_folders(rows.join(ids.select(spec.range_key), spec.range_key, "left_anti").select(*rows.columns), path, spec)
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored_schema(spec).fields if f.name not in spec.folders())
        for symbol, id_range in emptied:
            value = "NULL" if symbol is None else _quoted(symbol or EMPTY_PARTITION)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{spec.partition_by}` = {value}, `{ID_RANGE}` = {id_range}) SELECT {columns} WHERE false")
        if folders:
            spark.catalog.refreshTable(name)
        return left + emptied
    finally:
        ids.unpersist()


def _quoted(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_extract(df: DataFrame, path: str) -> dict[str, int]:
    """Materialise a full copy of ``df`` at ``path``, replacing any earlier copy.

    The row count is observed while the copy is written, in the same pass.
    """
    from pyspark.sql import Observation

    seen = Observation("extract")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return {"rows": int(seen.get["rows"])}
