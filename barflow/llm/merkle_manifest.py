"""A manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of trees, one tree per group (by default a language), whose
roots are the leaves of a last tree. Every eight consecutive nodes become their
parent. A builder takes an aligned block of leaves, so no task holds more than
``8**HEIGHT`` rows, and appends each node to the block's log once it is complete:
children before their parent. The place of any node in such a log follows from
subtree sizes alone (:func:`log_position`), which is how proofs find siblings
without an index. Blocks' roots are the leaves of the next, far smaller tier.

Ties and gaps: rows without an order value come first in their tree, and rows
equal in it go by their digests, so that repeated rows give the same root in any
order of arrival. A dataset without rows has no proofs and so gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.sequence import sequence
from barflow.session import new_work_dir

ARITY = 8
#: Levels of a full block: its builder takes 4,096 leaves and leaves one root.
HEIGHT = 4

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(texts: list[str]) -> str:
    """SHA-256 of the texts one after another, as lowercase hexadecimal digits."""
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(fields: tuple[str, ...], **replaced: Column) -> Column:
    """A row's digest: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = []
    for name in fields:
        text = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def log_position(level: int, index: int, leaves: int) -> int:
    """Where a log of ``leaves`` leaves holds the ``index``-th node of a level, counted from 0.

    Before it stand all nodes of its own subtree and of those to the left, up to its level, and
    the taller nodes that were complete before its subtree began.
    """
    covered = min(leaves, (index + 1) * ARITY**level)
    upto = sum(-(-covered // ARITY**k) for k in range(level + 1))
    while index:
        index //= ARITY
        upto += index
    return upto - 1


def height_of(leaves: int, block: int, full: int = HEIGHT) -> int:
    """Levels above a block's leaves: a tree that is one block ends at its root, other blocks at full height."""
    height = 0
    while ARITY**height < leaves:
        height += 1
    return full if block else height


def completed_nodes(leaves: list[str], height: int) -> list[str]:
    """The log of a block: every node in the order in which it is complete."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == ARITY and level < height:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        complete(level + 1, digest(children))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def sibling_paths(log: list[str], leaves: int, height: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf of a block, the siblings on its way to the root of the last tree, level by level."""
    paths = [above]
    for level in reversed(range(height)):
        count = -(-leaves // ARITY**level)
        nodes = [log[log_position(level, i, leaves)] for i in range(count)]
        runs = [nodes[i - i % ARITY : i - i % ARITY + ARITY] for i in range(count)]
        paths = [
            [{"before": "".join(run[: i % ARITY]), "after": "".join(run[i % ARITY + 1 :])}, *paths[i // ARITY]]
            for i, run in enumerate(runs)
        ]
    return paths


def folded(node: str, path: list[dict]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in path:
        node = digest([step["before"], node, step["after"]])
    return node


def _build(rows: DataFrame, full: int) -> DataFrame:
    """One row per aligned block of (tree, place, digest, ...) rows: its log, its root and the rows themselves."""
    kept = T.StructType([f for f in rows.schema if f.name not in ("tree", "place", "digest")])
    schema = T.StructType([
        T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()), T.StructField("leaves", T.LongType()),
        T.StructField("log", T.ArrayType(T.StringType())), T.StructField("root", T.StringType()), T.StructField("rows", T.ArrayType(kept)),
    ])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        tree, block = table["tree"][0].as_py(), table["block"][0].as_py()
        log = completed_nodes(table["digest"].to_pylist(), height_of(len(table), block, full))
        own = table.select(kept.names).to_struct_array().combine_chunks()
        return pa.table({
            "tree": pa.array([tree], pa.string()), "block": pa.array([block], pa.int64()), "leaves": pa.array([len(table)], pa.int64()),
            "log": pa.array([log], pa.list_(pa.string())), "root": pa.array([log[-1]], pa.string()),
            "rows": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
        })

    placed = rows.withColumn("block", F.floor(F.col("place") / ARITY**full))
    return placed.groupBy("tree", "block").applyInArrow(build, schema)


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def append_logs(rows: DataFrame, full: int = HEIGHT) -> list[DataFrame]:
    """The logs of all trees over (tree, place, digest, ...) rows, tier by tier; the last holds one block per tree."""
    tiers = []
    while True:
        tiers.append(_stored(_build(rows, full), "manifest-log"))
        if not tiers[-1].filter("block > 0").limit(1).count():
            return tiers
        rows = tiers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"), F.col("block").alias("below"))


def _paths_below(tier: DataFrame, above: DataFrame, full: int) -> DataFrame:
    """(tree, block, path, subroot) for each block below a tier, from the same for the tier's own blocks."""
    found = tier.join(above, ["tree", "block"]).select("tree", "leaves", "block", "log", "path", "subroot")
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    below = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(step)), ("subroot", pa.string())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree, leaves, block, log, path, subroot = (column[i].as_py() for column in batch.columns)
                paths = sibling_paths(log, leaves, height_of(leaves, block, full), path)
                places = range(block * ARITY**full, block * ARITY**full + leaves)
                yield pa.RecordBatch.from_pydict({"tree": [tree] * leaves, "block": places, "path": paths, "subroot": [subroot] * leaves}, below)

    return found.mapInArrow(walk, above.schema)


def _proofs(tier: DataFrame, above: DataFrame, full: int) -> DataFrame:
    """The rows of the lowest tier with what their siblings prove; ``claimed`` is the leaf to be checked."""
    kept = tier.schema["rows"].dataType.elementType
    added = [T.StructField(c, T.StringType()) for c in ("subroot", "proof_sha256", "folded_root")]
    joined = tier.join(above, ["tree", "block"]).select("leaves", "block", "log", "rows", "path", "subroot")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                leaves, block, log, path, subroot = (batch.column(c)[i].as_py() for c in ("leaves", "block", "log", "path", "subroot"))
                rows = batch.column("rows")[i].values
                paths = sibling_paths(log, leaves, height_of(leaves, block, full), path)
                proofs = [digest([step[side] for step in p for side in ("before", "after")]) for p in paths]
                roots = [folded(leaf, p) for leaf, p in zip(rows.field("claimed").to_pylist(), paths)]
                values = [*rows.flatten(), pa.array([subroot] * leaves, pa.string()), pa.array(proofs, pa.string()), pa.array(roots, pa.string())]
                yield pa.RecordBatch.from_arrays(values, [*kept.names, *(f.name for f in added)])

    return joined.mapInArrow(prove, T.StructType([*kept.fields, *added]))


def manifest_proofs(rows: DataFrame, leaf: Column, claimed: Column, tree: str = "lang", order: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """Every row's ``order`` column with its digests and the outcome of its proof.

    ``leaf`` is a row's digest as stored, ``claimed`` the digest of the row as it is now. The result
    has ``leaf``, ``subroot`` (of the row's tree), ``root`` (of the dataset), ``proof_sha256`` (of all
    siblings), ``folded_root`` (what the claimed leaf and the siblings lead to) and ``verified``.
    """
    # A null group is a tree of its own, ahead of the one of an empty text.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = _stored(rows.select(name.alias("tree"), F.col(order).alias("id"), leaf.alias("leaf"), claimed.alias("claimed")), "manifest-leaves")
    placed = sequence(leaves, ["id", "leaf"], by=["tree"], name="place")
    trees = append_logs(placed.withColumn("digest", F.col("leaf")), height)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    last = append_logs(sequence(subroots, ["name"], name="place"), height)

    path = last[-1].select("tree", "block", F.array().cast(STEP).alias("path"), F.lit("").alias("subroot"))
    for tier in reversed(last):
        path = _paths_below(tier, path, height)
    names = last[0].select("block", F.posexplode("rows").alias("at", "row"))
    names = names.select((F.col("block") * ARITY**height + F.col("at")).alias("block"), F.col("row.name").alias("tree"))
    roots = trees[-1].select("tree", F.col("root").alias("subroot"))
    path = path.select("block", "path").join(names, "block").join(roots, "tree").select("tree", F.lit(0).cast("long").alias("block"), "path", "subroot")
    for tier in reversed(trees[1:]):
        path = _paths_below(tier, path, height)
    top = last[-1].select("root").first()
    root = F.lit(top and top["root"]).cast("string")
    return _proofs(trees[0], path, height).select(
        F.col("id").alias(order), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def changed_case(text: Column) -> Column:
    """The text with A-Z in lower case, a change that is easily overlooked."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tampered_documents_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of the documents by language, checked against a copy in which a third of them changed.

    The copy's texts are in lower case where 3 divides the CRC-32 of the document's number.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, changed_case(F.col("text"))).otherwise(F.col("text"))
    return manifest_proofs(docs, row_digest(FIELDS), row_digest(FIELDS, text=text))
