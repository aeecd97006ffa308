"""Compress vectors to short codes, with codebooks fitted over every vector.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of that part's codebook. The codebooks come from rounds of k-means
in whole numbers, so that the result does not depend on the order of additions.

Rounds are fast because vectors are kept in metric trees, one per part for every
few thousand vectors. A tree is built from the middle: anchors first share the
points among themselves, then pairs of neighbouring balls are joined upwards, and
anchors that own many points are split again. Each ball caches the count and sum
of its points. A round walks the tree from its root with a list of the entries
that may still own points; a ball inherits its parent's list and strikes out the
entries that are farther than another one from all its points. Once one entry is
left it takes the whole ball by the cached sums. The trees are stored once in the
shared folder, and every round reads them there.

A vector is left out if it is null or empty, if a component is null, not finite
or beyond 2**14 in size, or if its length is not the most common one. A length
that the parts do not divide is filled up with zeros. Repeated rows are coded alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import new_work_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component becomes floor(SCALE * x).
SCALE = 4096
#: Largest component; squared distances of up to 2,048 components then fit 64 bits.
LARGEST = 2.0**14
#: Vectors in one tree, and points in a ball that is not split further.
TREE_POINTS, LEAF_POINTS = 4096, 64

TREE_FIELDS = ("points", "order", "spans", "children", "centers", "radii", "sums")
TREE = "points binary, order binary, spans binary, children binary, centers binary, radii binary, sums binary"


def anchor_shares(points: np.ndarray, anchors: int) -> list[np.ndarray]:
    """The points' indexes shared among anchors, each point with the nearest.

    Every new anchor is the point farthest from its own. It only looks at points of anchors so near
    that they may lose some, and there only at those more than half as far out as it is away.
    """
    chosen = points[:1]
    owner = np.zeros(len(points), np.int64)
    away = ((points - chosen[0]) ** 2).sum(1)
    while len(chosen) < anchors:
        farthest = int(away.argmax())
        if not away[farthest]:
            break
        new = points[farthest]
        apart = ((chosen - new) ** 2).sum(1)
        near = np.flatnonzero(4 * away > apart[owner])
        gap = ((points[near] - new) ** 2).sum(1)
        stolen = gap < away[near]
        owner[near[stolen]] = len(chosen)
        away[near[stolen]] = gap[stolen]
        chosen = np.vstack([chosen, new])
    return [share for k in range(len(chosen)) if len(share := np.flatnonzero(owner == k))]


def metric_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The balls over whole-number points: spans of an order of the points, children, centres, radii and sums.

    The last ball is the root; a ball without children has -1 there.
    """
    order, spans, children = [], [], []

    def add(members: np.ndarray) -> int:
        """Put a ball over the members into the tree and return its number."""
        size = len(members)
        shares = anchor_shares(points[members], int(size**0.5) + 1) if size > LEAF_POINTS else [members]
        if len(shares) == 1:
            spans.append((len(order), len(order) + size))
            order.extend(members)
            children.append((-1, -1))
            return len(spans) - 1
        return join([members[s] for s in shares])

    def join(shares: list[np.ndarray]) -> int:
        """Join the balls whose common ball is smallest until one is left, then lay the points out below it."""
        centers = np.array([points[s].mean(0) for s in shares])
        radii = np.array([((points[s] - c) ** 2).sum(1).max() ** 0.5 for s, c in zip(shares, centers)])
        weights = np.array([len(s) for s in shares], float)
        nodes: list = list(shares)
        wide = ((centers[:, None] - centers) ** 2).sum(2) ** 0.5 + radii[:, None] + radii
        np.fill_diagonal(wide, np.inf)
        for _ in range(len(shares) - 1):
            a, b = divmod(int(wide.argmin()), len(shares))
            nodes[a], nodes[b] = (nodes[a], nodes[b]), None
            radii[a] = wide[a, b] / 2
            centers[a] = (weights[a] * centers[a] + weights[b] * centers[b]) / (weights[a] + weights[b])
            weights[a] += weights[b]
            wide[b], wide[:, b] = np.inf, np.inf
            row = ((centers - centers[a]) ** 2).sum(1) ** 0.5 + radii + radii[a]
            open_ = np.isfinite(wide[a])
            wide[a, open_], wide[open_, a] = row[open_], row[open_]
        return lay(next(n for n in nodes if n is not None))

    def lay(node: np.ndarray | tuple) -> int:
        if isinstance(node, np.ndarray):
            return add(node)
        left, right = lay(node[0]), lay(node[1])
        spans.append((min(spans[left][0], spans[right][0]), max(spans[left][1], spans[right][1])))
        children.append((left, right))
        return len(spans) - 1

    add(np.arange(len(points)))
    order, spans = np.array(order), np.array(spans)
    laid = points[order]
    totals = np.vstack([np.zeros_like(laid[:1]), laid.cumsum(0)])
    sums = totals[spans[:, 1]] - totals[spans[:, 0]]
    centers = sums / np.diff(spans)
    radii = np.array([((laid[a:b] - c) ** 2).sum(1).max() ** 0.5 for (a, b), c in zip(spans, centers)])
    return {"points": laid, "order": order, "spans": spans, "children": np.array(children), "centers": centers, "radii": radii, "sums": sums}


def owners(tree: dict[str, np.ndarray], book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Which entry owns what: (balls, entries, True) for whole balls, (points, entries, False) for single points."""
    apart = ((book[:, None] - book) ** 2).sum(2)
    # An entry equal to an earlier one never owns a point, as ties go to the lower index.
    balls, may_own = np.array([len(tree["spans"]) - 1]), ~np.tril(apart == 0, -1).any(1)[None]
    while len(balls):
        gap = ((tree["centers"][balls, None] - book) ** 2).sum(2)
        best = np.where(may_own, gap, np.inf).argmin(1)
        least = gap[np.arange(len(balls)), best][:, None]
        # The margin keeps entries whose distances differ by less than the arithmetic can tell.
        reach = 2 * tree["radii"][balls, None] * apart[best] ** 0.5 + 1e-9 * (gap + least) + 1e-6
        may_own = may_own & (gap - least <= reach)
        owned = may_own.sum(1) == 1
        yield balls[owned], best[owned], True
        balls, may_own = balls[~owned], may_own[~owned]
        leaf = tree["children"][balls, 0] < 0
        if leaf.any():
            spans = tree["spans"][balls[leaf]]
            lengths = np.diff(spans)[:, 0]
            places = np.arange(lengths.sum()) + np.repeat(spans[:, 0] - lengths.cumsum() + lengths, lengths)
            yield places, ((tree["points"][places, None] - book) ** 2).sum(2).argmin(1), False
        balls, may_own = tree["children"][balls[~leaf]].ravel(), np.repeat(may_own[~leaf], 2, axis=0)


def owned_sums(tree: dict[str, np.ndarray], book: np.ndarray) -> np.ndarray:
    """For each entry the count of its points, then their sum."""
    found = np.zeros((len(book), book.shape[1] + 1), np.int64)
    for items, entries, whole in owners(tree, book):
        sums = tree["sums"][items] if whole else tree["points"][items]
        counts = np.diff(tree["spans"][items]) if whole else np.ones((len(items), 1), np.int64)
        np.add.at(found, entries, np.hstack([counts, sums]))
    return found


def nearest(tree: dict[str, np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, in the order the tree was given them, its entry and the squared distance to it."""
    laid = np.empty(len(tree["order"]), np.int64)
    for items, entries, whole in owners(tree, book):
        if whole:
            for (a, b), entry in zip(tree["spans"][items], entries):
                laid[a:b] = entry
        else:
            laid[items] = entries
    error = ((tree["points"] - book[laid]) ** 2).sum(1)
    back = np.argsort(tree["order"])
    return laid[back], error[back]


def _packed(tree: dict[str, np.ndarray]) -> dict[str, bytes]:
    small = {"points": np.int32, "order": np.int32, "spans": np.int32, "children": np.int32}
    return {name: tree[name].astype(small.get(name, tree[name].dtype)).tobytes() for name in TREE_FIELDS}


def _unpacked(packed: dict[str, bytes], width: int) -> dict[str, np.ndarray]:
    kinds = {"centers": np.float64, "radii": np.float64, "sums": np.int64}
    tree = {name: np.frombuffer(packed[name], kinds.get(name, np.int32)) for name in TREE_FIELDS}
    for name, columns in (("points", width), ("centers", width), ("sums", width), ("spans", 2), ("children", 2)):
        tree[name] = tree[name].reshape(-1, columns)
    tree["points"] = tree["points"].astype(np.int64)
    return tree


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as (vector, part, component) whole numbers, filled up with zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    values = values.reshape(len(vectors), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % parts))).reshape(len(vectors), parts, -1)


def usable(vector: Column) -> Column:
    """True where every component is a number of the allowed size."""
    unfit = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) > LARGEST), F.lit(True)))
    return F.coalesce((F.size(vector) > 0) & ~unfit, F.lit(False))


def _with_trees(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """The vectors' other columns in groups of some thousand rows, each with a metric tree for every part."""
    kept = T.StructType([f for f in vectors.schema if f.name != column])
    schema = T.StructType([T.StructField("rows", T.ArrayType(kept)), T.StructField("trees", T.ArrayType(T._parse_datatype_string(TREE)))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE_POINTS):
                part = batch.slice(at, TREE_POINTS)
                numbers = _whole_numbers(part.column(column), parts)
                trees = [_packed(metric_tree(numbers[:, k])) for k in range(parts)]
                own = pa.StructArray.from_arrays([part.column(n) for n in kept.names], kept.names)
                rows = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.list_(pa.struct([(n, pa.binary()) for n in TREE_FIELDS])))], schema.names)

    return vectors.mapInArrow(build, schema)


def _next_books(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry moves to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.column(0):
                for k, tree in enumerate(row.as_py()):
                    found[k] += owned_sums(_unpacked(tree, width), books[k])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["place", "value"])

    # One number for each component of each entry, however many vectors there are.
    sums = trees.select("trees").mapInArrow(count, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums:
        total[row["place"]] = row["value"]
    total = total.reshape(parts, entries, width + 1)
    counts = total[:, :, :1]
    return np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)


def compressed(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The usable vectors' other columns with ``code`` and ``error``, and the codebooks (part, entry, component).

    ``code`` has two hexadecimal digits for each part; ``error`` sums the squared distances between the
    scaled vector and its code's entries. The codebooks start from the first vectors by ``order``; rows
    equal in it go by their components. Columns named code or error are replaced.
    """
    spark = vectors.sparkSession
    fit = vectors.drop("code", "error").filter(usable(F.col(column)))
    length = fit.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return fit.drop(column).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    fit = fit.filter(F.size(column) == length["n"]).withColumn(column, F.col(column).cast("array<double>"))
    first = [row[0] for row in fit.orderBy(order, column).select(column).limit(entries).collect()]
    books = _whole_numbers(pa.array(first, pa.list_(pa.float64())), parts).swapaxes(0, 1)
    folder = new_work_dir(spark, "vector-trees")
    _with_trees(fit, column, parts).write.parquet(folder)
    trees = spark.read.parquet(folder)
    for _ in range(rounds):
        books = _next_books(trees, books)
    kept = trees.schema["rows"].dataType.elementType
    schema = T.StructType([*kept.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees_ in zip(batch.column("rows"), batch.column("trees")):
                found = [nearest(_unpacked(tree, books.shape[2]), books[k]) for k, tree in enumerate(trees_.as_py())]
                codes = np.array([index for index, _ in found], np.uint8).T
                error = np.sum([e for _, e in found], 0)
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], schema.names)

    return trees.mapInArrow(encode, schema), books


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the summed error of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = compressed(vectors)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
