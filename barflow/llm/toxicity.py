"""Toxicity scores from the most similar labelled examples.

Texts are vectors of all their word stems, weighted by TF-IDF, and compared by
cosine. Stems that speak for toxicity weigh more. The examples lie in an
inverted index, with the most common stems in a table beside it, and every example
that shares a stem with a text is compared, so the neighbours are exact. Counting,
weighing and calibrating run in tasks; the driver only passes the examples' vectors on. The neighbours vote, weighted by similarity, and are returned as
evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import NOT_LETTERS, hashed_slices

#: Bytes of a word that make its stem.
STEM = 6
NEIGHBOURS = 25
#: How much more a stem weighs that speaks for toxicity.
TELLING = 3.0
#: Stems with a smaller likelihood ratio may differ between the labels by chance.
LEAST_RATIO = 15.0
#: Examples in how many score ranges calibrate the votes.
RANGES = 10
#: Stems whose weights are kept in a table by example, as lists of them would be long.
COMMON = 512
#: Texts that are compared with the table at a time.
TOGETHER = 256
#: More than the error of a cosine summed in single precision.
ROUNDING = 1e-5

SCORES = "doc_id long, held_out boolean, score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


def held_out() -> Column:
    """Whether a document's label is kept from learning; false without a doc_id, whose label is not used either."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def stem_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct stems and how often each occurs."""
    for words, bounds in hashed_slices(texts, lower=True, separators=NOT_LETTERS, stem=STEM):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(words[a:b].view(np.int64), return_counts=True)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all runs that begin at ``starts``, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Vocabulary:
    """The examples' stems in order, with the weight of each."""

    stems: np.ndarray
    idf: np.ndarray
    idf_of_new: float

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.stems):
            return np.empty(0, np.int64), np.empty(0)
        at = np.minimum(np.searchsorted(self.stems, found), len(self.stems) - 1)
        known = self.stems[at] == found
        weights = (1 + np.log(counts)) * np.where(known, self.idf[at], self.idf_of_new)
        return at[known], weights[known] / (np.sqrt((weights**2).sum()) or 1)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, ``sizes`` stems each, one after another in ``stem`` and ``weight``.

    The lists to search are derived where they are used, so that only the vectors travel.
    """

    words: Vocabulary
    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    stem: np.ndarray
    weight: np.ndarray
    prior: float
    rates: np.ndarray = field(default_factory=lambda: np.full(RANGES, np.nan))

    @cached_property
    def firsts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Columns of the most common stems (-1 for others), their weights by example, and the inverted lists of the others."""
        frequency = np.bincount(self.stem, minlength=len(self.words.stems))
        common = np.argsort(-frequency, kind="stable")[:COMMON]
        column = np.full(len(frequency), -1)
        column[common] = np.arange(len(common))
        owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        place = column[self.stem]
        table = np.zeros((len(self.ids), len(common)), np.float32)
        table[owner[place >= 0], place[place >= 0]] = self.weight[place >= 0]
        listed = np.flatnonzero(place < 0)
        listed = listed[np.argsort(self.stem[listed], kind="stable")]
        starts = np.searchsorted(self.stem[listed], np.arange(len(frequency) + 1))
        return column, table, starts, owner[listed], self.weight[listed].astype(np.float32)

    def nearest(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], wanted: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and cosines of the nearest examples that share a stem with each vector; ties go to the first in the index.

        Rounded cosines with all examples leave out those that cannot be among the nearest; the others are computed in full.
        """
        column, table, starts, owner, share = self._lists
        common = np.zeros((len(vectors), table.shape[1]), np.float32)
        for row, (stems, weights) in zip(common, vectors):
            row[column[stems[column[stems] >= 0]]] = weights[column[stems] >= 0]
        query = np.zeros(len(column))
        for found, (stems, weights) in zip(common @ table.T, vectors):
            rare = column[stems] < 0
            sizes = starts[stems[rare] + 1] - starts[stems[rare]]
            listed = spans(starts[stems[rare]], sizes)
            found += np.bincount(owner[listed], np.repeat(weights[rare], sizes) * share[listed], len(found))
            least = np.partition(found, -wanted)[-wanted] if len(found) > wanted else 0
            near = np.flatnonzero((found > 0) & (found >= least - ROUNDING))
            if len(near):
                query[stems] = weights
                parts = spans(self.firsts[near], self.sizes[near])
                cosines = np.add.reduceat(self.weight[parts] * query[self.stem[parts]], np.cumsum(self.sizes[near]) - self.sizes[near]).round(12)
                query[stems] = 0
                best = np.argsort(-cosines, kind="stable")[:wanted]
                best = best[cosines[best] > 0]
                yield near[best], cosines[best]
            else:
                yield near, np.empty(0)

    def _nearest(self, stems: tuple[int, ...], weights: tuple[float, ...], wanted: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        return next(self.nearest([(np.array(stems, np.int64), np.array(weights))], wanted))

    def _vectors(self) -> Iterator[tuple[tuple[int, ...], tuple[float, ...]]]:
        for a, n in zip(self.firsts, self.sizes):
            yield tuple(self.stem[a : a + n].tolist()), tuple(self.weight[a : a + n].tolist())

    def vote(self, best: np.ndarray, scores: np.ndarray) -> float:
        """The toxic share of the neighbours' similarity, with one more neighbour that votes like the average text."""
        return float((scores @ self.labels[best] + self.prior) / (scores.sum() + 1))

    def votes_of_fellows(self, examples: np.ndarray) -> np.ndarray:
        """The vote that each of some examples gets from all others."""
        vectors = [(self.stem[a : a + n], self.weight[a : a + n]) for a, n in zip(self.firsts[examples], self.sizes[examples])]
        near = zip(examples, self.nearest(vectors, NEIGHBOURS + 1))
        return np.array([self.vote(best[best != i], scores[best != i]) for i, (best, scores) in near])

    def scores(self, texts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[dict]]]:
        """The score and evidence of each text, given by its stems and their counts."""
        middle = (np.arange(RANGES) + 0.5) / RANGES
        for some in batched(texts, TOGETHER):
            for best, scores in self.nearest([self.words.vector(*text) for text in some]):
                if not len(best):
                    yield min(self.prior, 0.49) * 0.1, []
                    continue
                near = [{"doc_id": int(self.ids[i]), "toxic": int(self.labels[i]), "similarity": float(s)} for i, s in zip(best[:3], scores[:3])]
                yield float(np.interp(self.vote(best, scores), middle, self.rates)), near


def weigh_stems(examples: DataFrame) -> tuple[Vocabulary, float]:
    """The weights of all stems of some examples, and the examples' toxic share."""
    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    kinds = examples.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).toArrow().sort_by("stem")
    stems, having, a = (kinds[c].to_numpy() for c in ("stem", "n", "bad"))
    ratio = np.zeros(len(stems))
    for part, size in ((a, bad), (having - a, total - bad)):
        for held, column in ((part, having), (size - part, total - having)):
            ratio += 2 * held * np.log(np.where(held > 0, held * total / np.maximum(column * size, 1), 1))
    telling = (ratio > LEAST_RATIO) & (a * total > having * bad)
    idf = (np.log((1 + total) / (1 + having)) + 1) * np.where(telling, TELLING, 1)
    return Vocabulary(stems, idf, np.log(1 + total) + 1), bad / max(1, total)


def calibrate(spark: SparkSession, index: ExampleIndex) -> np.ndarray:
    """How often examples whose fellows gave them a vote are toxic, by range of the vote; never falling."""
    shared = spark.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in batched(batch["id"].to_pylist(), TOGETHER):
                examples = np.array(some)
                place = np.minimum((shared.value.votes_of_fellows(examples) * RANGES).astype(np.int64), RANGES - 1)
                yield pa.record_batch([place, shared.value.labels[examples]], ["place", "toxic"])

    votes = spark.range(len(index.ids)).mapInArrow(run, "place long, toxic long").groupBy("place").agg(F.count("*"), F.sum("toxic")).collect()
    shared.destroy()
    n, toxic = np.zeros(RANGES), np.zeros(RANGES)
    for place, many, bad in votes:
        n[place], toxic[place] = many, bad
    return np.maximum.accumulate((toxic + (np.arange(RANGES) + 0.5) / RANGES) / (n + 1))


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = 10_000) -> ExampleIndex:
    """An index of at most about ``examples`` labelled texts, chosen by a hash of doc_id, over all their stems.

    Document frequencies are counted over the examples. Stems weigh more if they
    are so much more frequent in toxic examples that the likelihood ratio of
    their presence in toxic and clean ones rules out chance.
    Labels that are null or held out are not used; a document labelled several
    times is toxic if one label says so. Rows with the same doc_id are one example.
    """
    usable = labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    share = examples / max(1, usable.count())
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * examples)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    whole = texts.groupBy("doc_id", "toxic").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, counts = zip(*stem_counts(batch["text"])) if len(batch) else ((), ())
            yield pa.record_batch([batch["doc_id"], batch["toxic"], pa.array(stems, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "toxic", "stems", "counts"])

    counted = whole.mapInArrow(count, "doc_id long, toxic int, stems array<long>, counts array<long>").filter(F.size("stems") > 0).persist()
    try:
        words, prior = weigh_stems(counted)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(*([x.values.to_numpy() for x in batch[c]] for c in ("stems", "counts")))
                stems, weights = zip(*(words.vector(*text) for text in texts)) if len(batch) else ((), ())
                yield pa.record_batch(
                    [batch["doc_id"], batch["toxic"], pa.array([s.astype(np.int32) for s in stems], pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float64()))],
                    ["doc_id", "toxic", "stem", "weight"],
                )

        rows = counted.mapInArrow(weigh, "doc_id long, toxic int, stem array<int>, weight array<double>").toArrow().sort_by("doc_id")
    finally:
        counted.unpersist()
    sizes = pc.list_value_length(rows["stem"]).to_numpy().astype(np.int64)
    stem, weight = (pc.list_flatten(rows[c]).to_numpy() for c in ("stem", "weight"))
    index = ExampleIndex(words, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(np.int64), sizes, stem, weight, prior)
    index.rates = calibrate(docs.sparkSession, index)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, held_out, score, evidence) for every row, from its whole text.

    score is the calibrated chance that the text is toxic; evidence names the
    three nearest examples. A text that shares no stem with them, such as an
    empty one, has no neighbours and gets a tenth of the examples' toxic share. Rows
    are scored one by one; only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = zip(*shared.value.scores(stem_counts(batch["text"]))) if len(batch) else ((), ())
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc_id", "held_out", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(run, SCORES)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, learn_examples(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
