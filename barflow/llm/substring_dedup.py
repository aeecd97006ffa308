"""Removal of word passages that already stand earlier in a corpus.

A window is a fixed number of consecutive words. Every word covered by a window
whose words also start earlier (in a document with a smaller doc_id, or sooner
in the same one) is removed; windows are judged on the input.

Repeated windows are found level by level, each level twice as long as the one
before. A repeated window contains repeated shorter ones, so only windows whose
parts are repeated are looked at again. Of all the short windows inside a full
one, the one with the smallest hash stands for it: equal windows choose equal
parts, and most short windows need not be counted at all. Whole copies of an
earlier text are the longest repeats; they are known from their hash and take
no part in the search.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import hashed_slices, window_hashes

_WORD = re.compile(rb"\S+\s*")


def _doc_key() -> Column:
    """The document's place in the order; rows without a doc_id come last, in the order of their texts' hashes."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 3) + F.lit(3 * 2**61))


def _later_copies(docs: DataFrame, window: int) -> DataFrame:
    """For each document, the hashes of its rows' texts that are whole copies of an earlier document's.

    Texts too short for a window are left out, as they lose nothing.
    """
    texts = docs.filter(F.length("text") >= 2 * window - 1).select("doc", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = texts.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    return texts.join(first, ["a", "b"]).filter("doc > first").groupBy("doc").agg(F.collect_set("a").alias("copies"))


def _levels(window: int, shortest: int) -> list[int]:
    """Window lengths, each at most twice the one before: 5, 10, 20 for 20 and 5."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, max(shortest, -(-lengths[0] // 2)))
    return lengths


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _candidates(words: np.ndarray, bounds: np.ndarray, known: np.ndarray | None, before: int, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Text, hash, first place and count of each part that stands for a window still in question."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes, parts = window_hashes(words, length), window - length + 1
    least = _sliding(np.minimum, hashes, parts)
    asked = text[: len(least)] == text[window - 1 :]
    if known is not None:
        asked &= np.isin(_sliding(np.minimum, window_hashes(words, before), window - before + 1), known)
    edge = np.zeros(parts - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, np.where(asked, least, 0), edge]), parts)
    place = np.flatnonzero(hashes == chosen)
    place = place[np.lexsort((hashes[place], text[place]))]
    text, hashes = text[place], hashes[place]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(place)]
    first = np.flatnonzero(new)
    return text[first], hashes[first].view(np.int64), place[first] - bounds[text[first]], np.diff(first, append=len(place))


def _level(before: int, length: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, docs = 0, batch["doc"].to_numpy()
            for words, bounds in hashed_slices(batch["text"]):
                texts = len(bounds) - 1
                known = batch["known"].slice(at, texts).flatten().to_numpy().view(np.uint64) if before else None
                text, *found = _candidates(words, bounds, known, before, length, window)
                yield pa.record_batch([docs[at : at + texts][text], *found], ["doc", "part", "first", "n"])
                at += texts

    return run


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    return iter(np.split(values, ends[:-1]))


def _covered(hashes: np.ndarray, known: np.ndarray, after: np.ndarray, window: int, words: int) -> np.ndarray:
    """Which words lie in a window that is known and starts after the place given for it."""
    order = np.lexsort((after, known))
    known, after = known[order], after[order]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    again = ((known[at] == hashes) & (np.arange(len(hashes)) > after[at])).astype(np.int64)
    edges = np.zeros(words + 1, np.int64)
    edges[: len(again)] += again
    edges[window : window + len(again)] -= again
    return np.cumsum(edges[:-1]) > 0


def _remove(window: int, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, texts = [], []
            hashed = (words[a:b] for words, bounds in hashed_slices(batch["text"]) for a, b in zip(bounds[:-1], bounds[1:]))
            for text, copy, words, known, after in zip(batch["text"], batch["_copy"], hashed, _lists(batch["_known"]), _lists(batch["_after"])):
                text, gone = text.as_py(), 0
                if copy.as_py() and len(words) >= window:
                    covered = np.ones(len(words), bool)
                    gone = len(words)
                elif len(known):
                    covered = _covered(window_hashes(words, window), known.view(np.uint64), after, window, len(words))
                    gone = int(covered.sum())
                if gone:
                    text = b"".join(compress(_WORD.findall(text.encode()), ~covered)).decode()
                sizes.append((len(words), gone))
                texts.append(text)
            n_words, n_removed = (pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))
            yield pa.record_batch([*(batch[k] for k in keep), n_words, n_removed, pa.array(texts, pa.string())], [*keep, "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, window: int = 20, shortest: int = 5) -> DataFrame:
    """Every row of ``docs`` with what is left of its text, and the columns n_words and n_removed.

    Words end at ASCII white space and are compared unchanged; those that stay
    keep the white space after them, and an unchanged text stays as it is.
    Documents with fewer words than ``window`` lose nothing; null and empty
    texts have no words. Rows that share a doc_id count as one document at the
    same places: none is earlier than the other. Rows without a doc_id come
    after all others, and those with equal texts count as one document. Columns of ``docs`` named n_words or n_removed are
    replaced; further ones are kept.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    kinds = dict(docs.dtypes)
    docs = docs.select(*(F.col(c).alias(f"_{c}") for c in columns), "text", _doc_key().alias("doc"))
    copy = F.when(F.array_contains("copies", F.xxhash64("text")), True)
    docs = docs.join(_later_copies(docs, window), "doc", "left").withColumn("copy", copy).drop("copies")
    firsts = docs.filter("copy is null").drop("copy")
    texts, before = firsts, 0
    for length in _levels(window, shortest):
        rows = texts.mapInArrow(_level(before, length, window), "doc long, part long, first long, n long")
        totals = rows.groupBy("part").agg(F.sum("n").alias("all"), F.min("doc").alias("owner")).filter("all > 1")
        if length < window:
            marks = rows.select("doc", "part").join(totals.select("part"), "part")
            known = marks.groupBy("doc").agg(F.collect_set("part").alias("known"))
            texts, before = firsts.join(known, "doc"), length
    after = F.when(F.col("doc") == F.col("owner"), F.col("first")).otherwise(-1)
    marks = rows.select("doc", "part", "first").join(totals, "part").select("doc", F.struct("part", after.alias("after")).alias("m"))
    known = marks.groupBy("doc").agg(F.collect_list("m").alias("m"))
    none = F.array().cast("array<long>")
    marked = docs.join(known, "doc", "left").select(*(F.col(f"_{c}").alias(c) for c in columns), "text", F.coalesce("copy", F.lit(False)).alias("_copy"), F.coalesce("m.part", none).alias("_known"), F.coalesce("m.after", none).alias("_after"))
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "n_words long, n_removed long, text string"])
    return marked.mapInArrow(_remove(window, columns), schema)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that stand earlier in the corpus."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; n_chars is counted anew, and a text of which nothing is left goes."""
    kept = remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
