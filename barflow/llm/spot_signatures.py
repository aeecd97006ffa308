"""Document fingerprints from the words that follow very common ones.

Common words stand all over natural text, but hardly in menus, adverts or
junk. Each of them anchors a signature: itself and the next two content words,
which are the words that are not common. A fingerprint is the set of a text's
signatures; inserted or reordered passages change only the signatures in them.

Texts in other languages, lists and the like have few or no such words. There,
content words are anchors too: of any three in a row, the one with the smallest
hash. With the two words after each, they cover every word of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import NOT_LETTERS, distinct, hashed_slices, mix

#: Words that anchor a signature, and further common words that are skipped in chains.
ANCHORS = "the is that was with for le est que pour dans les der das ist mit und nicht el los con para una"
SKIPPED = "of and to a in it on as be by this are at from de la et un une des du en au sur par die den von zu ein eine auf im y se por su del"

CHAIN = 2
#: Content words in a row without a common word from which on some of them are anchors.
BARE = 12
_DIGITS = 8


def _hashes_of(words: str) -> np.ndarray:
    return next(hashed_slices(pa.array([words]), lower=True, separators=NOT_LETTERS))[0]


def _smallest_in_reach(words: np.ndarray) -> np.ndarray:
    """Whether each word is the smallest of some CHAIN + 1 words in a row."""
    windows = len(words) - CHAIN
    chosen = np.zeros(len(words), bool)
    if windows > 0:
        runs = [words[k : k + windows] for k in range(CHAIN + 1)]
        least = np.minimum.reduce(runs)
        for k, run in enumerate(runs):
            chosen[k : k + windows] |= run == least
    return chosen


def signatures(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct signatures as 32-bit numbers.

    The beginning of a text is an anchor too, and chains end with the text, so
    every text with a letter has a signature. In stretches of at least BARE
    content words without an anchor, and in texts without any, content words
    chosen by their hash are anchors, so that no part of a text is left out.
    """
    anchors, common = _hashes_of(ANCHORS), _hashes_of(f"{ANCHORS} {SKIPPED}")
    for words, bounds in hashed_slices(texts, lower=True, separators=NOT_LETTERS):
        is_anchor, is_content = np.isin(words, anchors), ~np.isin(words, common)
        before = np.concatenate([[0], np.cumsum(is_content)])
        content = np.concatenate([words[is_content], np.zeros(CHAIN, np.uint64)])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                yield np.empty(0, np.uint32)
                continue
            places = a + np.flatnonzero(is_anchor[a:b])
            chain = np.append(words[places], np.uint64(1))
            follows = np.append(before[places], before[a])
            stretches = np.diff(before[np.concatenate([[a], places, [b]])])
            bare = stretches >= (BARE if len(places) else 0)
            if bare.any():
                picked = before[a] + np.flatnonzero(np.repeat(bare, stretches) & _smallest_in_reach(content[before[a] : before[b]]))
                chain, follows = np.append(chain, content[picked]), np.append(follows, picked + 1)
            for step in range(CHAIN):
                next_word = np.where(follows + step < before[b], content[follows + step], 0)
                chain = mix(chain * np.uint64(3) + next_word)
            yield distinct((chain >> np.uint64(32)).astype(np.uint32))


def likeness(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, 1 for two empty ones.

    Sets whose sizes alone rule out ``least`` are not compared and give 0.
    """
    small, large = sorted((len(one), len(other)))
    if small < least * large:
        return 0.0
    both = small + large - len(distinct(np.concatenate([one, other])))
    return both / (small + large - both) if large else 1.0


def fingerprints(docs: DataFrame, texts: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """doc_id and the columns in ``keep``, each text column's fingerprint, and the first one's likeness to each other one.

    The columns are named ``fingerprint_<text>`` and ``near_<text>``. A
    fingerprint is the hexadecimal text of the sorted signatures; a null or
    wordless text has an empty one. Every row is fingerprinted by itself, so
    repeated rows and doc_ids do no harm.
    """
    names = [f"fingerprint_{t}" for t in texts] + [f"near_{t}" for t in texts[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*signatures(batch[t])] for t in texts]
            marks = [pa.array([s.astype(">u4").tobytes().hex() for s in sets], pa.string()) for sets in found]
            near = [pa.array([*map(likeness, found[0], sets)], pa.float64()) for sets in found[1:]]
            yield pa.record_batch([batch["doc_id"], *(batch[k] for k in keep), *marks, *near], ["doc_id", *keep, *names])

    kept = [f"`{k}` {kind}" for k, kind in docs.select(*keep).dtypes] if keep else []
    schema = ", ".join(["doc_id long", *kept, *(f"`{n}` {'string' if n.startswith('f') else 'double'}" for n in names)])
    return docs.select(F.col("doc_id").cast("long"), *keep, *texts).mapInArrow(run, schema)


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, other, likeness): pairs of texts whose fingerprints reach the similarity.

    Sets are partitioned by length: bands are as wide as the threshold allows a
    partner's length to differ, so that partners lie in the same or the next
    band. Within a band, sets meet in one of the few signatures that a partner
    cannot lack. Equal fingerprints are one class, named by its smallest doc_id;
    empty ones are left out.
    """
    marks = fingerprints(docs, ["text"]).filter("fingerprint_text <> ''")
    classes = marks.groupBy("fingerprint_text").agg(F.min("doc_id").alias("doc_id"))
    size = F.length("fingerprint_text") / _DIGITS
    band = F.floor(F.log(size) / F.log(F.lit(100 / percent)) + 1e-9)
    must = F.floor(size * (100 - percent) / 100).cast("int") + 1
    heads = F.transform(F.sequence(F.lit(0), must - 1), lambda i: F.substring("fingerprint_text", i * _DIGITS + 1, F.lit(_DIGITS)))
    rows = classes.select("doc_id", "fingerprint_text", band.alias("band"), F.explode(heads).alias("head"))
    keys = rows.select("doc_id", "band", "head")
    asked = keys.select(F.col("doc_id").alias("other"), F.explode(F.array("band", F.col("band") + 1)).alias("band"), "head", F.col("band").alias("own"))
    pairs = keys.join(asked, ["band", "head"]).filter("own < band or other < doc_id").select("doc_id", "other").distinct()
    sides = pairs.join(classes, "doc_id").join(classes.select(F.col("doc_id").alias("other"), F.col("fingerprint_text").alias("against")), "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(bytes.fromhex(x.as_py()), ">u4") for x in batch[c]] for c in ("fingerprint_text", "against")]
            near = pa.array([likeness(a, b, percent / 100) for a, b in zip(*sets)], pa.float64())
            yield pa.record_batch([batch["doc_id"], batch["other"], near], ["doc_id", "other", "likeness"])

    return sides.mapInArrow(compare, "doc_id long, other long, likeness double").filter(F.col("likeness") * 100 >= percent)
