"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character from the three before it.
Texts are reduced to lower-case letters with one space between words. The model
whose cross-entropy per character is lowest names the language. A text is
rejected when even that model is surprised nearly as much as by other languages;
short texts, whose entropy varies more, get the leeway that nearly all texts of
the language itself were seen to need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.row_keys import keyed, without
from barflow.session import new_work_dir

ORDER = 4
DISCOUNT = 0.75
#: Probability of a character that no text of the language held.
UNSEEN = 1e-4
#: Share of a language's judged texts that set its leeway; the rest may be noisy or mislabelled.
USUAL = 0.95
#: Larger values let smaller differences in cross-entropy count.
SHARPNESS = 10.0

_BITS = np.uint64(16)
_START, _SPACE = 1, 32
_TEXTS = 64


@cache
def _letters() -> np.ndarray:
    """For each code point its 16-bit symbol if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, np.maximum(points & 0xFFFF, 64), 0).astype(np.uint16)


def character_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed 4-character runs of some texts at a time, and each one's text; the last character is the predicted one."""
    texts = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    for at in range(0, len(texts), _TEXTS):
        rows = texts.slice(at, _TEXTS).to_pylist()
        sizes = np.array([*map(len, rows)]) + ORDER - 1
        points = np.frombuffer(("\0" * (ORDER - 1)).join(["", *rows]).encode("utf-32-le", "replace"), np.uint32)
        text, ends = np.repeat(np.arange(len(rows)), sizes), np.cumsum(sizes)
        symbols = _letters()[points].astype(np.uint64)
        letter = symbols > 0
        symbols[~letter] = _SPACE
        start = ((ends - sizes)[:, None] + np.arange(ORDER - 1)).ravel()
        symbols[start] = _START
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[start] = True
        symbols, text = symbols[keep], text[keep]
        grams = symbols[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            grams |= symbols[ORDER - 1 - back : len(symbols) - back] << (_BITS * np.uint64(back))
        asked = symbols[ORDER - 1 :] != _START
        yield grams[asked], text[ORDER - 1 :][asked]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """A character model in sorted arrays: per order, run hashes with their share and contexts with their rest."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(float)
        for length in range(ORDER, 0, -1):
            contexts, first = np.unique(grams >> _BITS, return_index=True)
            totals, kinds = np.add.reduceat(counts, first), np.diff(first, append=len(grams))
            share = (counts - DISCOUNT) / np.repeat(totals, kinds)
            self.levels.append((grams, share, contexts, DISCOUNT * kinds / totals))
            grams, counts = np.unique(grams & np.uint64(2 ** (16 * (length - 1)) - 1), return_counts=True)

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Negative log probability of each run's last character after the ones before it."""
        total, rest = np.zeros(len(grams)), np.ones(len(grams))
        for length, (keys, share, contexts, left) in zip(range(ORDER, 0, -1), self.levels):
            wanted = grams & np.uint64(2 ** (16 * length) - 1)
            at, known = _find(keys, wanted)
            total += rest * np.where(known, share[at], 0)
            at, known = _find(contexts, wanted >> _BITS)
            rest = rest * np.where(known, left[at], 1)
        return -np.log(total + rest * UNSEEN)


@dataclass
class LanguageModel:
    """The languages' models, one table of all their known runs, and what is normal for each language."""

    languages: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    surprises: np.ndarray
    limits: np.ndarray
    leeway: np.ndarray

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the mean surprise, and per text the number of characters."""
        found, sizes = [], []
        for grams, text in character_grams(texts):
            at, known = _find(self.grams, grams)
            values = self.surprises[:, at]
            if not known.all():
                new, where = np.unique(grams[~known], return_inverse=True)
                values[:, ~known] = np.array([m.surprise(new) for m in self.models])[:, where]
            n = np.bincount(text, minlength=_TEXTS)
            sizes.append(n)
            found.append(np.array([np.bincount(text, v, _TEXTS) for v in values]) / np.maximum(n, 1))
        if not found:
            return np.empty((len(self.languages), 0)), np.empty(0, int)
        return np.concatenate(found, 1)[:, : len(texts)], np.concatenate(sizes)[: len(texts)]


def held_out() -> Column:
    """Whether a document is kept from learning; rows without a doc_id are neither held out nor learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_languages(docs: DataFrame, texts_per_language: int = 1000) -> LanguageModel:
    """Models from about ``texts_per_language`` texts of each value of lang, chosen by a hash of doc_id.

    Four fifths of them are counted; the rest show how surprised a model is by
    new texts of its language and of others. The texts of each language are
    counted into a table first: as Spark then knows that it is small, texts are
    drawn where they are read. Rows with a null lang, text or doc_id, and held
    out documents, are not used.
    """
    usable = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    folder = new_work_dir(docs.sparkSession, "texts-per-language")
    usable.groupBy("lang").agg(F.count("*").alias("texts")).write.parquet(folder)
    counts = docs.sparkSession.read.schema("lang string, texts long").parquet(folder)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    to_count = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) > 0
    sample = usable.select("lang", "text", draw.alias("draw"), to_count.alias("to_count")).join(counts, "lang").filter(f"draw * texts < {texts_per_language}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            for at, (grams, text) in enumerate(character_grams(batch["text"])):
                for language in set(languages[at * _TEXTS :][:_TEXTS]):
                    own = languages[at * _TEXTS + text] == language
                    kinds, n = np.unique(grams[own], return_counts=True)
                    yield pa.record_batch([pa.array([language] * len(kinds), pa.string()), kinds.view(np.int64), n], ["lang", "gram", "n"])

    grams = sample.filter("to_count").select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(grams["lang"].to_pylist(), object)
    languages = sorted(set(names))
    keys, n = grams["gram"].to_numpy().view(np.uint64), grams["n"].to_numpy()
    models = [KneserNey(keys[names == name], n[names == name]) for name in languages]
    known = np.unique(keys)
    surprises = np.array([m.surprise(known) for m in models]).reshape(len(models), len(known))
    model = LanguageModel(languages, models, known, surprises, np.full(len(models), np.inf), np.zeros(len(models)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, size = model.entropies(batch["text"])
            rows = pa.array([*map(list, entropy.T)], pa.list_(pa.float64()))
            yield pa.record_batch([batch["lang"], rows, size], ["lang", "entropy", "size"])

    judged = sample.filter("not to_count").select("lang", "text").mapInArrow(judge, "lang string, entropy array<double>, size long").toArrow()
    if not len(judged):
        return model
    names, size = np.array(judged["lang"].to_pylist(), object), judged["size"].to_numpy()
    for i, name in enumerate(languages):
        own, entropy = names == name, np.array(judged["entropy"].to_pylist())[:, i]
        if own.any() and not own.all():
            usual, foreign = np.average(entropy[own], weights=size[own]), np.average(entropy[~own], weights=size[~own])
            model.limits[i] = (usual + foreign) / 2
            model.leeway[i] = max(0.0, np.quantile((entropy[own] - usual) * np.sqrt(size[own]), USUAL))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, accepted) for every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted, as is every text if nothing could be learned. score is the
    model's share among all languages. Ties go to the first language by name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, accepted = ["und"] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), bool)
            entropy, size = model.entropies(batch["text"]) if model.languages else (None, np.zeros(len(batch)))
            if size.any():
                best, some = entropy.argmin(0), size > 0
                least = entropy.min(0)
                score = np.where(some, 1 / np.exp((least - entropy) * SHARPNESS).sum(0), 0)
                accepted = some & (least <= model.limits[best] + model.leeway[best] / np.sqrt(np.maximum(size, 1)))
                names = [model.languages[b] if s else "und" for b, s in zip(best, some)]
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(names, pa.string()), score, accepted], ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents' own labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, learn_languages(docs))


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text reads like one of the languages in ``docs``; rows sharing a doc_id stay or go together."""
    return without(docs, identify_languages(keyed(docs), learn_languages(docs)).filter("not accepted"))
