"""Token counts of documents' sections, as a tokenizer counts them in the whole text.

Encoding sections one by one gives other counts than the whole text has, since
tokens may span their borders. So each text is encoded once. The tokens' places
follow from their lengths in bytes, and each token counts for the section that
holds its first byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for PATTERN, whose search would run out of stack.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

COUNTS = "doc_id long, n_tokens long, sections array<struct<start: long, end: long, tokens: long>>"


@cache
def load_encoding(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding in a file of base64 tokens with ranks, the same for white space alone, and each token's length in bytes."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[[*ranks.values()]] = [*map(len, ranks)]
    name = os.path.basename(path)
    whole, spaces = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (PATTERN, r"\s+"))
    return whole, spaces, lengths


def encode(text: str, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding) -> list[int]:
    """The tokens of ``text``. PATTERN takes white space up to the last one before a word as one piece, so long runs are encoded on their own."""
    tokens, at = [], 0
    for run in LONG_SPACES.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at : run.start()]) + spaces.encode_ordinary(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def section_tokens(text: str, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of ``text`` ends, in characters, and how many tokens begin in it. A line keeps its line break."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    sizes = lengths[encode(text, encoding, spaces)] if text else np.empty(0, np.int64)
    tokens = np.searchsorted(np.cumsum(sizes) - sizes, ends)
    characters = np.cumsum((data & 0xC0) != 0x80)
    return characters[ends - 1] if len(ends) else ends, np.diff(tokens, prepend=0)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, sections) for every row; sections are the text's lines with their character range and tokens.

    ``vocabulary`` is a file of ranks that every executor can read. A token
    across a line border counts for the earlier line; the sections' tokens add
    up to n_tokens. Strings that name special tokens are ordinary text. A null
    or empty text has no tokens and no sections. Only doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            found = [section_tokens(t.as_py() or "", *encoding) for t in batch["text"]]
            offsets = np.cumsum([0, *(len(e) for e, _ in found)]).astype(np.int32)
            ends, tokens = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]).astype(np.int64) for i in (0, 1))
            starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
            starts[offsets[:-1][offsets[:-1] < len(ends)]] = 0
            sections = pa.StructArray.from_arrays([pa.array(a) for a in (starts, ends, tokens)], ["start", "end", "tokens"])
            totals = pa.array([int(t.sum()) for _, t in found], pa.int64())
            yield pa.record_batch([batch["doc_id"], totals, pa.ListArray.from_arrays(pa.array(offsets), sections)], ["doc_id", "n_tokens", "sections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTS)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document and its lines; the vocabulary defaults to the multilingual one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
