"""Documents that contain items of a benchmark, with small edits allowed.

Texts are compared in lower case with single spaces. An item may differ from a
passage by a number of character edits, its budget. Split into budget + 1
pieces, one piece must then stand in the passage unchanged. An automaton finds
all pieces in one scan of a document; around each hit, Myers' bit-parallel
algorithm measures the distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.row_keys import keyed, without

#: Characters of benchmark text searched for in one scan; a larger benchmark takes several.
BLOCK_CHARS = 16_000_000

FOUND = "doc_id long, item_id long, distance int, start int, end int"


def normal_text(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def closest_passage(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and that part's end."""
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance, best = full, 0, len(item), (len(item), 0)
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same | down
        gain, loss = down | ~(across | up) & full, up & across
        if gain & top:
            distance += 1
        elif loss & top:
            distance -= 1
            best = min(best, (distance, end))
        gain, loss = gain << 1 & full, loss << 1 & full
        up, down = loss | ~((same | down) | gain) & full, gain & (same | down)
    return best


def _searcher(items: list[tuple[int, str]], edits: float, shortest: int) -> Callable[[str], dict[int, tuple[int, int, int]]]:
    """A function that finds all items in a text: item_id to distance, start and end in the normal text."""
    pieces = ahocorasick.Automaton()
    for item_id, item in items:
        budget = int(len(item) * edits) if len(item) >= shortest else 0
        cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.add_word(item[a:b], [*pieces.get(item[a:b], []), (item_id, item, b, budget)])
    if len(pieces):
        pieces.make_automaton()

    def search(text: str) -> dict[int, tuple[int, int, int]]:
        found: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for last, owners in pieces.iter(text) if len(pieces) else ():
            for item_id, item, end, budget in owners:
                start = last + 1 - end
                if (item_id, start) in tried or found.get(item_id, (1,))[0] == 0:
                    continue
                tried.add((item_id, start))
                if len(item) < shortest and any(map(str.isalnum, text[max(start - 1, 0) : start] + text[last + 1 : last + 2])):
                    continue
                if text.startswith(item, max(start, 0)):
                    found[item_id] = 0, start, start + len(item)
                    continue
                low = max(0, start - budget)
                distance, stop = closest_passage(item, text[low : start + len(item) + budget])
                if distance <= min(budget, found.get(item_id, (budget,))[0]):
                    found[item_id] = distance, max(low, low + stop - len(item)), low + stop
        return found

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, shortest: int = 30) -> DataFrame:
    """(doc_id, item_id, distance, start, end) for each item found in a document.

    ``edits`` is the budget as a share of an item's characters. start and end
    count characters of the normal text; start is exact if distance is 0. Items
    of fewer than ``shortest`` characters must stand unchanged, with no
    letter or digit on either side; null texts hold nothing. An item found several
    times is reported once, at its closest passage. Rows that repeat a doc_id
    or an item_id are searched separately. Columns other than the ids and texts
    are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        wanted = sorted({(i, text) for i, text in ((r[0], normal_text(r[1])) for r in rows) if text}, key=str)

        def run(batches: Iterator[pa.RecordBatch], wanted: list = wanted) -> Iterator[pa.RecordBatch]:
            search = _searcher(wanted, edits, shortest)
            for batch in batches:
                hits = [(d, i, *hit) for d, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for i, hit in search(normal_text(text.as_py())).items()]
                columns = [*zip(*hits)] if hits else [()] * 5
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "distance", "start", "end"])

        found.append(docs.mapInArrow(run, FOUND))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that stands in a document, with at most one character in twenty edited."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark item; rows sharing a doc_id stay or go together.

    Clean texts hold answers such as "yes" by chance, so an item of fewer than 30
    characters counts only if it has at least four words.
    """
    telling = F.expr(r"length(trim(text)) >= 30 OR size(split(trim(text), r'\s+')) >= 4")
    return without(docs, contaminated(keyed(docs), benchmark.filter(telling)))
