"""The dataset manifest, vector codes and page texts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import merkle_manifest, page_text, vector_codes


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes and each node's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i - i % 8 : i - i % 8 + 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 200])
def test_positions_in_a_log_follow_from_subtree_sizes(leaves):
    height = merkle_manifest.height_of(leaves, 0)
    level = [f"leaf {i}" for i in range(leaves)]
    log = merkle_manifest.completed_nodes(level, height)
    for k in range(height + 1):
        assert [log[merkle_manifest.log_position(k, i, leaves)] for i in range(len(level))] == level
        level = [merkle_manifest.digest(level[i : i + 8]) for i in range(0, len(level), 8)]
    assert len(log) == sum(-(-leaves // 8**k) for k in range(height + 1))


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_match_a_plain_tree_whatever_the_size_of_blocks(spark, height):
    rows = [(i if i % 40 else None, "de" if i < 150 else ["en", None, "", "zz"][i % 4], f"Text {i}" if i % 7 else None, "x") for i in range(190)]
    rows += [rows[5], rows[5], (500, "hu", "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place string").repartition(3)
    leaf, claimed = merkle_manifest.row_digest(("doc_id", "text")), merkle_manifest.row_digest(("doc_id", "text"), text=merkle_manifest.changed_case(F.col("text")))
    got = sorted(map(tuple, merkle_manifest.manifest_proofs(docs, leaf, claimed, height=height).collect()), key=str)

    def field(value: object) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for doc_id, lang, text, _ in rows:
        own = digest(field(doc_id) + field(text))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, own, digest(field(doc_id) + field(text and text.lower()))))
    langs = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = [plain_tree([row[2] for row in sorted(groups[g])]) for g in langs]
    root, upper = plain_tree([t[0] for t in trees])
    want = []
    for lang, (subroot, paths), above in zip(langs, trees, upper):
        for (known, doc_id, own, node), path in zip(sorted(groups[lang]), paths):
            proof = digest("".join(a + b for a, b in path + above))
            for a, b in path + above:
                node = digest(a + node + b)
            want.append((doc_id if known else None, own, subroot, root, proof, node, node == root))
    assert got == sorted(want, key=str)


def test_a_manifest_of_nothing_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    leaf = merkle_manifest.row_digest(("doc_id",))
    assert merkle_manifest.manifest_proofs(docs, leaf, leaf).collect() == []


def coded(rows: list[tuple], parts: int, entries: int, rounds: int) -> list[tuple]:
    """Codes and errors by comparing every part with every entry."""
    rows = [r for r in rows if r[1] and len(r[1]) == 6 and all(x is not None and math.isfinite(x) and abs(x) < 2**14 for x in r[1])]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    numbers = np.array([[math.floor(4096 * x) for x in r[1]] + [0] * (-6 % parts) for r in rows]).reshape(len(rows), parts, -1)
    books = numbers[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        gaps = ((numbers[:, :, None] - books) ** 2).sum(3)
        codes = gaps.argmin(2)
        for k in range(0 if last else parts):
            for e in range(books.shape[1]):
                own = numbers[codes[:, k] == e, k]
                books[k, e] = own.sum(0) // len(own) if len(own) else books[k, e]
    return sorted(((r[0], "".join(f"{c:02x}" for c in code), int(e)) for r, code, e in zip(rows, codes, gaps.min(2).sum(1))), key=str)


@pytest.mark.parametrize("parts, entries", [(2, 5), (4, 3), (1, 16)])
def test_codes_match_a_comparison_with_every_entry(spark, parts, entries):
    draw = random.Random(parts)
    rows = [(i, [draw.gauss(i % 5, 0.3) for _ in range(6)], "c") for i in range(900)]
    rows += [(7, rows[7][1], "c"), (None, rows[3][1], None), *[(1000 + i, [1.0] * 6, "c") for i in range(400)], *[(2000 + i, [i % 2 / 4096] * 6, "c") for i in range(40)]]
    rows += [(9000, None, "c"), (9001, [], "c"), (9002, [1.0, None] * 3, "c"), (9003, [math.nan] * 6, "c"), (9004, [-math.inf] * 6, "c"), (9005, [1.0] * 5, "c"), (9006, [1e30] * 6, "c")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    got, _ = vector_codes.compressed(vectors, parts=parts, entries=entries, rounds=3)
    assert sorted(map(tuple, got.select("vec_id", "code", "error").collect()), key=str) == coded(rows, parts, entries, 3)


def test_a_ball_is_taken_whole_only_by_the_nearest_entry_of_all_its_points():
    points = np.random.default_rng(3).integers(-50, 50, (3000, 2))
    tree = vector_codes.metric_tree(points)
    book = np.array([[0, 0], [0, 0], [30, 0], [-30, 5], [90, 90]])
    entries, error = vector_codes.nearest(tree, book)
    gaps = ((points[:, None] - book) ** 2).sum(2)
    assert (entries == gaps.argmin(1)).all() and (error == gaps.min(1)).all()
    whole = sum(int(np.diff(tree["spans"][items]).sum()) for items, _, is_ball in vector_codes.owners(tree, book) if is_ball)
    assert whole > 1000
    sums = vector_codes.owned_sums(tree, book)
    assert sums[:, 0].tolist() == np.bincount(gaps.argmin(1), minlength=5).tolist()


def test_no_usable_vector_gives_no_codes(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codes, books = vector_codes.compressed(vectors)
    assert codes.collect() == [] and books.size == 0


# Made-up markup: a page with everything that is not its article around and inside it.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body class="has-sidebar"><header><p>Site</p></header><nav><ul><li>Home</ul></nav><div id="cookie-banner">We use cookies</div>
<article class="comments-open"><header><h1>The  &amp; head</h1></header><p>One <b>bo</b>ld&nbsp;<br>line<p>Two &lt;b&gt;<form>Your mail</form>
<div class="ad">Buy</div><aside>Also</aside><ul><li>first<li>second</ul><!-- no --><section class="comment-list"><p>Nice!</section></article>
<div>Beside</div><footer>&copy;</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "The & head\nOne bold line\nTwo <b>\nfirst\nsecond"),
    ("plain words", "plain words"), ("<p>a<p>b</p>c", "a\nb\nc"), ("<div class=sidebar><p>x</div><p>y", "y"), ("", ""), (None, ""), ("<<p>&#x41;&bogus;", "<\nA&bogus;"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"), ("<b>" * 3000 + "deep", "deep"),
])
def test_names_tell_an_article_from_its_surroundings(html, text):
    assert "\n".join(b["text"] for b in page_text.page_blocks(html) if b["bonus"] >= 0) == text


def test_a_site_gives_away_furniture_that_has_no_name(spark):
    def page(i: int) -> str:
        return f"<div class=k1><p>Buy at our shop {'now' if i % 2 else 'today'}</p></div><div class=k2><p>Story {i // 3} of many</p><p>More {i}</p></div>"

    rows = [(i, f"https://Shop.example/{i}", page(i), "t", "s") for i in range(40)] + [(i, f"http://rare.example/{i}", page(i), "t", "s") for i in range(3)]
    rows += [(None, None, None, None, None), (1, "no address", "<p>x", "t", "s")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, _site string").repartition(4)
    got = Counter((r["page_id"], r["url"], r["text"], r["_site"]) for r in page_text.with_main_text(pages).collect())
    want = Counter((i, f"https://Shop.example/{i}", f"Story {i // 3} of many\nMore {i}", "s") for i in range(40))
    want += Counter((i, f"http://rare.example/{i}", f"Buy at our shop {'now' if i % 2 else 'today'}\nStory 0 of many\nMore {i}", "s") for i in range(3))
    assert got == want + Counter([(None, None, "", None), (1, "no address", "x", "s")])
    assert page_text.with_main_text(pages.limit(0)).collect() == []


def test_importance_is_worked_out_from_shares_of_pages(spark):
    # Four made-up pages: one text in all of them, one in two, two texts of their own.
    rows = [("s", [(1, "same", 0, 0), (2, text, i % 2, 0)]) for i, text in enumerate(["a", "a", "b", "c"])]
    pages = spark.createDataFrame(rows, f"_site string, _blocks {page_text.BLOCKS}")
    got = {r["node"]: (r["pages"], round(r["importance"], 6)) for r in page_text.site_trees(pages).collect()}
    assert got == {1: (4, 0.0), 2: (4, round(0.9 * (1 - (0.5 + 0 + 0) / 3) + 0.1 * 0.5, 6))}
