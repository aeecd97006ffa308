"""The main text of web pages, found with a style tree for each site.

All pages of a host are merged into one tree. Its nodes are the elements that
hold text, told apart by their path of tags and class words. Per node the tree
counts in how many pages it occurs, in how many each of its texts occurs, and how
the pages dress it up. Two entropies then give its importance (:func:`_importance`):
text that differs from page to page, in a form that differs too, is what pages are
written for; text that many pages share is furniture, and its branches are removed
from every page.

Names help where a site has too few pages to tell. HTML's own elements for menus,
headers, footers, sidebars and forms, and the usual class words for them, for
notices, adverts and reader comments, lower the importance of a block by 1, and so
does a place outside the article if the page marks one up. Headings and paragraphs of
a marked article gain 1, as copies of an article on one site would look like
furniture otherwise. What is left below :data:`LEAST_IMPORTANCE` is removed.

A block is the text between two block-level tags: references are decoded, white
space becomes one space, and blocks are joined by a line feed. A page that is null,
empty or without main text has an empty text. Pages without a host are one site.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barflow.session import new_work_dir

#: Elements whose content is no text of the page.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select datalist textarea button title".split())
#: Elements that HTML has for furniture.
FURNITURE = frozenset("nav footer aside form dialog menu header".split())
#: Class words and ids that sites use for it.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion newsletter subscribe popup modal cookie cookies consent "
    "notice notices gdpr nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar widget widgets footer masthead toolbar "
    "comment comments commentlist disqus respond share sharing social related recommended login signup search".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words that turn a class into a remark about the page, as in ``has-sidebar``.
REMARKS = frozenset("has no with without open closed enabled".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: A start tag on the left ends open elements on the right, if no element in between holds them.
ENDS = {tag: frozenset(["p"]) for tag in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
ENDS |= {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]), "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "body": frozenset(["head"])}
HOLDS = frozenset("html body table ul ol dl div section article main aside nav header footer form td th".split())

#: A node under this importance is furniture, if at least so many pages have it.
LEAST_IMPORTANCE, LEAST_PAGES = 0.5, 10
#: Weight of a node's texts against its form.
CONTENT_WEIGHT = 0.9

BLOCKS = "array<struct<node: bigint, text: string, form: bigint, bonus: int>>"
BLOCKS_ARROW = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string()), ("form", pa.int64()), ("bonus", pa.int32())]))


@lru_cache(1 << 16)
def _hash(text: str, seed: int = 0) -> int:
    value = xxh3_64_intdigest(text.encode("utf-8", "replace"), seed & (1 << 64) - 1)
    return value - (value >> 63 << 64)


@lru_cache(1 << 16)
def _is_furniture(tag: str, names: str, role: str | None, in_article: bool) -> bool:
    """Whether an element's name, role or class words say that it is no main text."""
    if tag in ("html", "body", "main"):
        return False
    # The header of an article holds its headline.
    if tag in FURNITURE and not (tag == "header" and in_article) or role in FURNITURE_ROLES:
        return True
    for name in names.lower().split():
        words = set(re.split("[-_]+", name))
        if words & FURNITURE_WORDS and not words & REMARKS:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects a page's blocks of text, each with its place in the page's tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        self.blocks: list[dict] = []
        self.has_article = False
        self.text: list[str] = []
        self.form: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag == "br":
            self.form.append(tag)
        else:
            self.end_block()
        if tag in ENDS:
            self.end_elements(ENDS[tag])
        if tag in VOID:
            return
        _, path, hidden, furniture, article = self.open[-1]
        attributes = dict(attrs)
        names, role = attributes.get("class") or "", attributes.get("role")
        if tag not in INLINE:
            # Long numbers in a class name a page, not a place.
            path = _hash(f"{tag}.{re.sub('[0-9]{3,}', '', names)}", path)
        hidden = hidden or tag in HIDDEN or "hidden" in attributes
        furniture = furniture or _is_furniture(tag, f"{names} {attributes.get('id') or ''}", role, article)
        self.open.append((tag, path, hidden, furniture, article or tag in ("article", "main") or role == "main"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            # An inline end tag closes nothing outside its block.
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def end_elements(self, ended: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ended:
                del self.open[at:]
                return self.end_elements(ended)
            if self.open[at][0] in HOLDS:
                return

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, node, _, _, in_article = next(o for o in reversed(self.open) if o[0] not in INLINE)
            furniture = self.open[-1][3]
            self.has_article |= in_article and not furniture
            bonus = -1 if furniture else int(in_article and tag in PROSE)
            self.blocks.append({"node": node, "text": text, "form": _hash(" ".join(self.form)), "bonus": bonus, "in_article": in_article})
        self.text, self.form = [], []

    def updatepos(self, i: int, j: int) -> int:
        """Skip the count of lines, which nothing here needs."""
        return j


def page_blocks(html: str | None) -> list[dict]:
    """The blocks of text of a page in their order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    for block in parser.blocks:
        if parser.has_article and not block.pop("in_article"):
            block["bonus"] = -1
    return parser.blocks


def _parsed(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for html in pages:
        yield pa.array([page_blocks(page.as_py()) for page in html], BLOCKS_ARROW)


def blocks_of(html: str) -> Column:
    """A column of pages as arrays of their blocks."""
    return F.arrow_udf(_parsed, BLOCKS)(html)


def host(url: Column) -> Column:
    """What stands between the scheme and the path, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def site_trees(pages: DataFrame) -> DataFrame:
    """(site, node, pages, importance) for every node of every site, from pages with ``_site`` and ``_blocks``.

    A text in c of a node's m pages has the entropy log c / log m, so that one in every page has 1.
    The importance of the texts is 1 less their mean entropy, each text counting once however many
    pages copy it. The importance of the form is the entropy of the forms among the pages.
    """
    def seen(kind: int, value: Column) -> Column:
        return F.transform("_blocks", lambda b: F.struct(b.node.alias("node"), F.lit(kind).alias("kind"), value(b).alias("value")))

    once = F.array_distinct(F.concat(seen(0, lambda b: F.lit(0).cast("long")), seen(1, lambda b: F.xxhash64(b.text)), seen(2, lambda b: b.form)))
    counts = pages.select("_site", F.explode(once).alias("s")).groupBy("_site", "s.node", "s.kind", "s.value").agg(F.count("*").alias("n"))
    kind, n = F.col("kind"), F.col("n")
    sums = counts.groupBy("_site", "node").agg(
        F.max(F.when(kind == 0, n)).alias("pages"),
        F.avg(F.when(kind == 1, F.log(n))).alias("text"),
        F.sum(F.when(kind == 2, n)).alias("forms"),
        F.sum(F.when(kind == 2, n * F.log(n))).alias("form"),
    )
    most = F.log("pages")
    text = 1 - F.col("text") / most
    form = F.least((F.log("forms") - F.col("form") / F.col("forms")) / most, F.lit(1.0))
    importance = F.when(F.col("pages") > 1, CONTENT_WEIGHT * text + (1 - CONTENT_WEIGHT) * form).otherwise(1.0)
    return sums.select(F.col("_site").alias("site"), "node", "pages", importance.alias("importance"))


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The pages with their main text as ``text`` in place of the markup.

    Pages are parsed once, and their blocks stored in the shared folder. A column named text is replaced.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in (html, "text")]
    folder = new_work_dir(spark, "page-blocks")
    pages.select(F.struct(*kept).alias("page"), host(F.col(url)).alias("_site"), blocks_of(html).alias("_blocks")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    low = site_trees(stored).filter((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    low.groupBy(F.col("site").alias("_of")).agg(F.collect_set("node").alias("_low")).write.parquet(f"{folder}-furniture")
    # Once written, the list's size is known, and Spark need not move the pages to it while it is small.
    judged = stored.join(spark.read.parquet(f"{folder}-furniture"), F.col("_site") == F.col("_of"), "left")
    unimportant = F.coalesce("_low", F.array().cast("array<bigint>"))
    stays = F.filter("_blocks", lambda b: (b.bonus > 0) | (b.bonus == 0) & ~F.array_contains(unimportant, b.node))
    return judged.select("page.*", F.array_join(F.transform(stays, lambda b: b.text), "\n").alias("text"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
