"""Main text of web pages, by semantic markup and by what the pages of a host have in common."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Different pages of a host that a block of its template stands on: the fewest, and their least share.
LEAST_PAGES, LEAST_SHARE = 4, 0.3
#: Most hosts whose templates are sent to every task; more are joined by a shuffle.
FEW_HOSTS = 100_000

#: Elements that never hold the article.
ASIDE = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split()
)
#: Words in class, id or role that hint at what surrounds an article; a form is such a hint, too.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|footer|masthead|cookies?"
    r"|consent|notice|newsletter|subscribe|share|social|related|comments?|replies|disqus|popup|modal|login|search"
    r"|complementary|contentinfo)(?:$|[\s_-])"
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements nested deeper are read as part of the one above.
DEEPEST = 200
#: A new element of the first kind ends an open one of the second.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CLOSES |= {t: {"p"} for t in "article blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul aside".split()}


def joined(parts: Iterable[str]) -> str:
    """The parts as one text, with one blank for white space."""
    return " ".join("".join(parts).split())


class Page(HTMLParser):
    """Reads a page into its blocks of text and their places in the tree, with the hints at what surrounds the article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Open elements with their label (name and class), whether they are left out, and the numbers of the hinted elements that hold them.
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
        self.hints = 0
        self.texts: list[str] = []
        self.paths: list[str] = []
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        #: The parts of each block, with the hinted elements around them.
        self.pieces: list[list[tuple[str, tuple[int, ...]]]] = []
        self.articles: list[int] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        parts, self.parts = self.parts, []
        # A block is known by its text without hinted elements inside it.
        outer = min((len(hints) for part, hints in parts if not part.isspace()), default=0)
        text = joined(part for part, hints in parts if len(hints) <= outer)
        if text:
            self.pieces.append(parts)
            self.texts.append(text)
            self.paths.append("/".join(label for t, label, *_ in self.open if t not in INLINE))
            if any(t in ("article", "main") for t, *_ in self.open):
                self.articles.append(len(self.texts) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((" ", self.open[-1][3]))
        if tag not in INLINE:
            self.end_block()
        if tag in CLOSES:
            # An unclosed element ends here, with the inline elements inside it.
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in CLOSES[tag]:
                    del self.open[i:]
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag in VOID or len(self.open) > DEEPEST:
            return
        known = {k: v or "" for k, v in attrs}
        marks = " ".join(known.get(k, "") for k in ("class", "id", "role")).lower()
        hidden = "hidden" in known or "display:none" in known.get("style", "").replace(" ", "")
        # A header belongs to the page unless it stands in an article.
        header = tag == "header" and not any(t == "article" for t, *_ in self.open)
        body = tag in ("html", "body", "main", "article")
        skipped = self.open[-1][2] or tag in ASIDE or header or (not body and hidden)
        hints = self.open[-1][3]
        if not body and not skipped and (tag == "form" or MARKS.search(marks)):
            hints, self.hints = (*hints, self.hints), self.hints + 1
        self.open.append((tag, f"{tag}.{known.get('class', '')}", skipped, hints))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or any(t not in INLINE for t, *_ in self.open[i:]):
                    self.end_block()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append((data, self.open[-1][3]))

    def unknown_decl(self, data: str) -> None:
        """Marked sections hold no text of the article."""


def entry(path: str, text: str) -> int:
    """What a template knows of a block: its place in the tree and its text."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks of the article, or of the whole page if nothing marks the article, without the template's.

    Hinted elements are left out, and an article or main element is preferred
    to what is beside it, unless that loses most of the text that is not the
    template's: then the element only wraps the article, or is not the article.
    """
    page = Page(html or "")
    own = [i for i in range(len(page.texts)) if not template or entry(page.paths[i], page.texts[i]) not in template]
    if page.hints:
        held = [0] * page.hints
        total = 0
        for i in own:
            for part, hints in page.pieces[i]:
                size = len(part.strip())
                total += size
                for hint in hints:
                    held[hint] += size
        texts = {i: joined(part for part, hints in page.pieces[i] if all(2 * held[h] > total for h in hints)) for i in own}
    else:
        texts = {i: page.texts[i] for i in own}
    articles = {i: texts[i] for i in page.articles if i in texts}
    if 2 * sum(map(len, articles.values())) >= sum(map(len, texts.values())):
        texts = articles if page.articles else texts
    return "\n\n".join(text for text in texts.values() if text)


def host(url: str = "url") -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """(host, template) of every host that shows one.

    A template holds the blocks that stand in the same place of the tree on at
    least LEAST_PAGES pages of the host and on the share LEAST_SHARE of them, so
    a host may have several layouts.  All pages count; those with equal texts
    count once.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            keys: list[int] = []
            entries: list[int | None] = []
            for row, html in enumerate(batch["html"]):
                page = Page(html.as_py())
                if page.texts:
                    key = entry("", "\n".join(page.texts))
                    # The page itself is counted under a null entry.
                    own = [None, *{entry(path, text) for path, text in zip(page.paths, page.texts, strict=True)}]
                    rows += [row] * len(own)
                    keys += [key] * len(own)
                    entries += own
            hosts = batch["_host"].take(pa.array(rows, pa.int64()))
            yield pa.record_batch([hosts, pa.array(keys, pa.int64()), pa.array(entries, pa.int64())], ["_host", "_page", "_entry"])

    found = pages.where("html is not null").select(host().alias("_host"), "html").mapInArrow(blocks, "_host string, _page long, _entry long")
    counts = found.distinct().groupBy("_host", "_entry").count().where(F.col("count") >= LEAST_PAGES).checkpoint()
    sizes = counts.where("_entry is null").select("_host", F.col("count").alias("_pages"))
    usual = counts.where("_entry is not null").join(sizes, "_host").where(F.col("count") >= LEAST_SHARE * F.col("_pages"))
    return usual.groupBy("_host").agg(F.collect_list("_entry").alias("_template"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, comments and what many pages of its host have in common in
    the same place.  White space in a block becomes one blank, and an empty line
    parts blocks.  Null and empty pages have an empty text; a page without url
    belongs to one host of such pages.  Every row gives one row.
    """
    from tictrail.session import shared_dir

    shared_dir(pages.sparkSession)
    known = templates(pages).checkpoint()
    known = F.broadcast(known) if known.count() <= FEW_HOSTS else known
    ids = pages.schema["page_id"].dataType.simpleString()
    joined = pages.select("page_id", "url", "html", host().alias("_host")).join(known, "_host", "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: dict[str, frozenset[int]] = {}
            texts = []
            for name, html, template in zip(batch["_host"], batch["html"], batch["_template"], strict=True):
                if (own := kept.get(name.as_py())) is None:
                    own = kept[name.as_py()] = frozenset(template.as_py() or ())
                texts.append(main_text(html.as_py(), own))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    out = joined.mapInArrow(read, f"page_id {ids}, url string, text string")
    return out.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
