"""The main text of web pages.

Templates are found by differencing: each page is compared with the pages before and
after it by URL path on its host that are not copies of it, and their text lines are
aligned by longest common subsequence. Menus, adverts, forms and comments are left
out before.

A page without marked articles loses the lines that it shares with the nearer of the
two. Marked articles stay whole, as stories share lines, too. Only an article that both
pages repeat in full is a teaser or notice of the site and goes, unless it is the
longest of its page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import bounded, texts_of
from ledgerlens.sources.intermediate import stored

# Elements without article text, whatever they hold.
ASIDE_TAGS = frozenset("""
aside button canvas datalist dialog footer head header iframe input menu
nav noscript object option script select style svg template textarea title
""".split())
# Names of such parts of the page in a class, id or role.
ASIDE_NAMES = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment
comments consent contentinfo cookie cookies copyright disclaimer disqus footer
gdpr header login masthead menu modal nav navbar navigation newsletter notice
notices notification overlay pagination popup promo promotion related search
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Words that only say where such a part is or what it is made of, as in "ad-slot".
FILLER_NAMES = frozenset("""
area bar block body bottom box buttons container desktop google inner items left
links list main mobile outer page panel posts primary reader right secondary
section site slot text thread top unit user users widgets wrap wrapper x
""".split())
# Whole names of the part with the article.
ARTICLE_NAMES = frozenset("articlebody article-body main main-content maincontent".split())
BLOCK_TAGS = frozenset("""
address article blockquote body caption dd details div dl dt figcaption figure
h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot
th thead tr ul
""".split())
VOID_TAGS = frozenset("""
area base br col embed hr img input link meta param source track wbr
""".split())
# An open element of the first kind ends where another of its kind starts.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                  "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "option": {"option"}}
NAME = re.compile(r"[a-z]+")
# What a name says of an element can be wrong; a tag or attribute is taken at its word.
SHOWN, ASIDE_BY_NAME, ASIDE = range(3)
NO_ARTICLE, UNSURE_ARTICLE, ARTICLE = range(3)


def names_aside(name: str) -> bool:
    """Whether a whole class, id or role names a part without article text."""
    words = set(NAME.findall(name))
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | FILLER_NAMES


class PageReader(HTMLParser):
    """Collects the text blocks of a page and whether each is inside an article."""

    def __init__(self, form_is_page: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.form_is_page = form_is_page
        self.open: list[tuple[str, int, int, int]] = []  # tag, aside, in an article, which one
        self.articles = 0
        self.pieces: list[str] = []
        self.blocks: list[tuple[int, int, str]] = []

    def _state(self) -> tuple[int, int, int]:
        return self.open[-1][1:] if self.open else (SHOWN, NO_ARTICLE, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((*self._state()[1:], text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS or tag == "form":
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        if self.open and self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            self.open.pop()
        aside, article, number = outer = self._state()
        names = {n for key, value in attrs if key in ("class", "id", "role", "itemprop")
                 for n in (value or "").lower().split()}
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true"
                     for key, value in attrs)
        if hidden or tag in ASIDE_TAGS:
            aside = ASIDE
        elif tag in ("article", "main"):
            # Comments inside an article can be articles, too; they stay aside.
            if aside == ASIDE_BY_NAME and all(name != "article" for name, *_ in self.open):
                aside, article = SHOWN, ARTICLE if tag == "main" else UNSURE_ARTICLE
            article = article or ARTICLE
        else:
            if tag == "form" and not self.form_is_page or (
                    tag not in ("html", "body") and any(map(names_aside, names))):
                aside = max(aside, ASIDE_BY_NAME)
            if not ARTICLE_NAMES.isdisjoint(names):
                article = article or ARTICLE
        if article != outer[1]:
            self.articles += 1
            number = self.articles
        self.open.append((tag, aside, article, number))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in ASIDE_TAGS or tag == "form":
            self.end_block()
        if any(tag == name for name, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.pieces.append(data)


def _read(html: str, form_is_page: bool = False) -> PageReader:
    reader = PageReader(form_is_page)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader


def read_page(html: str | None) -> tuple[list[str], list[int]]:
    """Text lines of a page, and for each the number of its marked article.

    Only lines in articles if there are any, the longest being number 1; else all
    lines, with number 0.

    Articles in a part named like a sidebar are teasers if the page has more
    article text elsewhere. A form is no text, unless the page has no other.
    """
    reader = _read(html or "")
    if not reader.blocks and "<form" in (html or "").lower():
        reader = _read(html, form_is_page=True)
    size = [sum(len(text) for inside, _, text in reader.blocks if inside == kind)
            for kind in (UNSURE_ARTICLE, ARTICLE)]
    least = UNSURE_ARTICLE if size[0] > size[1] else ARTICLE
    article = [block for block in reader.blocks if block[0] >= least]
    if article:
        length: Counter[int] = Counter()
        for _, number, text in article:
            length[number] += len(text)
        rank = {number: i for i, (number, _) in enumerate(length.most_common(), 1)}
        return [text for *_, text in article], [rank[number] for _, number, _ in article]
    return [text for *_, text in reader.blocks], [0] * len(reader.blocks)


def shared_lines(own: list, other: list) -> set[int]:
    """Positions in ``own`` of a longest common subsequence of two lists of lines."""
    places: dict = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence, by length
    chains: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def main_lines(page: dict) -> list[int]:
    """Positions of a page's lines that are main text, told by the pages before and after."""
    articles = page["articles"]
    sides = [side for side in (page["previous"], page["next"]) if side]
    if not any(articles):
        nearest = max(sides, default=None, key=lambda side: _common_start(side["path"], page["path"]))
        shared = shared_lines(page["lines"], nearest["lines"]) if nearest else set()
        return [i for i in range(len(articles)) if i not in shared]
    shared = [shared_lines(page["lines"], side["lines"]) for side in sides]
    repeated = set.intersection(*shared) if len(shared) == 2 else set()
    told = {1} | {number for i, number in enumerate(articles) if i not in repeated}
    return [i for i, number in enumerate(articles) if number in told]


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Add path and lines of the pages before and after each, by path within the host.

    Pages are sorted over all partitions and numbered from the sizes of these,
    so a host of any size is spread and still has no gaps.
    """
    placed = stored(pages.repartitionByRange("host", "path", "row")
                    .sortWithinPartitions("host", "path", "row")
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-pages")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                          .alias("before"))
    numbered = (placed.withColumn("part", part).join(F.broadcast(before), "part")
                .withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)))
    for name, step in (("previous", 1), ("next", -1)):
        other = numbered.select("host", (F.col("place") + step).alias("place"),
                                F.struct("path", "lines").alias(name))
        numbered = numbered.join(other, ["host", "place"], "left")
    return numbered


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The main text of every page: its blocks, one to a line.

    Returns one row per input row: the id, the URL, ``text`` and ``n_chars``.
    Null, empty and text-free pages give an empty text. White space in a block
    becomes one blank. Rows with null or repeated ids or URLs stay apart.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            if batch.num_rows:
                lines, articles = zip(*map(read_page, texts_of(batch.column(2))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(lines, pa.list_(pa.string())),
                     pa.array(articles, pa.list_(pa.int32()))], names=["id", "url", "lines", "articles"])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            kept = []
            for page in batch.select(["path", "lines", "articles", "previous", "next"]).to_pylist():
                main = main_lines(page)
                kept.append(main if len(main) < len(page["lines"]) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("row"), pa.array(kept, pa.list_(pa.int32()))],
                names=["host", "row", "kept"])

    id_type = pages.schema[id_column].dataType.simpleString()
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://", "")
    # Reading the pages twice is cheaper than storing all their lines.
    found = pages.select(id_column, url_column, html_column).mapInArrow(
        read, f"id {id_type}, url string, lines array<string>, articles array<int>").withColumns({
            "host": F.lower(F.substring_index(address, "/", 1)),
            "path": F.regexp_replace(address, "^[^/]*", ""),
            "row": F.unhex(F.md5(F.to_json(F.struct("lines", "articles"))))})
    # Copies of a page share all their lines, so each text is compared once for all of
    # them. Lines are compared by their hashes.
    distinct = (found.where("size(lines) > 0")
                .select("host", "row", "path", "articles",
                        F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"))
                .groupBy("host", "row").agg(F.min("path").alias("path"), F.first("lines").alias("lines"),
                                            F.first("articles").alias("articles")))
    # Pages that stay whole need no entry.
    shortened = stored(
        _with_neighbours(distinct).select("host", "row", "path", "lines", "articles", "previous", "next")
        .mapInArrow(difference, "host string, row binary, kept array<int>").where("kept IS NOT NULL"),
        "main-lines")
    lines = F.when(F.col("kept").isNull(), F.col("lines")).otherwise(
        F.transform("kept", lambda i: F.get("lines", i)))
    texts = (found.join(shortened, ["host", "row"], "left")
             .select("id", "url", F.array_join(lines, "\n").alias("text")))
    return texts.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text",
                        F.char_length("text").cast("long").alias("n_chars"))
