"""Main text of web pages, taken from the container that a host's pages agree on.

Pages of one host share a template. Each page scores its containers by the text they
hold outside links and votes for the path of the best one: tags with classes, without
numbers. Spark counts the votes per host, and every page is read again at its host's
winning path. A page without that path uses its own best container. Since headlines,
leads and further sections often stand beside the best container, the text is that of
the whole article around it.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.words import slices
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

TOKEN = regex.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", regex.I | regex.S)
CLASS = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", regex.I)

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "tr", "table", "tbody", "center"}
HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = CONTAINERS | HEADLINES | {"p", "li", "ul", "ol", "dl", "dt", "dd", "pre",
                                   "blockquote", "figure", "figcaption", "th", "hr", "address", "details", "summary"}
# Lists, paragraphs and the like: left out with all they hold if they are named like noise.
PARTS = BLOCKS - CONTAINERS - HEADLINES - {"hr"}
ITEMS = {"li", "dt", "dd"}
# Never part of the article; a header is, if it stands inside one.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header", "head"}
_NOISE = (r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|notice|popup|modal|nav[a-z]*|menu|"
          r"breadcrumbs?|sidebar|side|widget|footer|header|masthead|comments?|replies|disqus|share|social|related|"
          r"recommended|newsletter|subscribe|login|search|pagination|pager)")
_PART = (r"(?:site|page|main|global|primary|secondary|top|bottom|left|right|mobile|desktop|sticky|sub|mega|dropdown|wp|"
         r"google|gdpr|user|post|posts|entry|article|area|list|box|bar|container|wrapper|wrap|section|block|inner|body|"
         r"links?|buttons?|form|items?|title|\d+)")
# A whole name such as "ad-1", "main-nav" or "cookie-banner"; "no-sidebar" and "has-nav" say something else.
NOISE = regex.compile(rf"(?:{_PART}[-_]+)*+{_NOISE}\d*(?:[-_]+(?:{_NOISE}|{_PART})\d*)*", regex.I)
READERS = regex.compile(r"(?<![a-z])(?:comments?|replies|disqus)(?![a-z])", regex.I)


def names(attributes: str) -> list[str]:
    """The classes, id and role of a tag."""
    return " ".join("".join(filter(None, m)) for m in CLASS.findall(attributes)).split()


def is_noise(labels: list[str]) -> bool:
    return any(NOISE.fullmatch(label) for label in labels)


@dataclass
class Container:
    """An open or finished container: its path, its blocks' positions, and the text it holds itself.

    ``above`` is the container around it, ``article`` the outermost article element that it is
    or stands in, and ``main`` the same for main elements.
    """

    path: str
    first: int
    last: int = 0
    score: float = 0.0
    above: Container | None = None
    article: Container | None = None
    main: Container | None = None


@dataclass
class Page:
    """The text blocks of a page outside its menus and the like, and its containers.

    ``linked`` says how much of each block is links; those of a page's title don't count.
    Headlines that are links to other pages are not in ``headlines``.
    """

    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    headlines: set[int] = field(default_factory=set)
    containers: list[Container] = field(default_factory=list)

    def best(self, path: str | None = None) -> Container | None:
        """The best container, among those at ``path`` if there are any."""
        fitting = [c for c in self.containers if c.path == path] or self.containers
        return max(fitting, key=lambda c: c.score, default=None)

    def text(self, path: str | None) -> str:
        """All blocks of the articles around the containers at the path, or else around the best one."""
        chosen = [c for c in self.containers if c.path == path and c.score > 0] or [c for c in [self.best()] if c]
        inside = {i for c in chosen for i in range(c.first, c.last)}
        if chosen and chosen[0].article:
            for article in {id(c.article): c.article for c in chosen}.values():
                inside.update(range(article.first, article.last))
        elif chosen and chosen[0].main:
            for main in {id(c.main): c.main for c in chosen}.values():
                inside.update(i for i in range(main.first, main.last) if not self._mostly_links([i]))
        elif chosen:
            self._widen(chosen[0], inside)
        return "\n".join(self.blocks[i] for i in sorted(inside))

    def _mostly_links(self, blocks: list[int]) -> bool:
        return 2 * sum(self.linked[i] for i in blocks) > sum(len(self.blocks[i]) for i in blocks)

    def _widen(self, inner: Container, inside: set[int]) -> None:
        """Add what stands around a container, outwards until that is mostly links without a headline."""
        while outer := inner.above:
            around = [i for i in (*range(outer.first, inner.first), *range(inner.last, outer.last)) if i not in inside]
            if self._mostly_links(around) and self.headlines.isdisjoint(around):
                break
            inside.update(i for i in around if not self._mostly_links([i]))
            inner = outer


def article_wrappers(source: str, tags: list[regex.Match]) -> set[int]:
    """Where forms and containers named like noise start that hold the article all the same.

    They enclose a main element or the longest article element, or hold most of the text
    outside links. Readers' comments may well be longer than the article, so their length
    says nothing.
    """
    written = at = 0
    in_link = False
    stack: list[tuple[str, int, int, list[str]]] = []
    suspects: list[tuple[int, int, int, bool]] = []
    articles: list[tuple[int, int]] = []
    mains: list[int] = []

    def pop() -> None:
        name, start, before, labels = stack.pop()
        if name == "main":
            mains.append(start)
        elif name == "article":
            if not is_noise(labels):
                articles.append((written - before, start))
        elif name == "form" or name not in ("html", "body") and is_noise(labels):
            suspects.append((start, at, written - before, any(map(READERS.search, labels))))

    for tag in tags:
        if not in_link:
            written += len(source[at:tag.start()].strip())
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name not in CONTAINERS and name != "form":
            continue
        if not tag[2]:
            stack.append((name, tag.start(), written, names(tag[4])))
        elif any(name == other for other, *_ in stack):
            while stack[-1][0] != name:
                pop()
            pop()
    written += len(source[at:].strip())
    at = len(source)
    while stack:
        pop()
    marks = mains + [start for _, start in [max(articles, default=(0, -1))]]
    return {start for start, end, length, readers in suspects
            if any(start < mark < end for mark in marks) or 2 * length > written and not readers}


def read_page(source: str) -> Page:
    """Split a page into blocks and score its containers.

    A container gets the length of the text directly in it or in its paragraphs,
    less the text of links, and half of that goes to its parent.
    """
    page, pieces, links = Page(), [], 0
    root = Container("", 0)
    stack: list[tuple[str, Container | None, bool]] = []
    hidden = in_link = 0
    at = 0
    tags = list(TOKEN.finditer(source))
    wrappers = article_wrappers(source, tags)

    def close_block(name: str = "") -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append(text)
            if name == "h1" or name in HEADLINES and not links:
                page.headlines.add(len(page.linked))
            page.linked.append(0 if name == "h1" else links)
            owners = [c for _, c, _ in stack if c][-2:]
            for share, owner in zip((1.0, 0.5), reversed(owners)):
                owner.score += share * (len(text) - 2 * links)
        links = 0

    def pop() -> None:
        nonlocal hidden
        _, container, hides = stack.pop()
        hidden -= hides
        if container:
            container.last = len(page.blocks)

    for token in tags:
        if token.start() > at and not hidden:
            pieces.append(source[at:token.start()])
            links += in_link and token.start() - at
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not token[2]
        if name in BLOCKS or name in ASIDE:
            close_block(name if token[2] else "")
        if name in BLOCKS and stack and not token[2] and (
                stack[-1][0] == "p" or name in ITEMS and stack[-1][0] in ITEMS):
            pop()
        if name in PARTS and not token[2]:
            noisy = is_noise(names(token[4]))
            if hidden or noisy:
                stack.append((name, None, noisy))
                hidden += noisy
            continue
        if name not in CONTAINERS and name not in ASIDE and name not in PARTS:
            continue
        if token[2]:
            if name in PARTS - {"p"} and all(tag != name for tag, _, _ in stack):
                while stack and stack[-1][0] in PARTS:
                    pop()
            if any(tag == name for tag, _, _ in stack):
                while stack[-1][0] != name:
                    pop()
                pop()
            continue
        if name == "body" and any(tag == "head" for tag, _, _ in stack):
            while stack.pop()[0] != "head":
                pass
            hidden = 0
        labels = names(token[4])
        inside = any(tag in ("article", "main") for tag, _, _ in stack)
        hides = token.start() not in wrappers and (name in ASIDE and not (name == "header" and inside) or (
            name not in ("html", "body", "main", "article") and is_noise(labels)))
        container = None
        if name in CONTAINERS and not hides and not hidden:
            label = name + "".join(f".{part}" for part in sorted({regex.sub(r"\d+", "", part) for part in labels} - {""}))
            above = next((c for _, c, _ in reversed(stack) if c), root)
            container = Container(f"{above.path}/{label}", len(page.blocks), above=above)
            container.article = above.article or (container if name == "article" else None)
            container.main = above.main or (container if name == "main" else None)
            page.containers.append(container)
        stack.append((name, container, hides))
        hidden += hides
    if not hidden:
        pieces.append(source[at:])
    close_block()
    while stack:
        pop()
    root.last = len(page.blocks)
    if not page.containers and page.blocks:
        page.containers.append(Container("", 0, len(page.blocks), 1.0))
    return page


def _host() -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with most votes among a host's pages."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            best = [read_page(source or "").best() for source in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([c and c.path for c in best], pa.string())],
                                             names=["host", "path"])

    votes = pages.select(_host().alias("host"), "html").mapInArrow(vote, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("top")).select("host", "top.path")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text, n_chars: the article of every page, one row per row of ``pages``.

    Blocks are joined by a line feed; white space inside a block becomes one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out,
    also as lists or paragraphs inside the article,
    unless the article itself stands in them.
    A null or empty page has an empty text. Pages without a host vote together. Repeated
    pages vote and are extracted each time; null ids and addresses stay null. Other columns
    are ignored.
    """
    winners = materialize(host_paths(pages), "host_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [read_page(source or "").text(path) for source, path in zip(
                batch["html"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    at_path = pages.select("page_id", "url", "html", _host().alias("host")).join(winners, "host", "left")
    return at_path.select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
