"""Main text of web pages: a site's template is what recurs on many of its pages.

Every element outside a page's article gets a hash of its whole subtree. Spark
counts on how many different pages of a host each subtree occurs; subtrees that
recur are the site's template and are deleted. What is left of elements that are page
furniture by name or class (menus, footers, forms, adverts, comments and the
like) goes too, so that hosts with few pages are cleaned as well. Nothing in an
article is taken for template: passages that articles share are content. So is
an article's own header, which holds its title; only the page's header goes.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import add_columns, texts
from parcela.session import fresh_workspace

# A subtree on this many different pages of a host is template, however many pages the host has.
MIN_PAGES = 5

# Elements nested deeper than this are read as if they lay side by side, as browsers do.
DEEPEST = 512

# Quotes enclose a value only right after an equals sign; elsewhere they are ordinary characters.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?|[^>=])*+)>"
    r"|<[!?][^>]*>",
    re.S,
)
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript")}
MARKS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
FURNITURE = frozenset(
    "aside button dialog footer head header iframe input menu nav noscript object script select style svg template "
    "textarea title".split()
)
FURNITURE_MARKS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that say nothing about what an element holds when they stand next to one of those.
PLAIN_MARKS = frozenset(
    "area bar block bottom box button buttons container content inner item items left link links list outer panel post "
    "posts right section site thread top wrap wrapper".split()
)
# Elements that no class makes furniture.
CONTENT = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements of running text. Their ids often repeat a heading, such as "related-work".
PROSE = HEADINGS | frozenset("blockquote caption dd dt figcaption li p pre td th".split())
# A form around one of these holds a page, not just fields to fill in.
PAGE_PARTS = frozenset("article footer h1 header main nav".split())
# Classes that tell what else a page has or allows, such as "has-sidebar" and "comments-open".
REMARK = re.compile(r"(?:has|with|without|no)[-_].*|.*[-_](?:open|closed|enabled|disabled)")
# Elements that a start tag of these closes if they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("article aside body div dl footer header main nav ol section table td th ul".split())


class Element:
    """An element: its name and parent, whether it is furniture by name or by class, and what its subtree's hash covers.

    A form counts as marked by class, since one may surround a whole page.
    """

    __slots__ = ("name", "parent", "named", "marked", "inside", "covered", "subtree", "article", "size")

    def __init__(self, name: str, parent: Element | None = None, marked: bool = False, subtree: int = 0):
        self.name, self.parent, self.marked, self.subtree = name, parent, marked, subtree
        own_header = name == "header" and parent is not None and parent.inside
        self.named = name in FURNITURE and not own_header or parent is not None and parent.named
        self.inside = parent is not None and parent.inside or name == "article" and not self.named
        self.article = self if name == "article" else parent and parent.article
        self.size = 0  # characters of text, if an article
        self.covered = [name]

    def is_furniture(self) -> bool:
        element = self
        while element is not None and not element.marked:
            element = element.parent
        return self.named or element is not None


def _is_marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether a class, id or role names an element as furniture.

    In an article, and for elements of running text, all words of the class or
    id must do so: "share-buttons" is furniture there, "share-price" is not.
    """
    if not attributes or name in CONTENT:
        return False
    strict = inside or name in PROSE
    for mark in " ".join("".join(found) for found in MARKS.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", mark)) - {""}
        if words & FURNITURE_MARKS and not REMARK.fullmatch(mark) and not (strict and words - FURNITURE_MARKS - PLAIN_MARKS):
            return True
    return False


class PageReader:
    """Reads one page into blocks ``(text, furniture, subtrees)`` and hashes of the subtrees outside its articles.

    The subtrees of a block are numbers of the elements around it that are
    outside articles; ``hashes`` maps them to the hash of an element's name,
    text and descendants. What contains ``main`` or the page's own article is
    not furniture by class, nor is a form around other parts of a page. That article is the first with at least a quarter of
    the longest one's text, as teasers are short and comments come later.
    """

    def __init__(self, html: str):
        self.hashes: dict[int, int] = {}
        self.text: list[str] = []
        self.count = 0
        self.open = [Element("")]
        self.content: list[Element] = []
        self.forms: list[Element] = []  # open forms that hold nothing but fields so far
        self.found: list[tuple[str, Element, tuple[int, ...]]] = []
        at = 0
        while match := MARKUP.search(html, at):
            self._add_text(html[at : match.start()])
            at = match.end()
            name = (match[2] or "").lower()
            if name and match[1]:
                self._end(name)
            elif name:
                if name in RAW:
                    closing = RAW[name].search(html, at)
                    at = closing.end() if closing else len(html)
                else:
                    self._start(name, match[3])
        self._add_text(html[at:])
        while len(self.open) > 1:
            self._close()
        self._flush()
        self.digest = self._hash(self.open[0])
        self._free_content()
        self.blocks = [(text, element.is_furniture(), around) for text, element, around in self.found]

    def _free_content(self) -> None:
        """Takes the marks from all elements around the page's content."""
        longest = max((element.size for element in self.content), default=0)
        own = next((element for element in self.content if element.size and 4 * element.size >= longest), None)
        for element in [own, *(element for element in self.content if element.name == "main")]:
            while element is not None:
                element.marked = False
                element = element.parent

    def _add_text(self, text: str) -> None:
        if text:
            self.text.append(text)

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if text:
            top = self.open[-1]
            top.covered.append(text)
            around = () if top.inside else tuple(element.subtree for element in self.open[1:])
            self.found.append((text, top, around))
            if top.article and not top.named:
                top.article.size += len(text)

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            if name == "br":
                self.text.append(" ")
            elif name == "hr":
                self._flush()
            return
        if name not in BLOCKS and name not in FURNITURE:
            return  # inline markup neither ends a block nor needs a subtree
        self._flush()
        if name in BLOCKS and self.open[-1].name == "p":
            self._close()
        closes = CLOSES.get(name, ())
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in closes:
                while len(self.open) > depth:
                    self._close()
            elif self.open[depth].name in SCOPES:
                break
        if len(self.open) > DEEPEST:
            self._close()
        top = self.open[-1]
        self.count += 1
        if name in PAGE_PARTS and not top.inside:
            for around in self.forms:
                around.marked = False
            self.forms.clear()
        marked = _is_marked(name, attributes, top.inside)
        element = Element(name, top, marked or name == "form", self.count)
        if name == "form" and not marked:
            self.forms.append(element)
        self.open.append(element)
        if name in ("main", "article") and not element.named:
            self.content.append(element)

    def _end(self, name: str) -> None:
        if name not in BLOCKS and name not in FURNITURE:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == name:
                self._flush()
                while len(self.open) > depth:
                    self._close()
                return

    def _close(self) -> None:
        self._flush()
        element = self.open.pop()
        if self.forms and self.forms[-1] is element:
            self.forms.pop()
        digest = self._hash(element)
        self.open[-1].covered.append(str(digest))
        # A heading such as "References" recurs above different texts, so it is template only as part of a larger subtree.
        if not element.inside and len(element.covered) > 1 and element.name not in HEADINGS:
            self.hashes[element.subtree] = digest

    def _hash(self, element: Element) -> int:
        digest = blake2b("\0".join(element.covered).encode("utf-8", "replace"), digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)


READ = "blocks array<struct<text: string, subtrees: array<bigint>>>, subtrees array<bigint>, digest bigint"


def read_pages(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The ``keep`` columns plus what a page holds.

    ``blocks`` are the texts that are no furniture, in page order, with the
    hashes of the subtrees around each; ``subtrees`` are the hashes of all
    subtrees outside articles, and ``digest`` is that of the page.
    """

    def work(column: pa.Array) -> list:
        blocks, subtrees, digests = [], [], []
        for value in texts(column):
            page = PageReader(value)
            blocks.append(
                [
                    {"text": text, "subtrees": [page.hashes[i] for i in around if i in page.hashes]}
                    for text, furniture, around in page.blocks
                    if not furniture
                ]
            )
            subtrees.append(list(set(page.hashes.values())))
            digests.append(page.digest)
        return [blocks, subtrees, digests]

    return add_columns(pages, [html], keep, READ, lambda: work)


def site_templates(read: DataFrame) -> DataFrame:
    """The subtrees on at least ``MIN_PAGES`` different pages of a host, as rows ``(host, subtree)``."""
    different = read.select("host", "digest", "subtrees").dropDuplicates(["host", "digest"])
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count()
    return counts.where(F.col("count") >= MIN_PAGES).select("host", "subtree")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its key and address, ``text`` (blocks joined by an empty line) and ``n_chars``.

    The text is empty, not null, for null or empty pages and where nothing but
    template and furniture is found. Broken markup is read as far as it goes.
    Pages with a null address form one host. Repeated pages keep a row each, but
    count as one page, so that copies of a page do not make it template.
    """
    folder = fresh_workspace(pages.sparkSession, "pages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """The written table, whose size lets Spark choose between sending it to all executors and a shuffle."""
        frame.write.parquet(f"{folder}/{name}")
        return pages.sparkSession.read.parquet(f"{folder}/{name}")

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/:?#]+)", 1))
    named = read_pages(pages, [key, url], html).toDF("key", "url", "blocks", "subtrees", "digest")
    read = stored(named.withColumn("host", host).withColumn("row", F.monotonically_increasing_id()), "read")
    around = read.select("row", "host", F.explode(F.array_distinct(F.flatten("blocks.subtrees"))).alias("subtree"))
    met = around.join(stored(site_templates(read), "templates"), ["host", "subtree"])
    templates = stored(met.groupBy("row").agg(F.collect_set("subtree").alias("template")), "met")
    kept = F.filter("blocks", lambda block: F.col("template").isNull() | ~F.arrays_overlap(block["subtrees"], "template"))
    return (
        read.join(templates, "row", "left")
        .select("key", "url", F.array_join(kept["text"], "\n\n").alias("text"))
        .select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
    )
