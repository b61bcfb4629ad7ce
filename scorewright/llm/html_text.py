"""The main text of web pages.

Menus, notices and other site templates recur on many pages of a host.  Every
block element, in a page's article as well as outside, is hashed with all it
contains; hashes are counted per host over pages with different articles, and
elements that recur on several of them are removed.  Near copies of an article
share most of their paragraphs, which makes those no template: the pages must
differ in the rest of their articles.  Parts that mark themselves as something
else than the article (navigation, forms, adverts, comments and the like) are
removed wherever they stand, but never an element that holds the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import stored

# An element is template when it recurs on so many different pages of its host, however many pages that has.
RECURRING_PAGES = 5
# Pages on which an element recurs are copies of each other if they share so much of their other sentences, by number and by length.
COPIES_SHARE = 0.5
SKETCH_BITS = 16
# Shorter texts (in bytes) recur by chance in the articles of a large host: answers, headings, cells of tables.
CHANCE_BYTES = 12
CHANCE_BYTES_OF_ITEMS = 60
# Template keys of all hosts that every task may hold, 16 MB.
TEMPLATES_IN_MEMORY = 2_000_000

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
ROLES = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object",
            "canvas", "audio", "video", "fieldset", "label", *RAW}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2",
          "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"} | LEFT_OUT
ITEMS = {"dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "summary", "td", "th", "tr"}
# Words in a class, id or role that name a part other than the article.
OTHER_PARTS = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Those that name such a part also as the last word of a longer name ("reader-comments", but not "has-comments").
LAST_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "breadcrumbs", "comments", "navbar", "replies"}
# What a section of an article may be about as well.
TOPICS = {"search"}
STATES = {"has", "hide", "is", "no", "not", "show", "with", "without"}


@dataclass
class Element:
    tag: str
    named: int  # see _naming
    in_article: bool
    parent: int
    begin: int
    first: int  # of the page's pieces
    end: int = -1
    last: int = -1
    left_out: bool = False


def _naming(attributes: str, in_article: bool) -> int:
    """2 if an element's name is that of a part other than the article, 1 if it only has such a word in it, else 0.

    In an article, ids and labels say what a section is about ("search"), so they are no such names.
    """
    naming = 0
    for found in ROLES.finditer(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1-\2", next(filter(None, found.groups()[1:]), "")).lower()
        if not OTHER_PARTS & set(re.split(r"[^a-z]+", value)):
            continue
        naming = 1
        if found[1].lower() in (("class", "role") if in_article else ("class", "role", "id")):
            for name in value.split():
                words = re.findall("[a-z]+", name)
                if name in OTHER_PARTS and not (in_article and name in TOPICS) or words and words[-1] in LAST_WORDS and words[0] not in STATES:
                    return 2
    return naming


def _leave_out(elements: list[Element], pieces: list[tuple[int, str]]) -> None:
    """Mark the elements that are other parts than the article, with all they contain.

    A page without a marked article may have all its text in a form or in an
    element like "has-sidebar", so one that holds most of the text stays.
    """
    other = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        other[i] = other[e.parent] or e.named == 2 or e.tag in LEFT_OUT and e.tag != "form"
    sizes = [0, *accumulate(0 if other[i] else len(text.strip()) for i, text in pieces)]
    articles = [i for i, e in enumerate(elements) if e.tag == "article"] or [i for i, e in enumerate(elements) if e.tag == "main"]
    holding = {0}
    at = max(articles, key=lambda i: sizes[elements[i].last] - sizes[elements[i].first], default=0)
    while at:
        holding.add(at)
        at = elements[at].parent
    for i, e in enumerate(elements):
        if i not in holding:
            most = not articles and 2 * (sizes[e.last] - sizes[e.first]) > sizes[-1]
            e.left_out = (elements[e.parent].left_out or e.named == 2 or e.tag in LEFT_OUT and not (e.tag == "form" and most)
                          or e.named == 1 and not articles and not most)


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, and its pieces in order: (element, text), or (element, "\\n") where a block begins or ends.

    Tags left open end with their parent, at the next paragraph or item of
    their kind, or with the page.
    """
    elements = [Element("", 0, False, -1, 0, 0)]
    pieces: list[tuple[int, str]] = []
    open_ = [0]
    at = 0

    def close(index: int, where: int) -> None:
        for i in open_[index:]:
            elements[i].end, elements[i].last = where, len(pieces)
        del open_[index:]

    while found := MARKUP.search(html, at):
        if found.start() > at:
            pieces.append((open_[-1], html[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag, attributes = found[2].lower(), found[3]
        if tag in BLOCKS:
            pieces.append((open_[-1], "\n"))
        elif tag == "br":
            pieces.append((open_[-1], " "))
        if found[1]:
            for i in range(len(open_) - 1, 0, -1):
                if elements[open_[i]].tag == tag:
                    close(i, found.end())
                    break
            continue
        if tag in EMPTY:
            continue
        for i in range(len(open_) - 1, 0, -1):  # a paragraph ends at the next block, an item at the next item
            above = elements[open_[i]].tag
            if above == "p" and tag in BLOCKS or above == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close(i, found.start())
                break
            if above in BLOCKS and above != "p":
                break
        parent = elements[open_[-1]]
        named = _naming(attributes, parent.in_article) if attributes and tag not in ("html", "body") else 0
        elements.append(Element(tag, named, parent.in_article or tag in ("article", "main"), open_[-1], found.start(), len(pieces)))
        open_.append(len(elements) - 1)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            close(len(open_) - 1, at)
    if at < len(html):
        pieces.append((open_[-1], html[at:]))
    close(0, len(html))
    _leave_out(elements, pieces)
    return elements, pieces


def _hash(content: str) -> int:
    return int.from_bytes(blake2b(content.encode(), digest_size=8).digest(), "little", signed=True)


def element_key(host: str, subtree: int) -> int:
    """The key of a subtree on a host."""
    return _hash(f"{host} {subtree}")


def _sketches(texts: list[str], elements: list[Element]) -> list[int]:
    """For each element, one bit of each of 32 MinHashes of the sentences that stand outside it.

    In the first 16 all sentences weigh the same, in the others by their length.
    """
    sentences, starts, places = [], [], []
    for i, text in enumerate(texts):
        if text.strip():
            places.append(i + 1)
            starts.append(len(sentences))
            sentences += text.replace("! ", ". ").replace("? ", ". ").split(". ")
    least = np.full((len(texts) + 1, 2 * SKETCH_BITS), np.inf)
    if sentences:
        digests = b"".join(blake2b(x.strip().encode(), digest_size=4 * SKETCH_BITS).digest() for x in sentences)
        draws = -np.log((np.frombuffer(digests, "<u4").reshape(-1, SKETCH_BITS) + 1.0) / 2**32)
        weights = np.array([len(x) + 1 for x in sentences])[:, None]
        least[places] = np.minimum.reduceat(np.hstack([draws, draws / weights]), starts)
    before = np.minimum.accumulate(least)
    after = np.minimum.accumulate(np.roll(least, -1, axis=0)[::-1])[::-1]
    outside = np.minimum(before[[e.first for e in elements]], after[[e.last for e in elements]])
    # A middle bit of the fraction: the last ones may differ between processors.
    return ((outside.view(np.int64) >> 20 & 1) @ (1 << np.arange(2 * SKETCH_BITS))).tolist()


def subtrees(html: str | None) -> tuple[int, dict[int, tuple[int, bool]]]:
    """A hash of the page's article (of the whole page where none is marked), and the hashes of its block elements.

    Each element's hash comes with a sketch of the rest of the article, and
    whether it stands in a marked article under no other part's name.  Parts
    that are left out anyway need no hash, nor do texts in the article that are
    so short that they recur by chance, unless a name marks them as another part.
    """
    html = html or ""
    elements, pieces = parse(html)
    marked = any(e.in_article for e in elements)
    texts = [text if elements[i].in_article or not marked and not elements[i].left_out else "" for i, text in pieces]
    sizes = np.cumsum([0, *(len(text.strip().encode()) for text in texts)])
    found = [e for e in elements[1:] if e.tag in BLOCKS and e.tag not in ("html", "body") and not e.left_out and (
        marked and not e.in_article or sizes[e.last] - sizes[e.first] >= (1 if e.named else CHANCE_BYTES_OF_ITEMS if e.tag in ITEMS else CHANCE_BYTES))]
    return _hash("".join(texts)), {
        _hash(html[e.begin : e.end]): (sketch, e.in_article and not e.named) for e, sketch in zip(found, _sketches(texts, found))} if found else {}


def main_text(html: str | None, template: frozenset[int] | HostTemplates = frozenset()) -> str:
    """The article's text: one line per block, white space in it as single blanks, character references decoded.

    Where the page marks an article, only that counts; ``template`` (hashes of
    subtrees) and the parts that are left out everywhere are removed from it.
    """
    html = html or ""
    elements, pieces = parse(html)
    if any(e.tag == "article" and not e.left_out for e in elements):
        wanted = "article"
    else:
        wanted = "main" if any(e.tag == "main" and not e.left_out for e in elements) else ""
    kept = [not wanted] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        removed = e.left_out or bool(template) and e.tag in BLOCKS and _hash(html[e.begin : e.end]) in template
        kept[i] = not removed and (kept[e.parent] or e.tag == wanted)
        if removed:
            e.left_out = True
        elif elements[e.parent].left_out:
            e.left_out, kept[i] = True, False
    blocks = "".join(text if text == "\n" else unescape(text).replace("\n", " ") for i, text in pieces if text == "\n" or kept[i]).split("\n")
    return "\n".join(line for line in (" ".join(block.split()) for block in blocks) if line)


def host_of(url: str) -> F.Column:
    """The host of a URL column in lower case; empty for a null or relative URL."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per block element of every page with a host, without its text.

    ``pages`` has ``page`` (a key), ``host`` and ``html``.  Returns ``page``,
    ``element`` (a hash of host and subtree), ``article`` and ``subtree``
    (hashes), and ``sketch`` and ``within`` as ``subtrees`` gives them.
    """

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html"))):
                article, found = subtrees(html)
                rows += [(page, element_key(host, subtree), article, subtree, *about) for subtree, about in found.items()]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 5, pa.bool_()])],
                                  ["page", "element", "article", "subtree", "sketch", "within"])

    return stored(pages.select("page", "host", "html").where("host <> ''").mapInArrow(
        found_in, "page long, element long, article long, subtree long, sketch long, within boolean"), "html_text")


def template_elements(found: DataFrame, pages_at_least: int = RECURRING_PAGES) -> DataFrame:
    """The ``element`` keys among ``page_elements`` that recur on different pages of their host.

    Pages with the same article count once, so that copies of a page make
    nothing a template.
    """
    # An element of a host has one key, whatever page it is on.
    recurring = found.select("element", "article").distinct().groupBy("element").count().where(F.col("count") >= pages_at_least)
    # What articles of other hosts hold as well is a phrase that people use, and no template of this one.
    phrases = found.where("within").groupBy("subtree").agg((F.min("element") != F.max("element")).alias("common")).where("common")
    recurring = recurring.join(found.select("element", "subtree", "within").distinct(), "element").join(
        phrases.select("subtree", "common"), "subtree", "left").groupBy("element").agg(
        F.max(F.col("within") & F.coalesce("common", F.lit(False))).alias("phrase")).where("not phrase")
    hits = found.join(recurring.select("element"), "element")
    # Two copies agree in nearly all bits, two other pages in half of them: a sum over all pairs of n pages gives their mean likeness.
    n = F.count("*")
    balances = [F.sum(F.when(F.col("sketch").bitwiseAND(1 << i) == 0, -1).otherwise(1)) for i in range(2 * SKETCH_BITS)]
    by_number, by_length = ((sum(b * b for b in half) / SKETCH_BITS - n) / (n * (n - 1)) for half in (balances[:SKETCH_BITS], balances[SKETCH_BITS:]))
    return stored(hits.select("element", "article", "sketch").dropDuplicates(["element", "article"]).groupBy("element").agg(
        F.least(by_number, by_length).alias("alike")).where(F.col("alike") < COPIES_SHARE).select("element"), "html_text")


class HostTemplates:
    """The template subtrees of one host, looked up among the sorted element keys of all hosts."""

    def __init__(self, host: str, keys: np.ndarray):
        self.host, self.keys = host, keys

    def __len__(self) -> int:
        return len(self.keys) if self.host else 0

    def __contains__(self, subtree: int) -> bool:
        key = element_key(self.host, subtree)
        at = self.keys.searchsorted(key)
        return at < len(self.keys) and self.keys[at] == key


def extract_text(pages: DataFrame, templates_in_memory: int = TEMPLATES_IN_MEMORY) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (empty where
    there is none, as for a null page) and ``n_chars`` (its code points).  Pages
    without a host have no templates.  An empty table gives no rows.

    Every task gets the keys of all templates, so that pages stay where they
    are read.  Beyond ``templates_in_memory`` keys (8 bytes each) pages are
    joined to their own templates instead; the texts are the same.
    """
    keyed = pages.select("page_id", "url", "html", host_of("url").alias("host"), F.xxhash64("page_id", "url", "html").alias("page"))
    found = page_elements(keyed)
    templates = template_elements(found)
    if templates.count() <= templates_in_memory:
        keys = pages.sparkSession.sparkContext.broadcast(np.sort(templates.toPandas()["element"].to_numpy(np.int64)))

        @F.arrow_udf("string")
        def text_of(html: pa.Array, host: pa.Array) -> pa.Array:
            return pa.array([main_text(h, HostTemplates(o or "", keys.value)) for h, o in zip(html.to_pylist(), host.to_pylist())], pa.string())

        texts = keyed.withColumn("text", text_of("html", "host"))
    else:
        @F.arrow_udf("string")
        def text_of(html: pa.Array, template: pa.Array) -> pa.Array:
            return pa.array([main_text(h, frozenset(t or ())) for h, t in zip(html.to_pylist(), template.to_pylist())], pa.string())

        on_page = found.join(templates, "element").groupBy("page").agg(F.collect_set("subtree").alias("template"))
        texts = keyed.join(on_page, "page", "left").withColumn("text", text_of("html", "template"))
    return texts.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
