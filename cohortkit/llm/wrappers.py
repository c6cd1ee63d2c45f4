"""Main text of web pages by wrappers inferred from pages of the same host.

A wrapper is a regular expression without alternatives over a page's tags and
texts. It starts as one page's token stream and is aligned with the streams of
other pages of the host. Units that repeat become repeated groups, parts that
one side lacks become optional, and texts that differ become slots. The element
of the wrapper whose slots carry most text holds the article. A page is matched
by aligning it with its host's wrapper, and the text of that element is its
article, with texts that all pages share, such as the headings of a recipe.
"""

from __future__ import annotations

import functools
import html as html_entities
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.session import broadcast_if_small, new_work_dir

# Pages of a host that its wrapper is inferred from, at most; chosen by a hash.
SAMPLE_PAGES = 12
# Share of the differing text that the article's element holds at least.
ARTICLE_SHARE = 0.7
# Longest unit, in tokens, that is looked for as a repeated group.
MAX_UNIT = 12

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never belong to an article, and words that mark such elements in a class, id or role.
OTHER_TAGS = set("nav footer aside form button dialog head menu object".split())
OTHER_WORDS = set(
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner sidebar widget related recommended "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead topbar toolbar cookie cookies consent "
    "gdpr notice notification alert popup modal overlay newsletter subscribe signup login search share sharing social comment "
    "comments disqus reply replies respond copyright legal".split()
)
# These end an open element of the same kind; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element(NamedTuple):
    """An element of a page: its tag, its tag with classes, its place in the token stream, and how it is marked.

    ``other`` is 1 for menus, forms, notices and the like, and 2 for headers,
    which are the site's unless they are inside of the article.
    """

    name: str
    label: str
    token: int
    other: int


class Text(NamedTuple):
    """A piece of text, the number of its block, and the numbers of the elements around it."""

    text: str
    block: int
    path: tuple[int, ...]


class Page(NamedTuple):
    texts: list[Text]
    elements: list[Element]
    stream: list[str]


def read_page(html: str | None) -> Page:
    """A page's texts and elements, and its stream with a token per tag and ``#`` per text.

    Texts of menus, forms, notices and the like have no token. Null and empty pages have nothing.
    """
    html = html or ""
    texts: list[Text] = []
    elements: list[Element] = []
    stream: list[str] = []
    open_: list[int] = []
    block = at = 0

    def close(names: set[str], stop: set[str]) -> None:
        for i in range(len(open_) - 1, -1, -1):
            if elements[open_[i]].name in names:
                del open_[i:]
                return
            if elements[open_[i]].name in stop:
                return

    def add(text: str) -> None:
        if text:
            texts.append(Text(html_entities.unescape(text), block, tuple(open_)))
            if not text.isspace() and not any(elements[e].other for e in open_):
                stream.append("#")

    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            block += 1
        if name == "br":
            add(" ")
        elif m["end"]:
            close({name}, set())
            stream.append(f"</{name}>")
        else:
            if name in BLOCKS:
                close({"p"}, BLOCKS - {"p"})
            if name in SIBLINGS:
                close(SIBLINGS[name], {"ul", "ol", "dl", "table"})
            named = _NAMED.findall(m["attributes"].lower()) if "=" in m["attributes"] else []
            words = " ".join("".join(value) for _, *value in named)
            # The whole page may carry such words, say for a layout with a sidebar.
            marked = name not in ("html", "body") and not OTHER_WORDS.isdisjoint(re.findall("[a-z]+", words))
            other = 1 if marked or name in OTHER_TAGS else 2 * (name == "header")
            # Ids and numbered words name one page's element, not the layout's.
            kinds = [w for kind, *value in named if kind != "id" for w in "".join(value).split() if not re.search(r"\d", w)]
            label = ".".join([name, *kinds])
            if name not in VOID:
                open_.append(len(elements))
                elements.append(Element(name, label, len(stream), other))
            stream.append(f"<{label}>")
    add(html[at:])
    return Page(texts, elements, stream)


def fold(tokens: list) -> list:
    """Turn neighbouring repeats of a unit into one group, a tuple that starts with ``+``."""
    folded: list = []
    for token in tokens:
        folded.append(token)
        for n in range(1, MAX_UNIT + 1):
            unit = tuple(folded[-n:])
            if len(folded) > n and folded[-n - 1] == ("+", *unit):
                del folded[-n:]
                break
            if len(folded) >= 2 * n and tuple(folded[-2 * n : -n]) == unit and unit != ("#",):
                folded[-2 * n :] = [("+", *unit)]
                break
    return folded


def align(wrapper: list, page: list) -> list:
    """Generalise a wrapper to match another page: what only one of them has becomes optional.

    An optional part is a tuple that starts with ``?``.
    """
    bare = [item[1] if isinstance(item, tuple) and item[0] == "?" else item for item in wrapper]
    merged: list = []
    optional = lambda item: item if isinstance(item, tuple) and item[0] == "?" else ("?", item)
    for kind, a, b, c, d in SequenceMatcher(None, bare, page, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += wrapper[a:b]
        else:
            merged += [optional(item) for item in wrapper[a:b]] + [optional(item) for item in page[c:d]]
    return fold(merged)


def expression(items: list) -> str:
    """A wrapper written as a regular expression, with ``#`` for a text slot."""
    written = []
    for item in items:
        if isinstance(item, tuple):
            written.append(f"({expression(list(item[1:]))}){item[0]}")
        else:
            written.append(item)
    return " ".join(written)


def tokens_of(items: list) -> list[str]:
    """A wrapper's tokens in order, with each optional or repeated part once."""
    return [t for item in items for t in (tokens_of(list(item[1:])) if isinstance(item, tuple) else [item])]


class Wrapper(NamedTuple):
    """What a host's pages have in common.

    ``region`` is the opening tag of the element that holds the article, empty
    if there is none, and ``place`` its place among the wrapper's ``tokens``.
    """

    expression: str
    region: str
    tokens: str
    place: int


def telling_elements(page: Page) -> list[int]:
    """The article or main elements that hold the page's article.

    Those inside of a menu, list of comments or the like, or marked as one, count
    only where there is no other. Articles go before main elements. Of different kinds, the one with most text counts.
    """
    mass: Counter = Counter()
    marks: dict[int, int] = {}
    for text in page.texts:
        for depth, e in enumerate(text.path):
            if page.elements[e].name in ("article", "main") and not text.text.isspace():
                mass[e] += len(text.text)
                # Its own classes may name what the article has, such as open comments.
                marks[e] = 2 * sum(page.elements[a].other > 0 for a in text.path[:depth]) + (page.elements[e].other > 0)
    if not mass:
        return []
    least = min(marks.values())
    kinds: Counter = Counter()
    for e, size in mass.items():
        if marks[e] == least:
            kinds[page.elements[e].label] += size
    best = max(kinds, key=lambda label: (label.startswith("article"), kinds[label], label))
    return [e for e in mass if marks[e] == least and page.elements[e].label == best]


def infer_wrapper(pages: list[str | None]) -> Wrapper:
    """The wrapper of pages from one host."""
    read = [read_page(html) for html in dict.fromkeys(pages)]
    wrapper = fold(read[0].stream)
    for page in read[1:]:
        wrapper = align(wrapper, fold(page.stream))
    tokens = tokens_of(wrapper)
    place = article_place(tokens, read)
    return Wrapper(expression(wrapper), tokens[place] if place >= 0 else "", "\n".join(tokens), place)


def article_place(tokens: list[str], pages: list[Page]) -> int:
    """Place of the wrapper's element whose slots hold the article's text, -1 if there is none.

    Texts that all pages share are the wrapper's and fill no slot. The smallest
    element with most of the slots' text is the article's. A page's own main
    heading counts as much as all its other text, so that it stays with the article.
    """
    shared = Counter(text for page in pages for text in {t.text for t in page.texts})
    held: Counter = Counter()
    total = 0
    for page in pages:
        slots = [t for t in page.texts if (shared[t.text] < len(pages) or len(pages) == 1) and not t.text.isspace()]
        slots = [t for t in slots if not any(page.elements[e].other for e in t.path)]
        size = sum(len(t.text) for t in slots)
        mass: Counter = Counter()
        for text in slots:
            weight = size if any(page.elements[e].name == "h1" for e in text.path) else len(text.text)
            total += weight
            for e in text.path:
                mass[e] += weight
        places = matched_places(tokens, page.stream)
        for e, weight in mass.items():
            if page.elements[e].name in ("div", "section", "td", "article", "main"):
                held[places.get(page.elements[e].token, -1)] += weight
    held.pop(-1, None)
    large = [place for place, weight in held.items() if weight >= ARTICLE_SHARE * total]
    return min(large, key=lambda place: (held[place], -place), default=-1)


def matched_places(tokens: list[str], stream: list[str]) -> dict[int, int]:
    """For places in a page's stream, the places in the wrapper that they are aligned with."""
    return _matched("\n".join(tokens), stream)


@functools.lru_cache(maxsize=64)
def _matcher(tokens: str) -> SequenceMatcher:
    return SequenceMatcher(None, [], tokens.split("\n"), autojunk=False)


def _matched(tokens: str, stream: list[str]) -> dict[int, int]:
    matcher = _matcher(tokens)
    matcher.set_seq1(stream)
    return {a + i: b + i for a, b, n in matcher.get_matching_blocks() for i in range(n)}


def article_elements(page: Page, region: str, tokens: str, place: int) -> list[int]:
    """The elements that hold a page's article, by its telling names or else by its host's wrapper."""
    told = telling_elements(page)
    if told or not region:
        return told
    alike = [i for i, e in enumerate(page.elements) if f"<{e.label}>" == region]
    if len(alike) > 1:
        places = _matched(tokens, page.stream)
        alike = [i for i in alike if places.get(page.elements[i].token) == place]
    return alike


def main_text(html: str | None, region: str = "", tokens: str = "", place: int = -1) -> str:
    """The article's text: white space within a block is one space, and so is the gap between blocks.

    Menus, forms, notices and the like inside of the article are left out. A
    page without the wrapper's element keeps all text outside of such parts.
    """
    page = read_page(html)
    article = set(article_elements(page, region, tokens, place))
    parts: dict[int, list[str]] = {}
    for text in page.texts:
        start = next((d + 1 for d, e in enumerate(text.path) if e in article), 0)
        if (start or not article) and not any(page.elements[e].other in ((1,) if start else (1, 2)) for e in text.path[start:]):
            parts.setdefault(text.block, []).append(text.text)
    blocks = (" ".join("".join(own).split()) for own in parts.values())
    return " ".join(block for block in blocks if block)


def host(url: str) -> F.Column:
    """Host name of a URL column in lower case; empty for null and for anything without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """(host, expression, region, tokens, place) for each host of pages (page_id, url, html).

    A host's wrapper comes from at most ``sample`` of its pages, so a host with
    most of the pages costs no more than any other.
    """

    def infer(key: tuple, table: pa.Table) -> pa.Table:
        found = infer_wrapper(table.sort_by([("place", "ascending")])["html"].to_pylist())
        row = {"host": key[0].as_py(), **found._asdict()}
        types = [("host", pa.string()), ("expression", pa.string()), ("region", pa.string()), ("tokens", pa.string()), ("place", pa.int32())]
        return pa.Table.from_pylist([row], schema=pa.schema(types))

    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id", "url"), "html")
    chosen = pages.select(host("url").alias("host"), "page_id", "url", "html").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= sample).select("host", "place", "html")
    return chosen.groupBy("host").applyInArrow(infer, "host string, expression string, region string, tokens string, place int")


@F.pandas_udf(T.StringType())
def _main_texts(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for batch in columns:
        yield pd.Series([main_text(*page) for page in zip(*batch, strict=True)], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    The text is empty for a null or empty page and for one without an article.
    """
    path = f"{new_work_dir(pages.sparkSession, 'wrappers')}/hosts"
    infer_wrappers(pages).write.parquet(path)
    # With few hosts, pages needn't move to meet their wrappers. With many, Spark splits a host that has most pages.
    wrappers = pages.sparkSession.read.parquet(path).select(F.col("host").alias("site"), "region", "tokens", "place")
    # Elements named article or main are found by their names, so pages don't carry such a wrapper's tokens.
    named = F.col("region").rlike("^<(article|main)")
    wrappers, _ = broadcast_if_small(wrappers.withColumn("tokens", F.when(named, "").otherwise(F.col("tokens"))))
    joined = pages.select("page_id", "url", "html").join(wrappers, host("url") == F.col("site"))
    texts = joined.select("page_id", "url", _main_texts("html", "region", "tokens", "place").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
