"""The main text of web pages, by deducing each site's template.

Pages of a host come from a template, whose elements occur in step: where one is once on a page, so
are the others; where a menu has five entries, it has five links.  So every structural element (its
path of tags and names) gets an occurrence vector over the host's pages, elements with equal vectors
form an equivalence class, and classes nest by their paths.  Classes that are on most pages are the
template.  The text in its slots is what differs between pages; the main text fills the slots inside
the article, and those of menus and other furniture are left out.

Vectors are compared by fingerprints that add up page by page, so a host of any size is
pre-aggregated by many tasks.

Elements inside the main text belong to the template too, whatever their names, if most articles of the
host have all their text, as notices and closed comment sections.  Headings and paragraphs that recur
between text of the article's own are part of it.  Copies of an article count once, since a site with
many of them would turn its text into template.  Furniture whose text differs from page to page is known
by its tag or name only.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>?|<[a-zA-Z][^>]*+>?|([^<]++|<)""",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't page text; it ends at their end tag only.
RAW = frozenset("script style noscript template title textarea iframe svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption html".split()
)
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that can be template as a whole inside an article.
PARTS = frozenset("address blockquote details div dl fieldset figure footer header ol section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and names of page furniture.
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button select head object".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
    "breadcrumbs sidebar footer header masthead cookie cookies consent notice notices newsletter subscribe signup popup modal "
    "comment comments respond replies disqus share sharing social related recommended widget toolbar pagination pager login "
    "search complementary contentinfo".split()
)
#: What a furniture name is combined with, as in "related-posts" and "site-footer".  Other compounds say
#: something about the element, as "has-sidebar" does.
FURNITURE_ENDS = frozenset(
    "area bar block box button buttons container content form icons inner items links list menu overlay panel posts section slot "
    "text unit widget wrap wrapper".split()
)
FURNITURE_STARTS = frozenset("article blog cookie entry global main mobile page post primary secondary site social top user web".split())
#: Names that mean a title inside an article.
TITLE_NAMES = frozenset("header masthead banner".split())
#: Hosts whose templates are sent to every task; beyond that, pages are joined with them.
MOST_SENT = 100_000
MENU_SHARE = 0.5
#: Different articles that a block of text must be in to be part of a template.
LEAST_ARTICLES = 3
MAIN_SHARE = 0.9


def names_furniture(name: str, in_article: bool) -> bool:
    """Whether a class, id or role is one of page furniture."""
    first, _, last = name.replace("_", "-").strip("-").partition("-")
    if not last:
        found = first
    elif first in FURNITURE_NAMES and (last in FURNITURE_ENDS or last in FURNITURE_NAMES):
        found = first
    elif first in FURNITURE_STARTS:
        found = last
    else:
        return False
    return found in FURNITURE_NAMES and not (in_article and found in TITLE_NAMES)


class _Element:
    __slots__ = ("tag", "path", "parent", "furniture", "link", "article", "size")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""
        self.tag, self.parent, self.size = tag, parent, 0
        #: The outermost article or main element around this one.
        self.article = parent.article if parent and parent.article else self if tag in ("article", "main") else None
        in_article = self.article is not None
        named = any(names_furniture(n, in_article) for n in found.split()) if found else False
        structural = tag in BLOCKS
        label = f"/{tag}" + "".join(f".{n}" for n in sorted(set(found.split())) if not re.search(r"\d", n)) if structural else ""
        self.path = (parent.path if parent else "") + label
        self.furniture = (tag in FURNITURE_TAGS or named or tag == "header" and not in_article) and tag not in ("html", "body", "article", "main")
        self.link = tag == "a" or parent is not None and parent.link


def read_page(page: str) -> list[tuple[str, _Element, str]]:
    """``open`` and ``close`` of elements and ``text`` in page order, with the element they are in.

    What contains the page's article is no furniture, whatever its name.  Of several articles, as
    teasers are, that is the one with most text.
    """
    events, articles = [], {}
    for event in _events(page):
        kind, element, text = event
        events.append(event)
        if kind == "text" and element.article:
            element.article.size += len(text)
            articles[id(element.article)] = element.article
    around = max(articles.values(), key=lambda e: e.size).parent if articles else None
    while around:
        around.furniture, around = False, around.parent
    for kind, element, _ in events:
        if kind in ("open", "void") and element.parent.furniture:
            element.furniture = True
    return events


def _events(page: str) -> Iterator[tuple[str, _Element, str]]:
    """The events of a page while it is read.

    Unclosed elements end with the one around them; a new paragraph or list entry ends the last.
    """
    root = _Element("", "", None)
    stack, at = [root], 0
    while found := TOKEN.match(page, at):
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if text:
            yield "text", stack[-1], text
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if opened:
                yield "close", stack[opened], ""
                del stack[opened:]
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            yield "void", _Element(tag, "", stack[-1]), ""
        else:
            if tag in BLOCKS:
                last = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
                if last and (stack[last].tag == "p" or tag == "li" and stack[last].tag == "li"):
                    yield "close", stack[last], ""
                    del stack[last:]
            stack.append(_Element(tag, attributes, stack[-1]))
            yield "open", stack[-1], ""


def host_of(url):
    """A URL's host in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _elements(pages: DataFrame) -> DataFrame:
    """Per host and element path: pages, occurrences, vector fingerprint, text and linked text below."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0])
            for host, key, page in zip(batch["host"], batch["page_key"], batch["html"]):
                counts, texts, linked = defaultdict(int), defaultdict(int), defaultdict(int)
                counts[""] = 1
                for kind, element, text in read_page(page or ""):
                    if kind == "open" and element.tag in BLOCKS:
                        counts[element.path] += 1
                    elif kind == "text" and not element.furniture and not text.isspace():
                        texts[element.path] += len(text)
                        linked[element.path] += len(text) * element.link
                for path, count in counts.items():
                    row = sums[host, path]
                    vector = xxhash.xxh3_64_intdigest(f"{key} {count}") >> 1
                    for i, x in enumerate((1, count, 0, texts[path], linked[path])):
                        row[i] += x
                    row[2] ^= vector
            yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=["host", "path", "pages", "total", "vector", "text", "linked"])

    schema = "host string, path string, pages long, total long, vector long, text long, linked long"
    rows = pages.select("host", F.xxhash64("page_id", "url", "html").alias("page_key"), "html").mapInPandas(run, schema)
    sums = [F.sum(c).alias(c) for c in ("pages", "total", "text", "linked")]
    return rows.groupBy("host", "path").agg(*sums, F.bit_xor("vector").alias("vector"))


def choose_main(elements: list[tuple[str, bool, int]]) -> str | None:
    """The path of the element that holds the main text, of template elements ``(path, once, text)``.

    That is the article with most text; without one, the innermost container with nearly all text.
    """
    once = [p for p, single, _ in elements if single and p]
    below = {p: sum(t for q, _, t in elements if q == p or q.startswith(p + "/")) for p in once}
    marked = [p for p in once if p.rpartition("/")[2].partition(".")[0] in ("article", "main")]
    if marked:
        articles = [p for p in marked if p.rpartition("/")[2].startswith("article")]
        return min(articles or marked, key=lambda p: (-below[p], len(p), p))
    whole = sum(t for _, _, t in elements)
    full = [p for p in once if p.rpartition("/")[2].partition(".")[0] in CONTAINERS and below[p] >= MAIN_SHARE * whole > 0]
    return max(full, key=lambda p: (len(p), p), default=None)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``main`` (the path of its main text) and ``menus`` (paths whose text is mostly links).

    The template of a host is made of the classes on at least half of its pages, of which there are at
    most twice as many elements as on a page.
    """
    elements = _elements(pages)
    size = elements.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    template = elements.join(size, "host").where("2 * pages >= all_pages")
    members = Window.partitionBy("host", "pages", "total", "vector")
    template = template.withColumns({"class_text": F.sum("text").over(members), "class_linked": F.sum("linked").over(members)})
    is_menu = (F.col("class_linked") > MENU_SHARE * F.col("class_text")) & ~F.col("path").rlike("/(article|main)([./]|$)")
    row = F.struct("path", (F.col("total") == F.col("pages")).alias("once"), "text", is_menu.alias("menu"))
    by_host = template.groupBy("host").agg(F.collect_list(row).alias("elements"))

    @F.pandas_udf("string")
    def main(found: pd.Series) -> pd.Series:
        return pd.Series([choose_main([(e["path"], e["once"], e["text"]) for e in host if not e["menu"]]) for host in found], dtype=object)

    menus = F.transform(F.filter("elements", lambda e: e["menu"] & (e["path"] != "")), lambda e: e["path"])
    return by_host.select("host", main("elements").alias("main"), menus.alias("menus"))


def main_blocks(page: str | None, main: str | None, menus: frozenset[str] = frozenset()) -> list[tuple[str, bool, list[int]]]:
    """A page's blocks of main text, whether they are headings, and the parts of the article they are in.

    A page without the template's main element gives the text of its own article, or else all text
    that isn't furniture.  Parts are numbered from the page's start.
    """
    blocks, current, start, numbers = [], [], None, {}
    events = read_page(page or "")
    paths = {e.path for kind, e, _ in events if kind == "open"}
    if main not in paths:
        articles = [e for kind, e, _ in events if kind == "open" and e.article is e]
        main = max(articles, key=lambda e: e.size).path if articles else ""
    within = main + "/"
    for kind, element, text in events + [("close", _Element("p", "", None), "")]:
        if kind == "text":
            if not element.furniture and (element.path + "/").startswith(within) and element.path not in menus:
                start = start if current else element
                current.append(text)
        elif element.tag == "br":
            current.append(" ")
        elif element.tag in BLOCKS and current:
            if block := " ".join(entities.unescape("".join(current)).split()):
                around, heading = [], False
                while start and start.path.startswith(within):
                    heading = heading or start.tag in HEADINGS
                    if start.tag in PARTS:
                        around.append(numbers.setdefault(id(start), len(numbers)))
                    start = start.parent
                blocks.append((block, heading, around))
            current, start = [], None
    return blocks


def without_template(blocks: list[tuple[str, bool, list[int]]], repeated: set[str]) -> list[str]:
    """The texts of blocks, less those parts of the article in which every block is a repeated one.

    A part that is no more than a heading stays.
    """
    own = {part for text, _, parts in blocks if text not in repeated for part in parts}
    more = {part for _, heading, parts in blocks if not heading for part in parts}
    return [text for text, _, parts in blocks if not any(part in more and part not in own for part in parts)]


def main_text(page: str | None, main: str | None, menus: frozenset[str] = frozenset()) -> str:
    """A page's blocks of main text, joined by empty lines."""
    return "\n\n".join(text for text, _, _ in main_blocks(page, main, menus))


def _without_repeated(keys: Column) -> Column:
    return F.filter(keys, lambda k: ~F.array_contains("repeated", k["key"]))


def repeated_blocks(articles: DataFrame, few_hosts: bool) -> DataFrame:
    """``host`` and ``repeated``: hashes of the blocks that at least half of its different articles have.

    ``articles`` needs ``host`` and ``blocks``.  Blocks on half of the pages are candidates.  Articles
    are different if their other blocks are; where those are less than half of the text, the page is
    taken for a copy with changes and tells nothing about the template.
    """
    sent = F.broadcast if few_hosts else lambda hosts: hosts
    keys = F.transform("blocks", lambda b: F.struct(F.xxhash64(b).alias("key"), F.char_length(b).alias("size")))
    pages = articles.where(F.size("blocks") > 0).select("host", keys.alias("keys"))
    on_pages = pages.select("host", F.explode(F.array_distinct("keys.key")).alias("key")).groupBy("host", "key").count()
    size = pages.groupBy("host").agg(F.count("*").alias("pages"))
    often = on_pages.where(F.col("count") >= LEAST_ARTICLES).join(sent(size), "host").where("2 * count >= pages")
    candidates = often.groupBy("host").agg(F.collect_list("key").alias("repeated"))

    length = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda n, k: n + k["size"])
    split = pages.join(sent(candidates), "host").withColumn("own", _without_repeated(F.col("keys")))
    different = split.where(2 * length(F.col("own")) > length(F.col("keys")))
    has = F.concat(F.array_intersect("keys.key", "repeated"), F.array(F.lit(None).cast("long")))  # null counts the articles
    counts = different.select("host", F.xxhash64("own.key").alias("article"), F.explode(has).alias("key")).distinct()
    counts = counts.groupBy("host", "key").agg(F.count("*").alias("articles"))
    by_host = counts.groupBy("host").agg(
        F.max("articles").alias("all"), F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "articles"))).alias("found")
    )
    most = F.filter("found", lambda b: (b["articles"] >= LEAST_ARTICLES) & (2 * b["articles"] >= F.col("all")))
    return by_host.select("host", F.transform(most, lambda b: b["key"]).alias("repeated")).where(F.size("repeated") > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``.  A null page is an empty one and gives empty
    text; pages without a host share one template.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = materialise(deduce_templates(pages), "page-templates")
    few_hosts = templates.count() <= MOST_SENT
    known = F.broadcast(templates) if few_hosts else templates

    @F.pandas_udf("array<struct<text: string, heading: boolean, parts: array<int>>>")
    def extract(html: pd.Series, main: pd.Series, menus: pd.Series) -> pd.Series:
        rows = zip(html, main, menus)
        return pd.Series([main_blocks(h, m, frozenset(() if x is None else x)) for h, m, x in rows], dtype=object)

    @F.pandas_udf("string")
    def finish(found: pd.Series, repeated: pd.Series) -> pd.Series:
        pages = ([(b["text"], b["heading"], b["parts"]) for b in page] for page in found)
        return pd.Series(["\n\n".join(without_template(page, set(r))) for page, r in zip(pages, repeated)], dtype=object)

    blocks = extract("html", "main", "menus").alias("blocks")
    articles = materialise(pages.join(known, "host", "left").select("page_id", "url", "host", blocks), "page-blocks")
    repeated = repeated_blocks(articles.select("host", F.col("blocks.text").alias("blocks")), few_hosts)
    found = articles.join(F.broadcast(repeated) if few_hosts else repeated, "host", "left")
    on_page = F.filter("blocks.text", lambda text: F.coalesce(F.array_contains("repeated", F.xxhash64(text)), F.lit(False)))
    return found.select("page_id", "url", finish("blocks", on_page).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def corpus_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
