"""Main text of web pages, with each site's own template removed.

Spark counts, per host, on how many different pages every element subtree occurs, in
articles and around them. Subtrees that recur across many pages of their host are template:
menus, notices and banners, whatever the site calls them. Single headings and paragraphs may recur in
articles. Templates are deleted along with the parts that their tag or class names as no main text.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PARTS = re.compile(r"[^a-z]+")
TITLE = re.compile(r"<(?:h1|article|main)[\s>]", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title".split())
# Elements that run on in the line; all others separate words.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that are never main text.
ASIDE = frozenset("head title script style noscript template iframe object svg canvas nav aside footer form button select textarea dialog menu".split())
# Words in the class, id or role of parts that are not main text.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
                        "cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar "
                        "signup social sponsor sponsored subscribe toolbar".split())
# Words that may stand beside those in a name of several words, as in site-footer. Any other word makes it a name of its own, as in has-sidebar.
BESIDE_NAMES = frozenset("area bar block bottom box container global inner item left list main outer page primary right secondary section site top widget wrap wrapper".split())
MAIN = frozenset(("article", "main"))
# Headings, paragraphs, items and cells that say the same on many pages are still part of the text around them.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
ITEMS = frozenset("li dt dd tr td th tbody thead tfoot caption".split())
# A start tag of the first kind ends an open element of the second.
CLOSES = {tag: frozenset(("p",)) for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
CLOSES |= {"li": frozenset(("li", "p")), "dt": frozenset(("dt", "dd", "p")), "dd": frozenset(("dt", "dd", "p")), "tr": frozenset(("tr", "td", "th")),
           "td": frozenset(("td", "th")), "th": frozenset(("td", "th")), "option": frozenset(("option",))}


class Page:
    """The elements and texts of a page in page order; broken markup is read as browsers mostly do."""

    def __init__(self, source: str):
        # Each element: tag, start, end, parent, whether it or a parent is no main text, whether it lies in an article.
        self.source, self.elements, self.texts = source, [["", 0, len(source), -1, False, False]], []
        by_name: list[int] = []
        open_elements, at = [0], 0
        while token := TOKEN.search(source, at):
            start, tag = token.start(), (token[2] or "").lower()
            if start > at:
                self.texts.append((at, start, open_elements[-1]))
            at = token.end()
            if not tag:
                continue
            if token[1]:
                for k in range(len(open_elements) - 1, 0, -1):
                    if self.elements[open_elements[k]][0] == tag:
                        self.close(open_elements, k, start, at)
                        break
                else:
                    if tag not in INLINE:
                        self.texts.append((-1, -1, open_elements[-1]))
                continue
            while len(open_elements) > 1 and self.elements[open_elements[-1]][0] in CLOSES.get(tag, ()):
                self.close(open_elements, len(open_elements) - 1, start, start)
            if tag not in INLINE:
                self.texts.append((-1, -1, open_elements[-1]))
            if tag in VOID:
                continue
            in_article = self.elements[open_elements[-1]][5]
            unnamed = tag in ASIDE or tag == "header" and not in_article
            named = tag not in ("html", "body") and tag not in MAIN and self.is_named_aside(token[3])
            if named and not unnamed:
                by_name.append(len(self.elements))
            self.elements.append([tag, start, len(source), open_elements[-1], unnamed or named, in_article or tag in MAIN])
            open_elements.append(len(self.elements) - 1)
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                self.texts.append((at, end.start() if end else len(source), open_elements[-1]))
                at = end.end() if end else len(source)
                self.close(open_elements, len(open_elements) - 1, at, at)
        if at < len(source):
            self.texts.append((at, len(source), open_elements[-1]))
        if by_name:
            self.spare_main_text(by_name)
        for e in self.elements[1:]:
            e[4] = e[4] or self.elements[e[3]][4]

    def spare_main_text(self, by_name: list[int]) -> None:
        """Keep parts in spite of their names if they hold most of the page's text and its title, or nearly all of it."""
        sizes, deleted = [0] * len(self.elements), [False] * len(self.elements)
        for k in set(range(1, len(self.elements))).difference(by_name):
            deleted[k] = self.elements[k][4]
        for k, e in enumerate(self.elements[1:], 1):
            deleted[k] = deleted[k] or deleted[e[3]]
        for start, end, element in self.texts:
            if start >= 0 and not deleted[element]:
                sizes[element] += sum(map(len, self.source[start:end].split()))
        for k in range(len(self.elements) - 1, 0, -1):
            sizes[self.elements[k][3]] += sizes[k]
        for k in by_name:
            _, start, end, *_ = self.elements[k]
            if 10 * sizes[k] > 9 * sizes[0] or 2 * sizes[k] > sizes[0] and TITLE.search(self.source, start + 1, end):
                self.elements[k][4] = False

    def close(self, open_elements: list[int], k: int, start: int, end: int) -> None:
        for inner in open_elements[k + 1:]:
            self.elements[inner][2] = start
        self.elements[open_elements[k]][2] = end
        if self.elements[open_elements[k]][0] not in INLINE:
            self.texts.append((-1, -1, open_elements[k]))
        del open_elements[k:]

    @staticmethod
    def is_named_aside(attributes: str) -> bool:
        """Whether one of the names in an element's class, id or role marks it as no main text."""
        for found in NAMES.findall(attributes) if attributes else ():
            for name in "".join(found).lower().split():
                words = {w for w in NAME_PARTS.split(name) if w}
                if not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | BESIDE_NAMES:
                    return True
        return False

    def subtrees(self, host: int = 0) -> Iterator[tuple[int, int]]:
        """Element and hash, different for each host, of every subtree that may be template and is not deleted by its names."""
        for k, (tag, start, end, parent, aside, in_article) in enumerate(self.elements):
            if not tag or aside or tag in INLINE or tag in ("html", "body", "head"):
                continue
            source = self.source[start:end]
            if tag in PROSE and (in_article or self.elements[parent][0] not in ("", "html", "body") and "<a " not in source):
                continue
            if tag not in ITEMS or "<a " in source:
                yield k, xxhash.xxh64_intdigest(source.encode("utf-8", "surrogatepass"), host & (1 << 64) - 1) - (1 << 63)

    def text(self, template: set[int], host: int = 0) -> str:
        """The main text; only that of articles, unless more text than in any of them lies outside.

        Articles shorter than what is around them are cards that point to other pages. Where
        an article recurs as a whole and nothing else is left, it is the text after all.
        """
        deleted, article = [e[4] for e in self.elements], [0] * len(self.elements)
        if template:
            for k, value in self.subtrees(host):
                deleted[k] = deleted[k] or value in template
        for k, e in enumerate(self.elements[1:], 1):
            deleted[k] = deleted[k] or deleted[e[3]]
            article[k] = article[e[3]] or k * (e[0] in MAIN)
        sizes = dict.fromkeys(article, 0)
        for start, end, element in self.texts:
            if start >= 0 and not deleted[element]:
                sizes[article[element]] += sum(map(len, self.source[start:end].split()))
        outside = sizes.pop(0)
        only_articles = max(sizes.values(), default=0) >= max(outside, 1)
        parts = [" " if start < 0 else references.unescape(self.source[start:end]) for start, end, element in self.texts
                 if not deleted[element] and (start < 0 or article[element] or not only_articles)]
        found = " ".join("".join(parts).split())
        return found if found or not template or not sizes else self.text(set())


def host_of(url: Column) -> Column:
    """The host in lower case; pages without one share the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
               least_pages: int = 5) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per row of ``pages``: the id column, ``url`` and ``text``, empty if the
    page has none. A subtree is template if it occurs on at least ``least_pages``
    different pages of its host, however many the host has; copies of one page count once. Character references are decoded, white space is one space, and
    blocks are joined by one space. Null pages are empty; broken markup never fails.
    """
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"))
    # Pages alike in host and source have the same text, so they need no ids of their own here.
    keyed = rows.withColumns({"host": F.xxhash64(host_of(F.col("url"))), "page": F.xxhash64("html", host_of(F.col("url")))})

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({h for _, h in Page(source).subtrees(host)}) for host, source in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["page", "subtrees"])

    # The filter is the one that both uses below would add, so their plans agree and pages are parsed and shuffled once.
    subtrees = (keyed.select("host", "page", "html").mapInArrow(hashes, "page bigint, subtrees array<bigint>")
                .select("page", F.explode("subtrees").alias("subtree"))
                .where("page is not null and subtree is not null").distinct())
    often = subtrees.groupBy("subtree").count().where(F.col("count") >= least_pages).select("subtree")
    template = subtrees.join(often, "subtree").groupBy(F.col("page").alias("of")).agg(F.collect_set("subtree").alias("template"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(source).text(set(template or ()), host)
                     for source, template, host in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["id", "url", "text"])

    return (keyed.join(template, F.col("page") == F.col("of"), "left").select("id", "url", "html", "template", "host")
            .mapInArrow(texts, "id bigint, url string, text string").withColumnRenamed("id", id_column))
