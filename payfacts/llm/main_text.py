"""The main text of web pages, by the consensus of each host's pages.

Pages of one host share a layout. Each page scores its containers by the text
they hold outside links and votes for the best one's path: the tags and classes
that lead to it, with digits made equal, so that ``div.post-12`` and
``div.post-7`` count as one. Votes are summed for each host, weighted by text.
Every page is then read again along its host's winning paths, so a page with a
short article and much else beside it still gives its article.

Left out everywhere: scripts, styles, forms, menus, headers, footers, sidebars,
notices, adverts and reader comments, known by their tags or by words in their
classes and ids. The headline in an article's own header stays.

Defined results for odd input: a null or empty page, or one without main text,
has an empty text. Unclosed, unopened and cut-off tags are read as browsers read
them. Pages whose url is null or names no host, and those in which no winning
path holds text, go by their own best container. Ids and urls may repeat or be
null, and other columns don't matter.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.jobs.common import run_folder

# Elements that hold other blocks; a path names only these.
CONTAINERS = frozenset(
    "article aside blockquote body center details div dl fieldset figure footer form header main nav ol section"
    " table td th ul".split()
)
# Elements that begin a new line of text.
BLOCKS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary tbody tfoot thead tr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements without any part of the main text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form head header menu nav noscript object select svg template"
    " video".split()
)
# Words in classes and ids that mark what is not the main text.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter notice overlay"
    " pager pagination popup promo promotion recommended related respond share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

PATH_LENGTH = 4  # containers named in a path, the scored one included
HEIGHT = 5  # containers above a text that share in its score
PARENT_SHARE = 0.8
ARTICLE_BONUS = 1.25
LEAST_SHARE = 20  # a winning path has at least one in so many of its host's votes

ALL, HEADLINES, NOTHING = range(3)  # what of an element's text belongs to the main text

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?/])")
TAG_END = re.compile(r"""(?:[^>"']++|"[^"]{0,9999}+"|'[^']{0,9999}+')*+>""")
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Blocks of text that may belong to the main text, and the containers around them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[str] = field(default_factory=lambda: ["html"])
    texts: list[str] = field(default_factory=list)
    weights: list[int] = field(default_factory=list)
    places: list[int] = field(default_factory=list)

    def path(self, container: int) -> str:
        labels = []
        while container >= 0 and len(labels) < PATH_LENGTH:
            labels.append(self.labels[container])
            container = self.parents[container]
        return ">".join(reversed(labels))

    def scores(self) -> dict[str, float]:
        """The score of each path: text outside links, less of it for each container in between."""
        own = defaultdict(float)
        for container, weight in zip(self.places, self.weights, strict=True):
            share = float(weight)
            for _ in range(HEIGHT):
                if container < 0:
                    break
                bonus = ARTICLE_BONUS if self.labels[container].startswith(("article", "main")) else 1
                own[container] += share * bonus
                share *= PARENT_SHARE
                container = self.parents[container]
        scores = defaultdict(float)
        for container, score in own.items():
            scores[self.path(container)] += score
        return scores

    def best_path(self) -> tuple[str, float] | None:
        return max(self.scores().items(), key=lambda item: (item[1], item[0]), default=None)

    def text(self, path: str) -> str:
        """The blocks within containers of this path, each on a line."""
        last, inside = path.rsplit(">", 1)[-1], []
        for container, parent in enumerate(self.parents):
            within = parent >= 0 and inside[parent]
            inside.append(within or (self.labels[container] == last and self.path(container) == path))
        return "\n".join(text for text, place in zip(self.texts, self.places, strict=True) if inside[place])


@lru_cache(maxsize=20_000)
def _describe(tag: str, attributes: str) -> tuple[str, int]:
    """An element's label in paths, and what of its text may belong to the main text."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)}
    classes = sorted({re.sub(r"\d+", "#", name.lower()) for name in names.get("class", "").split()})
    label = ".".join([tag, *classes])
    if tag in ("article", "body", "main"):
        return label, ALL
    if tag in LEFT_OUT and tag != "header":
        return label, NOTHING
    words = set()
    for name in " ".join(names.values()).split():
        parts = [w.lower() for w in WORD.findall(name)]
        if not {"has", "no", "with", "without"} & set(parts):
            words.update(parts)
    if tag == "header" or "header" in words & LEFT_OUT_WORDS:
        return label, HEADLINES if words & ARTICLE_WORDS else NOTHING
    return label, NOTHING if words & LEFT_OUT_WORDS else ALL


def read_page(source: str) -> Page:
    """The blocks of a page outside all that is never main text."""
    page = Page()
    opened = [("html", 0, ALL)]  # tag, container, what of its text counts
    counts = defaultdict(int)
    parts, linked, in_link, heading, at = [], 0, False, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(markup.unescape("".join(parts)).split())
        if text:
            page.texts.append(text)
            page.weights.append(max(0, len(text) - linked))
            page.places.append(opened[-1][1])
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while True:
            name = opened.pop()[0]
            counts[name] -= 1
            if name == tag:
                return

    while at < len(source):
        found = TAG.search(source, at)
        begin = found.start() if found else len(source)
        counted = opened[-1][2]
        if begin > at and (counted == ALL or (counted == HEADLINES and heading)):
            parts.append(source[at:begin])
            linked += (begin - at) * in_link
        if not found:
            break
        tag = (found[2] or "").lower()
        if not tag:
            end = source.find("-->" if found[0] == "<!--" else ">", found.end() - 2 * (found[0] == "<!--"))
            at = len(source) if end < 0 else end + (3 if found[0] == "<!--" else 1)
            continue
        ending = TAG_END.match(source, found.end())
        end = ending.end() if ending else source.find(">", found.end()) + 1
        at = end or len(source)
        closing = bool(found[1])
        if tag in RAW and not closing:
            after = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(source, at)
            at = after.start() if after else len(source)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            heading = tag in HEADINGS and not closing
        elif closing and not counts[tag]:
            continue
        elif tag in CONTAINERS or tag in LEFT_OUT:
            end_block()
            heading = in_link = False
            if closing:
                close(tag)
                continue
            if tag == "body" and counts["head"]:
                close("head")
            if tag in ("td", "th") and opened[-1][0] in ("td", "th"):
                close(opened[-1][0])
            label, counts_here = _describe(tag, source[found.end() : at])
            outer, container, around = opened[-1]
            if tag == "header" and (counts["article"] or counts["main"]):
                counts_here = HEADLINES
            if not (around == NOTHING and outer == "form" and tag in ("article", "main")):
                counts_here = max(counts_here, around)
            if counts_here != NOTHING:
                page.parents.append(container)
                page.labels.append(label)
                container = len(page.labels) - 1
            opened.append((tag, container, counts_here))
            counts[tag] += 1
    end_block()
    return page


def main_text(source: str | None, paths: Iterable[str] = ()) -> str:
    """The text along the first of these paths that holds any, or else in the page's best container."""
    page = read_page(source or "")
    for path in paths:
        text = page.text(path)
        if text:
            return text
    best = page.best_path()
    return page.text(best[0]) if best else ""


def host_of(url: str) -> F.Column:
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def winning_paths(pages: DataFrame) -> DataFrame:
    """``(host, paths)`` from ``(host, html)``: the paths with most votes first."""

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = defaultdict(float)
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                best = read_page(source.as_py() or "").best_path()
                if best:
                    votes[host, best[0]] += best[1]
            rows = [{"host": host, "path": path, "votes": round(score)} for (host, path), score in votes.items()]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.int64())])
            )

    votes = (
        pages.where("host is not null")
        .mapInArrow(vote, "host string, path string, votes long")
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"))
    )
    total = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return (
        votes.join(total, "host")
        .where(F.col("votes") * LEAST_SHARE >= F.col("total"))
        .groupBy("host")
        .agg(F.transform(ranked, lambda won: won["path"]).alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(page_id, url, text)`` for every page.

    The winning paths are written to the shared folder first: their size then
    decides whether Spark sends them to all tasks or joins them by host.
    """
    spark = pages.sparkSession
    named = pages.select(
        F.col(f"`{id_col}`").alias("page_id"),
        F.col(f"`{url_col}`").alias("url"),
        F.col(f"`{html_col}`").alias("html"),
        host_of(f"`{url_col}`").alias("host"),
    )
    folder = run_folder(spark, "host-paths")
    winning_paths(named.select("host", "html")).write.parquet(folder)
    schema = T.StructType([*named.select("page_id", "url").schema, T.StructField("text", T.StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, paths = batch.column(2), batch.column(3).to_pylist()
            texts = [main_text(source.as_py(), own or ()) for source, own in zip(sources, paths, strict=True)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    joined = named.join(spark.read.parquet(folder), "host", "left")
    return joined.select("page_id", "url", "html", "paths").mapInArrow(extract, schema)


def main_text_report(pages: DataFrame) -> DataFrame:
    """The main text of each page and its number of characters."""
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
