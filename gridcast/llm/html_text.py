"""Main text of web pages, found where a host's pages keep it.

Every page scores its containers by the text they hold and votes for the best
ones by generalised path: the tags and classes from the body down, without
digits. From the best container a page climbs to what holds the rest of the
article, such as the headline beside the body. The paths that win on a host then
say where each of its pages keeps the article; a page without them falls back to
its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import read
from gridcast.session import materialize

#: Elements that never hold article text.
SKIPPED_TAGS = frozenset(("head script style noscript template nav footer aside button select textarea "
                          "iframe object svg canvas menu dialog").split())

#: Words of a class, id or role that mark page furniture, unless most of the page's text stands there.
SKIPPED_WORDS = frozenset(("ad ads advert adverts advertisement sponsor sponsored promo promotion sidebar comment "
                           "comments disqus cookie cookies consent notice notices banner menu nav navbar navigation "
                           "breadcrumb breadcrumbs footer header masthead share sharing social related recommended "
                           "newsletter subscribe subscription popup modal overlay widget toolbar pagination pager "
                           "contentinfo complementary search alert dialog").split())

#: Words that an id may have beside those without naming a topic of the article: site-footer is furniture, footer-design a topic.
PLACE_WORDS = frozenset(("site page main top bottom left right primary secondary global inner outer list box bar area section "
                         "wrapper wrap container content block panel links link form items posts articles stories thread slot "
                         "unit widget signup user reader column col region zone group mobile desktop sticky fixed the my").split())

#: Containers, and marked elements, around a block that are told apart; deeper ones count as part of the last.
DEEPEST = 100

BLOCKS = frozenset(("address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 "
                    "h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul").split())
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words of a header's class, id or role that tell an article's header from the site's.
ARTICLE_WORDS = frozenset("article entry post story title".split())

#: Elements within a line of text; marked ones are never a page's layout.
INLINE = frozenset("a abbr b bdi cite code del em font i ins label mark q s small span strong sub sup time u".split())

#: Share of the text in a marked element that counts against the text outside.
MARKED = 0.05

#: Share of a container's text that counts for the container around it.
FADE = 0.75

#: Paths kept per host, and hosts whose paths may be broadcast.
HOST_PATHS, BROADCAST_HOSTS = 3, 100_000

#: Of a marked element: its number, and the share of its text that counts among marked ones.
Mark = tuple[int, float]

_name_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


class PageBlocks(HTMLParser):
    """Collects (text, link characters, paths of the containers around it, outermost first), with the marks around it.

    ``within`` has for each block the marked elements around it and the number
    of the article or main element inside the last of them, or 0.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[str, ...]]] = []
        self.within: list[tuple[tuple[Mark, ...], int]] = []
        # Tag, container paths, skipped, inside an article's header, marks, article, inside a heading, inside a link.
        self.open: list[tuple[str, tuple[str, ...], bool, bool, tuple[Mark, ...], int, bool, bool]] = []
        self.count = 0
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, self.open[-1][1] if self.open else ()))
            self.within.append(self.open[-1][4:6] if self.open else ((), 0))
        self.text, self.linked = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A declaration that HTML does not know is a comment up to the next >."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if any(t[0] == "p" for t in self.open[-6:]) or tag == "li":
                self.close_implied(tag)
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        paths, skipped, heads, around, article, heading, link = (
            self.open[-1][1:] if self.open else ((), False, False, (), 0, False, False))
        self.count += 1
        given = {k: v or "" for k, v in attrs}
        kinds, topic = ({w.lower() for w in _name_words(" ".join(given.get(k, "") for k in names))}
                        for names in (("class", "role"), ("id",)))
        words = kinds | topic
        # Sections and headings of an article often have their title as id.
        telling = words if topic <= SKIPPED_WORDS | PLACE_WORDS else kinds
        marks = SKIPPED_WORDS & telling if tag not in HEADINGS and tag not in ("html", "body") else frozenset()
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        if tag == "header" or marks == {"header"}:
            if any(t[0] in ("article", "main") for t in self.open) or not ARTICLE_WORDS.isdisjoint(words):
                heads, marks = True, marks - {"header"}
            else:
                skipped = True
        skipped = skipped or tag in SKIPPED_TAGS or hidden or (bool(marks) and tag in INLINE)
        if (marks or tag == "form") and not skipped:
            self.flush()
            around, article = (*around[:DEEPEST], (self.count, MARKED ** (len(marks) / max(1, len(words))))), 0
        elif tag in ("article", "main"):
            article = self.count
        if tag in CONTAINERS and len(paths) < DEEPEST:
            kind = ".".join([tag, *sorted(re.sub(r"\d+", "", given.get("class", "")).split())])
            paths = (*paths, f"{paths[-1]}>{kind}" if paths else kind)
        self.open.append((tag, paths, skipped, heads, around, article, heading or tag in HEADINGS, link or tag == "a"))

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item the one before it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p" or (tag == "li" and self.open[i][0] == "li"):
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.open[-1][4] != (self.open[i - 1][4] if i else ()):
                    self.flush()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        # Of an article's header only the headings belong to the text.
        if self.open and self.open[-1][3] and not self.open[-1][6]:
            return
        self.text.append(data)
        if self.open and self.open[-1][7]:
            self.linked += len(data)


def layout_marks(blocks, within) -> set[Mark]:
    """Marked elements that are the page's layout around its article, and no furniture.

    Text is summed by the marks around it. The sum that counts most is let in
    if it, or one article or main element of it, outweighs all text let in so far.
    """
    sizes: Counter = Counter()
    articles: dict[tuple[Mark, ...], Counter] = {}
    for (text, linked, _), (marks, article) in zip(blocks, within):
        size = max(0, len(text) - linked)
        sizes[marks] += size
        if article:
            articles.setdefault(marks, Counter())[article] += size
    kept: set[Mark] = set()
    always = free = sizes.pop((), 0)
    for marks in sorted(sizes, key=lambda m: -sizes[m] * prod(share for _, share in m)):
        if not kept.issuperset(marks) and max(MARKED * sizes[marks], *articles.get(marks, {0: 0}).values(), 0) > free:
            kept.update(marks)
            free = always + sum(size for m, size in sizes.items() if kept.issuperset(m))
    return kept


def blocks_of(html: str | None) -> list[tuple[str, int, tuple[str, ...]]]:
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    kept = layout_marks(parser.blocks, parser.within)
    return [b for b, (marks, _) in zip(parser.blocks, parser.within) if kept.issuperset(marks)]


def container_scores(blocks) -> Counter:
    """Characters outside links per container path, fading with every container around the text."""
    scores: Counter = Counter()
    for text, linked, paths in blocks:
        size = max(0, len(text) - linked)
        for distance, path in enumerate(reversed(paths)):
            scores[path] += size * FADE ** distance
    return scores


def article_path(blocks) -> str | None:
    """Path of the container that holds the whole article; None without containers.

    It is the article or main element around the best-scoring container, or
    that container itself, widened to the outermost one around it whose further
    text is not mostly links. Nothing outside an article or main element is taken.
    """
    scores = container_scores(blocks)
    if not scores:
        return None
    best = max(scores, key=lambda p: (scores[p], p))
    around = next(paths[:paths.index(best) + 1] for _, _, paths in blocks if best in paths)
    kinds = [path[len(outer) + bool(outer):].split(".")[0] for outer, path in zip(("", *around), around)]
    marked = [i for i, kind in enumerate(kinds) if kind in ("article", "main")]
    found = kinds.index("article") if "article" in kinds else marked[0] if marked else len(around) - 1
    start = around[found]
    for i in range(marked[0] if marked else 0, found):
        more = [(len(text), linked) for text, linked, paths in blocks if around[i] in paths and start not in paths]
        if more and 2 * sum(linked for _, linked in more) <= sum(size for size, _ in more):
            return around[i]
    return start


def text_in(blocks, path: str) -> str:
    return "\n".join(text for text, _, paths in blocks if path in paths)


def main_text(html: str | None, host_paths) -> str:
    """The text at the first of the host's paths that holds half of what the page's own article does."""
    blocks = blocks_of(html)
    own = article_path(blocks)
    if own is None:
        return "\n".join(text for text, _, _ in blocks)

    def size(path: str) -> int:
        return sum(max(0, len(text) - linked) for text, linked, paths in blocks if path in paths)

    least = max(1, size(own) / 2)
    return text_in(blocks, next((p for p in (host_paths if host_paths is not None else ()) if size(p) >= least), own))


def host_votes(pages: DataFrame) -> DataFrame:
    """(host, paths): the container paths where most of a host's pages find their article, first choice first."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: Counter = Counter()
            for host, html in zip(batch["host"], batch["html"]):
                path = article_path(blocks_of(html))
                if path is not None:
                    votes[host, path] += 1
            yield pd.DataFrame([(h, p, n) for (h, p), n in votes.items()], columns=["host", "path", "votes"])

    cast = pages.select("host", "html").mapInPandas(vote, "host string, path string, votes long")
    tally = cast.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (tally.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HOST_PATHS)
                 .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path"))).alias("p"))
                 .select("host", F.col("p.path").alias("paths")))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row: the article, one line per block.

    NULL and empty pages, and pages with nothing but menus, footers and the
    like, have the empty text. Elements only named like furniture are left out
    unless they hold nearly all of a page's text. Pages without a host in their url vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = materialize(host_votes(hosted))
    small = votes.count() <= BROADCAST_HOSTS

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, paths in batches:
            yield pd.Series([main_text(h, p) for h, p in zip(html, paths)], dtype="object")

    text = F.pandas_udf(extract, "string")
    joined = hosted.join(F.broadcast(votes) if small else votes, "host", "left")
    return joined.select("page_id", "url", text("html", "paths").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length of every stored page."""
    return extract_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
