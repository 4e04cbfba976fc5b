"""Main text of web pages, by the path that a host's pages agree on.

A single page can mislead: a short article may lose to a long menu.  So each page
scores its containers and votes for the best one, Spark counts the votes per host and
generalised path (tags with their first class, without numbers), and every page of the
host is then read at the winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.session import reliable_checkpoint

MOST_BROADCAST = 100_000

#: Comments, elements whose content is no text, tags, declarations, and a tag cut off by the next one or the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|title|textarea|svg|iframe|select|button)\b[^<>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^<>]*>|</?[a-z][^<>]*(?=<|\Z)", re.S | re.I)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CONTAINERS = set("html body main article section div table tbody tr td ul ol dl nav aside header footer form "
                 "figure details dialog fieldset".split())
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
#: A form is left out as well, unless most of the page's text lies in it; the header of an article belongs to it.
ASIDE_TAGS = set("nav aside header footer dialog".split())
DEEPEST = 100  # containers further in count as part of the one at this depth
#: These hold the article, whatever their classes say about the page's layout.
ARTICLE_TAGS = set("html body main article".split())
#: Whole names in a class, id or role that mark a container as no part of the article.  Words of place
#: or kind may surround them (site-footer, comments-area); has-sidebar and no-sidebar say nothing of the kind.
ASIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|post|entry|social|primary|secondary|reader|user|gdpr)[_-])?(?:ads?|adverts?|advertisement|banner|breadcrumbs?|"
    r"comments?|commentlist|commentaires?|comentarios?|kommentare?|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|"
    r"social|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|block|box|consent|container|respond|thread|wrapper|buttons|form|items|links|list|menu|posts|section|slot|title))?(?:[_-]?\d+)?", re.I)
SHORT = 25  # a block of fewer characters outside paragraphs speaks against its container


@dataclass
class Page:
    """Containers in page order, and the text between block boundaries."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    aside: list[bool] = field(default_factory=lambda: [False])
    pieces: list[tuple[int, str]] = field(default_factory=list)  # (container, text)
    values: list[float] = field(default_factory=lambda: [0.0])   # for and against each container

    @classmethod
    def read(cls, source: str) -> "Page":
        page, open_tags, at, here = cls(), [("", 0)], 0, 0
        is_open: Counter[str] = Counter()
        forms: list[int] = []
        paragraph = in_link = False
        block = linked = 0

        def close_block() -> None:
            nonlocal block, linked
            own = block - linked
            page.values[here] += (own if paragraph or own >= SHORT else -own) - linked
            block = linked = 0

        def add(text: str) -> None:
            nonlocal block, linked
            if text:
                page.pieces.append((here, text))
                size = len(text.strip())
                block += size
                linked += size if in_link else 0

        for match in TOKEN.finditer(source):
            add(source[at:match.start()])
            at = match.end()
            tag = (match["tag"] or "").lower()
            if tag in INLINE:
                in_link = in_link if tag != "a" else not match["end"]
                continue
            if not tag:
                continue
            close_block()
            page.pieces.append((here, " "))
            if tag not in CONTAINERS:
                paragraph = not match["end"] and (tag in ("p", "pre", "blockquote", "li") or tag[0] == "h" and tag[1:].isdigit()
                                                  or paragraph and tag == "br")
            elif match["end"]:
                closing = is_open[tag] > 0
                while closing:
                    closed, _ = open_tags.pop()
                    is_open[closed] -= 1
                    closing = closed != tag
                paragraph = in_link = False
            else:
                names = [a or b or c for a, b, c in CLASS.findall(match["attributes"])]
                label = re.sub(r"\d+", "", names[0].split()[0]) if names and names[0].split() else ""
                deep = len(open_tags) > DEEPEST
                page.paths.append(page.paths[here] if deep else f"{page.paths[here]}>{tag}{'.' + label if label else ''}")
                page.parents.append(here)
                own_header = tag == "header" and is_open["article"] > 0
                page.aside.append(page.aside[here] or tag in ASIDE_TAGS and not own_header or tag not in ARTICLE_TAGS and any(
                    ASIDE_NAME.fullmatch(name) for value in names for name in value.split()))
                page.values.append(0.0)
                open_tags.append((tag, len(page.paths) - 1))
                is_open[tag] += 1
                forms += [len(page.paths) - 1] if tag == "form" else []
                paragraph = in_link = False
            here = open_tags[-1][1]
        add(source[at:])
        close_block()
        if forms:
            page.leave_out_forms(set(forms))
        return page

    def leave_out_forms(self, forms: set[int]) -> None:
        """Mark the forms that hold less than half of the page's text, with all inside them."""
        sizes = [0] * len(self.paths)
        for container, text in self.pieces:
            sizes[container] += 0 if self.aside[container] else len(text.strip())
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        for i in range(1, len(sizes)):
            self.aside[i] |= self.aside[self.parents[i]] or i in forms and 2 * sizes[i] < sizes[0]

    def scores(self) -> dict[str, float]:
        """Each path's worth: the text inside it that reads like prose, less what does not."""
        sums = [0.0 if aside else v for v, aside in zip(self.values, self.aside, strict=True)]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        scores: dict[str, float] = {}
        for path, parent, aside, value in zip(self.paths, self.parents, self.aside, sums, strict=True):
            if not aside and (path == "" or path != self.paths[parent]):
                scores[path] = scores.get(path, 0.0) + value
        return scores

    def text(self, path: str | None) -> str:
        """The text inside ``path``; if the page has none there, inside its own best container."""
        if path not in self.paths:
            path = best_path(self.scores())
        inside = [False] * len(self.paths)
        for i, own in enumerate(self.paths):
            inside[i] = not self.aside[i] and (own == path or i > 0 and inside[self.parents[i]])
        # A space stands where a container left out was.
        return " ".join(html.unescape("".join(t if inside[c] else " " for c, t in self.pieces)).split())


def best_path(scores: dict[str, float]) -> str:
    """The highest score; among equals the innermost path, then the first by name."""
    return min(scores, key=lambda p: (-scores[p], -p.count(">"), p))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], int] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            scores = Page.read(source or "").scores()
            best = best_path(scores)
            if scores[best] > 0:
                votes[host, best] = votes.get((host, best), 0) + 1
        if votes:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes]), pa.array([k[1] for k in votes]), pa.array(list(votes.values()))],
                names=["_host", "path", "votes"])


def host_of(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), "://([^/?#]*)", 1), F.lit("")))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html",
                 most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """``row`` (the page's columns) and ``main_text``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles.  White space becomes one space, and so does a block's end.  A null or
    empty page has an empty text.  Pages without a host vote together.  The winning
    paths are broadcast if there are at most ``most_broadcast`` hosts; else they are joined by host.
    """
    hosted = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_row"),
                          host_of(url).alias("_host"))
    votes = arrays.map_batches(
        pages.select(host_of(url).alias("_host"), F.col(source)), _vote, "_host string, path string, votes long")
    totals = votes.groupBy("_host", "path").agg(F.sum("votes").alias("votes"))
    winners = reliable_checkpoint(totals.groupBy("_host").agg(F.max_by("path", F.struct(
        "votes", F.length(F.regexp_replace("path", "[^>]", "")), "path")).alias("_path")))
    if winners.count() <= most_broadcast:
        winners = F.broadcast(winners)
    joined = hosted.join(winners, "_host", "left").select("_row", "_path")

    def compute():
        def apply(pairs: pa.Array) -> dict[str, pa.Array]:
            return {"main_text": pa.array([Page.read(s or "").text(p) for s, p in zip(
                pairs.field(0).to_pylist(), pairs.field(1).to_pylist(), strict=True)], pa.string())}
        return apply

    read = arrays.add_columns(joined, [("_row", source), ("_path",)], "main_text string", compute)
    return read.select(F.col("row._row").alias("row"), "main_text")
