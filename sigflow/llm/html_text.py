"""Main text of web pages: a host's pages vote on which containers hold articles and which repeat beside them."""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.llm.common import saved
from sigflow.llm.urls import url_host

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+|[^<>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile(r"\d+")

CONTAINERS = set("html body main article section div td blockquote".split())
RAW_TEXT = set("script style title textarea noscript template iframe svg".split())
# Parts of a page that are never its main text, by tag and by their class, id or role.
SIDE_TAGS = set("nav header footer aside button select dialog menu head".split())
SIDE_NAMES = set("""
    ad ads advert adverts advertisement sponsored promo comment comments commentlist respond reply newsletter subscribe signup
    cookie cookies consent disqus
""".split())
# Parts that seldom are: templates also wrap the whole page in a form or a widget, and name containers after their neighbours.
LAYOUT_NAMES = set("""
    banner nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside widget related share social
    notice alert popup modal form search pagination discussion legal copyright disclaimer
""".split())
# What may follow in the name of such a part, as in comment-list, and what says that a name is about something else, as in has-sidebar.
ENDINGS = set("""
    area bar block body bottom box button buttons container content group inner item items left link links list main outer posts right
    section text thread title top widgets wrap wrapper
""".split())
ABOUT = set("has with no without".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
INLINE = set("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup
    time tt u var wbr
""".split())

EMPTY = set("area base br col embed hr img input link meta source track wbr".split())


@functools.lru_cache(maxsize=1 << 14)
def _named_part(name: str) -> str:
    """The side part that a class, id or role names, or nothing."""
    parts = re.findall(r"[a-z]+", name)
    while len(parts) > 1 and parts[-1] in ENDINGS:
        parts.pop()
    return parts[-1] if parts and parts[-1] in SIDE_NAMES | LAYOUT_NAMES and not ABOUT & set(parts) else ""


@functools.lru_cache(maxsize=1 << 14)
def _below(path: str, step: str) -> str:
    """The path of a container inside another: a digest, so that it stays short at any depth."""
    return hashlib.blake2b(f"{path}/{step}".encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


class PageText:
    """The text of a page in order, and the containers it stands in.

    `blocks` holds the number of a container, a text, and whether it is a link's;
    a tag that begins a new block gives a space, which is neither (None).
    `paths` and `parents` say for each container which tags with which classes
    lead to it, numbers left out, and which container is around it.  Markup and
    side parts are left out.  A part that only its layout name or a form tag marks
    as a side part stays if it holds most of the plain text.
    """

    def __init__(self, page: str | None) -> None:
        self.paths, self.parents = [""], [0]
        self._side, self._maybe = [False], [False]
        found = list(self._walk(page or ""))
        plain = self.plain_text(found)
        for at in range(1, len(self.paths)):
            self._side[at] |= self._side[self.parents[at]] or self._maybe[at] and 2 * plain[at] <= plain[0]
        self.blocks = [block for block in found if not self._side[block[0]]]

    def plain_text(self, blocks: list[tuple[int, str, bool | None]]) -> list[int]:
        """For each container, the characters of these blocks inside it, links left out."""
        sizes = [0] * len(self.paths)
        for at, text, link in blocks:
            sizes[at] += 0 if link else len(text.strip())
        for at in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[at]] += sizes[at]
        return sizes

    def within(self, paths: set[str]) -> list[bool]:
        """For each container, whether it has one of these paths or lies inside one that has."""
        inside = [self.paths[0] in paths]
        for path, parent in zip(self.paths[1:], self.parents[1:]):
            inside.append(inside[parent] or path in paths)
        return inside

    def _walk(self, page: str) -> Iterator[tuple[int, str, bool | None]]:
        at, link, stack, open_tags = 0, False, [("", 0)], Counter()
        while True:
            tag = _TAG.search(page, at)
            inner = stack[-1][1]
            if not self._side[inner] and (text := page[at:tag.start() if tag else None]):
                yield inner, html.unescape(text), link
            if not tag:
                return
            at, name = tag.end(), (tag[2] or "").lower()
            if name == "a":
                link = not tag[1]
            if name in RAW_TEXT and not tag[1]:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name and not tag[1]:
                if stack[-1][0] == "p" and name not in INLINE or stack[-1][0] == name == "li":
                    open_tags[stack.pop()[0]] -= 1  # the end tag of a paragraph or list item may be left out
                if self._open(name, tag[3], stack[-1][1]):
                    stack.append((name, len(self.paths) - 1))
                    open_tags[name] += 1
            elif open_tags[name]:
                closed = None
                while closed != name:
                    closed = stack.pop()[0]
                    open_tags[closed] -= 1
            if name and name not in INLINE and not self._side[stack[-1][1]]:
                yield stack[-1][1], " ", None

    def _open(self, name: str, attributes: str, parent: int) -> bool:
        """Adds the container that a tag opens; False if it opens none."""
        marks = {}
        if attributes.strip() and name not in INLINE:
            marks = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        if name in HEADINGS:
            marks.pop("id", None)  # made from the heading's words
        named = set() if name in ("html", "body") else {_named_part(mark) for mark in " ".join(marks.values()).lower().split()}
        side = self._side[parent] or name in SIDE_TAGS or bool(named & SIDE_NAMES)
        maybe = not side and (name == "form" or bool(named & LAYOUT_NAMES))
        if name not in CONTAINERS and (not (side or maybe) or name in INLINE | EMPTY):
            return False
        classes = sorted(_DIGITS.sub("", marks.get("class", "")).lower().split())
        self.paths.append(_below(self.paths[parent], ".".join([name, *classes])))
        self.parents.append(parent)
        self._side.append(side)
        self._maybe.append(maybe)
        return True


def container_scores(page: PageText) -> dict[str, float]:
    """Each container path's characters of plain text, less those of links; its parent gets half of them."""
    scores: dict[str, float] = defaultdict(float)
    for at, text, link in page.blocks:
        gain = len(text.strip()) * (-1 if link else 1)
        if gain and at:
            scores[page.paths[at]] += gain
            scores[page.paths[page.parents[at]]] += gain / 2
    return {path: score for path, score in scores.items() if path and score > 0}


def page_votes(page: PageText) -> list[tuple[str, float, int, int]]:
    """For each container path with plain text of its own: the path, its score, a checksum of that text, and one of the page's subject.

    The subject is the longest word of the best container.  Copies of an article
    have it in common even if a few words differ; other articles seldom do.
    """
    scores, texts = container_scores(page), defaultdict(list)
    for at, text, link in page.blocks:
        if not link:
            texts[page.paths[at]].append(text)
    if not scores:
        return []
    words = {path: " ".join("".join(parts).split()) for path, parts in texts.items()}
    best = max((path for path in scores if words.get(path)), key=lambda path: (scores[path], path), default="")
    subject = max(words.get(best, "").split(), key=lambda word: (len(word), word), default="")
    return [(path, score, _checksum(words[path]), _checksum(subject)) for path, score in scores.items() if words.get(path)]


def _checksum(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def text_within(html_page: str | None, paths: list[str] | None, repeated: list[str] | None = None) -> str:
    """The text of the containers at the first of these paths that holds any; without one, of the page's best container.

    An article is often spread over several containers: a title and a lead
    beside the body, or parts of different classes.  So the plain text of others
    is taken too, but for blocks that are mostly links and for containers at
    `repeated` paths.  Those stay on a page that has half of its plain text there.
    """
    page = PageText(html_page)
    found = page.blocks
    lost = page.within(set(repeated or []))
    if 2 * sum(len(text.strip()) for at, text, link in found if lost[at] and not link) < page.plain_text(found)[0]:
        found = [(at, " ", None) if lost[at] else (at, text, link) for at, text, link in found]
    own = {} if paths and set(paths) & set(page.paths) else container_scores(page)
    for wanted in [*(paths or []), *sorted(own, key=own.get, reverse=True), ""]:
        inside = page.within({wanted})
        if any(inside[at] and text.strip() for at, text, _ in found):
            break
    taken, block, plain = [], [], 0
    for at, text, link in [*found, (0, " ", None)]:
        block.append(text)
        plain += len(text.strip()) * (-1 if link else 1)
        if link is None:
            taken += block if plain > 0 else [" "]
            block, plain = [], 0
        elif inside[at]:
            taken += block
            block, plain = [], 0
    return " ".join("".join(taken).split())


def host_paths(pages: DataFrame, most: int = 5, least_pages: int = 3) -> DataFrame:
    """`host, paths, repeated`: the container paths that hold a host's articles, best first, and those that repeat beside them.

    Every page votes with the text of its containers, and each different text
    counts once.  So a path wins by text that changes from page to page.  One
    whose texts stand beside two different articles or more on average, on
    `least_pages` at least, holds a part of the site and not of an article.  The
    best path of a host never counts as repeated.
    """

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            votes = {(host, path, text, subject): score for host, page in zip(frame["host"], frame["html"])
                     for path, score, text, subject in page_votes(PageText(page))}
            yield pd.DataFrame([(*key, score) for key, score in votes.items()], columns=["host", "path", "text", "subject", "score"])

    votes = pages.select(url_host(F.col("url")).alias("host"), "html").mapInPandas(
        vote, "host string, path string, text long, subject long, score double")
    texts = (votes.groupBy("host", "path", "text", "subject").agg(F.max("score").alias("score"))
             .groupBy("host", "path", "text").agg(F.count(F.lit(1)).alias("pages"), F.max("score").alias("score")))
    paths = texts.groupBy("host", "path").agg(F.sum("score").alias("score"), F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("texts"))
    repeated = (F.col("pages") >= least_pages) & (2 * F.col("texts") <= F.col("pages")) & (F.col("place") > 1)
    placed = paths.withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path")))
    return (placed.withColumn("repeated", repeated).where(F.col("repeated") | (F.col("place") <= most)).groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(~F.col("repeated"), F.struct("place", "path")))).getField("path").alias("paths"),
        F.collect_list(F.when(F.col("repeated"), F.col("path"))).alias("repeated")))


def extract_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text` of every page: its main text with single spaces, in page order.

    Pages are read twice: to vote on container paths for each host, and to take
    the text by that vote.  A page without any of the winning paths uses its own
    best container.  A null or empty page has an empty text.
    """
    voted = saved(host_paths(pages), "host-paths")

    @F.pandas_udf("string")
    def text(page: pd.Series, paths: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([text_within(p, *(None if v is None else list(v) for v in vote)) for p, *vote in zip(page, paths, repeated)], dtype="object")

    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    return hosted.join(voted, "host", "left").select("page_id", "url", text("html", "paths", "repeated").alias("text"))
