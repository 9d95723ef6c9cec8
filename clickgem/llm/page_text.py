"""Main text of web pages, found with a style tree for each site.

All pages of a host are merged into one tree: elements with the same chain of tags, classes
and roles are one node. A node whose content differs from page to page carries what a page
is about; one that repeats a few contents is part of the site's frame. The entropy of its
contents, as a share of the largest possible, is the node's importance, scaled down for
elements whose tag or names say that they are menus, adverts, comments and the like.
A branch of low importance is removed from the pages on which it holds what many others
hold too; what remains is a page's main text.

Pages may be copies of each other, so pages with the same text count once, and text that
only few different pages have is never taken for the frame. Notices and adverts inside
articles are found in the same way, there among different articles; articles themselves are
never removed for repeating themselves. A host with few different pages gives no evidence,
there the names alone decide.

Character references are decoded, white space becomes one space, and blocks are joined by
one space in page order. A null page has an empty text; unclosed and misnested tags are
read as browsers do in the common cases. Repeated rows are all kept. Columns other than
those named are never read.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import extended, per_batch
from clickgem.llm.workspace import Workspace

# Nodes below this importance are removed.
LEAST_IMPORTANCE = 0.5
# Different pages of a host that must have a node before its contents are evidence.
LEAST_PAGES = 8
# What is left of an element's importance if its names speak against it.
DOUBTFUL = 0.25

# Elements whose content is not text of the page.
RAW = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "object")
# Elements that flow within a line; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
             "q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of their kind, unless one of the containers lies between.
REPEATED = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"), "option": ()}

MAIN = {"article", "main"}
FRAME_TAGS = {"nav", "footer", "header", "aside", "form", "button", "dialog", "menu", "head"}
FRAME_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar aside footer header masthead topbar toolbar comment comments disqus respond reply replies share sharing social "
    "related recommended widget search complementary contentinfo".split())
# Other people's words: these are left out even where they are marked up as articles.
OTHERS = {"comment", "comments", "disqus", "respond", "reply", "replies", "related", "recommended"}

_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*+>"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})\b{_ATTRIBUTES}.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*>)|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


class Page:
    """A page's elements as parallel lists, and its pieces of text with the element they stand in."""

    def __init__(self, html: str):
        # An element's label is a hash of its chain of tags and names: its node in the site's tree.
        self.tags, self.parents, self.labels = [""], [0], [0]
        self.areas = {0: 0}  # the node of the innermost article around each node, or of the page
        self.names: list[set[str]] = [set()]
        self.blocks: list[tuple[int, str]] = []
        self._places: dict[str, list[int]] = {}  # where elements of each tag stand among the open ones
        open_, held, at = [0], [], 0

        def close_block():
            if held and (text := " ".join(unescape("".join(held)).split())):
                self.blocks.append((open_[-1], text))
            held.clear()

        for found in _MARKUP.finditer(html):
            if found.start() > at:
                held.append(html[at:found.start()])
            at = found.end()
            tag = (found[3] or "").lower()
            if not tag or tag in INLINE and not found[2] and not self._frames(found[4]):
                continue
            if found[2]:
                inner = self._innermost(tag)
                if inner or tag not in INLINE:
                    close_block()
                if inner:
                    self._close(open_, inner)
                continue
            close_block()
            if tag in VOID:
                continue
            self._end_repeated(tag, open_)
            names = {x.lower() for m in _NAMED.finditer(found[4]) for x in _NAME.findall(m[2] or m[3] or m[4] or "")} if "=" in found[4] else set()
            self.tags.append(tag)
            self.parents.append(open_[-1])
            self.names.append(names)
            self.labels.append(_hash(f"{self.labels[open_[-1]]}/{'.'.join([tag, *sorted(names)])}"))
            around = self.labels[open_[-1]]
            self.areas[self.labels[-1]] = around if self.tags[open_[-1]] in MAIN else self.areas[around]
            self._places.setdefault(tag, []).append(len(open_))
            open_.append(len(self.tags) - 1)
        held.append(html[at:])
        close_block()

    @staticmethod
    def _frames(attributes: str) -> bool:
        """Whether an inline element is named as part of the frame."""
        return "=" in attributes and any(not FRAME_NAMES.isdisjoint(map(str.lower, _NAME.findall(m[2] or m[3] or m[4] or ""))) for m in _NAMED.finditer(attributes))

    def _innermost(self, *tags: str) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((places[-1] for tag in tags if (places := self._places.get(tag))), default=0)

    def _close(self, open_: list[int], place: int) -> None:
        """End the open element at ``place`` and all within it."""
        for element in open_[place:]:
            self._places[self.tags[element]].pop()
        del open_[place:]

    def _end_repeated(self, tag: str, open_: list[int]) -> None:
        if tag not in REPEATED or tag in ("p", "option"):
            # A paragraph ends where any other block begins.
            if self.tags[open_[-1]] == (tag if tag in REPEATED else "p"):
                self._close(open_, len(open_) - 1)
            return
        pair = next((kinds for kinds in (("dt", "dd"), ("td", "th")) if tag in kinds), (tag,))
        last = self._innermost(*pair)
        if last > self._innermost(*REPEATED[tag]):
            self._close(open_, last)

    def contents(self) -> dict[int, int]:
        """A hash of each node of the site's tree with all the blocks that it holds on this page.

        Node 0 is the whole page. Blocks' hashes add up from the innermost elements outwards,
        so a page takes time in proportion to its length, however deep its elements nest.
        """
        sums, blocks = [0] * len(self.tags), [0] * len(self.tags)
        for element, text in self.blocks:
            sums[element] += xxhash.xxh3_64_intdigest(text)
            blocks[element] += 1
        held: dict[int, list[int]] = {}
        for element in range(len(self.tags) - 1, -1, -1):  # an element comes after the one around it
            if blocks[element]:
                node = held.setdefault(self.labels[element], [0, 0])
                node[0] += sums[element]
                node[1] += blocks[element]
                if element:
                    sums[self.parents[element]] += sums[element]
                    blocks[self.parents[element]] += blocks[element]
        return {node: _hash(f"{node} {n} {total}") for node, (total, n) in held.items()}

    def text(self, frame: set[int]) -> str:
        """The blocks outside the branches of low importance; ``frame`` has the contents of the site's."""
        contents = self.contents() if frame else {}
        around = {0}  # elements that hold an article are no frame themselves
        for element, tag in enumerate(self.tags):
            while tag in MAIN and element not in around and OTHERS.isdisjoint(self.names[element]):
                around.add(element)
                element = self.parents[element]
        keeps, within = [True], [False]
        for element in range(1, len(self.tags)):
            parent, tag = self.parents[element], self.tags[element]
            inside = within[parent] or tag in MAIN
            names = self.names[element] - {"header", "aside"} if inside else self.names[element]
            named = tag in FRAME_TAGS and not (inside and tag == "header") or not FRAME_NAMES.isdisjoint(names)
            importance = DOUBTFUL if named else 1.0
            if contents.get(self.labels[element]) in frame:
                importance = 0.0
            if element in around:
                importance = 1.0
            keeps.append(keeps[parent] and importance >= LEAST_IMPORTANCE)
            within.append(inside)
        return " ".join(text for element, text in self.blocks if keeps[element])


def node_contents(pages: DataFrame) -> DataFrame:
    """Columns ``host, node, content, n``: on how many different pages a node holds a content.

    Inside articles, different articles count instead. ``pages`` has ``host, html``. Nodes and
    contents are hashes.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = [Page(html) for html in batch.column("html").to_pylist()]
        found = [page.contents() for page in read]
        rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in found])
        return pa.RecordBatch.from_arrays(
            [batch.column("host").take(pa.array(rows)), pa.array([n for x in found for n in x], pa.int64()),
             pa.array([c for x in found for c in x.values()], pa.int64()), pa.array([x[page.areas[n]] for page, x in zip(read, found) for n in x], pa.int64())],
            ["host", "node", "content", "area"])

    found = pages.mapInArrow(per_batch(convert), "host string, node long, content long, area long")
    return found.distinct().groupBy("host", "node", "content").agg(F.count("*").alias("n"))


def node_importance(contents: DataFrame) -> DataFrame:
    """Columns ``host, node, pages, importance`` of every node of every site's tree.

    Importance is the entropy of the node's contents over the different pages that have it,
    divided by the entropy if all were different.
    """
    n = F.col("n")
    return contents.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("same")).select(
        "host", "node", "pages", F.when(F.col("pages") > 1, 1 - F.col("same") / (F.col("pages") * F.log("pages"))).otherwise(1.0).alias("importance"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then its main ``text``."""
    space = Workspace(pages.sparkSession, "page_text")
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    contents = space.store(node_contents(pages.select(host.alias("host"), F.col(html).alias("html")).where("host <> '' and html is not null")), "contents")
    weak = node_importance(contents).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    # A content's own part in the entropy; a node has at most the root of its pages in contents this frequent.
    repeated = contents.where("n > 1").join(weak, ["host", "node"]).where(1 - F.log("n") / F.log("pages") < LEAST_IMPORTANCE)
    frames = space.store(repeated.groupBy("host").agg(F.collect_list("content").alias("_frame")), "frames")

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [Page(h or "").text(set(frame or ())) for h, frame in zip(batch.column("_html").to_pylist(), batch.column("_frame").to_pylist())]
        return pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, pa.string())], [*batch.schema.names[:-2], "text"])

    rows = pages.select(*keep, host.alias("_host"), F.col(html).alias("_html")).join(frames.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")
    return rows.mapInArrow(per_batch(convert), extended(pages.select(*keep).schema, "text string"))
