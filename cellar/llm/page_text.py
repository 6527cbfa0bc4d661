"""The main text of web pages, told from menus, adverts and comments block by block.

A page becomes a flat list of text blocks. Each is described by its own word count
and link density, those of the blocks before and after it, and the kind of place
it lies in. A decision tree trained on a small labelled table tells main text from
the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import fresh_path

# Elements whose content is never shown as text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|math|audio|video|canvas"
# A quoted attribute value may hold a >.
ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>{UNSEEN})(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|>.*?(?:</(?P=unseen)\s*>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>
      | <[!?/a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)

# Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
# Elements that part words without ending the block.
GAPS = {"br", "td", "th"}
# Elements that end an open one of the first set, unless one of the second set lies between.
ENDS_OPEN = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}),
             "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}

SIDE_ELEMENTS = {"nav", "aside", "footer", "form", "menu", "dialog"}
# Words in class, id and role that name side matter, and those that name an article.
SIDE_NAMES = set("""ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus footer form gdpr header legal login masthead menu modal nav navbar navigation
    newsletter notice notification overlay pager pagination popup promo promotion recommended related
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser
    toolbar widget""".split())
ARTICLE_NAMES = {"article", "entry", "post", "story"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none""", re.I)

# Where a block lies. Higher ones are surer signs of an article.
SIDE, PAGE, MAIN, NAMED_ARTICLE, ARTICLE = range(5)

FEATURES = ["place", "words", "links", "words_before", "links_before", "words_after", "links_after"]

# One line per made-up page: its blocks in order, each as place, words and linked words. A plus
# marks main text. Places: s side matter, o outside the page's article, n nothing tells,
# m inside the article.
LABELLED_PAGES = """
s1/1 s1/1 s2/2 s12/0 +m9/0 +m75/0 +m40/2 +m1/0 +m6/0 +m90/4 s14/0
s2/2 s2/2 o16/0 +m5/0 +m33/0 +m110/0 +m4/4 +m64/3 o3/0 s45/0 s80/0 s12/1 s9/0
o30/2 s3/3 s1/1 +m1/0 +m2/0 s26/0 +m18/0 o60/0 o5/5 s7/1
o2/2 s150/2 +m3/3 +m12/9 +m210/6 +m8/0 s4/4 s5/5 o95/1 o11/0
s40/0 s35/0 +m2/2 +m3/3 +m5/5 +m9/9 +m30/12 +m1/1 s70/0 s22/0 s31/0 o44/0
o8/0 o27/0 +m14/14 +m6/3 +m2/1 +m1/1 +m7/7 o120/0 s88/3 s19/0
+m4/4 +m20/9 +m3/2 o52/0 o75/0 s61/0 s9/0 s33/1 s140/0
n1/1 n1/1 n2/2 n1/1 +n7/0 +n82/0 +n45/3 +n60/0 n9/3 n2/2 n1/1
n24/3 n2/2 n3/3 n2/2 +n11/0 +n38/0 +n130/5 +n52/1 n6/6 n7/7 n5/5 n10/2
n3/3 n1/1 n5/4 +n6/0 +n95/2 +n5/0 +n71/0 +n33/0 n3/0 n8/8 n6/6 n9/9
n1/1 n2/2 n13/11 +n9/0 +n28/0 +n24/2 +n47/0 n4/4 n4/4 n2/2
+n12/0 +n64/1 +n31/0 +n18/0
+n3/0 +n2/0 +n5/0
+n40/0
n2/2 n2/2 +n10/0 +n22/0 +n160/8 n12/7 n1/1 n1/1
"""
PLACES = {"s": 0, "o": 1, "n": 2, "m": 3}


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    place: int


@lru_cache(10_000)
def _own_place(tag: str, attributes: str) -> int:
    """What an element says about its place by itself."""
    if tag in SIDE_ELEMENTS or HIDDEN.search(attributes):
        return SIDE
    names = {w.lower() for value in NAMES.findall(attributes)
             for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)}
    if tag == "article":
        return SIDE if names & {"comment", "comments", "reply"} else ARTICLE
    if tag == "main":
        return MAIN
    if tag in ("html", "body"):
        return PAGE
    if names & SIDE_NAMES:
        # A heading's place is judged where it stands.
        return PAGE if names & SIDE_NAMES == {"header"} and names & ARTICLE_NAMES else SIDE
    return NAMED_ARTICLE if names & ARTICLE_NAMES else PAGE


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, white space inside them made single spaces."""
    blocks: list[Block] = []
    pieces: list[str] = []
    stack = [("", PAGE)]
    linked, in_link, at = 0, False, 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
            elif stack[i][0] not in within:
                continue
            return

    def finish() -> None:
        nonlocal linked
        words = unescape("".join(pieces)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), linked, stack[-1][1]))
        pieces.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            pieces.append(html[at:m.start()])
            if in_link:
                linked += len(pieces[-1].split())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag in GAPS:
            pieces.append(" ")
        elif tag in BLOCKS:
            finish()
            if m["end"]:
                if any(tag == x for x, _ in stack):
                    close({tag})
            elif tag != "hr":
                if stack[-1][0] == "p":
                    stack.pop()
                if tag in ENDS_OPEN:
                    close(*ENDS_OPEN[tag])
                parent, own = stack[-1][1], _own_place(tag, m["attributes"])
                if tag == "header" and parent == PAGE:
                    own = SIDE
                # A form may be wrapped around a whole page, its article included.
                in_form = stack[-1][0] == "form" and own in (MAIN, ARTICLE)
                place = own if in_form else SIDE if SIDE in (parent, own) else max(parent, own)
                stack.append((tag, place))
    pieces.append(html[at:])
    finish()
    return blocks


def block_features(places: list[int], words: list[int], linked: list[int]) -> np.ndarray:
    """A row of :data:`FEATURES` for each block of one page; beyond its ends there are no words."""
    words = np.array([0, *words, 0], float)
    links = np.array([0, *linked, 0]) / np.maximum(words, 1)
    return np.stack([np.array(places, float), words[1:-1], links[1:-1], words[:-2], links[:-2],
                     words[2:], links[2:]], 1)


def labelled_blocks(pages: str = LABELLED_PAGES) -> pd.DataFrame:
    """Features and ``label`` (1 for main text) of blocks written like :data:`LABELLED_PAGES`."""
    tables = []
    for line in pages.split("\n"):
        found = re.findall(r"(\+?)([sonm])(\d+)/(\d+)", line)
        if found:
            marks, places, words, linked = zip(*found)
            rows = block_features([PLACES[p] for p in places], list(map(int, words)),
                                  list(map(int, linked)))
            tables.append(pd.DataFrame(rows, columns=FEATURES).assign(
                label=[float(bool(x)) for x in marks]))
    return pd.concat(tables, ignore_index=True)


class BlockTree:
    """A fitted decision tree as arrays, to classify all blocks of a page at once."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values("id")
        self.feature = np.array([max(0, s["featureIndex"]) for s in nodes["split"]])
        self.limit = np.array([(*s["leftCategoriesOrThreshold"], np.inf)[0] for s in nodes["split"]])
        # A leaf leads to itself.
        own = np.arange(len(nodes))
        self.left, self.right = (np.where(nodes[c] < 0, own, nodes[c])
                                 for c in ("leftChild", "rightChild"))
        self.main = nodes["prediction"].to_numpy() == 1

    def main_text(self, features: np.ndarray) -> np.ndarray:
        at = np.zeros(len(features), int)
        while True:
            below = np.where(features[np.arange(len(at)), self.feature[at]] <= self.limit[at],
                             self.left[at], self.right[at])
            if (below == at).all():
                return self.main[at]
            at = below


def fit_tree(spark: SparkSession, labelled: pd.DataFrame | None = None, max_depth: int = 6) -> BlockTree:
    """Train the block classifier, by default on the labelled pages of this module."""
    table = spark.createDataFrame(labelled_blocks() if labelled is None else labelled)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=max_depth, maxBins=256, seed=1).fit(rows.coalesce(1))
    path = fresh_path(spark, "llm", "block-tree")
    model.save(path)
    return BlockTree(spark.read.parquet(f"{path}/data").toPandas())


def main_text(html: str, tree: BlockTree) -> str:
    """The page's main blocks, one per line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    # The surest sign of an article on this page tells inside from outside.
    surest = max(b.place for b in blocks)
    places = [0 if b.place == SIDE else 2 if surest == PAGE else 3 if b.place == surest else 1
              for b in blocks]
    keep = tree.main_text(block_features(places, [b.words for b in blocks],
                                         [b.linked for b in blocks]))
    return "\n".join(b.text for b, main in zip(blocks, keep) if main)


def extract_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of ``html``.

    Pages stay where they are, so nothing is shuffled. A null or empty page, and one
    without main text, gets an empty text; other columns stay, except ones named
    ``text`` or ``n_chars``, which are replaced. Markup that ends early or is never
    closed ends with the page.
    """
    found = tree or fit_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda page: main_text(page or "", found))

    return (pages.withColumn("text", extract("html"))
            .withColumn("n_chars", F.char_length("text").cast("long")).drop("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages)
