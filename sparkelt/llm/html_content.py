"""The main text of web pages, by inference over the tree of their elements.

Each block element of a page is either content or boilerplate.  Its markup and text hint at which, and so do its parent
and children: a tree-structured graphical model ties them together, and messages passed up and then down the tree give
each element's marginal probability of being content.  The potentials are estimated from pages whose publishers mark
the article, so that they also serve pages without such a mark.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import arrow_map, prepared
from sparkelt.sources.tables import read_table

# The potentials are fitted on about this many pages, picked by a hash of their id and address.
TRAINING_PAGES = 2000

# Drawings and formulas that their own tag closes, elements whose text is never shown as prose, then comments,
# declarations, tags and text.  A slash at the end of an unquoted attribute belongs to its value and closes nothing.
TOKEN = re.compile(
    r"""<(?:svg|math)(?=[\s/])(?:\s++|/(?!>)|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+)*+/>"""
    r"|<(?P<hidden>script|style|noscript|template|svg|math|iframe|object|textarea|select|button|title)\b[^>]*+>"
    r".*?(?:</(?P=hidden)\s*+>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|(?P<text>[^<]++|<)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol li dl dt dd menu".split())
TABLES = frozenset("table caption thead tbody tfoot tr td th".split())
BLOCKS = HEADINGS | LISTS | TABLES | frozenset(
    "html head body main article section div p blockquote pre figure figcaption header footer nav aside form fieldset "
    "address details summary dialog center".split())
FRAME = frozenset(("html", "body", "main", "article"))
# An element that begins while one of these is open ends it, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}}
CONTAINERS = frozenset("ul ol menu dl table body".split())
# Tags that never have an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# What publishers call the parts around an article, as tags or in class, id and role.  Of a longer name, such as
# site-header, the last part counts; a part that only says where or what kind of box it is, as in nav-left, does not.
BOILERPLATE_NAMES = frozenset("""nav navigation navbar menu header masthead footer aside sidebar complementary
contentinfo form search login signup subscribe newsletter dialog modal popup overlay notice cookie cookies consent gdpr
alert banner ad ads advert adverts advertisement sponsor sponsored promo promotion share sharing social related
recommended teaser teasers breadcrumb breadcrumbs pagination pager comment comments disqus reply replies respond widget toolbar
copyright""".split())
BOX_NAMES = frozenset("""area bar block body box container content first group inner item items last left link links list main
outer panel right row section slot text thread title top unit wrap wrapper""".split())
# Names that begin like this tell how an element is set out, not what it is.
STATES = frozenset("with without has have no not is show hide".split())
ADVERTS = frozenset("ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion".split())
CONTENT_NAMES = frozenset("article main post entry story".split())
# How far the share of a sign among either label is pulled towards even, which bounds what it can say.  What publishers
# call an element outweighs how it looks, since looks vary between sites.
LOOKS_SMOOTHING, NAMES_SMOOTHING = 0.1, 0.0005


@dataclass
class Node:
    """A block element: its parent's place in the page's list of nodes, and what is known of its own text.

    boilerplate and named: whether it, or an element around it, is called a part beside an article or an article.
    """

    tag: str
    parent: int
    boilerplate: bool
    named: bool
    words: int = 0
    linked_words: int = 0


def parts_named(attributes: str | None) -> set[str]:
    """What the class, id and role of a tag say that it is."""
    found = set()
    for value in NAMES.findall(attributes) if attributes else ():
        for name in "".join(value).split():
            parts = [part for part in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if part]
            if parts and parts[0] not in STATES:
                while len(parts) > 1 and parts[-1] in BOX_NAMES:
                    parts.pop()
                found.add(parts[-1])
    return found


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, False, False)])
    chunks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The tree of a page's block elements, and its text in page order, each chunk with its element.

    Character references are decoded and white space is turned into single spaces.  Elements left open end where their
    parents do.
    """
    page = Page()
    open_nodes, text, links = [0], [], 0
    advert, nested = "", 0  # an inline advert's tag, and how many of these are open

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            page.nodes[open_nodes[-1]].words += len(words)
            page.chunks.append((open_nodes[-1], " ".join(words)))

    for token in TOKEN.finditer(source):
        if token["text"]:
            if nested:
                continue
            text.append(token["text"])
            if links:
                page.nodes[open_nodes[-1]].linked_words += len(token["text"].split())
            continue
        tag = (token["tag"] or "").lower()
        if nested and tag not in BLOCKS:
            nested += (tag == advert) * (-1 if token["end"] else 1)
            continue
        if tag and tag not in BLOCKS and token["attributes"] and tag not in VOID and not ADVERTS.isdisjoint(
                parts_named(token["attributes"])):
            advert, nested = tag, 1
        elif tag == "a":
            links = 0 if token["end"] else 1
        elif tag in ("br", "hr"):
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            nested = 0
            tags = [page.nodes[i].tag for i in open_nodes]
            if token["end"]:
                if tag in tags[1:]:
                    del open_nodes[len(tags) - 1 - tags[::-1].index(tag):]
                continue
            if tags[-1] == "p":
                open_nodes.pop()
            for depth in range(len(open_nodes) - 1, 0, -1):
                if tags[depth] in CONTAINERS:
                    break
                if tags[depth] in ENDED_BY.get(tag, ()):
                    del open_nodes[depth:]
                    break
            parent = page.nodes[open_nodes[-1]]
            names = {tag} | parts_named(token["attributes"])
            # An article within an article is a comment or the teaser of another one.
            beside = "article" in tags if tag == "article" else tag not in FRAME and not names.isdisjoint(BOILERPLATE_NAMES)
            page.nodes.append(Node(tag, open_nodes[-1], beside, parent.named or not names.isdisjoint(CONTENT_NAMES)))
            open_nodes.append(len(page.nodes) - 1)
    flush()
    hand_down_names(page.nodes)
    return page


def hand_down_names(nodes: list[Node]) -> None:
    """Makes what lies in a part beside the article boilerplate too.

    There are two exceptions.  An element with a headline and most of the page's text is the page, whatever it is
    called.  And an article's own header holds its headline.
    """
    words, headlines = [node.words - node.linked_words for node in nodes], [int(node.tag == "h1") for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        words[nodes[i].parent] += words[i]
        headlines[nodes[i].parent] += headlines[i]
    for i, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        if node.boilerplate and headlines[i] and 2 * words[i] > words[0] and node.tag != "article":
            node.boilerplate = False
        own_headline = node.tag == "h1" and parent.tag == "header" and parent.named and not nodes[parent.parent].boilerplate
        node.boilerplate |= parent.boilerplate and not own_headline


def signs(page: Page) -> list[tuple[str, ...]]:
    """What speaks for or against each element being content."""
    marked = any(node.named for node in page.nodes)
    found = []
    for node in page.nodes:
        group = next((name for name, tags in (("heading", HEADINGS), ("list", LISTS), ("table", TABLES), ("p", {"p"}))
                      if node.tag in tags), "other")
        length = "none" if not node.words else "short" if node.words < 5 else "medium" if node.words < 15 else "long"
        region = ("boilerplate" if node.boilerplate else "unknown" if not marked
                  else "article" if node.named else "outside the article")
        found.append((f"region {region}", f"tag {group}", f"text {length}",
                      f"links {2 * node.linked_words > node.words}"))
    return found


def label_counts(source: str) -> Counter:
    """How often signs, and labels of parents and children, meet the labels of one page's elements.

    Pages that mark their article are labelled by it: content is what it holds, but for its own boilerplate.
    """
    page, counts = parse(source), Counter()
    if any(node.named for node in page.nodes):
        labels = [int(node.named and not node.boilerplate) for node in page.nodes]
        for node, label, known in zip(page.nodes, labels, signs(page)):
            counts.update((sign, label) for sign in known)
            counts["any", label] += 1
            if node.parent >= 0:
                counts[f"parent {labels[node.parent]}", label] += 1
    return counts


class TreeModel:
    """Potentials over labels 0 (boilerplate) and 1 (content), from the counts of ``label_counts``."""

    def __init__(self, counts: dict[tuple[str, int], int]):
        totals = [counts.get(("any", label), 0) + 2 for label in (0, 1)]
        self.prior = totals[1] / totals[0]
        self.odds = {}
        for sign in {sign for sign, _ in counts}:
            smoothing = NAMES_SMOOTHING if sign.startswith("region") else LOOKS_SMOOTHING
            chances = [counts.get((sign, label), 0) / totals[label] for label in (0, 1)]
            even = smoothing * sum(chances) / 2
            self.odds[sign] = (chances[1] + even) / (chances[0] + even)
        # edges[p][c]: how well a child labelled c suits a parent labelled p, beyond how common c is.
        self.edges = []
        for parent in (0, 1):
            n = [counts.get((f"parent {parent}", label), 0) + 1 for label in (0, 1)]
            self.edges.append([max(n[label] / sum(n), 0.01) / (totals[label] / sum(totals)) for label in (0, 1)])

    def marginals(self, page: Page) -> list[float]:
        """Each element's odds of being content: messages go up from the leaves, then down from the root."""
        (e00, e01), (e10, e11) = self.edges
        nodes, limit = page.nodes, 1e100
        odds = []
        for known in signs(page):
            own = self.prior
            for sign in known:
                own *= self.odds.get(sign, 1.0)
            odds.append(own)
        up = [1.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = (e10 + e11 * odds[i]) / (e00 + e01 * odds[i])
            parent = nodes[i].parent
            odds[parent] = min(max(odds[parent] * up[i], 1 / limit), limit)
        for i in range(1, len(nodes)):
            others = odds[nodes[i].parent] / up[i]
            odds[i] = min(max(odds[i] * (e01 + e11 * others) / (e00 + e10 * others), 1 / limit), limit)
        return odds

    def main_text(self, source: str) -> str:
        page = parse(source)
        odds = self.marginals(page)
        return " ".join([text for node, text in page.chunks if odds[node] > 1])


def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    total = sum((label_counts(source or "") for source in batch["html"].to_pylist()), Counter())
    return pa.record_batch([pa.array([sign for sign, _ in total], pa.string()),
                            pa.array([label for _, label in total], pa.int32()),
                            pa.array(total.values(), pa.int64())], ["sign", "label", "n"])


def fit(pages: DataFrame, most: int = TRAINING_PAGES) -> TreeModel:
    """The model of about ``most`` pages, or all if there are fewer.  Only the counts of the few possible signs leave Spark.

    Each page's hash decides whether it is taken, so no page is moved.
    """
    share = min(1.0, most / max(1, pages.count()))
    sample = pages.where(F.shiftright(F.xxhash64("page_id", "url"), 11) <= int((2 * share - 1) * 2**52)).select("html")
    counts = arrow_map(sample, counted, "sign string, label int, n bigint").groupBy("sign", "label").agg(
        F.sum("n").alias("n"))
    return TreeModel({(row["sign"], row["label"]): row["n"] for row in counts.collect()})


def main_texts(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html; other columns are ignored).

    text joins the blocks of the article by single spaces, without menus, headers, footers, sidebars, notices, adverts,
    forms and comments; it is empty if there is none, and for null and empty html.  Every row gives one row, and
    repeated rows equal ones.  Without a ``model``, one is fitted on ``pages``.
    """
    pages = prepared(pages).select("page_id", "url", "html")
    model = model or fit(pages)

    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([model.main_text(source or "") for source in sources.to_pylist()], pa.string())

    extract.__annotations__ = {"sources": pa.Array, "return": pa.Array}
    texts = pages.select("page_id", "url", F.arrow_udf(extract, "string")("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, tables_dir, "pages"))
