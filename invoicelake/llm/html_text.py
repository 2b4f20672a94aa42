"""The main text of web pages by wrapper induction.

The pages of a host share a template.  Each page is read as a tree of block elements, in which like
siblings count as one repeated node, and is aligned with the tree of its host by
simple tree matching: two nodes match if their labels agree, and their
children are matched in order so that most nodes match.  A node whose texts
stand on other pages of the host too belongs to the template; a node whose texts vary from page to page is a
slot for content.  Copies of a page count once, so a page has the same text however often it is there.
Inside an article all nodes are content.  Elements that name their purpose (menus,
footers, adverts, forms, comments) never are.

Each task aligns the pages it reads; the trees of the tasks are then merged by the same matching.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.session import run_folder

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that run inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words in class, id or role that name something other than the main text.
ASIDE = frozenset("head title nav footer aside form button select menu dialog object canvas audio video".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo "
                        "promotion related share sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(["article", "main"])
WHOLE_PAGE = frozenset(["html", "body"])  # whatever their names say, they hold the main text too
DEEPEST = 200
# A start tag that ends an open element of the same kind.
REPEATS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
SKETCH = 24
# A node is template if a text of it is found on at least this share of the other pages, after adding pages that lack it.
TEMPLATE_SHARE, PAGES_WITHOUT = 0.3, 3


def smallest(kept: list[int], more: list[int]) -> list[int]:
    """The smallest of the 32-bit hashes seen so far, each once: enough to tell how many different ones there are."""
    return sorted({*kept, *more})[:SKETCH]


def different(kept: list[int]) -> float:
    """How many different hashes there were, exact below ``SKETCH``."""
    return len(kept) if len(kept) < SKETCH else (SKETCH - 1) * 2 ** 32 / (kept[-1] + 1)


class Node:
    """A kind of element at its place in a tree: of a page, with its texts, or of a host,
    with what is known of them."""

    __slots__ = ("label", "children", "texts", "known")

    def __init__(self, label: str):
        self.label, self.children, self.texts = label, [], []
        self.known: list[list[int]] = [[], [], []]  # hashes of its pages, of its places on them and of its texts

    def child(self, label: str) -> Node:
        for node in self.children:
            if node.label == label:
                return node
        self.children.append(Node(label))
        return self.children[-1]

    def walk(self) -> Iterator[Node]:
        yield self
        for node in self.children:
            yield from node.walk()

    def shape(self) -> str:
        return f"{self.label}({''.join(n.shape() for n in self.children)})"

    def learn(self, known: list[list[int]]) -> None:
        self.known = [smallest(*both) for both in zip(self.known, known)]

    def varies(self) -> bool:
        """Whether its texts are content.  A text that stands on ``n`` pages is on ``n - 1`` others."""
        pages, places, texts = map(different, self.known)
        return not texts or places / texts - 1 < TEMPLATE_SHARE * (pages - 1 + PAGES_WITHOUT)

    def pack(self) -> list:
        return [self.label, self.known, [n.pack() for n in self.children]]

    @classmethod
    def unpack(cls, packed: list) -> Node:
        node = cls(packed[0])
        node.known, node.children = packed[1], [cls.unpack(n) for n in packed[2]]
        return node


def is_aside(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element lies beside the main text: 2 by its kind, 1 only by a name it carries, 0 if it doesn't."""
    if tag in ASIDE or tag == "header" and not in_article:
        return 2
    if tag in ARTICLE or tag in WHOLE_PAGE or "=" not in attributes:
        return 0
    return int(any(word in ASIDE_NAMES for found in NAMES.findall(attributes)
                   for word in re.split(r"[^a-z0-9]+", "".join(found).lower())))


def read_page(html: str) -> Node:
    """The tree of a page.  ``texts`` of a node are pairs of a number in page order
    and the text of a block, with character references decoded and white space made single.

    The first article of a page is its main text also inside an element whose name suggests otherwise.
    Elements more than ``DEEPEST`` levels deep count as part of the one that holds them."""
    root = Node("page")
    # open elements: tag, node, whether in an article, whether beside the main text
    stack = [("", root, False, 0)]
    has_article = False
    pieces: list[str] = []
    blocks = 0

    def close_block() -> None:
        nonlocal blocks
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                stack[-1][1].texts.append((blocks, text))
                blocks += 1
            pieces.clear()

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at and not stack[-1][3]:
            pieces.append(html[at:found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE and not (found["attributes"] and is_aside(tag, found["attributes"], True)):
            if tag == "br":
                pieces.append(" ")
            if not found["end"] or all(tag != open_tag for open_tag, *_ in stack[1:]):
                continue
        close_block()
        if found["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if stack[-1][0] == "p" or stack[-1][0] in REPEATS.get(tag, ()):
            stack.pop()
            if tag == "tr" and stack[-1][0] == "tr":
                stack.pop()
        _, parent, in_article, aside = stack[-1]
        if tag in EMPTY:
            continue
        aside = aside or is_aside(tag, found["attributes"], in_article)
        if tag in ARTICLE:
            aside = aside if has_article or aside == 2 else 0
            in_article = has_article = True
        node = parent if aside or len(stack) > DEEPEST else parent.child(f"{tag}{'*' if in_article else ''}")
        stack.append((tag, node, in_article, aside))
    if not stack[-1][3]:
        pieces.append(html[at:])
    close_block()
    return root


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: how many nodes match, and which."""
    if a.label != b.label:
        return 0, []
    best = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            here, pairs = match(x, y)
            with_both = (best[i][j][0] + here, best[i][j][1] + pairs)
            best[i + 1][j + 1] = max(with_both, best[i][j + 1], best[i + 1][j], key=lambda option: option[0])
    size, pairs = best[-1][-1]
    return size + 1, [(a, b), *pairs]


def align(known: Node, page: Node) -> dict[int, Node]:
    """The node of ``known`` for every node of ``page``; what ``known`` lacks is added to it."""
    found = {id(own): other for other, own in match(known, page)[1]}
    for node in page.walk():
        for child in node.children:
            if id(child) not in found:
                found[id(child)] = Node(child.label)
                found[id(node)].children.append(found[id(child)])
    return found


class Wrapper:
    """The tree of a host.  Pages of one shape are aligned once."""

    def __init__(self, root: Node | None = None):
        self.root, self.shapes = root or Node("page"), {}

    def nodes(self, page: Node) -> list[Node]:
        """The host's node for each node of the page, in the order of ``walk``."""
        shape = page.shape()
        if shape not in self.shapes:
            if len(self.shapes) > 1000:
                self.shapes.clear()
            found = align(self.root, page)
            self.shapes[shape] = [found[id(node)] for node in page.walk()]
        return self.shapes[shape]

    def learn(self, page: Node) -> None:
        hashes = {number: crc32(text.encode("utf-8", "replace")) for node in page.walk() for number, text in node.texts}
        whole = crc32(",".join([str(hashes[number]) for number in sorted(hashes)]).encode())  # equal for copies
        for node, own in zip(page.walk(), self.nodes(page)):
            if node.texts:
                places = [(whole + number * 0x9E3779B1) % 2 ** 32 for number, _ in node.texts]
                own.learn([[whole], places, [hashes[number] for number, _ in node.texts]])

    def merge(self, other: Node) -> None:
        for node, own in zip(other.walk(), self.nodes(other)):
            own.learn(node.known)

    def extract(self, page: Node) -> str:
        blocks = [block for node, own in zip(page.walk(), self.nodes(page))
                  if node.texts and (node.label.endswith("*") or own.varies()) for block in node.texts]
        return "\n".join(text for _, text in sorted(blocks))


def learn_wrappers(pages: DataFrame, hosts_at_once: int = 2000) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from rows of ``host`` and ``html``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}

        def learned() -> pa.RecordBatch:
            packed = [json.dumps(w.root.pack()) for w in wrappers.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(packed, pa.string())],
                                              ["host", "wrapper"])

        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                wrappers.setdefault(host, Wrapper()).learn(read_page(html))
                if len(wrappers) > hosts_at_once:
                    yield learned()
                    wrappers.clear()
        yield learned()

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        whole = Wrapper()
        for packed in parts["wrapper"]:
            whole.merge(Node.unpack(json.loads(packed)))
        return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps(whole.root.pack())]})

    trees = pages.where(F.col("html").isNotNull()).select("host", "html").mapInArrow(learn, "host string, wrapper string")
    some = trees.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))  # a host that all tasks meet is merged in two steps
    return (some.groupBy("host", "part").applyInPandas(merge, "host string, wrapper string")
            .groupBy("host").applyInPandas(merge, "host string, wrapper string"))


def main_text(spark: SparkSession, pages: DataFrame, host: Column, html: str = "html", into: str = "text",
              broadcast_bytes: int = 32 << 20) -> DataFrame:
    """``pages`` with the main text of each page in the column ``into``: blocks in page
    order, one a line; empty for a null page and for one without any.

    ``host`` tells which pages share a template; a null host counts as one host.
    """
    folder = run_folder(spark, "wrappers")
    own_host = F.coalesce(host, F.lit(""))
    learn_wrappers(pages.select(own_host.alias("host"), F.col(html).alias("html"))).write.parquet(f"{folder}/wrappers")
    wrappers = spark.read.parquet(f"{folder}/wrappers").select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    size = wrappers.agg(F.sum(F.length("_wrapper"))).first()[0] or 0

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[str, Wrapper] = {}
        for contents, packed in batches:
            texts = []
            for content, wrapper in zip(contents.to_pylist(), packed.to_pylist()):
                if content is None or wrapper is None:
                    texts.append("")
                    continue
                if wrapper not in known:
                    if len(known) > 2000:
                        known.clear()
                    known[wrapper] = Wrapper(Node.unpack(json.loads(wrapper)))
                texts.append(known[wrapper].extract(read_page(content)))
            yield pa.array(texts, pa.string())

    kept = [c for c in pages.columns if c != into]
    rows = pages.withColumn("_host", own_host).join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers, "_host", "left")
    return rows.select(*kept, extract(F.col(html), F.col("_wrapper")).alias(into))
