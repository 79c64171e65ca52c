"""The main text of web pages, by a maximum-scoring region.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, with weights learned from pages whose markup names the article: a
tag costs more the more often it stands outside articles.  One linear scan
finds the contiguous region with the highest sum.  The region points at the
element that holds the content, and that element's blocks are the text, less
the parts that its markup names as navigation, notices, adverts, forms or
reader comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.textbytes import chunks

#: A comment, a declaration, or a tag with quoted attribute values.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
#: Elements whose content is no markup, and those never shown as text.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
#: Elements that never belong to the main text.
ASIDE = RAW | {
    "head", "nav", "footer", "aside", "form", "noscript", "template", "svg", "math", "canvas", "audio", "video", "object",
    "button", "select", "dialog", "menu", "dir",
}
ASIDE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
#: Words in class and id names of such parts.  A name counts if all its words are of
#: these or only tell the part's shape or place: related-posts, but not related-work.
ASIDE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "commentlist", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted",
    "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar",
}
SHAPES = {
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "column", "container", "content", "footer",
    "form", "global", "group", "header", "heading", "inner", "item", "items", "left", "link", "links", "list", "main", "outer",
    "overlay", "page", "panel", "post", "posts", "articles", "stories", "primary", "right", "row", "secondary", "section",
    "site", "slot", "thread", "title", "top", "unit", "widget", "wrap", "wrapper",
}
#: Elements that can hold a whole article; a region inside a paragraph belongs to the nearest of these.
HOLDERS = {"article", "main", "section", "div", "td", "body", "html", ""}
#: Elements that a new block or list item ends if they are left open.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}
NAME = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Names that tell what stands beside the element, such as has-sidebar.
LAYOUT = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S+", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Node:
    """An element with the nearest one around it, or itself, that is no inline element,
    and the nearest article or main element, if any."""

    __slots__ = ("tag", "parent", "depth", "aside", "block", "article")

    def __init__(self, tag: str, parent: Node | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag in INLINE else self
        self.article = self if tag in ("article", "main") else parent.article if parent else None


def _is_aside(tag: str, attributes: str, parent: Node) -> bool:
    if parent.aside or tag in ASIDE:
        return True
    if tag == "header" and not (parent.article and parent.article.tag == "article"):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if tag == "article":  # readers' comments are articles too, inside or below the main one
        return any("comment" in value.lower() for kind, value in NAME.findall(attributes) if kind.lower() != "role")
    if HIDDEN.search(re.sub(r"(?:class|id|href|src|alt|title)\s*=\s*(?:\"[^\"]*\"|'[^']*')", "", attributes)):
        return True
    for kind, value in NAME.findall(attributes):
        value = value.strip("\"'")
        if kind.lower() == "role":
            if value.lower() in ASIDE_ROLES:
                return True
        elif any(map(_names_aside, LAYOUT.sub(" ", value).split())):
            return True
    return False


def _names_aside(name: str) -> bool:
    words = {word.lower() for word in NAME_WORD.findall(name)}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | SHAPES


def read_page(page: str) -> tuple[list[tuple[str, Node]], list[tuple[str, Node]]]:
    """The page's tokens and blocks in order.  A token is a tag name or, for a
    run of text, its words as ``#n``; a block is its text.  Each comes with the
    element that holds it."""
    at = root = Node("", None, False)
    tokens: list[tuple[str, Node]] = []
    blocks: list[tuple[str, Node]] = []
    block: list[str] = []
    block_node = root

    def end_block() -> None:
        if block:
            if text := " ".join("".join(block).split()):
                blocks.append((text, block_node))
            block.clear()

    def text_run(raw: str) -> None:
        nonlocal block_node
        if not raw:
            return
        text = html.unescape(raw)
        if words := len(text.split()):
            tokens.append((f"#{words}", at))
        if not at.aside:
            if not any(part.strip() for part in block):
                block_node = at.block
            block.append(text)

    # Nothing after the last > can be a tag, so no search has to run to the end in vain.
    page, tail = page[: page.rfind(">") + 1], page[page.rfind(">") + 1 :]
    open_tags: Counter[str] = Counter()

    def leave(node: Node) -> None:
        """Ends the elements below ``node``."""
        nonlocal at
        while at is not node:
            open_tags[at.tag] -= 1
            at = at.parent

    position = 0
    while found := MARKUP.search(page, position):
        text_run(page[position : found.start()])
        position = found.end()
        if not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                tail = ""  # the comment goes on to the end
            continue
        tag = found[2].lower()
        tokens.append((tag, at))
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            block.append(" ")
        if found[1]:
            if open_tags[tag]:
                node = at
                while node.tag != tag:
                    node = node.parent
                if node.aside and not node.parent.aside:
                    block.append(" " if block else "")
                leave(node.parent)
        elif tag not in VOID:
            if tag in ENDS_ITSELF or tag not in INLINE:
                while at.tag in INLINE or at.tag == "p" or (tag in ENDS_ITSELF and at.tag == tag):
                    if at.tag in INLINE and not _closes(at, tag):
                        break
                    leave(at.parent)
            at = Node(tag, at, _is_aside(tag, found[3], at))
            open_tags[tag] += 1
            if tag in RAW and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, position)
                position = end.end() if end else len(page)
                tail = tail if end else ""
                leave(at.parent)
    text_run(page[position:] + re.split("<[!?]", tail, maxsplit=1)[0])
    end_block()
    return tokens, blocks


def _closes(inline: Node, tag: str) -> bool:
    """Whether an inline element left open stands in a paragraph that ``tag`` ends."""
    return inline.block.tag == "p" or (tag in ENDS_ITSELF and inline.block.tag == tag)


def _in_article(node: Node) -> bool:
    return node.article is not None and node.article.tag == "article" and not node.article.aside


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens inside and outside the article, over pages with one article."""
    inside, outside = Counter(), Counter()
    for batch in chunks(batches, "html"):
        for page in batch.column("html").to_pylist():
            if not page or len(re.findall(r"<article\b", page, re.I)) != 1:
                continue
            for token, node in read_page(page)[0]:
                counts = inside if _in_article(node) and not node.aside else outside
                if token[0] == "#":
                    counts["#"] += int(token[1:])
                elif token in KNOWN:
                    counts[token] += 1
    names = sorted(inside | outside)
    columns = [pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in (inside, outside))]
    yield pa.RecordBatch.from_arrays(columns, names=["token", "inside", "outside"])


#: Tags that get a weight of their own; any other costs ``OTHER``.
KNOWN = INLINE | ASIDE | VOID | ENDS_ITSELF | {
    "article", "main", "section", "div", "body", "html", "header", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot",
    "caption", "figure", "figcaption", "blockquote", "pre", "address", "details", "summary", "hgroup", "fieldset",
}
OTHER = -1.0


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """The score of a word (``#``) and of each known tag.

    A score is the logarithm of how much more often the token stands inside
    articles than outside, from all pages that have exactly one article
    element; words score 0.1 at least, tags -0.1 at most.
    """
    counts = (
        pages.select("html")
        .mapInArrow(_count_tokens, "token string, inside long, outside long")
        .groupBy("token")
        .agg(F.sum("inside"), F.sum("outside"))
        .collect()
    )
    n_inside, n_outside = sum(r[1] for r in counts) + 1, sum(r[2] for r in counts) + 1
    weights = {"#": 0.5}
    for token, inside, outside in counts:
        score = math.log((inside + 1) / n_inside) - math.log((outside + 1) / n_outside)
        weights[token] = max(0.1, score) if token == "#" else min(-0.1, score)
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last index of the contiguous run with the highest sum."""
    best, run, begin, region = 0.0, 0.0, 0, (0, -1)
    for i, score in enumerate(scores):
        if run <= 0:
            run, begin = 0.0, i
        run += score
        if run > best:
            best, region = run, (begin, i)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The page's main text: blocks in page order, parted by an empty line."""
    if not page:
        return ""
    tokens, blocks = read_page(page)
    word = weights["#"]
    scores = [
        (-word if node.aside else word) * int(token[1:]) if token[0] == "#" else weights.get(token, OTHER)
        for token, node in tokens
    ]
    first, last = best_region(scores)
    nodes = [node for token, node in tokens[first : last + 1] if token[0] == "#" and not node.aside]
    if not nodes:
        return ""
    # An element's content lies together, so what holds both ends holds all between.
    holder, other = nodes[0], nodes[-1]
    while holder is not other:
        if holder.depth >= other.depth:
            holder = holder.parent
        else:
            other = other.parent
    while holder.tag not in HOLDERS:
        holder = holder.parent
    holder = holder.article or holder
    known = {holder: True}

    def within(node: Node) -> bool:
        path = []
        while node not in known and node.depth > holder.depth:
            path.append(node)
            node = node.parent
        inside = known.get(node, False)
        known.update(dict.fromkeys(path, inside))
        return inside

    return "\n\n".join(text for text, node in blocks if within(node))


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Page id, url, main text and its length in code points, a row per page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty page, or one without words outside navigation and the like,
    has an empty text.  A page cut off in the middle is read to its end.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
