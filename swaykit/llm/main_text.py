"""The main text of web pages, found by the text and punctuation of their tag paths.

A page is read into text nodes, each with its path of tags from the root. Text inside parts
that are never article text is left out first: scripts, styles, menus, side columns, page headers
and footers, and elements whose class, id or role calls them an advert, a notice, a menu or reader
comments. Such a name is overlooked on an element around the page's <article>, <main> or <h1>, and a form
that holds most of the text is the page's frame.

For every path, the length of its text and its marks of punctuation are summed up and divided by its
number of nodes. Both ratios are smoothed along the page and multiplied. Nodes on paths above the page's
mean are content nodes. The main text is every <article> or <main> with content nodes, if these hold
most of the content. Otherwise it is every section with content nodes, a headline or sentences of its own,
so short paragraphs stay, and lists of links go.

The text comes as one line per block (paragraph, headline, list item, cell), with character
references decoded and white space inside a block turned into one space.

Odd rows: a null or empty page, or one without text, gives an empty text. Open, crossed or
cut-off tags are closed as browsers do. Input columns named ``text`` or ``n_chars`` are replaced.
"""

from __future__ import annotations

import html as references
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import text_function, without

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?:script|style|template|textarea)\b.*?(?:</(?:script|style|template|textarea)\s*>|\Z)"
    r"|<(iframe|svg|noscript|select|object)\b.*?</\1\s*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*>?|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("head title nav aside form footer button menu dialog label fieldset".split())
SECTIONS = set("html body div section article main td".split())
BLOCKS = SECTIONS | set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre "
    "figure figcaption address header footer nav aside form hr details summary hgroup".split())
# A start tag of the key closes an open element of these, up to the nearest of the barriers.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
BARRIERS = {"ul", "ol", "dl", "table"}
# Words in a class, id or role that mark a part as no article text.
BOILERPLATE = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "banner popup modal overlay cookie cookies consent gdpr notice notices alert disclaimer "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip "
    "sidebar aside rail widget widgets related recommended recommendations trending popular "
    "share sharing social follow newsletter subscribe subscription signup login search "
    "footer masthead topbar toolbar copyright legal complementary contentinfo".split())
COMMENTS = set("comment comments disqus respond reply replies discussion reactions".split())
LAYOUT = re.compile(r"(?:has|with|no|without)[-_]")  # of a page around such a part, or without it
SENTENCE = re.compile(r"[.!?…:][\"'”’»)]*\s*$")


def boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no article text, whatever it holds."""
    return (tag in LEFT_OUT and tag != "form" or tag == "header" and not in_article
            or bool(attributes and HIDDEN.search(attributes)))


def doubtful(tag: str, attributes: str) -> str:
    """What an element seems to be by its name: a 'part' that is no article text, 'comments', a 'form', or ''."""
    names = " ".join(map("".join, NAMES.findall(attributes))) if attributes else ""
    names = " ".join(name for name in names.split() if not LAYOUT.match(name.lower()))
    if tag in ("body", "html", "main"):
        return ""
    if tag == "article":  # readers' comments are often articles of their own
        return "comments" if not COMMENTS.isdisjoint(names.lower().split()) else ""
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    if not COMMENTS.isdisjoint(words):
        return "comments"
    return "part" if not BOILERPLATE.isdisjoint(words) else "form" if tag == "form" else ""


def text_nodes(page: str) -> tuple[list[tuple], set[int]]:
    """Text nodes outside boilerplate, and the doubtful elements that the page's article lies in.

    A node is (elements around it, block number, text). An element is (number, tag, tag path down to it, what
    makes it doubtful); blocks are numbered in page order.
    """
    nodes, stack = [], [(0, "", "", "", False)]  # number, tag, path, doubt, left out
    frames: set[int] = set()
    headlines: list[set[int]] = []
    block = count = 0
    for match in TOKEN.finditer(page):
        raw, closing, tag, attributes, text = match.groups()
        if text is not None:
            if not stack[-1][4]:
                nodes.append(([e[:4] for e in stack], block, references.unescape(text)))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            block += 1
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][1] == tag:
                    del stack[depth:]
                    break
                if stack[depth][1] in SECTIONS and tag not in SECTIONS:
                    break
            continue
        if tag in VOID:
            if tag == "br" and not stack[-1][4]:
                nodes.append(([e[:4] for e in stack], block, " "))
            continue
        ends = CLOSES.get(tag, {"p"} if tag in BLOCKS else ())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth][1] in ends:
                del stack[depth:]
                if tag != "tr":
                    break
            elif stack[depth][1] in BARRIERS or "p" in ends and stack[depth][1] in SECTIONS:
                break
        count += 1
        in_article = any(e[1] in ("article", "main") for e in stack)
        stack.append((count, tag, f"{stack[-1][2]}/{tag}", doubtful(tag, attributes),
                      stack[-1][4] or boilerplate(tag, attributes, in_article)))
        if tag in ("article", "main", "h1") and not stack[-1][3]:
            above = {e[0] for e in stack if e[3]}
            if tag == "h1":
                headlines.append(above)
            elif not any(e[3] == "comments" for e in stack):
                frames |= above
    # A notice may have a headline of its own; that of the page tells only if no other is free.
    return nodes, frames | (headlines[0] if headlines and all(headlines) else set())


def smooth(values: np.ndarray) -> np.ndarray:
    """Mean over each value and its two neighbours."""
    return np.convolve(np.pad(values, 1, "edge"), np.ones(3) / 3, "valid")


def content_lengths(told: list[tuple]) -> np.ndarray:
    """The length of each text node on a path of content, and 0 for the others."""
    paths, path_of = np.unique([around[-1][2] for around, _, _ in told], return_inverse=True)
    lengths = np.array([len(text) for _, _, text in told], float)
    marks = np.array([sum(map(text.count, string.punctuation)) + 1 for _, _, text in told], float)
    per_path = np.bincount(path_of)
    score = (smooth((np.bincount(path_of, lengths) / per_path)[path_of])
             * smooth((np.bincount(path_of, marks) / per_path)[path_of]))
    of_path = (np.bincount(path_of, score) / per_path)[path_of]
    return lengths * (of_path >= score.mean())


def without_doubtful(nodes: list[tuple], frames: set[int]) -> list[tuple]:
    """The nodes outside doubtful elements, except those around the page's content."""
    whole = sum(len(text) for _, _, text in nodes)
    inside: dict[int, int] = {}
    for around, _, text in nodes:
        for e in around:
            if e[3] == "form":
                inside[e[0]] = inside.get(e[0], 0) + len(text)
    frames = frames | {number for number, length in inside.items() if 2 * length > whole}
    return [node for node in nodes if all(e[0] in frames for e in node[0] if e[3])]


def in_sections(told: list[tuple], content: np.ndarray) -> set[int]:
    """The nearest sections of text nodes that have content nodes, a headline or sentences of their own."""
    kept, length, linked = set(), {}, {}
    for (around, _, text), weight in zip(told, content):
        section = nearest_section(around)
        tags = {e[1] for e in around}
        length[section] = length.get(section, 0) + len(text)
        if "a" in tags:
            linked[section] = linked.get(section, 0) + len(text)
        if weight or tags & {"h1", "h2", "h3", "h4", "h5", "h6"} or "a" not in tags and SENTENCE.search(text):
            kept.add(section)
    held = {nearest_section(around) for (around, _, _), weight in zip(told, content) if weight}
    return {s for s in kept if s in held or 2 * linked.get(s, 0) <= length[s]}


def nearest_section(around: list[tuple]) -> int:
    return next((e[0] for e in reversed(around) if e[1] in SECTIONS), 0)


def article_of(around: list[tuple]) -> int | None:
    """The outermost article that a node lies in."""
    return next((e[0] for e in around if e[1] in ("article", "main")), None)


def main_text(page: str) -> str:
    nodes = without_doubtful(*text_nodes(page))
    told = [node for node in nodes if not node[2].isspace()]
    if not told:
        return ""
    content = content_lengths(told)
    articles: dict[int | None, float] = {}
    for (around, _, _), weight in zip(told, content):
        article = article_of(around)
        articles[article] = articles.get(article, 0) + weight
    if articles.pop(None, 0) < sum(articles.values()):
        place, kept = article_of, {a for a, weight in articles.items() if weight}
    else:
        place, kept = nearest_section, in_sections(told, content)
    blocks: dict[int, list[str]] = {}
    for around, block, text in nodes:
        if place(around) in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages with ``text``, their main text, and ``n_chars``, its length."""
    extract = text_function("string", lambda: lambda part: pa.array(
        map(main_text, part.to_pylist()), pa.string()))
    return pages.select(*without(pages, ["text", "n_chars"]),
                        extract(F.col(f"`{html}`")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
