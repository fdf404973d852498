"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Markup is stripped so that each text block becomes a line and each container boundary a blank line. Line lengths
are summed over a sliding window. This text density rises sharply where the article begins and drops to zero
where it ends, and the text between those points is kept.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shipmatch.llm.arrays import apply_in_chunks
from shipmatch.llm.corpus import read_corpus, expand_struct
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# An additional span is kept only if its weight is at least this fraction of the highest span weight.
MIN_CONTINUATION_RATIO = 0.4

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary td th tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details div footer form header main menu nav section table".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav noscript object select svg template".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Keywords indicating that a name describes the article or its layout instead, as in ``has-sidebar`` or ``tag-social``.
LAYOUT_KEYWORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</(?P=raw)[^>]*>|\Z)
           | (?P<closing>/?) (?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A text block or a blank line. ``weight`` is its number of characters outside links."""

    text: str = ""
    weight: int = 0
    in_article: bool = False


class _Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors."""

    name: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in BOILERPLATE_TAGS or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    identifiers = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split()
    word_sets = (set(re.findall("[a-z]+", identifier)) for identifier in identifiers)
    words = {
        word
        for word_set in word_sets
        if not word_set & LAYOUT_KEYWORDS
        for word in word_set
    }
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    return bool(
        is_hidden
        or words & BOILERPLATE_KEYWORDS
        or ("header" in words and not in_article)
    )


class _MarkupStripper:
    """Converts markup to lines. Unclosed elements are tolerated, and unmatched end tags are ignored."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._weight, self._after_break = 0, False

    def text(self, raw: str) -> None:
        if not self._open[-1].is_furniture:
            text = unescape(raw)
            self._parts.append(text)
            if size := len(text.strip()):
                self._weight += (
                    0 if self._open[-1].in_link and not self._open_names["h1"] else size
                )
                self._after_break = False

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._weight, self._open[-1].in_article))
        self._parts, self._weight = [], 0

    def tag(self, name: str, attributes: str, is_closing: bool) -> None:
        previous = self._open[-1]
        if not previous.is_furniture:
            if (
                name in TEXT_BLOCK_TAGS
                or name in CONTAINER_TAGS
                or (name == "br" and self._after_break)
            ):
                self.end_line()
            elif name == "br":
                self._parts.append(" ")
                self._after_break = True
        if is_closing:
            self._close(name)
        else:
            self._start(name, attributes)
        # Boilerplate adds no blank lines, so an ad does not split the surrounding text.
        current = self._open[-1]
        if (
            name in CONTAINER_TAGS
            and not previous.is_furniture
            and not current.is_furniture
        ):
            if name in ("article", "main"):
                self.lines += [Line()] * WINDOW_LINES
            elif not self._open_names["article"]:
                self.lines.append(Line())

    def _start(self, name: str, attributes: str) -> None:
        if name in TEXT_BLOCK_TAGS or name in CONTAINER_TAGS:
            self._close("p")
        if name == "a" or (
            name in ("li", "td", "th", "tr", "dd", "dt") and self._open[-1].name == name
        ):
            self._close(name)
        if name not in VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            parent = self._open[-1]
            # Some sites wrap the whole page in a form, or in an element with a boilerplate-like name.
            is_content_root = name == "main" or (
                name == "article" and self._open_names["form"] and not parent.in_article
            )
            inherits_boilerplate = parent.is_furniture and not is_content_root
            is_boilerplate = inherits_boilerplate or _is_boilerplate(
                name, attributes, parent.in_article
            )
            in_article = parent.in_article or name in ("article", "main")
            self._open.append(
                _Element(
                    name, is_boilerplate, in_article, parent.in_link or name == "a"
                )
            )
            self._open_names[name] += 1

    def _close(self, name: str) -> None:
        closed_name = None
        while closed_name != name and self._open_names[name]:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1


def strip_markup(html: str) -> list[Line]:
    """Return the lines of a page with tags, comments, scripts, styles and boilerplate removed."""
    stripper, position = _MarkupStripper(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            stripper.text(html[position : match.start()])
        if match["name"]:
            stripper.tag(
                match["name"].lower(), match["attributes"], bool(match["closing"])
            )
        position = match.end()
    stripper.text(html[position:])
    stripper.end_line()
    return stripper.lines


def find_content_spans(weights: np.ndarray) -> list[slice]:
    """Return the line spans that contain the main text.

    A span runs from where the windowed sum becomes nonzero to where it returns to zero, so it includes short
    headlines and paragraphs. The highest-weight span is always kept, however short the page.
    """
    if not weights.any():
        return []
    window_sums = np.convolve(weights, np.ones(WINDOW_LINES, np.int64))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    peaks = np.maximum.reduceat(window_sums, starts)
    span_weights = np.add.reduceat(window_sums, starts)
    is_content = (peaks >= DENSITY_THRESHOLD_CHARS) & (
        span_weights >= MIN_CONTINUATION_RATIO * span_weights.max()
    )
    is_content[span_weights.argmax()] = True
    return [
        slice(start, end - WINDOW_LINES + 1)
        for start, end in zip(starts[is_content], ends[is_content])
    ]


def _extract_page_text(html: str) -> str:
    lines = strip_markup(html)
    # If the page has content in <article> or <main>, lines outside those elements get zero weight.
    has_article = any(line.weight for line in lines if line.in_article)
    weights = np.array(
        [line.weight if line.in_article or not has_article else 0 for line in lines],
        np.int64,
    )
    return "\n\n".join(
        line.text
        for span in find_content_spans(weights)
        for line in lines[span]
        if line.text
    )


def _extract_page_texts(pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            map(_extract_page_text, pages.fill_null("").to_pylist()), pa.string()
        )
    }


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from the full ``html`` of each page.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are
    separated by blank lines. One ``<br>`` counts as whitespace, and two end a block. The text is empty for null,
    empty and boilerplate-only pages. Ties for the highest-weight span go to the first. Malformed or truncated
    markup is parsed on a best-effort basis. All rows are preserved, and no shuffle is needed.
    """
    return expand_struct(
        pages, apply_in_chunks(_extract_page_texts, "html", "text string")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
