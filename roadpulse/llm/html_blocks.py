"""Parse an HTML page into leaf blocks: the runs of text between block-level tags, each with its tag path."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that begin and end a block of text. Any other tag is inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre section select"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is excluded from the page text.
NON_CONTENT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
    "svg",
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Possessive quantifiers and end-of-input fallbacks keep matching linear-time, even on malformed markup.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(NON_CONTENT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    rf"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s>]*)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"\shidden(?![\w-])|display\s*:\s*none", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" describe an element's descendants, not the element itself.
_MODIFIER_RE = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z][a-z]|[A-Z]{2,}")
_WHITESPACE_RE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{99,};?")
_MAX_PATH_LABELS = 256


class Element(NamedTuple):
    """An open element. ``labels`` holds its tag and its attribute tokens, e.g. ``div .post .body``."""

    tag: str
    labels: frozenset[str]
    path: frozenset[str]
    number: int


class Block(NamedTuple):
    """A leaf block with its three nearest ancestors, innermost first, and the path changes since the previous block.

    ``junction`` is the ``number`` of the lowest common ancestor of this block and the previous one. Descendants have
    higher numbers than their ancestors.
    """

    text: str
    elements: tuple[Element, Element, Element]
    link_share: float
    n_closed: int
    n_opened: int
    junction: int


def extract_leaf_blocks(page: str | None) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace normalised.

    A single ``<br>`` becomes a space, and two in a row end the block. Unclosed tags and extra end tags are tolerated.
    """
    parser = _BlockParser()
    parts = _MARKUP_RE.split(page or "")
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element("", frozenset(), frozenset(), 0)] * 3
        self._n_open = Counter()
        self._texts: list[str] = []
        self._link_depth = self._link_chars = self._n_elements = 0
        self._last_depth = self._least_depth = len(self._open)
        self._follows_break = False

    def add_text(self, text: str) -> None:
        self._texts.append(
            html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        self._follows_break = self._follows_break and text.isspace()
        if self._link_depth:
            self._link_chars += len(self._texts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag != "hr":
                self._push(tag, attributes)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        elif tag == "br":
            if self._follows_break:
                self.end_block()
            self._texts.append(" ")
            self._follows_break = True

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag in BLOCK_TAGS:
            self.end_block()
            n_remaining = self._n_open[tag] - 1
            while self._n_open[tag] > max(n_remaining, 0):
                self._pop()

    def end_block(self) -> None:
        if not self._texts:
            return
        text = _WHITESPACE_RE.sub(" ", "".join(self._texts)).strip(" ")
        if text and not text.isspace():
            depth = len(self._open)
            ancestors = tuple(self._open[:-4:-1])
            common_depth = self._least_depth
            transition = (
                self._last_depth - common_depth,
                depth - common_depth,
                self._open[common_depth - 1].number,
            )
            self.blocks.append(
                Block(
                    text, ancestors, min(1.0, self._link_chars / len(text)), *transition
                )
            )
            self._last_depth = self._least_depth = depth
        self._texts, self._link_chars, self._follows_break = [], 0, False

    def _push(self, tag: str, attributes: str) -> None:
        # Ignore attributes on <body>, since they describe the whole page.
        labels = frozenset(
            [tag, *_extract_attribute_labels(attributes)]
            if attributes and tag != "body"
            else [tag]
        )
        parent_path = self._open[-1].path
        # Cap the path size to avoid quadratic memory use on deeply nested markup.
        path = (
            parent_path | labels if len(parent_path) < _MAX_PATH_LABELS else parent_path
        )
        self._n_elements += 1
        self._n_open[tag] += 1
        self._open.append(Element(tag, labels, path, self._n_elements))

    def _pop(self) -> None:
        self._n_open[self._open.pop().tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def _extract_attribute_labels(attributes: str) -> list[str]:
    names = _MODIFIER_RE.sub("", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)))
    return [
        f".{part.lower()}"
        for part in _NAME_PART_RE.findall(
            names + " hidden" * bool(_HIDDEN_ATTRIBUTE_RE.search(attributes))
        )
    ]
