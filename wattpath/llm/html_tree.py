"""Parse possibly malformed HTML into a well-nested tree of block elements and text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

TEXT = "#text"
MAX_DEPTH = 64

# Standard HTML tags, grouped by how the parser handles them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption".split()
)
_CONTAINER_TAGS = frozenset(
    "div section center details summary table caption tr td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_BLOCK_TAGS = PARAGRAPHS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"article", "main"}
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b[^>]*>?")
    for tag in "script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Words commonly found in the class, id or role of boilerplate elements.
_BOILERPLATE_NAME_PATTERN = re.compile(
    "ads?|adv|advert.*|sponsor.*|promo.*|banner|(top|main|site|sub)?(nav|menu)(bar|igation)?"
    "|breadcrumbs?|pager|pagination|masthead|topbar|header|foot(er)?|contentinfo|copyright"
    "|side(bar)?|aside|complementary|widgets?|related|recommended|share|sharing|social"
    "|cookies?|consent|gdpr|notices?|alert|popup|modal|dialog|newsletter|subscribe|signup|login"
    "|search|comments?|reply|replies|respond|discussion"
)
# Generated names ("x7ad3f") and names that do not describe the element itself ("has-sidebar").
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?=\w*\d[a-zA-Z])\w+|\b(has|with|without|no|tag|category)-\S+"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block with its inline markup stripped.

    ``label`` combines the tag with its class, id and role values. ``key`` identifies the node among
    its siblings during page alignment. It equals the label, except that containers without those
    attributes also include the labels of their leading descendants.
    """

    tag: str
    label: str
    key: str
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    block: int
    is_link: bool
    is_unseen: bool


def parse_page(page: str) -> Node:
    """Parse a page in linear time, flattening elements beyond ``MAX_DEPTH`` into text blocks."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(page[pos : match.start()])
        closing, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            pos = end_match.end() if end_match else len(page)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            builder.open(tag, attributes)
    builder.add_text(page[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._stack = [
            _OpenElement("body", Node("body", "body", "body"), 0, False, False)
        ]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._depth = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_unseen:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._stack[-1].is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Node(
                TEXT, TEXT, TEXT, text=text, link_chars=min(self._link_chars, len(text))
            )
            self._stack[-1].node.children.append(block)
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        label, is_boilerplate, is_hidden = _classify_tag(tag, attributes)
        if tag in _BLOCK_TAGS and not self._stack[-1].is_unseen:
            self.end_block()
            tags_to_close = {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
                *(HEADINGS if tag in PARAGRAPHS else ()),
            }
            while self._stack[self._stack[-1].block].tag in tags_to_close:
                self._close_from(self._stack[-1].block)
        _, node, block_index, in_link, in_hidden = self._stack[-1]
        if tag not in _BLOCK_TAGS or self._depth >= MAX_DEPTH:
            is_hidden |= is_boilerplate
        elif not in_hidden:
            node.children.append(
                node := Node(tag, label, label, is_boilerplate or is_hidden)
            )
            block_index, is_hidden, self._depth = (
                len(self._stack),
                False,
                self._depth + 1,
            )
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, node, block_index, in_link or tag == "a", in_hidden or is_hidden
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags never close a block."""
        open_indices = self._open_at[tag]
        if open_indices and tag in _BLOCK_TAGS and not self._stack[-1].is_unseen:
            self.end_block()
        if open_indices and (
            tag in _BLOCK_TAGS or open_indices[-1] > self._stack[-1].block
        ):
            self._close_from(open_indices[-1])

    def finish(self) -> Node:
        self._close_from(1)
        self.end_block()
        return self._stack[0].node

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            tag, node, block_index, _, _ = self._stack[-1]
            if block_index == len(self._stack) - 1:
                self.end_block()
                self._depth -= 1
                if node.label in _CONTAINER_TAGS:
                    node.key = ">".join(_leading_labels(node))
            self._open_at[tag].pop()
            self._stack.pop()


def _leading_labels(node: Node) -> list[str]:
    labels = [node.label]
    while node.children and len(labels) < 3:
        node = node.children[0]
        labels.append("a" if 2 * node.link_chars > len(node.text) else node.label)
    return labels


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return a tag's label, whether it looks like boilerplate, and whether its text is hidden."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(attribute, "") for attribute in ("class", "id", "role")
    )
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _IGNORED_NAME_PATTERN.sub("", names))
    # Strip page-specific numbers, as in "post-1234", which would never match across pages.
    stable_names = sorted(re.sub(r"[-_]\d+\b", "", names).split())
    return (
        ".".join([tag, *stable_names]),
        tag in _BOILERPLATE_TAGS
        or any(_BOILERPLATE_NAME_PATTERN.fullmatch(word.lower()) for word in words),
        tag in _NON_TEXT_TAGS
        or "hidden" in attr_values
        or bool(_HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))),
    )
