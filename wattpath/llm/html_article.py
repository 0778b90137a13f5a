"""Match a page against its site's wrapper and select the slots that contain the article.

The article body is the element whose slots contain the most page-specific text, averaged over the
site. Within the body, the wrapper distinguishes template boilerplate from article content.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, partial

from wattpath.llm.html_tree import HEADINGS, PARAGRAPHS, TEXT, Node
from wattpath.llm.html_wrappers import Term, text_hash

# Score multipliers for body candidates, based on their position in the page.
_IN_ARTICLE = 4
_UNDER_HEADLINE = 8

_MENU_LINK_SHARE = 0.6
_MAX_FIELD_CHARS = 40
_MIN_PAGES_FOR_CONSTANT_LINE = 8

_CONTAINER_TAGS = ("div", "section", "article")
_SUBHEADINGS = HEADINGS - {"h1"}


@dataclass(slots=True, eq=False)
class _Match:
    """A page node outside any boilerplate element, paired with its matching wrapper term."""

    node: Node
    term: Term
    parent: "_Match | None"
    children: list["_Match"] = field(default_factory=list)

    def walk(self) -> Iterator["_Match"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def texts(self) -> Iterator["_Match"]:
        return (match for match in self.walk() if match.node.tag == TEXT)

    def enclosing(self, *tags: str) -> "_Match | None":
        return (
            self
            if self.node.tag in tags
            else self.parent and self.parent.enclosing(*tags)
        )


def extract_article_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks in document order.

    A page with no wrapper, or any subtree missing from its wrapper, falls back to a wrapper
    inferred from that page alone.
    """
    matches = list(
        _match_node(page, wrapper, None, cache(lambda: Term.of(page))).walk()
    )
    texts = [match for match in matches if match.node.tag == TEXT]
    headlines = [text for text in texts if text.enclosing("h1")]
    headline = max(headlines, key=lambda text: text.term.novelty > 0.5, default=None)
    after_headline = texts[texts.index(headline) + 1 :] if headline else []
    lead_text = next(
        (text for text in after_headline if text.parent.node.tag == "p"), headline
    )

    def score_candidate(match: _Match) -> tuple[float, int]:
        score = match.term.prose / match.term.count
        score *= _IN_ARTICLE if match.enclosing("article", "main") else 1
        score *= (
            _UNDER_HEADLINE if lead_text and lead_text.parent.parent is match else 1
        )
        return score, len(match.children)

    containers = [
        m for m in matches if m.node.tag != TEXT and m.node.tag not in PARAGRAPHS
    ]
    body = max(containers, key=score_candidate)
    novelty = body.term.novel_chars / max(body.term.chars, 1)
    content = {
        text
        for part in _parts(body, headline)
        for text in _collect_content_texts(part, body, novelty)
    }
    content = _drop_orphan_headings(
        [text for text in texts if text in content], body, novelty
    )
    if content and headline and not _is_template(headline.term, novelty):
        content.add(headline)
    return [text.node.text for text in texts if text in content]


def _match_node(
    node: Node,
    term: Term | None,
    parent: _Match | None,
    get_fallback: Callable[[], Term],
) -> _Match:
    """Recursively match a node and its children to wrapper terms.

    ``get_fallback`` lazily returns the node's term in a single-page wrapper, which few pages need.
    """
    match = _Match(node, term or get_fallback(), parent)
    for child in node.children:
        if child.is_furniture and not _contains_article(child):
            # A header inside the content contains the headline as well as bylines and buttons.
            if not (parent and "header" in child.label):
                continue
            headings = [
                grandchild
                for grandchild in child.children
                if grandchild.tag in HEADINGS
            ]
            child = Node(child.tag, child.label, child.key, children=headings)
        child_term = match.term.by_key.get(child.key)
        match.children.append(
            _match_node(
                child,
                child_term,
                match,
                partial(_get_child_term, get_fallback, child.key),
            )
        )
    return match


def _get_child_term(outer: Callable[[], Term], key: str) -> Term:
    return outer().by_key[key]


def _contains_article(node: Node) -> bool:
    """Return whether an element flagged as boilerplate wraps the main content, as forms can."""
    tags = [child.tag for child in node.children]
    is_titled_text = "h1" in tags and (node.tag == "article" or tags.count("p") > 2)
    return (
        node.tag == "main"
        or is_titled_text
        or any(map(_contains_article, node.children))
    )


def _parts(body: _Match, headline: _Match | None) -> list[_Match]:
    """Return the elements that make up the article, given its body."""
    if article := body.enclosing("article"):
        return [article]
    if not body.parent:
        return [child for child in body.children if child.term.is_paragraph]
    siblings = body.parent.children
    parts = [
        m for m in siblings if m is body or (m.term is body.term and m.term.repeated)
    ]
    if headline and headline.parent in siblings:
        intro = siblings[siblings.index(headline.parent) : siblings.index(body)]
        parts += [match for match in intro if match.node.tag in PARAGRAPHS]
        sections = [
            match
            for match in siblings
            if match.node.tag == "section" and _get_leading_subheading(match)
        ]
        if body in sections:
            parts += [
                m for m in siblings[siblings.index(headline.parent) :] if m in sections
            ]
    return parts


def _collect_content_texts(match: _Match, body: _Match, novelty: float) -> list[_Match]:
    """Collect text nodes under ``match``, excluding menus, widgets, comments and template lines.

    Both widgets and standard sections can have a recurring title, so they are classified by the
    content under it.
    """
    if match.node.tag == TEXT:
        should_keep = not _is_template_line(match, body, novelty) or match.enclosing(
            *HEADINGS
        )
        return [match] if should_keep else []
    if _is_link_list_or_record(match) and body not in match.walk():
        return []
    texts = [
        text
        for child in match.children
        for text in _collect_content_texts(child, body, novelty)
    ]
    # A lone title may introduce the text after its element, so it is checked later as a heading.
    title = len(texts) > 1 and _get_leading_subheading(match)
    if title and _is_usual_template(title, body, novelty) and body not in match.walk():
        attributed = {
            text
            for inner in match.walk()
            if _is_attributed_record(inner)
            for text in inner.texts()
        }
        content = [
            text for text in texts if text is not title and text not in attributed
        ]
        if not content or _is_mostly_links(content):
            return []
    return texts


def _drop_orphan_headings(
    texts: list[_Match], body: _Match, novelty: float
) -> set[_Match]:
    """Drop recurring subheadings with no content under them. Expects texts in document order."""
    retained: list[_Match] = []
    for text in reversed(texts):
        heading = text.enclosing(*_SUBHEADINGS)
        is_template_heading = heading and _is_template_line(text, body, novelty)
        if not is_template_heading or (
            retained and _is_under_heading(heading, text.term, retained[-1])
        ):
            retained.append(text)
    return set(retained)


def _is_under_heading(heading: _Match, slot: Term, following: _Match) -> bool:
    """Return whether the text following a heading belongs to that heading's section."""
    next_heading = following.enclosing(*HEADINGS)
    if (
        next_heading
        and next_heading is not heading
        and next_heading.node.tag <= heading.node.tag
    ):
        return False
    scope = heading.parent
    # Skip ancestors that only wrap the heading, unless it is a constant label in mid-content.
    while scope.parent and scope.term.n_terms == 1 == len(scope.node.children):
        if slot.n_distinct == 1 and scope is not scope.parent.children[0]:
            break
        scope = scope.parent
    while following and following is not scope:
        following = following.parent
    return following is scope


def _get_leading_subheading(match: _Match) -> _Match | None:
    """Return a container's first text node if it is a subheading, otherwise None."""
    first = next(match.texts(), None) if match.node.tag in _CONTAINER_TAGS else None
    return first if first and first.parent.node.tag in _SUBHEADINGS else None


def _is_link_list_or_record(match: _Match) -> bool:
    """Return whether an element is a list of links or a repeated record."""
    tag, term = match.node.tag, match.term
    if tag in ("p", "li", "td", "th", "header") or tag in HEADINGS or not term.n_terms:
        return False
    if term.link_chars > _MENU_LINK_SHARE * term.chars:
        # Sections of a page share a term, so its links may all come from a different section.
        return not (
            term.count > term.n_pages and _get_leading_subheading(match)
        ) or _is_mostly_links(match.texts())
    return (
        tag in _CONTAINER_TAGS
        and term.repeated
        and _starts_with_short_field(match)
        and not _get_leading_subheading(match)
    )


def _is_mostly_links(texts: Iterable[_Match]) -> bool:
    return (
        sum(
            text.node.link_chars - _MENU_LINK_SHARE * len(text.node.text)
            for text in texts
        )
        > 0
    )


def _is_attributed_record(match: _Match) -> bool:
    """Return whether an element is one of a widget's attributed records, such as a comment.

    Each record may have a different element name.
    """
    tag = match.node.tag
    if (
        tag not in (*_CONTAINER_TAGS, "li")
        or not _starts_with_short_field(match)
        or _get_leading_subheading(match)
    ):
        return False
    first_tag = match.node.children[0].tag
    parent_term = match.parent.term
    if first_tag in PARAGRAPHS or (tag, first_tag) == ("li", TEXT):
        return False
    sibling_terms = (
        term for term in parent_term.terms if term.tag == tag and term is not match.term
    )
    return match.term.repeated or parent_term.n_forgotten > 1 or any(sibling_terms)


def _starts_with_short_field(match: _Match) -> bool:
    """Return whether an element always has a short first field (e.g. a name), then more content."""
    term, children = match.term, match.node.children
    if term.n_terms < 2 or not children or children[0].key not in term.by_key:
        return False
    first_term = term.terms[0]
    return (
        not first_term.optional
        and first_term.chars < _MAX_FIELD_CHARS * first_term.count
    )


def _is_template_line(text: _Match, body: _Match, novelty: float) -> bool:
    is_constant_line = (
        text.term.n_pages >= _MIN_PAGES_FOR_CONSTANT_LINE
        and text.term.novelty > 0.5
        and text_hash(text.node.text) in text.term.constants
    )
    return is_constant_line or _is_usual_template(text, body, novelty)


def _is_usual_template(text: _Match, body: _Match, novelty: float) -> bool:
    """Return whether a text's slot is template text and occurs on enough pages.

    A rare slot may have few distinct values only because its pages are duplicates.
    """
    return 4 * text.term.n_pages >= body.term.n_pages > 2 and _is_template(
        text.term, novelty
    )


def _is_template(slot: Term, novelty: float) -> bool:
    """Return whether a slot's text repeats across pages far more often than the body's."""
    return 2 * slot.n_distinct <= novelty * slot.n_pages
