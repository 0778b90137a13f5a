"""Wrapper induction: union-free regular expressions over the block structure of a site's pages.

A wrapper is generalised by aligning pages with it one at a time (Crescenzi et al., 2001). Each
mismatch is resolved in one of three ways:

* an element present on only one side becomes *optional*;
* an element that matches an earlier position in the alignment closes a *repeated* group;
* a text mismatch turns a constant into a *slot*.

Two wrappers are aligned in the same way, so partial wrappers can be merged in any grouping. Keys
are unique among siblings, which keeps the wrappers of free-form articles small.
"""

import json
from collections.abc import Container, Iterator
from dataclasses import dataclass, field, fields
from functools import cached_property

from xxhash import xxh32_intdigest, xxh64_intdigest

from wattpath.llm.html_tree import PARAGRAPHS, TEXT, Node

SKETCH_SIZE = 32


@dataclass(eq=False)
class Term:
    """An element or text node in a wrapper, with its match statistics.

    Attributes:
        repeated: whether the term can match several times in a row.
        joined: whether it belongs to the same repeated group as the previous term.
        count, n_pages: the number of matched nodes, and of pages with a match.
        sketch: a k-minimum-values sketch of text hashes, used to estimate the distinct count.
        constants: the hashes of the texts present on every matched page.
        n_forgotten: the number of child terms pruned because they occur on only one page.
        forgotten_prose, forgotten_novel_chars: the pruned terms' contributions to ``prose`` and
            ``novel_chars``.
    """

    key: str
    tag: str
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    count: int = 0
    n_pages: int = 0
    chars: int = 0
    link_chars: int = 0
    sketch: set[int] = field(default_factory=set)
    constants: set[int] = field(default_factory=set)
    terms: list["Term"] = field(default_factory=list)
    n_forgotten: int = 0
    forgotten_prose: float = 0
    forgotten_novel_chars: float = 0

    @classmethod
    def of(cls, node: Node) -> "Term":
        """Build a wrapper from a single page or element."""
        wrapper = cls(node.key, node.tag, node.is_furniture)
        wrapper.absorb(_to_literal_term(node), same_page=True)
        return wrapper

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a wrapper produced by :meth:`to_json`."""

        def decode_term(values: dict) -> Term:
            return cls(
                **values
                | {name: set(values.get(name, ())) for name in ("sketch", "constants")}
            )

        return json.loads(text, object_hook=decode_term)

    def to_json(self) -> str:
        """Serialize the wrapper with its statistics so it can be stored and generalised further."""

        def to_serializable(value: Term | set) -> dict | list:
            if isinstance(value, set):
                return sorted(value)
            return {
                f.name: getattr(value, f.name)
                for f in fields(value)
                if getattr(value, f.name)
            }

        return json.dumps(self, default=to_serializable, separators=(",", ":"))

    @cached_property
    def by_key(self) -> dict[str, "Term"]:
        """The child terms, indexed by key."""
        return {term.key: term for term in self.terms}

    @property
    def n_distinct(self) -> float:
        """The number of distinct texts matched, approximate once it reaches ``SKETCH_SIZE``."""
        if len(self.sketch) < SKETCH_SIZE:
            return len(self.sketch)
        return min(self.count, (len(self.sketch) - 1) * 2**32 / max(self.sketch))

    @property
    def novelty(self) -> float:
        """The ratio of distinct texts to total matches for a slot."""
        return self.n_distinct / self.count

    @property
    def novel_chars(self) -> float:
        """The character count of this subtree, weighted by the novelty of each slot."""
        if self.tag == TEXT:
            return self.chars * self.novelty
        return self.forgotten_novel_chars + sum(term.novel_chars for term in self.terms)

    @property
    def prose(self) -> float:
        """The novelty-weighted non-link character count of the term's paragraphs on all pages."""
        if self.tag == TEXT:
            return (self.chars - self.link_chars) * self.novelty
        return self.forgotten_prose + sum(
            term.prose for term in self.terms if term.is_paragraph
        )

    @property
    def n_terms(self) -> int:
        """The number of child terms, including pruned ones."""
        return len(self.terms) + self.n_forgotten

    @property
    def is_paragraph(self) -> bool:
        """Whether the term counts as body text of its parent element."""
        is_line = (self.repeated or self.joined) and self.n_terms == (
            TEXT in self.by_key
        )
        return not self.is_furniture and (
            self.tag == TEXT or self.tag in PARAGRAPHS or is_line
        )

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for term in self.terms:
            yield from term.walk()

    def paths(self, parent_hash: int = 0) -> Iterator[tuple[int, "Term"]]:
        """Yield ``(path_hash, term)`` in :meth:`walk` order, hashing each key path to 63 bits."""
        path_hash = xxh64_intdigest(self.key.encode(), parent_hash) >> 1
        yield path_hash, self
        for term in self.terms:
            yield from term.paths(path_hash)

    def expression(self) -> str:
        """Render the wrapper as a regular expression over tags, ``#slot`` and ``#constant``."""
        if self.tag == TEXT:
            return "#constant" if self.n_pages > 1 == self.n_distinct else "#slot"
        parts = []
        for first, last in self._groups():
            group = ""
            for term in self.terms[first : last + 1]:
                quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
                group += (
                    f"({term.expression()}){quantifier}"
                    if quantifier
                    else term.expression()
                )
            parts.append(f"({group})+" if last > first else group)
        return f"<{self.tag}>{''.join(parts)}</{self.tag}>"

    def absorb(self, other: "Term", *, same_page: bool = False) -> None:
        """Merge ``other`` into this term, generalising it to match everything either matches."""
        is_first = not self.count
        self._add_counts(other, same_page or is_first)
        cursor = 0
        for other_term in other.terms:
            if term := self.by_key.get(other_term.key):
                index = self.terms.index(term)
                self._allow_jump(cursor, index)
            else:
                index = cursor
                term = self._insert(cursor, other_term, is_first)
            term.optional |= other_term.optional
            term.repeated |= other_term.repeated
            term.absorb(other_term, same_page=same_page)
            cursor = index + 1
        self._allow_jump(cursor, len(self.terms))
        if not same_page:
            for first, last in other._groups():
                if last > first:
                    endpoints = [self.by_key[other.terms[i].key] for i in (first, last)]
                    self._allow_jump(
                        self.terms.index(endpoints[1]) + 1,
                        self.terms.index(endpoints[0]),
                    )

    def forget_rare_terms(
        self, max_terms: int = 0, among: Container[int] | None = None
    ) -> None:
        """Prune single-page elements if the wrapper exceeds ``max_terms``, keeping their totals.

        Pruned elements can be recovered from their page. Recurring terms are always kept, even
        above the limit. If the wrapper covers only part of its site, ``among`` must contain the
        :meth:`paths` hashes that occur on exactly one page of the whole site.
        """
        path_hashes = {term: path_hash for path_hash, term in self.paths()}
        if len(path_hashes) <= max_terms:
            return
        for term in path_hashes:
            for child in term.terms:
                is_rare = child.n_pages == 1 and (
                    among is None or path_hashes[child] in among
                )
                if is_rare and child.tag != TEXT:
                    term.n_forgotten += 1
                    term.forgotten_prose += child.prose if child.is_paragraph else 0
                    term.forgotten_novel_chars += child.novel_chars
                    del term.by_key[child.key]
            term.terms = [child for child in term.terms if child.key in term.by_key]

    def _add_counts(self, other: "Term", same_pages: bool) -> None:
        self.is_furniture &= other.is_furniture
        self.count += other.count
        self.n_pages = other.n_pages if same_pages else self.n_pages + other.n_pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        if other.n_forgotten:
            self.n_forgotten += other.n_forgotten
            self.forgotten_prose += other.forgotten_prose
            self.forgotten_novel_chars += other.forgotten_novel_chars
        if self.tag == TEXT:
            self.sketch |= other.sketch
            if len(self.sketch) > SKETCH_SIZE:
                self.sketch = set(sorted(self.sketch)[:SKETCH_SIZE])
            if same_pages:
                self.constants |= other.constants
            else:
                self.constants &= other.constants

    def _insert(self, index: int, source: "Term", is_first: bool) -> "Term":
        at_end = index == len(self.terms)
        term = Term(
            source.key,
            source.tag,
            source.is_furniture,
            optional=not (is_first and at_end),
        )
        term.joined = not at_end and self.terms[index].joined
        self.by_key[term.key] = term
        self.terms.insert(index, term)
        return term

    def _allow_jump(self, cursor: int, target: int) -> None:
        """Mark terms optional or repeated so index ``target`` can follow index ``cursor - 1``."""
        if target >= cursor:
            skipped = self.terms[cursor:target]
        elif target == cursor - 1:
            skipped, self.terms[target].repeated = [], True
        else:
            overlapping = [
                (first, last)
                for first, last in self._groups()
                if first < cursor and last >= target
            ]
            low, high = overlapping[0][0], overlapping[-1][1]
            # Merge overlapping repeats into one group in which each can still match on its own.
            repeat_ranges = [
                (target, cursor - 1),
                *((first, last) for first, last in overlapping if last > first),
            ]
            starts, ends = zip(*repeat_ranges)
            skipped = (
                self.terms[low : max(starts)] + self.terms[min(ends) + 1 : high + 1]
            )
            for term in self.terms[low + 1 : high + 1]:
                term.joined = True
        for term in skipped:
            term.optional = True

    def _groups(self) -> list[tuple[int, int]]:
        """Return the inclusive index range of each repeated group and each ungrouped term."""
        starts = [
            index
            for index, term in enumerate(self.terms)
            if not (index and term.joined)
        ]
        return [
            (start, stop - 1)
            for start, stop in zip(starts, [*starts[1:], len(self.terms)])
        ]


def _to_literal_term(node: Node) -> Term:
    """Build a term that matches exactly this node."""
    term = Term(node.key, node.tag, node.is_furniture, count=1, n_pages=1)
    if node.tag == TEXT:
        term.chars, term.link_chars = len(node.text), node.link_chars
        term.sketch = {text_hash(node.text)}
        term.constants = set(term.sketch)
    for child in node.children:
        term.terms.append(child_term := _to_literal_term(child))
        term.chars += child_term.chars
        term.link_chars += child_term.link_chars
    return term


def text_hash(text: str) -> int:
    """Return the 32-bit hash that identifies a text in a wrapper."""
    return xxh32_intdigest(text.encode())
