"""Segment tree of character and token counts over the pre-tokens of a single text."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpath.llm.pretokens import ends_in_white_space, split_pretokens
from wattpath.llm.tasks import sizes_to_offsets
from wattpath.llm.vocabulary import Vocabulary

Leaf = tuple[int, int]

_EMPTY_LEAF: Leaf = (0, 0)


@dataclass
class TokenTree:
    """Array-backed segment tree: root at 1, node ``n`` sums ``2n`` and ``2n + 1``, leaves last."""

    char_sums: list[int]
    token_sums: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> "TokenTree":
        """Build a tree from each leaf's character and token counts."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree._overwrite(capacity, leaves)
        return tree

    def find(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing the character at ``offset``."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if offset >= start + self.char_sums[node]:
                node, start = node + 1, start + self.char_sums[node]
        return node - len(self.char_sums) // 2, start, start + self.char_sums[node]

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> "TokenTree":
        """Replace the leaves from ``first`` to ``last`` (zero-based, inclusive) with ``leaves``.

        A single extra leaf is merged into the last slot, so small insertions only update their
        ancestors. Larger insertions rebuild the tree from its stored leaves without re-encoding.
        """
        capacity = len(self.char_sums) // 2
        n_slots = last + 1 - first
        if len(leaves) == n_slots + 1:
            leaves = [*leaves[:-2], tuple(map(sum, zip(*leaves[-2:])))]
        if len(leaves) <= n_slots:
            self._overwrite(
                capacity + first, leaves + [_EMPTY_LEAF] * (n_slots - len(leaves))
            )
            return self
        stored_leaves = list(zip(self.char_sums[capacity:], self.token_sums[capacity:]))
        trailing_leaves = [
            leaf for leaf in stored_leaves[last + 1 :] if leaf != _EMPTY_LEAF
        ]
        return TokenTree.of(stored_leaves[:first] + leaves + trailing_leaves)

    def _overwrite(self, first_node: int, leaves: list[Leaf]) -> None:
        for sums, values in zip((self.char_sums, self.token_sums), zip(*leaves)):
            low = first_node
            high = first_node + len(leaves) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def measure_leaves(
    texts: pa.Array, vocabulary: Vocabulary, leaf_size: int
) -> list[list[Leaf]]:
    """Split each text into leaves of ``leaf_size`` pre-tokens and count characters and tokens.

    Whitespace does not count towards ``leaf_size`` and can only end the last leaf, so a run of
    leaves yields the same pre-tokens in isolation as it does within the full text.
    """
    words, text_offsets = split_pretokens(texts)
    dict_encoded = pc.dictionary_encode(words)
    distinct_words = dict_encoded.dictionary
    word_indices = dict_encoded.indices.to_numpy()
    n_chars = pc.utf8_length(distinct_words.cast(pa.string())).to_numpy()[word_indices]
    n_tokens = pc.list_value_length(vocabulary.encode_words(distinct_words)).to_numpy()[
        word_indices
    ]

    is_word = ~ends_in_white_space(distinct_words)[word_indices]
    running_count = sizes_to_offsets(is_word)
    count_in_text = running_count[1:] - np.repeat(
        running_count[text_offsets[:-1]], np.diff(text_offsets)
    )
    bounds = np.union1d(
        text_offsets, np.flatnonzero(is_word & (count_in_text % leaf_size == 0)) + 1
    )
    leaves = list(
        zip(
            *(
                np.diff(sizes_to_offsets(sizes)[bounds]).tolist()
                for sizes in (n_chars, n_tokens)
            )
        )
    )
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(bounds, text_offsets).tolist())
    ]
