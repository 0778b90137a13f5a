"""Vectorized pre-tokenization for byte-level BPE, equivalent to matching ``SPLIT_PATTERN``.

Whether a match starts at a position depends only on the ``CONTEXT`` characters on either side of
it. Boundaries can therefore be found by comparing shifted arrays of character classes, without
allocating a Python object per match, and an edit can only affect nearby boundaries.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from wattpath.llm.tasks import unflatten_bytes, flatten_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTEXT = 4

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ordered pre-tokens of non-null UTF-8 texts and each text's offset into them."""
    data, offsets = flatten_bytes(texts)
    n_bytes = len(data)
    data = np.append(data, np.zeros(CONTEXT, np.uint8))
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets] = True

    byte_classes = _byte_classes(data)
    is_boundary = is_text_start.copy()
    is_boundary[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    run_ends = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_boundary[run_ends + 1] = data[run_ends] != ord(" ")
    for _ in range(2):
        run_ends -= data[run_ends] >> 6 == 0b10
    is_boundary[run_ends] = True

    apostrophes = np.flatnonzero(is_boundary & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + shift] == letter) & ~is_text_start[matches + shift]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_boundary[: n_bytes + 1])
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def ends_in_white_space(pretokens: pa.Array) -> np.ndarray:
    """Flag whitespace pre-tokens, the only ones whose extent depends on the following text."""
    data, offsets = flatten_bytes(pretokens)
    return _byte_classes(data)[offsets[1:] - 1] == _SPACE


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    char_classes = _character_classes()
    byte_classes = char_classes[:256][data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _to_code_points(data[non_ascii].tobytes())
    byte_classes[non_ascii] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


@cache
def _character_classes() -> np.ndarray:
    """Build a code point to class lookup table, using tiktoken to match its Unicode version."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000 : len(char_classes)].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[_to_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return char_classes


def _to_code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
