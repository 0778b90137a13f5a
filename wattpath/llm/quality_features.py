"""Document-level text features for the quality ranker.

All features lie roughly between 0 and 1, so they can share one regularization penalty and need no
fitted scaler.
"""

import math
import operator
import string
import zlib
from collections import Counter

import numpy as np

WORD_BUCKETS = 256

# A word counts towards each group from which it contains at least one character.
_CHAR_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>^~",
    "()[]{}=+_/\\@",
)
_DELETE_BYTES_BY_GROUP = [
    bytes(set(range(256)) - set((group + string.whitespace).encode()))
    for group in _CHAR_GROUPS
]


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute character-group and repetition ratios, length features and hashed word frequencies."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    bigrams = np.sort(hashes[:-1] << 32 | hashes[1:])
    word_counts = Counter(words)

    count_features = [
        *(
            len(text.translate(None, delete_bytes).split())
            for delete_bytes in _DELETE_BYTES_BY_GROUP
        ),
        sum(map(bytes.isupper, words)),
        sum(map(operator.eq, words, words[1:])),
        np.count_nonzero(bigrams[1:] == bigrams[:-1]),
        max(word_counts.values(), default=1) - 1,
    ]
    structure_features = [
        (len(lines) - len(set(lines))) / n_lines,
        float(not words),
        math.log(n_words) / 20,
        math.log(n_words / n_lines) / 10,
        math.log1p(len(text) / n_words) / 5,
    ]
    bucket_counts = np.bincount(
        (hashes % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
    )
    # Centre the frequencies so they reflect word choice rather than text length.
    frequencies = bucket_counts / n_words - 1 / WORD_BUCKETS
    return np.concatenate(
        [np.divide(count_features, n_words), structure_features, frequencies],
        dtype=np.float32,
    )


N_FEATURES = len(extract_text_features(b""))
