"""Sets of hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A shingle is a number of this many bits; the rest of a 64-bit word holds the text's index.
SHINGLE_BITS = 52
MAX_TEXTS = 1 << (64 - SHINGLE_BITS)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to ``MAX_TEXTS`` texts: text index and number, sorted by both.

    Texts are read in lower case (A-Z only). A text with fewer words than a
    shingle has its whole word sequence as its only one; one without words has
    none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    spelled = words.flatten().dictionary_encode()
    distinct = spelled.dictionary
    if not len(distinct):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    real = pc.binary_length(distinct).to_numpy() > 0
    index = spelled.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    keep = real[index]  # splitting leaves empty words at white space around a text
    word, text = code[index][keep], text[keep]

    n = len(word)
    shingle = np.zeros(n, np.uint64)
    whole = np.ones(n, bool)
    for i in range(words_each):
        same = np.zeros(n, bool)
        same[:n - i] = text[i:] == text[:n - i]
        part = np.zeros(n, np.uint64)
        part[:n - i] = word[i:]
        shingle = _mix(shingle * np.uint64(31) + np.where(same, part, np.uint64(0)) + np.uint64(i + 1))
        whole &= same
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    whole |= first
    keys = np.unique((text[whole].astype(np.uint64) << np.uint64(SHINGLE_BITS))
                     | (shingle[whole] >> np.uint64(64 - SHINGLE_BITS)))
    return (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), keys & np.uint64((1 << SHINGLE_BITS) - 1)
