"""Hashing the words of many texts at once, with Arrow and numpy.

Words are runs of characters other than white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text split into words at a time, which keeps them in the processor's cache; a single longer text is split whole.
SPLIT_AT_ONCE = 1 << 18

#: Odd multipliers that make a shingle's hash depend on the order of its words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about SPLIT_AT_ONCE bytes; NULL becomes the empty text."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SPLIT_AT_ONCE, "right")))
        yield texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text, the 64-bit hashes of its words in order. Each distinct word is hashed once per slice."""
    for part in slices(texts):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(part))
        coded = lists.flatten().dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.empty(0, np.uint64)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # White space at either end of a text leaves an empty word there.
        real = (known != "")[codes] if len(known) else np.empty(0, bool)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        for start, end in zip(np.concatenate(([0], ends[:-1])), ends):
            yield hashes[codes[start:end][real[start:end]]]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of three words; of the whole sequence if it is shorter."""
    if len(words) >= 3:
        runs = np.sort(words[:-2] * MIX[0] + words[1:-1] * MIX[1] + words[2:] * MIX[2])
        return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
    if len(words):
        return words[:1] * MIX[0] + words[-1:] * MIX[1] * np.uint64(len(words))
    return words
