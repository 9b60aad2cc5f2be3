"""Hashes of words and of runs of words, for operators that compare passages."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SPREAD = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_SPAN = 64


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of ``data``, which holds at least eight more bytes after the last one."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from every place on
    sizes = ends - starts
    hashes, rest = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for at in range(0, LONG_SPAN, 8):
        part = (hashes[rest] ^ (eights[starts[rest] + at] & FIRST_BYTES[np.minimum(sizes[rest] - at, 8)])) * SPREAD
        part = (part ^ (part >> np.uint64(32))) * SPREAD
        hashes[rest] = part ^ (part >> np.uint64(29))
        rest = rest[sizes[rest] > at + 8]
    for i in rest.tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]])
    return hashes


def plain_words(text: str) -> list[bytes]:
    """The text's runs of letters and digits in lower case, so punctuation and layout do not matter."""
    return re.sub(r"[\W_]+", " ", text.lower()).encode("utf-8", "surrogatepass").split()


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` neighbouring items, in order (none if there are fewer).

    Hashes of runs of 1, 2, 4, ... items are built by doubling, and the run is put together from
    those that its length is made of.
    """
    count = len(items) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, block, size, start = np.zeros(count, np.uint64), items, 1, 0
    while size <= length:
        if length & size:
            total = (total ^ block[start:start + count]) * SPREAD
            total ^= total >> np.uint64(29)
            start += size
        if 2 * size <= length:
            block = block[:-size] * SPREAD + (block[size:] ^ (block[size:] >> np.uint64(31)))
        size *= 2
    return total
