"""Find known licence notices inside documents.

A text is read through windows that overlap by half, so that every notice lies whole in one of
them. A window and a notice are compared if one of their MinHash values is equal. There are so many
values that a notice which is there is missed less than once in ``1 / MISS_CHANCE`` times; the
notice's own five-word shingles are then looked up in the window exactly.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.license_notices import NOTICES
from tallyweave.llm.runs import plain_words, run_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_CHANCE = 1e-4
SHINGLES_AT_A_TIME = 1 << 16

MATCH_COLUMNS = "doc_id long, license string, containment double, start int"


class NoticeClass(NamedTuple):
    """Notices of up to ``half`` shingles, which fit into windows of twice as many."""

    half: int
    names: list[str]
    shingles: list[np.ndarray]
    required: list[list[np.ndarray]]  # for each marked phrase the shingles around it, of which one must be there
    factors: np.ndarray
    lowest: np.ndarray  # for each notice and factor


def _min_hashes(shingles: np.ndarray, factors: np.ndarray, half: int) -> np.ndarray:
    """For each factor and block of ``half`` shingles the smallest product, modulo 2^64."""
    blocks = -(-len(shingles) // half)
    hashed = np.full((len(factors), blocks * half), np.iinfo(np.uint64).max)
    hashed[:, :len(shingles)] = shingles * factors[:, None]
    return hashed.reshape(len(factors), blocks, half).min(axis=2)


def required_shingles(text: str) -> list[np.ndarray]:
    """For each phrase between asterisks, the shingles of the text that hold all of it."""
    parts = [word_hashes(plain_words(part)) for part in text.split("*")]
    shingles, ends = run_hashes(np.concatenate(parts), SHINGLE_WORDS), np.cumsum([len(part) for part in parts])
    return [shingles[max(0, end - SHINGLE_WORDS):end - len(part) + 1] for part, end in zip(parts[1::2], ends[1::2])]


def notice_classes(notices: list[tuple[str, str]], containment: float) -> list[NoticeClass]:
    """Sort the notices by size and choose how many MinHash values each size needs.

    A notice of ``n`` shingles shares at least ``containment * n`` of them with a window of
    ``2 * half`` that holds it, which bounds their Jaccard similarity from below. That is the chance
    that one MinHash value is equal.
    """
    by_half: dict[int, list[tuple[str, np.ndarray, list[np.ndarray]]]] = {}
    for name, text in notices:
        shingles = np.unique(run_hashes(word_hashes(plain_words(text)), SHINGLE_WORDS))
        if len(shingles):
            by_half.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles, required_shingles(text)))
    classes = []
    for half, members in sorted(by_half.items()):
        least = min(len(s) for _, s, _ in members)
        similarity = containment * least / (2 * half + (1 - containment) * least)
        values = math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity))
        factors = np.random.default_rng(half).integers(0, 1 << 63, values, np.uint64) * np.uint64(2) + np.uint64(1)
        classes.append(NoticeClass(half, [n for n, _, _ in members], [s for _, s, _ in members], [m for _, _, m in members], factors,
                                   np.array([_min_hashes(s, factors, len(s))[:, 0] for _, s, _ in members])))
    return classes


def short_notices(notices: list[tuple[str, str]]) -> dict[int, dict[int, str]]:
    """The licences of notices shorter than a shingle, by their number of words and the hash of all of them."""
    found: dict[int, dict[int, str]] = {}
    for name, text in notices:
        words = word_hashes(plain_words(text))
        if 0 < len(words) < SHINGLE_WORDS:
            found.setdefault(len(words), {})[int(run_hashes(words, len(words))[0])] = name
    return found


def _short_matches(words: np.ndarray, short: dict[int, dict[int, str]]) -> list[tuple]:
    """Where a text holds short notices, as ``_best_matches`` reads it; they count less than any shingle."""
    found = []
    for length, names in short.items():
        runs = run_hashes(words, length)
        for at in np.flatnonzero(np.isin(runs, np.array(list(names), np.uint64))).tolist():
            found.append((length / SHINGLE_WORDS, -at, 1.0, at + length - 1, names[int(runs[at])]))
    return found


def _class_matches(shingles: np.ndarray, owners: np.ndarray, kind: NoticeClass, containment: float) -> Iterator[tuple]:
    """``(owner, name, containment, first, last, size)`` of every window and notice that match.

    ``first`` and ``last`` are positions of shingles, and ``size`` is how many different ones match.
    """
    blocks = _min_hashes(shingles, kind.factors, kind.half)
    windows = np.minimum(blocks, np.concatenate([blocks[:, 1:], blocks[:, -1:]], axis=1))
    for name, notice, required, lowest in zip(kind.names, kind.shingles, kind.required, kind.lowest):
        for window in np.flatnonzero((windows == lowest[:, None]).any(axis=0)):
            start = window * kind.half
            held = np.flatnonzero(np.isin(shingles[start:start + 2 * kind.half], notice)) + start
            for owner in np.unique(owners[held]):
                own = held[owners[held] == owner]
                size = len(np.unique(shingles[own]))
                if size >= containment * len(notice) and all(np.isin(some, shingles[own]).any() for some in required):
                    yield int(owner), name, size / len(notice), int(own[0]), int(own[-1]), size


def _best_matches(found: list[tuple[int, int, float, int, str]]) -> dict[str, tuple[float, int]]:
    """``containment, start`` by licence; of matches that overlap, the one with the most words counts.

    ``found`` has ``size, -first, containment, last, name`` for each match in a text.
    """
    firsts, lasts, best = [], [], {}  # of the places taken, in the order of the text
    for size, before, share, last, name in sorted(set(found), reverse=True):
        at = bisect.bisect_left(lasts, -before)
        if at == len(lasts) or last < firsts[at]:
            firsts.insert(at, -before)
            lasts.insert(at, last)
            best[name] = max(best.get(name, (share, before)), (share, before))  # the earliest of equally good ones
    return {name: (share, -before) for name, (share, before) in best.items()}


def license_matches(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, license, containment, start``: the licences that documents name or quote.

    ``notices`` are pairs of a licence and a text. A text counts as found where at least
    ``containment`` of its distinct shingles of five words stand close together; words are compared
    without case and punctuation. Phrases between asterisks must be there unchanged. Of notices that match
    in the same place, the one with the most words in common counts. Each licence is returned once for a row of ``docs``, with its best
    match and the number of words before it. Notices of fewer than
    five words must be there whole.

    Null and short texts have no licence, rows that repeat a doc_id are each searched, and an empty
    table gives an empty result. Documents are searched where they are, without a shuffle.
    """
    classes, short = notice_classes(notices, containment), short_notices(notices)

    def search(texts: list[tuple[int | None, np.ndarray, list[tuple]]]) -> pa.RecordBatch:
        shingles = np.concatenate([s for _, s, _ in texts])
        sizes = [len(s) for _, s, _ in texts]
        owners, starts = np.repeat(np.arange(len(texts)), sizes), np.cumsum([0, *sizes])
        matches = {owner: found for owner, (_, _, found) in enumerate(texts) if found}
        for kind in classes:
            step = -(-SHINGLES_AT_A_TIME // kind.half) * kind.half
            for at in range(0, len(shingles), step):
                part = slice(at, at + step + kind.half)
                for owner, name, share, first, last, size in _class_matches(shingles[part], owners[part], kind, containment):
                    before = int(starts[owner]) - at
                    matches.setdefault(owner, []).append(
                        (size, before - first, share, last - before + SHINGLE_WORDS - 1, name))
        return pa.RecordBatch.from_pylist([
            {"doc_id": texts[owner][0], "license": name, "containment": share, "start": start}
            for owner, found in matches.items() for name, (share, start) in _best_matches(found).items()], MATCHES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = word_hashes(plain_words(text.as_py() or ""))
                shingles = run_hashes(words, SHINGLE_WORDS)
                held.append((doc_id.as_py(), shingles, _short_matches(words, short)))
                size += len(shingles)
                if size >= SHINGLES_AT_A_TIME:
                    yield search(held)
                    held, size = [], 0
        if held:
            yield search(held)

    return docs.select("doc_id", "text").mapInArrow(scan, MATCH_COLUMNS)


MATCHES = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()),
                     ("start", pa.int32())])
