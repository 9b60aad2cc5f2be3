"""Lines that recur in almost the same words, in one document or in many.

Lines are compared without case, punctuation and layout. Numbers count as words, so "Chapter 12" does not
repeat "Chapter 13". A few changed words leave some runs of neighbouring words whole. So each line is filed
under those of its runs with the smallest hashes, as many as two similar lines need to share one, and lines
that meet there at about the same place are candidates; the edit distance between their words then decides.
Of every group of lines that such links connect, only the first occurrence stays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.common import connected_groups, written
from tallyweave.llm.runs import SPREAD, run_hashes, span_hashes

SIMILARITY = 0.8
RUN_WORDS = 3
MISS_CHANCE = 1e-3

LETTERS_AT_A_TIME = 1 << 19
RUNS_AT_A_TIME = 1 << 20
RUNS_IN_A_LINE, RUNS_IN_A_PART = 16, 1 << 17  # about
COMPARED = 64
LINES_TO_REMEMBER = 1 << 18
WIDE = ["wide_0", "wide_1", "wide_2", "wide_3"]

# How a run travels: its hash within its part, the line's id, the words before it, and the line's number of
# words and their sketch.
PACKED = np.dtype([("run", "<u4"), ("id", "<i8"), ("at", "<u4"), ("words", "<u4"), ("sketch", "<i8")])

# What becomes of each byte of a lower-cased text: line breaks, digits, letters and all bytes of characters
# outside ASCII stay.
PLAIN_BYTES = bytes(b if chr(b) in "\n0123456789" or chr(b).isalpha() or b > 127 else 32 for b in range(256))
OTHER_DIGIT, OTHER_MARK = regex.compile(r"[^\x00-\x7F\P{Nd}]"), regex.compile(r"[^\x00-\x7F\p{L}\p{M}\p{N}]+")


def plain_text(text: str) -> bytes:
    """The text with its letters in lower case and spaces for all but letters, digits and line breaks."""
    text = text.lower()
    if not text.isascii():
        text = OTHER_MARK.sub(" ", OTHER_DIGIT.sub(lambda digit: str(unicodedata.decimal(digit[0], 0)), text))
    return text.encode("utf-8", "surrogatepass").translate(PLAIN_BYTES)


def line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, line, sizes, hashes``: all lines with a word, their numbers of words, and the words' hashes."""
    plain = [plain_text(text) for text in texts]
    data = b"\n".join([b"", *plain, b" " * 8])
    letters = np.frombuffer(data, np.uint8)
    gaps = letters <= 32
    edges = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.diff(np.searchsorted(starts, np.flatnonzero(letters == 10)))
    lines = np.array([text.count(b"\n") + 1 for text in plain])
    text = np.repeat(np.arange(len(texts)), lines)
    line = np.arange(len(sizes)) - np.repeat(np.cumsum(lines) - lines, lines)
    used = sizes > 0
    return text[used], line[used], sizes[used], span_hashes(data, starts, ends)


@lru_cache(1 << 16)
def run_counts(words: int, similarity: float) -> dict[int, int]:
    """How many runs a line of so many words is filed under, by the length of the runs.

    An edit breaks no more runs than a run has words, so two similar lines share at least ``kept`` runs.
    They meet at the smallest of these, unless so many broken runs of one of them are smaller still. The
    chance of that falls with every run that is filed, to zero when there are more of them than broken ones.
    """
    counts: dict[int, int] = {}
    for longer in range(words, int(words / similarity + 1e-9) + 1):
        edits = int(longer * (1 - similarity) + 1e-9)
        if edits:  # else only equal lines are similar
            length = max(1, min(RUN_WORDS, longer // (edits + 1)))
            runs = longer - length + 1
            kept = max(1, runs - length * edits)
            count, missed = 0, 2.0  # once for either line
            while missed > MISS_CHANCE:
                missed *= (runs - kept - count) / (runs - count)
                count += 1
            count = min(words - length + 2 - kept, count)
            counts[length] = max(counts.get(length, 0), count)
    return counts


def filed_runs(sizes: np.ndarray, hashes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``line, run, at``: the runs with the smallest hashes of each line, and the words before them."""
    owners, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    wanted = [run_counts(size, similarity) for size in sizes.tolist()]
    bits = np.uint64(64 - len(sizes).bit_length())  # the line's number leaves so many for the hash
    found = []
    for length in sorted({length for counts in wanted for length in counts}):
        limits = np.array([counts.get(length, 0) for counts in wanted])
        runs = run_hashes(hashes, length)
        at = np.flatnonzero((owners[:len(runs)] == owners[length - 1:]) & (limits[owners[:len(runs)]] > 0))
        keys = (owners[at].astype(np.uint64) << bits) | (runs[at] >> (np.uint64(64) - bits))
        order = np.argsort(keys)
        keys, at = keys[order], at[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        at = np.minimum.reduceat(at, new) if len(new) else at  # the first of equal runs
        line = owners[at]
        at = at[np.arange(len(at)) - np.searchsorted(line, line) < limits[line]]
        found.append((owners[at], runs[at], at - starts[owners[at]]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def close_texts(a: Column, b: Column, similarity: float) -> Column:
    """Whether the edit distance is at most ``1 - similarity`` of the longer text.

    A small distance is tried first, as its search is short even for very long lines.
    """
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - similarity) + 1e-9).cast("int")
    within = lambda limit: F.call_function("levenshtein", a, b, limit) >= 0
    return F.when(within(F.least(allowed, F.lit(8))), True).otherwise((allowed > 8) & within(allowed))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The ids and texts of the documents, some at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= LETTERS_AT_A_TIME:
                yield np.array(ids), texts
                ids, texts, held = [], [], 0
    if ids:
        yield np.array(ids), texts


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")


def _digests(sizes: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    data, ends = hashes.tobytes(), 8 * np.cumsum(sizes)
    return [xxhash.xxh3_128_digest(data[start:end]) for start, end in zip((ends - 8 * sizes).tolist(), ends.tolist())]


def _new_lines(texts: list[str], seen: set[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids, sizes, hashes`` of the lines that are not in ``seen`` yet; an id is the first half of a digest."""
    _, _, sizes, hashes = line_words(texts)
    digests = _digests(sizes, hashes)
    new = np.array([digest not in seen and not seen.add(digest) for digest in digests], bool)
    ids = np.frombuffer(b"".join(digest[:8] for digest in digests), ">i8").astype(np.int64)
    return ids[new], sizes[new], hashes[np.repeat(new, sizes)]


def sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """64 bits for each line, of which every word flips one: an edit changes two at most."""
    bits = np.uint64(1) << (hashes >> np.uint64(58))
    return np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int64) if len(sizes) else np.zeros(0, np.int64)


def coded_lines(docs: DataFrame) -> DataFrame:
    """``id, words``: each line with two bytes for each word, chosen by the word's hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for _, texts in _pieces(batches):
            ids, sizes, hashes = _new_lines(texts, seen)
            words = (hashes % np.uint64(0xD000) + np.uint64(0x100)).astype("<u2").tobytes()
            cuts = np.concatenate([[0], np.cumsum(2 * sizes)]).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([words[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                             ["id", "words"])
            if len(seen) > LINES_TO_REMEMBER:
                seen.clear()

    return _with_text(docs).mapInArrow(read, "id long, words binary")


def with_wide_sketches(lines: DataFrame) -> DataFrame:
    """``id, text`` and a sketch of 64 bits in each column of ``WIDE``; the text has a letter for each coded word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").to_pylist()
            codes, sizes = np.frombuffer(b"".join(words), "<u2"), np.array([len(w) // 2 for w in words], np.int32)
            wide = np.zeros(len(WIDE) * len(words), np.uint64)
            place = np.repeat(np.arange(len(words)), sizes) + len(words) * (codes >> 6 & len(WIDE) - 1).astype(np.int64)
            np.bitwise_xor.at(wide, place, np.uint64(1) << (codes & 63).astype(np.uint64))
            texts = pa.array([w.decode("utf-16-le") for w in words], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts, *map(pa.array, wide.view(np.int64).reshape(len(WIDE), -1))],
                                             ["id", "text", *WIDE])

    return lines.select("id", "words").mapInArrow(read, ", ".join(["id long, text string", *(f"{w} long" for w in WIDE)]))


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, digest`` for every line with a letter or digit; ``line`` counts from 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _pieces(batches):
            text, line, sizes, hashes = line_words(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ids[text], pa.int64()), pa.array(line.astype(np.int32)),
                                              pa.array(_digests(sizes, hashes), pa.binary())], ["doc_id", "line", "digest"])

    return _with_text(docs).mapInArrow(read, "doc_id long, line int, digest binary")


def packed_runs(docs: DataFrame, parts: int, similarity: float) -> DataFrame:
    """``part, runs``: the runs that lines are filed under, many in a value; equal runs are in the same part."""

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        part, rows = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(part, kind="stable")
        part, rows = part[order], rows[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        # All first bytes, then all second ones and so on, as the upper bytes of small numbers are zeros.
        runs = [rows[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)), pa.array(runs, pa.binary())],
                                          ["part", "runs"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen, held = [], set(), 0
        for _, texts in _pieces(batches):
            ids, sizes, hashes = _new_lines(texts, seen)
            line, run, at = filed_runs(sizes, hashes, similarity)
            rows = np.empty(len(line), PACKED)
            run = run * SPREAD  # the smallest hashes, spread evenly again
            rows["run"], rows["id"], rows["at"], rows["words"] = run >> np.uint64(32), ids[line], at, sizes[line]
            rows["sketch"] = sketches(sizes, hashes)[line]
            found.append((((run & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int64), rows))
            held += len(rows)
            if held >= RUNS_AT_A_TIME:
                yield pack(found)
                found, seen, held = [], set(), 0
        if held:
            yield pack(found)

    return _with_text(docs).mapInArrow(read, "part int, runs binary")


def shared_runs(packed: DataFrame, similarity: float) -> DataFrame:
    """``run, id, at, words``: the runs that a line which may be similar has at about the same place.

    Each line is compared with the next few that have the run. A run with more lines at one place stays in all.
    """

    def compare(part: pa.Table) -> pa.Table:
        rows = np.concatenate([np.ascontiguousarray(np.frombuffer(runs, np.uint8).reshape(PACKED.itemsize, -1).T).view(PACKED)[:, 0]
                               for runs in part.column("runs").to_pylist()])
        place = (rows["run"].astype(np.uint64) << np.uint64(32)) | rows["at"]
        order = np.lexsort((rows["id"], place))
        rows, place = rows[order], place[order]
        new = np.concatenate([[True], (place[1:] != place[:-1]) | (rows["id"][1:] != rows["id"][:-1])])
        rows = rows[new]
        run, ids, at, words = rows["run"], rows["id"], rows["at"].astype(np.int64), rows["words"].astype(np.int64)
        stays, a = np.zeros(len(rows), bool), np.arange(len(rows))
        for step in range(1, COMPARED + 1):
            a = a[a < len(rows) - step]
            a = a[(run[a] == run[a + step]) & (at[a + step] - at[a] <= words[a] * (1 / similarity - 1) + 1e-9)]
            b = a + step
            before, longer = at[b] - at[a], words[b] - words[a]
            allowed = np.floor(np.maximum(words[a], words[b]) * (1 - similarity) + 1e-9)
            flipped = np.bitwise_count((rows["sketch"][a] ^ rows["sketch"][b]).view(np.uint64))
            near = (before + np.abs(longer - before) <= allowed) & (flipped + np.abs(longer) <= 2 * allowed) & (ids[a] != ids[b])
            stays[a[near]] = stays[b[near]] = True
        stays |= np.isin(run, run[a])
        number = part.column("part")[0].as_py()
        return pa.table({"run": (np.int64(number) << 32) | run[stays].astype(np.int64), "id": ids[stays].astype(np.int64),
                         "at": at[stays].astype(np.int32), "words": words[stays].astype(np.int32)})

    return packed.groupBy("part").applyInArrow(compare, "run long, id long, at int, words int")


def meeting_lines(rows: DataFrame, others: DataFrame, condition: Column, similarity: float) -> DataFrame:
    """``a, b``: the ids of lines that share a run at about the same place and nearly all bits of their wide sketches.

    An edit changes two bits, or only one if it makes a line longer or shorter. Lines that merely have a phrase in
    common differ in many more, so hardly any but similar lines meet, however many have the phrase.
    """
    before, longer = F.col("a.at") - F.col("b.at"), F.col("a.words") - F.col("b.words")
    moved = F.abs(before) + F.abs(longer - before)  # words that were added or dropped on both sides of the run
    allowed = F.floor(F.greatest("a.words", "b.words") * (1 - similarity) + 1e-9)
    flipped = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in WIDE)
    near = (moved <= allowed) & (flipped + F.abs(longer) <= 2 * allowed)
    return (rows.alias("a").join(others.alias("b"), (F.col("a.run") == F.col("b.run")) & condition & near)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, line, kept_doc_id, kept_line``: every line to drop, and the occurrence that stays for it.

    Two lines are linked if no more than ``1 - similarity`` of the longer one's words must be changed,
    added or dropped to get the other. The occurrence with the smallest doc_id and line of each
    connected group stays. Lines without a letter or digit are never dropped. Rows without a doc_id are
    left alone, and rows that repeat one are read as one document. Null texts and empty tables have no
    lines.
    """
    lines = written(document_lines(docs), "lines")
    start_of_digest = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    distinct = written(lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"))
                       .withColumn("id", start_of_digest), "distinct-lines")
    groups = _line_groups(docs, distinct, similarity)

    repeated = distinct.join(groups, "id", "left").where("copies > 1 OR component_id IS NOT NULL")
    grouped = repeated.withColumn("component_id", F.coalesce("component_id", "id"))
    keepers = grouped.groupBy("component_id").agg(F.min("first").alias("kept"))
    kept = written(grouped.join(keepers, "component_id").select("digest", "kept"), "kept-lines")
    return (lines.join(kept, "digest").where(F.struct("doc_id", "line") != F.col("kept"))
            .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")))


def _line_groups(docs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """``id, component_id`` of the distinct lines that are linked to others.

    A large group of near copies would give a pair for every two of them. So each line is first
    compared with one other for each run it is filed under, which connects most of such a group, and
    then only with lines that are still in other groups.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        both = both.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))  # few rows, much work
        return both.where(close_texts(F.col("text_a"), F.col("text_b"), similarity)).select("a", "b")

    parts = 1 + distinct.count() * RUNS_IN_A_LINE // RUNS_IN_A_PART
    runs = written(shared_runs(packed_runs(docs, parts, similarity), similarity), "shared-runs")
    texts = written(with_wide_sketches(coded_lines(docs).join(runs.select("id").distinct(), "id", "left_semi")
                                       .dropDuplicates(["id"])), "line-texts")
    runs = written(runs.join(texts.select("id", *WIDE), "id"), "sketched-runs")

    leaders = runs.groupBy("run").agg(F.min(F.struct("id", "at", "words", *WIDE)).alias("lead")).select("run", "lead.*")
    spokes = written(linked(meeting_lines(runs, leaders, F.col("a.id") > F.col("b.id"), similarity)), "line-links")
    groups = written(connected_groups(docs.sparkSession, spokes), "line-groups")
    runs = runs.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    mixed = runs.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    runs = runs.join(mixed, "run", "left_semi")
    apart = (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group"))
    return connected_groups(docs.sparkSession, spokes.union(linked(meeting_lines(runs, runs, apart, similarity))))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; all other columns and rows stay."""
    surplus = written(repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("_doc_id"))
                      .agg(F.collect_set("line").alias("_surplus")), "surplus-lines")
    rest = F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(surplus["_surplus"], i))
    text = F.when(surplus["_surplus"].isNull(), docs["text"]).otherwise(F.array_join(rest, "\n"))
    joined = docs.join(surplus, docs["doc_id"] == surplus["_doc_id"], "left")
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
