"""Passages that recur across documents, found from a sparse selection of their suffixes.

A suffix is a text from some word to its end. Only the suffixes that start at a minimiser are kept:
a word from which the hash of the next words is the smallest in its neighbourhood. Texts that share
a passage of ``MIN_WORDS`` words keep the same suffixes there, wherever the passage stands. They are
sorted by the hash of their first words, and one whose neighbours have other hashes is dropped. Around
those left, all runs of ``MIN_WORDS`` words are compared by their hashes, and the shared ones are joined
to the exact limits of the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.common import with_equal_neighbour, written
from tallyweave.llm.runs import run_hashes, word_hashes

MIN_WORDS = 50
NEIGHBOURHOOD = 16


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def minimisers(heads: np.ndarray, neighbourhood: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``neighbourhood`` neighbouring ones (the first, if equal)."""
    if len(heads) < neighbourhood:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(heads, neighbourhood)
    return np.unique(np.concatenate([windows[i:i + (1 << 16)].argmin(1) + np.arange(i, min(i + (1 << 16), len(windows)))
                                     for i in range(0, len(windows), 1 << 16)]))


def sparse_suffixes(docs: DataFrame, min_words: int, neighbourhood: int) -> DataFrame:
    """``head, doc_id, at``: the kept suffixes, by the hash of their first words and where they start."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                heads = run_hashes(word_hashes(_words(text.as_py())), min_words - neighbourhood + 1)
                at = minimisers(heads, neighbourhood)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[at].view(np.int64)), pa.array(np.full(len(at), doc_id.as_py())),
                     pa.array(at.astype(np.int32))], ["head", "doc_id", "at"])

    return docs.mapInArrow(_joined(select), "head long, doc_id long, at int")


def _joined(rows_of):
    """Join the many small batches that ``rows_of`` yields, one for each document, into larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in rows_of(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 1 << 17 or len(held) >= 1 << 12:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, neighbourhood: int = NEIGHBOURHOOD) -> DataFrame:
    """``doc_id, start, stop, first``: where documents hold passages that other documents hold too.

    ``start`` and ``stop`` count words, which are runs of characters other than ASCII white space.
    Every run of ``min_words`` words that two different documents share, letter by letter, lies in
    one of the passages, and nothing else does. ``first`` is true where the document has the
    smallest doc_id of those that hold the passage, so that cutting the other ones leaves one copy.

    A text that repeats itself is not reported for that. Rows that repeat a doc_id are one document;
    rows without one are not compared. Null and short texts and empty tables have no passages.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    suffixes = written(sparse_suffixes(texts, min_words, neighbourhood), "suffixes")
    shared = written(with_equal_neighbour(suffixes, "head", "doc_id", "at"), "shared-suffixes")
    anchors = shared.groupBy("doc_id").agg(F.collect_set("at").alias("anchors"))  # no more than the text has words

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, at in zip(*(batch.column(c) for c in ("doc_id", "text", "anchors"))):
                runs = run_hashes(word_hashes(_words(text.as_py())), min_words)
                starts = np.unique(at.values.to_numpy()[:, None] - np.arange(neighbourhood))
                starts = starts[(starts >= 0) & (starts < len(runs))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[starts].view(np.int64)), pa.array(np.full(len(starts), doc_id.as_py())),
                     pa.array(starts.astype(np.int32))], ["run", "doc_id", "start"])

    runs = written(texts.join(anchors, "doc_id").mapInArrow(_joined(extend), "run long, doc_id long, start int"), "runs")
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last_holder"))
    held = runs.join(holders.where("holder < last_holder").select("run", "holder"), "run")
    return (held.groupBy("doc_id", (F.col("doc_id") == F.col("holder")).alias("first"))
            .agg(F.array_sort(F.collect_set("start")).alias("starts"))
            .select("doc_id", "first", F.inline(_merged("starts", min_words))).select("doc_id", "start", "stop", "first"))


def _merged(starts: str, min_words: int):
    """The union of the runs that begin at ``starts``, as an array of ``start, stop``."""

    @F.arrow_udf("array<struct<start:int,stop:int>>")
    def merge(column: pa.Array) -> pa.Array:
        found = []
        for row in column:
            at = row.values.to_numpy()
            cuts = np.flatnonzero(np.diff(at) > min_words)
            found.append([{"start": a, "stop": b} for a, b in zip(
                at[np.concatenate([[0], cuts + 1])].tolist(), (at[np.concatenate([cuts, [-1]])] + min_words).tolist())])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    return merge(F.col(starts))


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that holds it.

    A cut takes the white space after the passage with it. All other columns and rows stay.
    """
    surplus = written(repeated_passages(docs, min_words).where("NOT first").groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("_cuts")), "surplus-passages")

    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        result = []
        for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            if text and spans:
                words = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
                edges = [0, *(words[edge] for span in spans for edge in (span["start"], span["stop"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            result.append(text)
        return pa.array(result, pa.string())

    kept = docs.join(surplus, docs["doc_id"] == surplus["_doc_id"], "left")
    return kept.select(*(without(docs["text"], surplus["_cuts"]).alias(c) if c == "text" else docs[c] for c in docs.columns))
