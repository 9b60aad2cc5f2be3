"""Token ids of documents in compact files that give access to single documents.

The files are a Parquet table of blocks. A block holds some thousand documents in ascending order
of doc_id: their ids, their numbers of tokens, and one payload with every document's token ids,
compressed by itself with a dictionary that all documents share. An index of offsets finds one
document's bytes in the payload, so that a short document is read without its neighbours. The
dictionary is stored beside the blocks, and every block names it by its hash.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_TEXT_CHARS = 4096
REMEMBERED_BYTES = 96 << 20
PIECE_BYTES = 200  # what a remembered piece takes beside its characters

# Byte-level vocabularies write a byte that has no visible Latin-1 character as one from U+0100 on, in order.
HIDDEN_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
WRITTEN_BYTES = "".join(chr(HIDDEN_BYTES.get(byte, byte)) for byte in range(256))

BLOCK_SCHEMA = ("part int, block int, first_doc_id long, last_doc_id long, doc_ids array<long>, "
                "token_counts array<long>, offsets array<long>, dictionary_hash long, payload binary")


def _serialized(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in found]


class Pieces(dict[str, bytes]):
    """The serialized ids of pieces that follow a space, or begin with a line break instead.

    A piece is encoded when it is first looked up. Letters only are one unit of the vocabulary's
    merges. Marks after them are encoded apart and remembered behind a space, which no piece has.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.tokenize, self.held = tokenizer, tokenizer.model.tokenize, 0
        self.id_bytes = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size() + 1)]
        self.line_break, = _serialized(tokenizer, ["\n"])

    def _letters(self, letters: str) -> bytes:
        written = codecs.charmap_decode(letters.encode(), "strict", WRITTEN_BYTES)[0]
        id_bytes = self.id_bytes
        return b"".join([id_bytes[token.id] for token in self.tokenize(written)])

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        if piece.isalpha():
            ids = self._letters(" " + piece)
        elif word[:1] == "\n" and word[1:].isalpha() and word == piece:
            ids = self.line_break + self._letters(word[1:])
        elif word != piece and word.lstrip("\n").isalpha():
            ids = self[word] + self[" " + piece[len(word):]]
        else:
            ids, = _serialized(self.tokenizer, [piece[1:] if piece[:1] == " " else piece if piece[:1] == "\n" else " " + piece])
        self[piece] = ids
        self.held += len(piece) + PIECE_BYTES
        return ids

    def clear(self) -> None:
        super().clear()
        self.held = 0


class Encoder:
    """Turns texts into serialized token ids (little-endian unsigned 32-bit integers).

    A byte-level tokenizer never joins a word with the space after it. So a text may be encoded in
    pieces that start at single spaces, and the ids of pieces that recur are remembered. Texts whose
    white space may form longer units, and tokenizers of other kinds, are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        splitter, added = config.get("pre_tokenizer") or {}, config.get("added_tokens", [])
        self.by_piece = (config.get("normalizer") is None and config.get("post_processor") is None
                         and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                         and not splitter.get("add_prefix_space")
                         and not any(" " in t["content"] or t["content"][:1].isalpha() or t.get("lstrip")
                                     or t.get("rstrip") or t.get("single_word") for t in added))
        # White space is one unit up to its last character, or to its end where no word follows.
        self.long_gap = re.compile("|".join([r"\s\s(?:\s|\Z", *(re.escape(t["content"]) for t in added)]) + ")")
        self.pieces = Pieces(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of every text."""
        if self.pieces.held > REMEMBERED_BYTES:
            self.forget()
        ids_of, starts, rests = self.pieces.__getitem__, [], []
        for text in texts:
            pieces = iter([text])
            if self.by_piece and not self.long_gap.search(text):
                pieces = iter(text.replace("\n", " \n").split(" "))
            starts.append(next(pieces))  # no space before it
            rests.append(b"".join(map(ids_of, pieces)))
        return [start + rest for start, rest in zip(_serialized(self.tokenizer, starts), rests)]

    def forget(self) -> None:
        """Free the remembered pieces."""
        self.pieces.clear()


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, so that tasks share the vocabulary."""
    return Encoder(tokenizer_json)


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A compression dictionary from the ids of about ``DICTIONARY_DOCUMENTS`` documents, twice that at most.

    They are chosen by hashed id, and only those of up to ``DICTIONARY_TEXT_CHARS`` characters are
    used: a dictionary helps short documents most. Too few to train on are used as they are.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    short = docs.where((share < DICTIONARY_DOCUMENTS / max(docs.count(), 1)) & F.length("text").between(1, DICTIONARY_TEXT_CHARS))
    ids = Encoder(tokenizer_json).encode([row.text for row in short.select("text").limit(2 * DICTIONARY_DOCUMENTS).collect()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID,
                      block_bytes: int = BLOCK_BYTES) -> None:
    """Encode the whole text of every row of ``docs`` and write its ids below ``path``.

    Documents are written in ascending order of doc_id, rows without one first. Each ends with
    ``end_id``. A null text is an empty one; rows that repeat a doc_id are all written. An empty
    table gives an empty set of files.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json)
    name = xxhash.xxh64_intdigest(dictionary) >> 1
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        encoder = _encoder(tokenizer_json)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, held = [], [], [], 0

        def finished() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = {"part": part, "block": block, "first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1],
                   "doc_ids": doc_ids, "token_counts": counts, "offsets": offsets, "dictionary_hash": name,
                   "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    counts.append(len(ids) // 4 + 1)
                    frames.append(compressor.compress(ids + end))
                    held += len(frames[-1])
                    if held >= block_bytes:
                        yield finished()
                        block, doc_ids, counts, frames, held = block + 1, [], [], [], 0
        encoder.forget()
        if doc_ids:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash long, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")


BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()),
                    ("last_doc_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("token_counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                    ("dictionary_hash", pa.int64()), ("payload", pa.binary())])


def _dictionary(spark: SparkSession, path: str) -> tuple[int, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()  # one row of at most DICTIONARY_BYTES
    return row.dictionary_hash, bytes(row.dictionary)


def _decompressor(dictionary: tuple[int, bytes], used: int) -> zstandard.ZstdDecompressor:
    if used != dictionary[0]:
        raise ValueError(f"a block was written with dictionary {used}, but {dictionary[0]} is stored")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary[1]))


def read_token_ids(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The token ids of one document, reading only its own bytes of its block.

    Gives a list per row written with that doc_id: usually one, none if the document is unknown.
    """
    dictionary = _dictionary(spark, path)
    at = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id))
    frames = (spark.read.parquet(f"{path}/blocks").where(F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id")))
              .select("*", at.alias("i")).select("dictionary_hash", F.substring(
                  "payload", (F.get("offsets", F.col("i")) + 1).cast("int"),
                  (F.get("offsets", F.col("i") + 1) - F.get("offsets", F.col("i"))).cast("int")).alias("frame")))
    return [np.frombuffer(_decompressor(dictionary, row.dictionary_hash).decompress(bytes(row.frame)), "<u4").tolist()
            for row in frames.collect()]


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, read back from the files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens = F.aggregate("token_counts", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = blocks.select("part", "block", tokens.alias("tokens"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(  # one row per written partition
        "part", F.coalesce(F.sum("tokens").over(before().orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("tokens").over(before("part").orderBy("block")), F.lit(0))).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = _decompressor(dictionary, row["dictionary_hash"])
                payload, offsets, counts = memoryview(row["payload"]), row["offsets"], np.array(row["token_counts"])
                sums = [zlib.crc32(reader.decompress(payload[a:b])) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row[key]), pa.int32()) for key in ("part", "block")]
                    + [pa.array(row["doc_ids"], pa.int64()), pa.array(np.cumsum(counts) - counts), pa.array(counts),
                       pa.array(sums, pa.int64())], ["part", "block", "doc_id", "ahead", "n_tokens", "ids_crc32"])

    found = blocks.drop("first_doc_id", "last_doc_id").mapInArrow(
        documents, "part int, block int, doc_id long, ahead long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")
