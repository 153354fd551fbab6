"""Token-id files: texts as ids in fixed-size blocks, each split into planes of bytes or bits that compress well."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clearwell.llm.text import batches_of, rows_of
from clearwell.session import work_dir
from clearwell.sources.tables import table

#: Ids in a block.
BLOCK = 1 << 16
_BLOCKS = "shard int, block int, first long, n_ids int, planes array<binary>, docs array<struct<doc_id:long,skip:long,n:int>>"
_PIECES = "shard int, at long, doc_id long, skip long, n int, crc long"

#: A piece of text that is encoded alike on its own: white space, then letters and digits before a stop or a space, or what else there is.
_PIECE = re.compile(r"[ \n]*(?:[^\W_]++(?=[.,;:!?\s]|$)|[^ \n]*)")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_BETWEEN_WORDS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def encoded_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """The place, number and checksum of every document's token ids, read back from the files they were written to.

    ``tokenizer`` is the path of a tokenizer's JSON file, ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` by default.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-ids")
    write_ids(table(spark, base, "documents"), path, tokenizer)
    return document_ids(spark, path)


def write_ids(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = BLOCK,
    planes: str = "byte",
) -> None:
    """Write the token ids of ``docs`` under ``path``, each text followed by ``end_id``, in ascending order of ``id_col``.

    ``blocks`` holds ``block`` ids a row (the last one of a shard may have fewer). Their 32-bit
    values are transposed into 4 ``byte`` or 32 ``bit`` ``planes``, each compressed with zstandard. A block lists the documents in
    it, so each can be read alone. ``index`` has the place of every block among all ids.

    A null or empty text is the end id alone; strings of special tokens in a text are ordinary text. Rows
    without an id come first and rows with the same id stand together. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_written(spec, end_id, block, planes), _BLOCKS).write.parquet(f"{path}/blocks")

    spark = docs.sparkSession
    blocks = spark.read.parquet(f"{path}/blocks").select("shard", "block", "first", "n_ids")
    sizes = sorted(map(tuple, blocks.groupBy("shard").agg(F.sum("n_ids")).collect()))
    starts = list(accumulate((n for _, n in sizes), initial=0))
    offsets = spark.createDataFrame([(s, at) for (s, _), at in zip(sizes, starts)], "shard int, offset long")
    blocks.join(offsets, "shard").select("shard", "block", (F.col("offset") + F.col("first")).alias("start"), "n_ids").write.parquet(f"{path}/index")


def document_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in files of :func:`write_ids`.

    ``start`` counts the ids of all documents before it, and the checksum covers its ids as little-endian 32-bit integers.
    """
    offsets = spark.read.parquet(f"{path}/index").where("block = 0").select("shard", F.col("start").alias("offset"))
    pieces = spark.read.parquet(f"{path}/blocks").select("shard", "first", "planes", "docs").mapInArrow(_checked, _PIECES)
    whole = pieces.groupBy("shard", "at").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("skip", "n", "crc"))).alias("pieces")
    )
    return (
        whole.join(offsets, "shard")
        .select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "pieces")
        .mapInArrow(_joined, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def read_ids(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end`` among all ids; only the blocks that hold them are decoded."""
    wanted = spark.read.parquet(f"{path}/index").where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    rows = spark.read.parquet(f"{path}/blocks").join(wanted.select("shard", "block", "start"), ["shard", "block"]).orderBy("start")
    parts = [(r["start"], from_planes(r["planes"], r["n_ids"])) for r in rows.select("start", "planes", "n_ids").toLocalIterator()]
    return np.concatenate([np.zeros(0, np.uint32), *(ids[max(0, start - at) : end - at] for at, ids in parts)])


def to_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """32-bit ids as 4 compressed byte planes or 32 compressed bit planes."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1), axis=0)
    packer = zstandard.ZstdCompressor(3)
    return [packer.compress(column.tobytes()) for column in rows.T]


def from_planes(planes: list[bytes], n_ids: int | None = None) -> np.ndarray:
    """The ids of :func:`to_planes`; bit planes need their number where it is not a multiple of 8."""
    unpacker = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=n_ids), axis=1)
    return np.ascontiguousarray(rows).view("<u4").ravel()


class TextIds:
    """Token ids of texts, as the tokenizer of a JSON file gives them.

    Byte-level vocabularies encode each word on its own, so the ids of words
    seen before are remembered, up to a fixed number of words.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(spec)
        split = parts["pre_tokenizer"] or {}
        self.by_word = not parts["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.known = _Pieces(self.tokenizer)

    def of(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        if not self.by_word or _OTHER_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(b"".join(map(self.known.__getitem__, _PIECE.findall(part))) for part in _parts(text))


class _Pieces(dict):
    """Ids of pieces of text."""

    LIMIT = 600_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        #: The characters that byte-level vocabularies write for the bytes that can't be printed.
        self.names = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in printed)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        if piece.removeprefix(" ").isalpha():
            ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.names))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        value = self[piece] = array("I", ids).tobytes()
        return value


@lru_cache(1)
def _text_ids(spec: str) -> TextIds:
    return TextIds(spec)


def _parts(text: str, size: int = 1 << 22) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before a single space between two words."""
    at = 0
    while len(text) - at > size and (cut := _BETWEEN_WORDS.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def _written(spec: str, end_id: int, block: int, planes: str):
    """A function that turns sorted texts into rows of blocks."""
    schema = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]
        + [("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("skip", pa.int64()), ("n", pa.int32())])))]
    )
    end = array("I", [end_id]).tobytes()

    def write(batches: Iterator[pa.RecordBatch]):
        shard, encoder = TaskContext.get().partitionId(), _text_ids(spec)

        def rows():
            held, docs, free, number = [], [], block, 0
            for key, text in rows_of(batches):
                ids = np.frombuffer(encoder.of(text or "") + end, np.uint32)
                at = 0
                while at < len(ids):
                    part = ids[at : at + free]
                    held.append(part)
                    docs.append({"doc_id": key, "skip": at, "n": len(part)})
                    at, free = at + len(part), free - len(part)
                    if not free:
                        yield shard, number, number * block, block, to_planes(np.concatenate(held), planes), docs
                        held, docs, free, number = [], [], block, number + 1
            if held:
                yield shard, number, number * block, block - free, to_planes(np.concatenate(held), planes), docs

        yield from batches_of(rows(), schema, 16)

    return write


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of each document in each block, with its checksum; ``at`` is where the document begins in its shard."""
    schema = pa.schema([("shard", pa.int32()), ("at", pa.int64()), ("doc_id", pa.int64()), ("skip", pa.int64()), ("n", pa.int32()), ("crc", pa.int64())])

    def rows():
        for batch in batches:
            for k in range(batch.num_rows):
                for shard, first, planes, docs in rows_of([batch.slice(k, 1)]):
                    ids, at = from_planes(planes, sum(d["n"] for d in docs)), 0
                    for doc in docs:
                        crc = zlib.crc32(ids[at : at + doc["n"]])
                        yield shard, first + at - doc["skip"], doc["doc_id"], doc["skip"], doc["n"], crc
                        at += doc["n"]

    yield from batches_of(rows(), schema, 10_000)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length and checksum of each document from those of its parts."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def rows():
        for key, start, pieces in rows_of(batches):
            crc = pieces[0]["crc"]
            for piece in pieces[1:]:
                blank = bytes(4 * piece["n"])
                crc = zlib.crc32(blank, crc) ^ zlib.crc32(blank) ^ piece["crc"]
            yield key, start, sum(p["n"] for p in pieces), crc

    yield from batches_of(rows(), schema, 10_000)
