"""Words and word hashes, shared by the operators that run inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Lower-cases A-Z, keeps a-z, 0-9 and every non-ASCII byte, and blanks the rest.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes; none for null."""
    return text.encode().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits (any non-ASCII character counts), A-Z lower-cased."""
    return text.encode().translate(_ALNUM).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter sequence is one run, an empty one none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i : i + count]
    return (out ^ (out >> np.uint64(29))) * _STEP


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield from zip(*(column.to_pylist() for column in part.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
