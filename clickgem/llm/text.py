"""Words, word hashes and Arrow helpers shared by the text operators.

A word is a longest run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

# Odd 64-bit multipliers (from the golden ratio and the splitmix finaliser).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random and every bit counts."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


# Bytes hashed at once; longer texts are cut between words.
PIECE = 1 << 20

# Bytes that separate words.
WORD_GAPS = np.isin(np.arange(256), [32, *range(9, 14)])
# A random number for each byte value, and the same with A-Z read as a-z.
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_LOWER_SYMBOLS = _SYMBOLS[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


class _Powers:
    """Powers of the multiplier of the words' polynomial hash and of its inverse modulo 2**64."""

    base = 0x9E3779B97F4A7C17
    up = down = np.ones(0, np.uint64)

    @classmethod
    def reach(cls, size: int) -> None:
        if len(cls.up) < size:
            for name, base in (("up", cls.base), ("down", pow(cls.base, -1, 1 << 64))):
                factors = np.full(2 * size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))


def _hash_piece(piece: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    _Powers.reach(len(piece) + 1)
    edges = np.flatnonzero(np.diff(WORD_GAPS[piece], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(symbols[piece] * _Powers.up[:len(piece)], out=total[1:])
    return mix((total[ends] - total[starts]) * _Powers.down[starts])


def hash_words(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word of a text, with ``lower`` after reading A-Z as a-z."""
    content = np.frombuffer(text, np.uint8)
    symbols = _LOWER_SYMBOLS if lower else _SYMBOLS
    if len(content) <= PIECE:
        return _hash_piece(content, symbols) if len(content) else np.zeros(0, np.uint64)
    found, start = [], 0
    while start < len(content):
        end = start + PIECE
        while end < len(content) and not (gap := WORD_GAPS[content[end:end + PIECE]]).any():
            end += PIECE
        end = min(end + int(gap.argmax()), len(content)) if end < len(content) else len(content)
        found.append(_hash_piece(content[start:end], symbols))
        start = end
    return np.concatenate(found)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, given the words' hashes."""
    n = len(words) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for i in range(length):
            total = total * GOLDEN + words[i:i + n]
    return mix(total)


def hash_spans(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start up to its end, given the words' hashes."""
    _Powers.reach(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _Powers.up[:len(words)], out=total[1:])
    return mix((total[ends] - total[starts]) * _Powers.down[starts])


# Cuts a text before each single space that stands between two characters surely visible,
# which leaves the space at the head of the next chunk.
CHUNKS = re.compile("(?<=[!-~\u00a1-\u167f])(?= [!-~\u00a1-\u167f])").split


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column, nulls as empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with further columns, given as ``name type, ...``."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields)


def per_batch(convert: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A ``mapInArrow`` function that converts each non-empty batch on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield convert(batch)

    return run


def per_slice(convert: Callable[[pa.RecordBatch], pa.RecordBatch], column: str, size: int = 2 << 20) -> Callable:
    """The same, in consecutive rows whose texts have about ``size`` bytes; a longer text is on its own.

    Tasks then hold the results of one slice at a time, however many rows a batch has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            start = held = 0
            for i, length in enumerate(lengths.tolist()):
                if i > start and held + length > size:
                    yield convert(batch.slice(start, i - start))
                    start, held = i, 0
                held += length
            if batch.num_rows:
                yield convert(batch.slice(start))

    return run
