"""Words of whole text columns as 64-bit hashes, taken from Arrow's own buffers without a loop over texts.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z.  Equal words always have equal hashes, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words hashed at a time, which bounds the memory for text of any length.
_BLOCK = 1 << 19
#: Characters further into a word share the factors of earlier ones (a power of two).
_PLACES = 1024


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit numbers, the same ones for the same input (the SplitMix64 finaliser)."""
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_IN_WORD = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
BYTE_CODES = _mixed(_BYTES + 1)
_CASELESS_CODES = BYTE_CODES[np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)]
_PLACE_FACTORS = _mixed(np.arange(1000, 1000 + _PLACES)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` joined, and where each text begins in them, with the end last (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_runs(letters: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each run of ``letters`` (bytes), which follow each other with ``sizes``; ``codes`` has a number for each byte."""
    hashes, ends = np.empty(len(sizes), dtype=np.uint64), np.append(0, np.cumsum(sizes))
    for at in range(0, len(sizes), _BLOCK):
        own = sizes[at:at + _BLOCK]
        begin = ends[at:at + len(own)] - ends[at]
        block = letters[ends[at]:ends[at + len(own)]]
        place = (np.arange(len(block)) - np.repeat(begin, own)) & (_PLACES - 1)
        hashes[at:at + _BLOCK] = np.add.reduceat(codes[block] * _PLACE_FACTORS[place], begin)
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and the number of words of each text (null: none)."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    inside = _IN_WORD[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words also part where one text ends and the next begins.
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(begins)
    hashes = hash_runs(raw[inside], np.flatnonzero(ends) + 1 - starts, _CASELESS_CODES)
    return hashes, np.diff(np.searchsorted(starts, bounds))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with at most ``limit`` bytes of text in ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_blocks(rows: DataFrame, text: str, limit: int) -> list[DataFrame]:
    """``rows`` parted at random into blocks with about ``limit`` characters of text each; at least one block.

    For query texts that go to every task: a table of any size is worked off in
    blocks of a bounded size.
    """
    blocks = (rows.agg(F.sum(F.length(text))).first()[0] or 0) // limit + 1
    return [rows.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block) for block in range(blocks)]
