"""Text expressions that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body (or a lambda in it) reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of ``text`` between ``separators``; an empty array for null or empty text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def word_grams(words: Column, size: int) -> Column:
    """64-bit hashes of every run of ``size`` consecutive words, in order; empty for fewer words."""

    def runs(hashed: Column) -> Column:
        last = F.size(hashed) - size
        joined = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[hashed[i + k] for k in range(size)]))
        return F.when(last >= 0, joined).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda word: F.xxhash64(word)), runs)
