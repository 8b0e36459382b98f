"""Benchmark decontamination with suffix arrays over the training text.

Tasks sort the places of their documents' words into suffix arrays, one for
each bounded slice of text, and look every suffix of every benchmark item up in
them by binary search.  The places found, joined where they continue each
other, are the longest passages that a document shares with an item word by
word.  A slice holds whole documents, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatch.llm.hashed_words import hash_words, text_blocks, text_slices
from nightwatch.session import ship_package

#: Shared words in a row from which a passage counts; shorter items count as a whole.
WINDOW = 10
#: Bytes of training text under one suffix array, or one longer document.
SLICE_BYTES = 1 << 23
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 1 << 26


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of a block of items that are long enough to share a passage.

    ``vocabulary`` holds the sorted hashes of all item words; a word's code is
    its place there plus one, and zero stands for any other word.  ``codes`` has
    the first words of each suffix, ``sizes`` how many of them must match,
    ``item`` the number of its item and ``word`` where in the item it starts.
    """

    names: pa.Array
    vocabulary: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    item: np.ndarray
    word: np.ndarray


def item_suffixes(names: pa.Array, texts: pa.Array, window: int = WINDOW) -> Suffixes:
    """Suffixes of the items in ``texts``, whose ids are ``names``; items without words have none."""
    hashes, counts = hash_words(texts)
    vocabulary = np.unique(hashes)
    coded = np.concatenate([np.searchsorted(vocabulary, hashes) + 1, np.zeros(window, dtype=np.int64)])
    item = np.repeat(np.arange(len(counts)), counts)
    begin = np.repeat(np.cumsum(counts) - counts, counts)
    word, size = np.arange(len(hashes)) - begin, np.minimum(counts, window)[item]
    long_enough = np.flatnonzero(word + size <= counts[item])
    codes = coded[long_enough[:, None] + np.arange(window)[None, :]]
    return Suffixes(names, vocabulary, codes, size[long_enough], item[long_enough], word[long_enough])


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places of the non-zero ``codes``, ordered by at least ``depth`` codes from there on.

    ``codes`` ends with a zero.  A zero ends every match, so what follows one
    does not matter.  Each round doubles how far the order reaches.
    """
    live, ranks, reach = np.flatnonzero(codes), codes.astype(np.int64), 1
    order = np.argsort(ranks[live])
    while reach < depth:
        pairs = (ranks[live] << 32) | ranks[np.minimum(live + reach, len(codes) - 1)]
        order = np.argsort(pairs)
        pairs = pairs[order]
        ranks[live[order]] = np.cumsum(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        reach *= 2
    return live[order]


def _first_from(code_at: Callable, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each row the first place from ``low`` to ``high`` with a code of at least ``wanted``, by binary search."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) >> 1
        below = code_at(middle) < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def find_suffixes(codes: np.ndarray, array: np.ndarray, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``codes`` where a suffix's first words stand, as (number of the suffix, place).

    All suffixes are searched at once.  Each further word narrows the part of
    ``array`` in which the words before it agree.
    """
    low = np.zeros(len(suffixes.sizes), dtype=np.int64)
    high = np.full(len(low), len(array))
    for depth in range(int(suffixes.sizes.max(initial=0))):
        rows = np.flatnonzero((suffixes.sizes > depth) & (low < high))
        wanted = suffixes.codes[rows, depth]

        def code_at(row: np.ndarray, depth: int = depth) -> np.ndarray:
            return codes[np.minimum(array[row] + depth, len(codes) - 1)]

        first = _first_from(code_at, low[rows], high[rows], wanted)
        low[rows], high[rows] = first, _first_from(code_at, first, high[rows], wanted + 1)
    found = np.maximum(high - low, 0)
    suffix = np.repeat(np.arange(len(found)), found)
    return suffix, array[np.arange(len(suffix)) - np.repeat(np.cumsum(found) - found, found) + low[suffix]]


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of each run, where ``breaks`` tells for each row but the first whether a run starts there."""
    first = np.flatnonzero(np.concatenate([[True], breaks]))
    return first, np.append(first[1:], len(breaks) + 1) - 1


def _lists(owners: np.ndarray, count: int, fields: dict[str, pa.Array]) -> pa.Array:
    """One list of structs for each of ``count`` rows; ``owners`` (ascending) names the row of each struct."""
    ends = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def shared_passages(texts: pa.Array, suffixes: Suffixes) -> pa.StructArray:
    """For each text: n_words, ``covered`` (disjoint ranges of words in any passage) and ``matches``.

    ``matches`` has, for each item found, its longest passage in the text: the
    item's id, where the passage starts in item and text, and its words.
    """
    hashes, counts = hash_words(texts)
    place = np.minimum(np.searchsorted(suffixes.vocabulary, hashes), max(len(suffixes.vocabulary) - 1, 0))
    known = suffixes.vocabulary[place] == hashes if len(suffixes.vocabulary) else np.zeros(len(hashes), dtype=bool)
    # A zero after each text keeps matches inside it.
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts + np.arange(len(counts))
    codes = np.zeros(len(hashes) + len(counts), dtype=np.int64)
    codes[np.arange(len(hashes)) + owner] = np.where(known, place + 1, 0)
    suffix, at = find_suffixes(codes, suffix_array(codes, int(suffixes.sizes.max(initial=1))), suffixes)

    size = suffixes.sizes[suffix]
    depth = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + size, minlength=len(codes) + 1)
    inside = np.flatnonzero(np.cumsum(depth) > 0)
    first, last = _runs(np.diff(inside) > 1) if len(inside) else (inside, inside)
    text = np.searchsorted(begin, inside[first], side="right") - 1
    covered = _lists(text, len(counts), {"first": pa.array(inside[first] - begin[text]), "last": pa.array(inside[last] - begin[text])})

    # Places that follow each other in item and text alike belong to one passage.
    item, word = suffixes.item[suffix], suffixes.word[suffix]
    order = np.lexsort((at, at - word, item))
    item, word, at, size = item[order], word[order], at[order], size[order]
    apart = (np.diff(item) != 0) | (np.diff(at - word) != 0) | (np.diff(at) != 1)
    first, last = _runs(apart) if len(item) else (item, item)
    item, word, at, length = item[first], word[first], at[first], at[last] + size[last] - at[first]
    text = np.searchsorted(begin, at, side="right") - 1
    order = np.lexsort((word, at, -length, item, text))
    longest = order[np.concatenate([[True], (np.diff(text[order]) != 0) | (np.diff(item[order]) != 0)])[:len(order)]]
    text, item = text[longest], item[longest]
    matches = _lists(text, len(counts), {
        "item_id": suffixes.names.take(pa.array(item)), "item_word": pa.array(word[longest]),
        "first_word": pa.array(at[longest] - begin[text]), "n_words": pa.array(length[longest])})
    return pa.StructArray.from_arrays([pa.array(counts), covered, matches], ["n_words", "covered", "matches"])


def _with_passages(rows: DataFrame, items: DataFrame, item_id: str, item_text: str, window: int) -> DataFrame:
    """``rows`` (document, text) with n_words, n_hit and matches in place of the text."""
    ship_package(rows.sparkSession)
    item_type = items.schema[item_id].dataType
    found_type = T.StructType().add("n_words", "long").add(
        "covered", T.ArrayType(T.StructType().add("first", "long").add("last", "long"))).add(
        "matches", T.ArrayType(T.StructType().add("item_id", item_type).add("item_word", "long").add(
            "first_word", "long").add("n_words", "long")))
    blocks = text_blocks(items.select(item_id, item_text).distinct(), item_text, BLOCK_CHARS)
    for number, block in enumerate(blocks):
        listed = block.toArrow()
        suffixes = item_suffixes(listed.column(0).combine_chunks(), listed.column(1).combine_chunks(), window)
        # The text goes on to the next pass only.
        kept = [name for name in rows.columns if name != "text" or number + 1 < len(blocks)]

        def searched(batches: Iterator[pa.RecordBatch], suffixes: Suffixes = suffixes,
                     kept: list[str] = kept) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text", SLICE_BYTES):
                found = shared_passages(part.column("text"), suffixes)
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), found], [*kept, "found"])

        schema = T.StructType([*(rows.schema[name] for name in kept), T.StructField("found", found_type)])
        rows = rows.mapInArrow(searched, schema).withColumnRenamed("found", f"found_{number}")
    found = [F.col(f"found_{number}") for number in range(len(blocks))]
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("last"))
    swept = F.aggregate(F.array_sort(F.concat(*[block["covered"] for block in found])), nothing, lambda seen, part: F.struct(
        (seen["words"] + F.greatest(F.lit(0), part["last"] - F.greatest(seen["last"], part["first"] - 1))).alias("words"),
        F.greatest(seen["last"], part["last"]).alias("last")))
    return rows.select("document", found[0]["n_words"].alias("n_words"), swept["words"].alias("n_hit"),
                       F.concat(*[block["matches"] for block in found]).alias("matches"))


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit and matches.

    A passage is ``window`` or more words in a row that stand in an item and in
    the text alike; an item with fewer words counts where it stands whole.
    ``n_hit`` counts the text's words inside any passage.  ``matches`` lists,
    for each item found, its longest passage: item_id, item_word and first_word
    (where it starts in item and text, from 0) and n_words.  Repeated items count
    once.  Null and empty texts have no words, on either side; without items
    nothing is hit.
    """
    rows = docs.select(F.struct(F.col(doc_id).alias("doc_id")).alias("document"), F.col(text).alias("text"))
    return _with_passages(rows, items, item_id, item_text, window).select("document.doc_id", "n_words", "n_hit", "matches")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no passage with any of ``items``, with their own columns only."""
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    return _with_passages(rows, items, item_id, item_text, window).where("n_hit = 0").select("document.*")
