"""Ranked lexical search without random access: sequential reads of impact-sorted lists.

Every task keeps, for a bounded block of documents, one list per query term of
the documents that hold it, highest impact first.  A query reads its lists from
the top.  What it has read gives each document a lower score bound, and what the
lists could still add an upper one; reading ends when the best documents, their
order and their scores are certain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatch.llm.hashed_words import hash_words, text_blocks, text_slices
from nightwatch.session import materialize, ship_package

#: Results wanted for each query.
TOP = 50
#: Bytes of text counted at a time, or one longer document.
SLICE_BYTES = 1 << 23
#: Characters of query text answered in one pass over the documents.
BLOCK_CHARS = 1 << 22
#: Entries from which a task's lists are full; the next documents go to new ones.
LISTED_ENTRIES = 1 << 21
#: Entries read from the top of each list in the first round; every further round reads four times as many.
FIRST_READ = 256
#: Groups that a query's candidates are ranked in before they meet.
RANKING_SLICES = 64
#: A term's impact in a document is ``weight * (SCALE * tf div (1000 * tf + 20 * length_percent))``.
SCALE = 1_000_000_000


@dataclass(frozen=True)
class Queries:
    """Ids of a block of queries, their distinct terms, and each query's terms as places in these."""

    names: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def read_queries(names: pa.Array, texts: pa.Array) -> Queries:
    """Queries of the terms in ``texts``, each once."""
    hashes, counts = hash_words(texts)
    vocabulary = np.unique(hashes)
    places = np.searchsorted(vocabulary, hashes)
    return Queries(names, vocabulary, [np.unique(own) for own in np.split(places, np.cumsum(counts)[:-1])] if len(counts) else [])


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` (all terms of the text), and the ``terms`` of ``vocabulary`` in it with their ``counts``."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            hashes, sizes = hash_words(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
            owner = np.repeat(np.arange(len(sizes)), sizes)[known]
            pairs = np.sort(owner * len(vocabulary) + place[known])
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
            owner, term = np.divmod(pairs[first], max(len(vocabulary), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32))
            times = np.diff(np.append(first, len(pairs)))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "n_terms", "terms", "counts"])

    listed = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema["doc_id"]]).add("n_terms", "long").add("terms", listed).add("counts", listed)
    return docs.mapInArrow(counted, schema)


def term_weights(found: int, holding: dict[int, int], terms: int) -> np.ndarray:
    """Weight of each term, by how many of the ``found`` documents with a term hold it."""
    return np.array([math.floor(1000 * math.log((2 * found + 2) / (2 * holding.get(term, 0) + 1))) for term in range(terms)],
                    dtype=np.int64)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int,
                   floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` with a score of at least ``floor``, and their exact scores.

    ``lists`` has the documents (numbers below ``documents``) and impacts of each
    term, highest impact first.  Reading goes on while any document whose upper
    bound reaches the ``top``-th lower bound has bounds that differ; equal scores
    at the end of the ranking all stay.
    """
    low = np.zeros(documents, dtype=np.int64)
    seen = np.zeros((len(lists), documents), dtype=bool)
    read, size = [0] * len(lists), FIRST_READ
    contender = np.ones(documents, dtype=bool)
    while True:
        high = np.zeros(documents, dtype=np.int64)
        for term, (listed, impacts) in enumerate(lists):
            if read[term] < len(listed) and not seen[term][contender].all():
                part = slice(read[term], read[term] + size)
                low[listed[part]] += impacts[part]
                seen[term, listed[part]] = True
                read[term] = min(part.stop, len(listed))
            if read[term] < len(listed):
                high[~seen[term]] += impacts[read[term]]
        high += low
        reached = max(floor, int(np.partition(low, documents - top)[documents - top])) if documents > top else floor
        contender = high >= reached
        if (high[contender] == low[contender]).all():
            best = np.flatnonzero(contender)
            return best, low[best]
        size *= 4


def _ranked_block(rows: pa.Table, queries: Queries, weights: np.ndarray, found: int, total: int, top: int,
                  floors: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(query, doc_ids, scores) of each query's best documents among ``rows``; raises ``floors`` to their lowest score."""
    names = rows.column("doc_id").combine_chunks()
    terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
    owner = np.repeat(np.arange(len(names)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    length = 100 - 50 + (50 * rows.column("n_terms").to_numpy() * found) // max(total, 1)
    term, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    impact = weights[term] * (SCALE * times // (1000 * times + 20 * length[owner]))
    order = np.lexsort((-impact, term))
    owner, impact = owner[order], impact[order]
    ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
    for query, wanted in enumerate(queries.terms):
        lists = [(owner[ends[t]:ends[t + 1]], impact[ends[t]:ends[t + 1]]) for t in wanted if ends[t] < ends[t + 1]]
        best, scores = best_documents(lists, len(names), top, int(floors[query]))
        if len(best) >= top:
            floors[query] = max(floors[query], np.partition(scores, len(best) - top)[len(best) - top])
        yield query, names.take(pa.array(best)), scores


def _candidates(counted: DataFrame, queries: Queries, weights: np.ndarray, found: int, total: int, top: int,
                name_type: T.DataType) -> DataFrame:
    """``query`` (its number in the block), ``item_id``, ``doc_id`` and ``score`` of all that may be among a query's best."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, floors = [], 0, np.ones(len(queries.terms), dtype=np.int64)

        def answers() -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(held)
            for query, names, scores in _ranked_block(block, queries, weights, found, total, top, floors):
                number = np.full(len(scores), query)
                yield pa.RecordBatch.from_arrays([pa.array(number), queries.names.take(pa.array(number)), names, pa.array(scores)],
                                                 ["query", "item_id", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= LISTED_ENTRIES:
                yield from answers()
                held, entries = [], 0
        if held:
            yield from answers()

    schema = T.StructType().add("query", "long").add("item_id", name_type).add(counted.schema["doc_id"]).add("score", "long")
    return counted.mapInArrow(ranked, schema)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    A document's score sums, over the item's distinct terms, the term's weight
    (rare terms weigh more) times a share that rises with the term's count and
    falls with the text's length.  Only scores above zero count; equal scores are
    ranked by doc_id, nulls last.  Null and empty texts have no terms: such items
    have no results.  Each row of ``docs`` is a document of its own; repeated
    rows of ``items`` are one query.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    candidates = None
    for number, block in enumerate(text_blocks(items.select(item_id, item_text).distinct(), item_text, BLOCK_CHARS)):
        listed = block.toArrow()
        queries = read_queries(listed.column(0).combine_chunks(), listed.column(1).combine_chunks())
        counted = materialize(term_counts(narrow, queries.vocabulary))
        found, total = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        # One row for each term of the block at most.
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = term_weights(found, dict(zip(*(holding.column(c).to_pylist() for c in (0, 1)))), len(queries.vocabulary))
        answers = _candidates(counted, queries, weights, found, total, top, items.schema[item_id].dataType)
        answers = answers.withColumn("query", F.struct(F.lit(number), "query"))
        candidates = answers if candidates is None else candidates.union(answers)
    # Ranked within slices first, so that no task ranks all candidates of a query.
    ranked = candidates.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_SLICES)))
    for keys in (["query", "slice"], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
