"""Ranked lexical search: for every query text the documents that match its words best.

A document's score is the sum, over the query's terms, of the term's rarity
times its impact, which grows with its share of the document.  Most documents
need no exact score:

* each document's impacts fold into a short sketch, which keeps the greatest
  impact among the terms that hash to a coordinate;
* one matrix product of sketches and query weights gives an upper bound for
  every document and query of a batch;
* documents are scored exactly in descending order of their bounds, until a
  bound no longer beats the worst result held so far.

Each task keeps its best results per query, so texts are never shuffled; only
those results meet.  Bounds are never below scores, so the ranking is exact.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.llm.text_arrays import BYTE_VALUES, LOWER, RangeHash, text_groups, word_bounds
from salesmart.operators.materialise import materialise

SKETCH_BITS = 12
# Queries are answered in blocks of at most so many queries and terms; one query is never divided.
BLOCK_QUERIES = 512
BLOCK_TERMS = 1 << 16
# Documents bounded together, and scored exactly together.
BOUNDED_AT_ONCE = 1024
SCORED_AT_ONCE = 64

# Letters in lower case, digits and all bytes beyond ASCII stay; the rest separates terms.
TERM_BYTES = np.full(256, 0x20, np.uint8)
_in_term = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
TERM_BYTES[_in_term] = LOWER[_in_term]


@dataclass(frozen=True)
class Terms:
    """Distinct terms of several texts, ordered by text and hash, with their counts."""

    text: np.ndarray
    hash: np.ndarray
    count: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> Terms:
    data = TERM_BYTES[data]
    starts, ends = word_bounds(data, offsets)
    hashes = RangeHash(BYTE_VALUES[data])(starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return Terms(text[at], hashes[at], np.diff(np.r_[at, len(order)]))


@dataclass(frozen=True)
class QueryBlock:
    """Queries with their terms: query ``i`` has ``member[start[i]:start[i + 1]]``, indexes into ``vocabulary``."""

    ids: list
    vocabulary: np.ndarray
    start: np.ndarray
    member: np.ndarray
    repeats: np.ndarray


def _block(ids: list, terms: list[Terms]) -> QueryBlock:
    hashes = np.concatenate([t.hash for t in terms])
    vocabulary, member = np.unique(hashes, return_inverse=True)
    return QueryBlock(ids, vocabulary, np.r_[0, np.cumsum([len(t.hash) for t in terms])], member,
                      np.concatenate([t.count for t in terms]))


def _query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    ids, terms, size = [], [], 0
    for query_id, text in queries.toLocalIterator():
        _, _, data, offsets = next(text_groups(pa.array([text], pa.string())))
        found = _terms(data, offsets)
        if ids and (len(ids) == BLOCK_QUERIES or size + len(found.hash) > BLOCK_TERMS):
            yield _block(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(query_id)
        terms.append(found)
        size += len(found.hash)
    if ids:
        yield _block(ids, terms)


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the vocabulary, and where."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    return known, at[known]


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each term of the vocabulary the documents that hold it."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column(0)):
                terms = _terms(data, offsets)
                totals[:size] += np.bincount(_positions(vocabulary, terms.hash)[1], minlength=size)
                totals[size:] += len(np.unique(terms.text)), terms.count.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(totals[at])], ["at", "n"])

    totals = np.zeros(size + 2, np.int64)
    for at, n in docs.select("text").mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class _Results:
    """The best documents of each query met so far by one task."""

    def __init__(self, queries: int, limit: int):
        self.score = np.zeros((queries, limit), np.int64)
        self.id = np.full((queries, limit), np.iinfo(np.int64).min)

    def open(self, query: int | slice, bound: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents with these bounds may still enter the results."""
        worst, last = self.score[query, -1], self.id[query, -1]
        return (bound > worst) | ((bound == worst) & (ids < last))

    def add(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.r_[self.score[query], score], np.r_[self.id[query], ids]
        best = np.lexsort((ids, -score))[:self.score.shape[1]]
        self.score[query], self.id[query] = score[best], ids[best]


def _rank(terms: Terms, impact: np.ndarray, ids: np.ndarray, first: int, block: QueryBlock, weight: np.ndarray,
          column: np.ndarray, bounds_of: np.ndarray, results: _Results) -> None:
    """Bound the documents ``ids``, whose terms start with text number ``first``, and score those that may matter."""
    text = terms.text - first
    coordinate = column[terms.hash >> np.uint64(64 - SKETCH_BITS)]
    cell = text * bounds_of.shape[0] + coordinate
    asked = np.flatnonzero(coordinate >= 0)
    cell = cell[asked]
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]][:len(cell)])
    sketch = np.zeros(len(ids) * bounds_of.shape[0])
    if len(starts):
        sketch[cell[starts]] = np.maximum.reduceat(impact[asked], starts)
    bounds = sketch.reshape(len(ids), -1) @ bounds_of

    size = len(block.vocabulary)
    known, at = _positions(block.vocabulary, terms.hash)
    keys, impacts = np.r_[text[known] * size + at, np.iinfo(np.int64).max], np.r_[impact[known], 0]
    may_enter = results.open(slice(None), bounds, ids[:, None])
    for query in np.flatnonzero(may_enter.any(axis=0)).tolist():
        bound = bounds[:, query]
        order = np.flatnonzero(may_enter[:, query])
        order = order[np.lexsort((ids[order], -bound[order]))]
        mine = slice(block.start[query], block.start[query + 1])
        for i in range(0, len(order), SCORED_AT_ONCE):
            rows = order[i:i + SCORED_AT_ONCE]
            rows = rows[results.open(query, bound[rows], ids[rows])]
            if not len(rows):
                break
            wanted = rows[:, None] * size + block.member[mine]
            place = np.searchsorted(keys, wanted)
            score = np.where(keys[place] == wanted, impacts[place], 0) @ weight[mine]
            results.add(query, score[score > 0], ids[rows][score > 0])


def _search_block(docs: DataFrame, block: QueryBlock, limit: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task, by number of the query in its block."""
    n_docs, n_terms, holders = _statistics(docs, block.vocabulary)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    weight = rarity[block.member] * block.repeats
    # Only coordinates that a query asks for are kept; columns follow their order.
    coordinate = block.vocabulary[block.member] >> np.uint64(64 - SKETCH_BITS)
    asked, place = np.unique(coordinate, return_inverse=True)
    column = np.full(1 << SKETCH_BITS, -1)
    column[asked] = np.arange(len(asked))
    bounds_of = np.zeros((len(asked), len(block.ids)))
    np.add.at(bounds_of, (place, np.repeat(np.arange(len(block.ids)), np.diff(block.start))), weight)
    shared = docs.sparkSession.sparkContext.broadcast((block, weight, column, bounds_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weight, column, bounds_of = shared.value
        results = _Results(len(block.ids), limit)
        for batch in batches:
            all_ids = np.asarray(batch.column(1))
            for row, _, data, offsets in text_groups(batch.column(0)):
                terms = _terms(data, offsets)
                length = np.bincount(terms.text, terms.count, len(offsets) - 1).astype(np.int64)
                damping = np.array([75 + 25 * n * n_docs // max(n_terms, 1) for n in length.tolist()], np.int64)
                impact = 1_000_000_000 * terms.count // (1000 * terms.count + 12 * damping[terms.text])
                for first in range(0, len(length), BOUNDED_AT_ONCE):
                    last = min(first + BOUNDED_AT_ONCE, len(length))
                    a, b = np.searchsorted(terms.text, [first, last])
                    part = Terms(terms.text[a:b], terms.hash[a:b], terms.count[a:b])
                    _rank(part, impact[a:b], all_ids[row + first:row + last], first, block, weight, column,
                          bounds_of, results)
        query, at = np.nonzero(results.score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(results.id[query, at]), pa.array(results.score[query, at])],
            ["query", "doc_id", "score"])

    return docs.select("text", "doc_id").mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, limit: int = 20, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``limit`` best documents of every row of ``queries``.

    Ids of documents are integers; equal scores rank by ascending id.  Documents
    without a shared term of any weight are never returned, so a query may have
    fewer results or none, as NULL and empty texts do.  Rows of ``docs`` without
    an id are ignored, rows that share one are ranked each; so are repeated rows
    of ``queries``.  Other columns are ignored.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(docs[text_column].cast("string").alias("text"), docs[id_column].cast("long").alias("doc_id")
                         ).where("doc_id is not null")
    asked = queries.select(queries[query_id_column].alias("item_id"), queries[query_text_column].cast("string"))
    id_type = asked.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in _query_blocks(asked):
        if not len(block.vocabulary):
            continue
        ranked = _search_block(source, block, limit).withColumn("rank", F.row_number().over(best_first))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, item_id {id_type}")
        found = ranked.where(F.col("rank") <= limit).join(F.broadcast(names), "query")
        result = result.unionByName(materialise(found.select(*result.columns), "search-results"))
    return result


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of ``documents`` that match each item of ``benchmark`` best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
