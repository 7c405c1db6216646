"""Ranked lexical search, term at a time with a limited set of accumulators.

Documents are scored where they lie: each task inverts its own documents into postings of
the query terms and, for every query, adds up scores one term after the other, the rarest
first.  Once the terms still to come cannot lift a new document to the k-th best score
known, no accumulator is created any more, and the remaining terms only update the
documents that have one.  Scores are exact.  Only each task's k best documents per query
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import tokens

# Queries are sent to the tasks in blocks of about this many characters of text.
BLOCK_CHARACTERS = 4_000_000

# Stands for a null doc_id while documents are compared, so that it ranks after all others.
NO_ID = np.iinfo(np.int64).max


@dataclass
class QueryBlock:
    """Queries as indexes into their sorted distinct terms, with how often each term occurs in the query."""

    terms: np.ndarray
    queries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str]) -> QueryBlock:
        found = [np.unique(tokens.hashed(t), return_counts=True) for t in texts]
        terms = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(t for t, _ in found)]))
        return cls(terms, [(np.searchsorted(terms, t), n) for t, n in found])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are query terms, and the index of those that are."""
        if not len(self.terms):
            return np.zeros(len(hashes), dtype=bool), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        return known, at[known]


@dataclass
class Statistics:
    """Documents with a word, their words in total, and the documents that hold each query term."""

    documents: int
    words: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        ratio = [(2 * self.documents + 2) / (2 * int(df) + 1) for df in self.frequency]
        return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def postings(block: QueryBlock, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings of the query terms in a run of documents: (term, document, occurrences), sorted."""
    n_docs = len(bounds) - 1
    known, place = block.places(hashes)
    document = np.repeat(np.arange(n_docs), np.diff(bounds))[known]
    pairs, count = np.unique(place * n_docs + document, return_counts=True)
    return pairs // n_docs, pairs % n_docs, count


def corpus_statistics(docs: DataFrame, block: QueryBlock) -> Statistics:
    """Count over all documents; every task sends one row per query term it saw."""
    n_terms = len(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            for _, hashes, bounds in tokens.word_slices(batch.column(0)):
                totals[:n_terms] += np.bincount(postings(block, hashes, bounds)[0], minlength=n_terms)
                totals[n_terms:] += [np.count_nonzero(np.diff(bounds)), len(hashes)]
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(n_terms + 2, dtype=np.int64)
    for row in rows.collect():
        totals[row["place"]] = row["n"]
    return Statistics(int(totals[n_terms]), int(totals[n_terms + 1]), totals[:n_terms])


class Ranking:
    """The k best documents of one query so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, dtype=np.int64)

    @property
    def entry_score(self) -> int:
        """The score that a document must reach to be among the k best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        able = scores >= max(self.entry_score, 1)
        if able.any():
            scores, ids = np.append(self.scores, scores[able]), np.append(self.ids, ids[able])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def accumulate(terms: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, entry_score: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the documents that can be among the k best: (documents, scores).

    ``terms`` holds each term's documents (ascending) and what it adds to their scores, the rarest term
    first.  Documents left out score below ``entry_score`` or below k others.
    """
    ahead = np.zeros(len(terms) + 1, dtype=np.int64)
    ahead[:-1] = np.cumsum([int(gain.max()) for _, gain in terms][::-1])[::-1]
    if ahead[0] < entry_score:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    score = np.zeros(n_docs, dtype=np.int64)
    for i, (docs, gain) in enumerate(terms):
        score[docs] += gain
        bound = ahead[i + 1]
        if bound < entry_score or (n_docs >= k and bound < score.max() and bound < np.partition(score, -k)[-k]):
            break
    held = np.flatnonzero(score)
    score = score[held]
    for docs, gain in terms[i + 1 :]:
        at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
        score += np.where(docs[at] == held, gain[at], 0)
    return held, score


def best_documents(docs: DataFrame, block: QueryBlock, statistics: Statistics, k: int) -> DataFrame:
    """Each task's k best documents of each query: (query, doc_id, score)."""
    weights = statistics.weights()
    rarest_first = [np.lexsort((t, statistics.frequency[t])) for t, _ in block.queries]
    queries = [(t[order], n[order]) for (t, n), order in zip(block.queries, rarest_first)]
    n_terms, n_with_words, n_words = len(block.terms), statistics.documents, statistics.words

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(k) for _ in queries]
        for batch in batches:
            all_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for row, hashes, bounds in tokens.word_slices(batch.column(1)):
                lengths = np.diff(bounds)
                ids = all_ids[row : row + len(lengths)]
                term, document, tf = postings(block, hashes, bounds)
                if not len(term):
                    continue
                size = 75 + 25 * lengths * n_with_words // n_words
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * size[document]))
                first = np.searchsorted(term, np.arange(n_terms + 1))
                for ranking, (own, count) in zip(rankings, queries):
                    lists = [
                        (document[first[t] : first[t + 1]], n * gain[first[t] : first[t + 1]])
                        for t, n in zip(own.tolist(), count.tolist())
                        if first[t] < first[t + 1]
                    ]
                    if lists:
                        held, score = accumulate(lists, len(lengths), k, ranking.entry_score)
                        ranking.add(score, ids[held])
        query = np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])
        ids = np.concatenate([np.zeros(0, dtype=np.int64), *(r.ids for r in rankings)])
        scores = np.concatenate([np.zeros(0, dtype=np.int64), *(r.scores for r in rankings)])
        columns = [pa.array(query, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(search, "query long, doc_id long, score long")


def top_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each item's text: (item_id, rank, doc_id, score), rank 1 the best.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A term counts by its
    rarity in the corpus and by its share of the document, long documents discounted.  Equal
    scores rank by ascending doc_id, null last.  Only scores above 0 are listed, so an item whose text is
    null, empty or unknown to the corpus has no rows, and an empty corpus gives none.  Rows that repeat a
    doc_id are documents of their own; different texts under one item_id are one query, repeated
    rows of an item count once.  Other columns of either table are ignored.

    Items are searched in blocks of bounded size, each over all documents, so that neither the
    driver nor a task ever holds more than one block.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_CHARACTERS + 1
    found = None
    for number in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number)
        texts = {r["item_id"]: r["text"] for r in own.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).collect()}
        block = QueryBlock.of(list(texts.values()))
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best_documents(docs, block, corpus_statistics(docs, block), k).join(F.broadcast(names), "query")
        found = best if found is None else found.union(best)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
