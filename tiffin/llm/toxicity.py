"""Toxicity scores by weak supervision.

1. Words and word stems that lean towards toxic texts are mined from labelled rows
   and dealt into many lexicons.  A lexicon votes when a text holds any of its
   entries; a few patterns of a text's bytes vote as well.
2. A generative label model estimates how often each voter fires on toxic and on clean
   texts, and how strongly voters repeat each other, and turns all votes into a posterior.
3. A linear classifier on the mined entries is trained on the posteriors and scores
   every document in one pass over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.samples import fold, labelled_sample, with_scores
from tiffin.llm.staging import keeping_columns

STEM_BYTES = (4, 5, 6)
PATTERN_NAMES = ("shouting", "exclaiming", "symbols", "digits", "short")

# Bytes of words: ASCII letters and everything outside ASCII.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def entries_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its stems, each with its row."""
    data = hashing.LOWER[data]
    starts, ends = hashing.word_spans(_LETTER[data], offsets)
    sums = hashing.prefix_sums(data)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    found = [hashing.span_hashes(sums, starts, ends)]
    at = [rows]
    for n in STEM_BYTES:
        longer = ends - starts > n
        found.append(hashing.span_hashes(sums, starts[longer], starts[longer] + n) + np.uint64(n))
        at.append(rows[longer])
    return np.concatenate(found), np.concatenate(at)


def pattern_votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text, one column per entry of ``PATTERN_NAMES``."""

    def share(wanted: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(wanted)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    upper, digit = (data > 64) & (data < 91), (data > 47) & (data < 58)
    symbol = (data > 32) & (data < 127) & ~_LETTER[hashing.LOWER[data]] & ~digit
    return np.column_stack(
        [share(upper) > 0.3, share(data == 33) > 0.01, share(symbol) > 0.1, share(digit) > 0.1, np.diff(offsets) < 100]
    )


def mine_entries(entries: list[np.ndarray], toxic: np.ndarray, limit: int) -> np.ndarray:
    """Hashes of the entries that lean most towards toxic texts, strongest first.

    Near copies share most words, so texts with the same smallest and largest hash count once:
    the chance words of a much-copied toxic text don't enter a lexicon.
    """
    ends = np.array([(e.min(), e.max()) if len(e) else (0, 0) for e in entries], dtype=np.uint64)
    group = np.unique(np.column_stack([ends, toxic]), axis=0, return_inverse=True)[1].ravel()
    n_toxic, n_clean = (max(1, len(np.unique(group[kind]))) for kind in (toxic, ~toxic))
    values, which = np.unique(np.concatenate(entries), return_inverse=True)
    doc = np.repeat(np.arange(len(entries)), [len(e) for e in entries])

    def groups_with(kind: np.ndarray) -> np.ndarray:
        pairs = np.unique(which[kind[doc]] * len(entries) + group[doc[kind[doc]]])
        return np.bincount(pairs // len(entries), minlength=len(values))

    in_toxic, in_clean = groups_with(toxic), groups_with(~toxic)
    odds = np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_clean + 0.5) / (n_clean + 1))
    leaning = np.flatnonzero((in_toxic >= max(3, 0.005 * n_toxic)) & (odds > 2))
    return values[leaning[np.argsort(-(odds * in_toxic)[leaning], kind="stable")][:limit]]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior that each text is toxic, from 0/1 votes and noisy 0/1 labels.

    Expectation maximisation over a two-class model in which voter j fires with its own
    rate on toxic and on clean texts.  Voters whose votes stay correlated within a class
    repeat each other; each counts by one over the sum of its correlations.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    posterior = 0.02 + 0.96 * labels
    for _ in range(rounds):
        weight = np.column_stack([posterior, 1 - posterior])
        total = weight.sum(axis=0)
        rate = (votes.T @ weight + 0.1) / (total + 0.2)
        residual = votes - weight @ rate.T
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-6
        correlation = np.abs(residual.T @ residual / len(votes)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        independence = 1 / np.where(correlation > 0.2, correlation, 0).sum(axis=1).clip(1)
        ratio = votes * np.log(rate[:, 0] / rate[:, 1]) + (1 - votes) * np.log((1 - rate[:, 0]) / (1 - rate[:, 1]))
        score = ratio @ independence + np.log(total[0] / total[1])
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 500, rate: float = 0.05) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept.

    Steps are scaled per weight (Adam), so entries of few texts get their full weight too.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    weights, mean, square = (np.zeros(x.shape[1]) for _ in range(3))
    for i in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ weights.astype(x.dtype), -30, 30)))
        gradient = x.T @ (p - y).astype(x.dtype) / len(x) + penalty * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-6)
    return weights


@dataclass
class ToxicityModel:
    """Sorted entry hashes with their weights, and the intercept."""

    entries: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        out = []
        for _, data, offsets in hashing.text_slices(column):
            total = np.full(len(offsets) - 1, self.intercept)
            found, rows = entries_of(data, offsets)
            if len(self.entries) and len(found):
                at = np.minimum(np.searchsorted(self.entries, found), len(self.entries) - 1)
                known = self.entries[at] == found
                once = np.unique(rows[known] * len(self.entries) + at[known])
                np.add.at(total, once // len(self.entries), self.weights[once % len(self.entries)])
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def train(sample: DataFrame, lexicons: int = 24, limit: int = 2000) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on a bounded labelled sample (text, label).

    Entries and patterns are taken from the texts on the executors; only hashes reach the driver.
    Without toxic or without clean texts every score is the share of toxic ones.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, patterns = [], []
            for _, data, offsets in hashing.text_slices(batch.column("text")):
                found, rows = entries_of(data, offsets)
                order = np.argsort(rows, kind="stable")
                cuts = np.searchsorted(rows[order], np.arange(1, len(offsets) - 1))
                hashes += [np.unique(h).view(np.int64) for h in np.split(found[order], cuts)]
                patterns += pattern_votes(data, offsets).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.list_(pa.int64())), pa.array(patterns, pa.list_(pa.bool_())), batch.column("label")],
                names=["entries", "patterns", "label"],
            )

    rows = sample.select("text", "label").mapInArrow(extract, "entries array<long>, patterns array<boolean>, label int")
    table = rows.toArrow()
    toxic = table.column("label").to_numpy() == 1
    if toxic.all() or not toxic.any():
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    entries = [e.values.to_numpy().view(np.uint64) for e in table.column("entries")]
    mined = mine_entries(entries, toxic, limit)
    order = np.argsort(mined)
    vocabulary = mined[order]
    present = np.zeros((len(entries), len(mined)), dtype=np.float32)
    for i, e in enumerate(entries):
        present[i, np.isin(vocabulary, e, assume_unique=True)] = 1
    dealt = order % lexicons
    votes = np.column_stack([present[:, dealt == k].max(axis=1, initial=0) for k in range(lexicons)])
    patterns = np.array(table.column("patterns").to_pylist(), dtype=float)
    posterior = label_model(np.column_stack([votes, patterns]), toxic.astype(float))
    weights = fit_linear(present, posterior)
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def scored(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str] | None = None,
    per_class: int = 4000,
    threshold: float = 0.7,
) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``toxic_score`` (0 to 1) and ``toxic_predicted``.

    Predicted is 1 from ``threshold`` on.  Learns from at most ``per_class`` toxic and as many
    clean documents, never from those of fold 1 of 3.  Only the text is scored: null and
    empty texts get the score of a text without any mined entry.  Empty tables give an empty
    result or, without labels, scores near 0.
    """
    training = fold(F.col("doc_id"), 3) != 1
    model = spark.sparkContext.broadcast(train(labelled_sample(docs, labels, "toxic", per_class, training)))
    columns = columns or [c for c in docs.columns if c not in ("toxic_score", "toxic_predicted")]
    return with_scores(docs, columns, "toxic_score", lambda texts: model.value.score(texts)).withColumn(
        "toxic_predicted", (F.col("toxic_score") >= threshold).cast("int")
    )


def without_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""

    def harmless(docs: DataFrame) -> DataFrame:
        return scored(spark, docs, labels).where("toxic_predicted = 0").drop("toxic_score", "toxic_predicted")

    return keeping_columns(docs, harmless)


def toxicity_report(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out (never learnt from), score and predicted."""
    return scored(spark, docs, labels, ["doc_id"]).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        F.col("toxic_predicted").alias("predicted"),
    )
