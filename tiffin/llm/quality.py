"""Quality scores learnt from trusted good texts and unlabelled web text.

Only positives are labelled.  A small network over measures of a text's form is trained by
the non-negative unbiased risk: the loss of unlabelled texts taken as bad, less the part
that the good texts among them account for, and never below zero.  How many unlabelled
texts are good (the class prior) is estimated from the data first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.samples import fold, hashed_sample, with_scores

# Groups of bytes whose shares of a text are measured.
_GROUPS = [
    [*range(65, 91)],
    [*range(97, 123)],
    [*range(48, 58)],
    [*range(128, 256)],
    [32],
    [10],
    [33],
    [44, 46],
    [124],
    [35, 36, 37, 38, 42, 64, 94, 126],
    [34, 39, 40, 41, 45, 58, 59, 63],
    [43, 47, 60, 61, 62, 91, 92, 93, 95, 96, 123, 125],
]
N_FEATURES = len(_GROUPS) + 5


def measures(column: pa.Array) -> np.ndarray:
    """Form of each text, one row per text.

    Square roots of the shares of each byte group, then mean word length, share of distinct words,
    share of the most frequent word, and number of bytes and of words (logarithms).
    """
    out = []
    for _, data, offsets in hashing.text_slices(column):
        size = np.maximum(np.diff(offsets), 1)
        rows = np.repeat(np.arange(len(size)), np.diff(offsets))
        counts = np.bincount(rows * 256 + data, minlength=len(size) * 256).reshape(-1, 256)
        form = np.zeros((len(size), N_FEATURES))
        for k, group in enumerate(_GROUPS):
            form[:, k] = np.sqrt(counts[:, group].sum(axis=1) / size)
        words, cuts = hashing.hashed_words(data, offsets)
        at = len(_GROUPS)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                own = np.sort(words[a:b])
                edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
                form[i, at + 1] = (len(edges) - 1) / (b - a)
                form[i, at + 2] = np.sqrt(np.diff(edges).max() / (b - a))
        n_words = np.diff(cuts)
        form[:, at] = np.log1p(np.diff(offsets) / np.maximum(n_words, 1)) / 3
        form[:, at + 3] = np.log1p(np.diff(offsets)) / 10
        form[:, at + 4] = np.log1p(n_words) / 10
        out.append(form)
    return np.concatenate(out) if out else np.zeros((0, N_FEATURES))


@dataclass
class Network:
    """One hidden layer over standardised measures."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    @classmethod
    def fresh(cls, x: np.ndarray, hidden: int = 24) -> Network:
        random = np.random.default_rng(5)
        w1 = random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden))
        return cls(x.mean(axis=0), x.std(axis=0) + 1e-3, w1, np.zeros(hidden), np.zeros(hidden), np.zeros(1))

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.spread, -8, 8) @ self.w1 + self.b1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.w2 + self.b2, -30, 30)))

    def step(self, x: np.ndarray, slope: np.ndarray, moments: list, rate: float = 0.01) -> None:
        """One Adam step; ``slope`` is the derivative of the loss by each row's output."""
        hidden = self.hidden(x)
        inner = np.outer(slope, self.w2) * (1 - hidden**2)
        standard = np.clip((x - self.mean) / self.spread, -8, 8)
        moments[0] += 1
        for k, (name, gradient) in enumerate(
            [("w1", standard.T @ inner), ("b1", inner.sum(axis=0)), ("w2", hidden.T @ slope), ("b2", slope.sum())]
        ):
            value = getattr(self, name)
            gradient = gradient + 1e-4 * value
            moments[1][k] = 0.9 * moments[1][k] + 0.1 * gradient
            moments[2][k] = 0.999 * moments[2][k] + 0.001 * gradient**2
            first, second = moments[1][k] / (1 - 0.9 ** moments[0]), moments[2][k] / (1 - 0.999 ** moments[0])
            setattr(self, name, value - rate * first / (np.sqrt(second) + 1e-8))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, batch: int = 512) -> Network:
    """Minimise the non-negative risk with the sigmoid loss's smooth counterpart, the logistic loss."""
    network = Network.fresh(np.concatenate([good, unlabelled]))
    moments = [0, [0.0] * 4, [0.0] * 4]
    random = np.random.default_rng(7)
    for _ in range(steps):
        p = good[random.integers(0, len(good), batch)]
        u = unlabelled[random.integers(0, len(unlabelled), batch)]
        on_p, on_u = network.score(p), network.score(u)
        # Loss of taking a row as bad is -log(1 - score); its slope by the output is the score.
        bad_risk = -np.log1p(-np.clip(on_u, 0, 1 - 1e-9)).mean() + prior * np.log1p(-np.clip(on_p, 0, 1 - 1e-9)).mean()
        as_bad = np.concatenate([-prior * on_p, on_u]) / batch
        if bad_risk >= 0:
            slope = as_bad + np.concatenate([prior * (on_p - 1), np.zeros(batch)]) / batch
        else:
            slope = -as_bad
        network.step(np.concatenate([p, u]), slope, moments)
    return network


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    A network tells good from unlabelled rows; the half of the rows it has not seen gives, for
    each score, the shares of both kinds at or above it.  Where only good texts score that high,
    the quotient of the shares is the prior; elsewhere it is larger, so the least quotient counts,
    with an allowance for small counts.
    """
    network = fit(good[::2], unlabelled[::2], 0.5)
    on_p, on_u = np.sort(network.score(good[1::2])), np.sort(network.score(unlabelled[1::2]))
    cuts = np.quantile(on_p, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(on_p, cuts) / len(on_p)
    above_u = 1 - np.searchsorted(on_u, cuts) / len(on_u)
    allowance = np.sqrt(1 / len(on_u)) + np.sqrt(1 / len(on_p))
    best = np.argmin((above_u + allowance) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def train(docs: DataFrame, labels: DataFrame, size: int = 8000) -> Network | None:
    """Fit on at most ``size`` good and ``size`` unlabelled texts, none of them from fold 0 of 5.

    Only measures reach the driver.  None if fewer than two texts of either kind exist.
    """
    training = fold(F.col("doc_id"), 5) != 0

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = pa.array(list(measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("good"), form], names=["good", "form"])

    good = hashed_sample(labels.where(training & (F.col("quality") == 1)).select("doc_id"), size)
    web = hashed_sample(docs.where(training).select("doc_id"), size)
    ids = good.withColumn("good", F.lit(True)).union(web.withColumn("good", F.lit(False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "good")
    table = rows.mapInArrow(extract, "good boolean, form array<double>").toArrow()
    if not len(table):
        return None
    form = table.column("form").combine_chunks().values.to_numpy().reshape(-1, N_FEATURES)
    is_good = table.column("good").to_numpy()
    p, u = form[is_good], form[~is_good]
    if min(len(p), len(u)) < 2:
        return None
    # Task order must not matter: sort the rows before random batches are drawn from them.
    p, u = (x[np.lexsort(x.T)] for x in (p, u))
    shuffled = np.random.default_rng(3)
    p, u = shuffled.permutation(p), shuffled.permutation(u)
    return fit(p, u, class_prior(p, u), steps=4000)


def quality_report(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out (never learnt from), score (0 to 1, high for good) and predicted.

    Null and empty texts are scored as texts without any bytes.  Without enough labelled
    and unlabelled texts to learn from, every score is 0.5.  Repeated rows are scored each.
    """
    model = spark.sparkContext.broadcast(train(docs, labels))

    def score(texts: pa.Array) -> np.ndarray:
        return model.value.score(measures(texts)) if model.value else np.full(len(texts), 0.5)

    return with_scores(docs, ["doc_id"], "score", score).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
