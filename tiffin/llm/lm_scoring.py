"""Probability of texts under a causal self-attention model of subwords, beside a word-frequency baseline.

Texts are split into the subwords of a public tokenizer.  The model predicts each subword in two steps: its class from
the subwords before it, then the subword from how often the class's members occur.  Frequent subwords
are classes of their own.  The class comes from self-attention over the last subwords, mixed with how often
one class follows another.  A word may also come as a whole from the most frequent words.  All counts are taken over every training text.  The attention weights start from
a sample and are then trained further by every task on all of its training texts and averaged.

Texts are scored in overlapping windows: each scores the subwords of its last three quarters, with the first quarter as
context, and so every subword counts once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.samples import fold, hashed_sample
from tiffin.llm.staging import saved

# A window's first places are only context for those after them.
WINDOW, CONTEXT, WIDTH, HIDDEN = 32, 8, 16, 32
SCORED = WINDOW - CONTEXT
# Classes of one frequent subword each, classes that share the others, and the edge of a text.
SINGLE, SHARED = 87, 8
EDGE = SINGLE + SHARED
ATTENTION_SHARE, WORD_SHARE = 0.8, 0.5
# Frequent words known as a whole.
WHOLE_WORDS = 100_000
END_TOKEN = np.uint64(0x656E64)
_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECES = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Longer words are split every so many characters first.
LONG_WORD = 100
CACHED_WORDS = 1_000_000


class Subwords:
    """Splits the lower-cased (A-Z) words of whole text columns into subword ids, each distinct word once."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        self.size = vocabulary.count(b"\n") + 1
        self._forget()

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "size": self.size}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    @property
    def end(self) -> int:
        """The id that ends every text."""
        return self.size - 1

    def _forget(self) -> None:
        self.encoder = None
        # Where each known word's ids begin among all ids, one after the other.
        self.place: dict[int, int] = {int(END_TOKEN): 0}
        self.begins, self.ids = array("q", [0, 1]), array("q", [self.end])

    def _split(self, word: str) -> list[int]:
        if self.encoder is None:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.vocabulary.splitlines())}
            self.encoder = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        word = " " + word
        return [i for at in range(0, len(word), LONG_WORD) for i in self.encoder.encode_ordinary(word[at : at + LONG_WORD])]

    def of(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (ids, where each row's ids begin, where each word's ids begin, word hashes) for runs of rows.

        Every row ends with the word ``END_TOKEN``, whose only id is ``end``.
        """
        for _, data, offsets in hashing.text_slices(column):
            data = hashing.LOWER[data]
            starts, ends = hashing.word_spans(~hashing.SPACE[data], offsets)
            hashes = hashing.span_hashes(hashing.prefix_sums(data), starts, ends)
            distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.place) > CACHED_WORDS:
                self._forget()
            known = [self.place.get(h, -1) for h in distinct.tolist()]
            for i in [i for i, place in enumerate(known) if place < 0]:
                known[i] = self.place[int(distinct[i])] = len(self.begins) - 1
                at = example[i]
                self.ids.extend(self._split(data[starts[at] : ends[at]].tobytes().decode("utf-8", "replace")))
                self.begins.append(len(self.ids))
            # The end of each text is one more word, the first of all.
            cuts = np.searchsorted(starts, offsets)
            word = np.insert(np.array(known, dtype=np.int64)[word], cuts[1:], 0)
            begins = np.array(self.begins)
            size = begins[word + 1] - begins[word]
            total = np.concatenate([[0], np.cumsum(size)])
            ids = np.array(self.ids)[np.repeat(begins[word] - total[:-1], size) + np.arange(total[-1])]
            yield ids, total[cuts + np.arange(len(cuts))], total[:-1], np.insert(hashes, cuts[1:], END_TOKEN)


def _softmax(x: np.ndarray) -> np.ndarray:
    # One shift for all rows is much faster than one each; a row far below the others would only lose precision.
    x = np.exp(x - x.max())
    x /= np.maximum(x.sum(axis=-1, keepdims=True), np.float32(1e-30))
    return x


class AttentionModel:
    """One layer of causal self-attention and one hidden layer over class and place embeddings."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.w = {
            "symbols": matrix(EDGE + 1, WIDTH) * 8,
            "places": matrix(WINDOW, WIDTH),
            "query": matrix(WIDTH, WIDTH),
            "key": matrix(WIDTH, WIDTH),
            "value": matrix(WIDTH, WIDTH),
            "inner": matrix(2 * WIDTH, HIDDEN),
            "inner_bias": np.zeros(HIDDEN, np.float32),
            "output": matrix(HIDDEN, EDGE + 1) * 0.1,
            "output_bias": np.zeros(EDGE + 1, np.float32),
        }

    def hidden(self, tokens: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
        """The hidden layer at places from ``first`` on, with what the gradient needs."""
        w = self.w
        x = w["symbols"][tokens] + w["places"]
        query, key, value = x[:, first:] @ w["query"], x @ w["key"], x @ w["value"]
        weights = _softmax(query @ key.transpose(0, 2, 1) * np.float32(WIDTH**-0.5) + _MASK[first:])
        joined = np.concatenate([x[:, first:], weights @ value], axis=2)
        return np.maximum(joined @ w["inner"] + w["inner_bias"], 0), joined, weights, query, key, value, x

    def chosen(self, tokens: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Probability of the target after each place behind the context."""
        # One small product per window: for a large one BLAS would start threads, which only compete with other tasks.
        logits = (self.hidden(tokens, CONTEXT)[0] @ self.w["output"]).reshape(-1, EDGE + 1)
        logits += self.w["output_bias"]
        logits -= logits.max()
        own = logits[np.arange(len(logits)), targets.ravel()]
        total = np.exp(logits, out=logits).sum(axis=1)
        return (np.exp(own) / np.maximum(total, np.float32(1e-30))).reshape(targets.shape)

    def gradient(self, tokens: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        inner, joined, weights, query, key, value, x = self.hidden(tokens)
        p = _softmax(inner @ w["output"] + w["output_bias"])
        np.put_along_axis(p, targets[..., None], np.take_along_axis(p, targets[..., None], 2) - 1, 2)
        p /= targets.size

        def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a.transpose(0, 2, 1) @ b).sum(axis=0)

        g = {"output": outer(inner, p), "output_bias": p.sum(axis=(0, 1))}
        d_inner = (p @ w["output"].T) * (inner > 0)
        g |= {"inner": outer(joined, d_inner), "inner_bias": d_inner.sum(axis=(0, 1))}
        d_joined = d_inner @ w["inner"].T
        d_x, d_mixed = d_joined[..., :WIDTH].copy(), d_joined[..., WIDTH:]
        d_weights = d_mixed @ value.transpose(0, 2, 1)
        d_value = weights.transpose(0, 2, 1) @ d_mixed
        d_scores = weights * (d_weights - (d_weights * weights).sum(axis=2, keepdims=True)) * WIDTH**-0.5
        d_query, d_key = d_scores @ key, d_scores.transpose(0, 2, 1) @ query
        for name, d in (("query", d_query), ("key", d_key), ("value", d_value)):
            g[name] = outer(x, d)
            d_x += d @ w[name].T
        g["places"] = d_x.sum(axis=0)
        g["symbols"] = np.zeros_like(w["symbols"])
        np.add.at(g["symbols"], tokens, d_x)
        return g

    def fit(self, batches: Iterator[tuple[np.ndarray, float]]) -> AttentionModel:
        """Adam over batches of windows, each with its learning rate."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step, (windows, rate) in enumerate(batches, 1):
            for name, g in self.gradient(windows[:, :-1], windows[:, 1:]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                ahead = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                self.w[name] -= (rate * mean[name] / (1 - 0.9**step) / ahead).astype(np.float32)
        return self


def windows_of(classes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' classes padded side by side, and where each window begins there."""
    sizes = np.diff(cuts)
    parts = -(-sizes // SCORED)
    room = CONTEXT + 1 + parts * SCORED
    begin = np.cumsum(room) - room
    padded = np.full(room.sum(), EDGE)
    padded[np.repeat(begin + CONTEXT + 1 - cuts[:-1], sizes) + np.arange(cuts[-1])] = classes
    text = np.repeat(np.arange(len(sizes)), parts)
    return padded, begin[text] + SCORED * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))


def training_windows(classes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Windows in which each class of all texts is to be predicted once; edges fill the context before every text."""
    stream = np.insert(classes, np.repeat(cuts[:-1], CONTEXT + 1), EDGE)
    n = -(-len(stream) // WINDOW)
    # A window's last class is the next one's first, which is only context there.
    padded = np.full(n * WINDOW + 1, EDGE)
    padded[: len(stream)] = stream
    return padded[WINDOW * np.arange(n)[:, None] + np.arange(WINDOW + 1)]


class LanguageModel:
    """Subwords, their classes and frequencies, the attention model over the classes, and the most frequent words.

    ``words`` holds the sorted hashes of frequent words and ``share`` their share of all words.
    """

    def __init__(self, subwords: Subwords, sample: pa.Array):
        """Classes by how often each subword occurs in a sample; ``count_members`` tells their frequencies."""
        self.subwords = subwords
        counts = np.zeros(subwords.size)
        for ids, _, _, _ in subwords.of(sample):
            counts += np.bincount(ids, minlength=subwords.size)
        self.words, self.share = np.zeros(1, dtype=np.uint64), np.zeros(1)
        counts = counts + 0.1
        by_count = np.argsort(-counts, kind="stable")
        below = np.cumsum(counts[by_count[SINGLE:]])
        self.classes = np.zeros(len(counts), dtype=np.int64)
        self.classes[by_count[:SINGLE]] = np.arange(SINGLE)
        self.classes[by_count[SINGLE:]] = SINGLE + np.minimum(below * SHARED / below[-1], SHARED - 1).astype(int)
        self.count_members(counts)
        self.follows = np.full((EDGE + 1, EDGE + 1), 1 / (EDGE + 1), dtype=np.float32)
        self.attention = AttentionModel()

    def count_members(self, counts: np.ndarray) -> None:
        """Set each subword's share of its class from how often all occur."""
        counts = counts + 0.1
        self.log_member = np.log10(counts / np.bincount(self.classes, counts)[self.classes])

    def know_words(self, known: DataFrame) -> None:
        """Take in the most frequent of all ``known`` words (word, c)."""
        total = known.agg(F.sum("c")).first()[0]
        found = known.orderBy(F.desc("c"), "word").limit(WHOLE_WORDS).toArrow()
        if total:
            words = found.column("word").to_numpy().view(np.uint64)
            order = np.argsort(words)
            self.words, self.share = words[order], found.column("c").to_numpy()[order] / total

    def classes_of(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Classes of all subwords, and where each row's begin, for runs of rows."""
        for ids, cuts, _, _ in self.subwords.of(column):
            yield self.classes[ids], cuts

    def class_probabilities(self, classes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Probability of each class after those before it in its text."""
        padded, starts = windows_of(classes, cuts)
        out = np.empty((len(starts), SCORED), dtype=np.float32)
        for at in range(0, len(starts), 64):
            part = padded[starts[at : at + 64, None] + np.arange(WINDOW + 1)]
            before, target = part[:, CONTEXT:-1], part[:, CONTEXT + 1 :]
            chosen = self.attention.chosen(part[:, :-1], target)
            out[at : at + 64] = ATTENTION_SHARE * chosen + (1 - ATTENTION_SHARE) * self.follows[before, target]
        # Each text's last window is padded behind its end.
        sizes = np.diff(cuts)
        room = -(-sizes // SCORED) * SCORED
        return out.ravel()[np.repeat(np.cumsum(room) - room - cuts[:-1], sizes) + np.arange(len(classes))]

    def log_probabilities(self, column: pa.Array) -> np.ndarray:
        """Base-10 logarithm of the probability of each text: of all its words and its end.

        A word comes from the frequent words or from its subwords; both chances add up.
        """
        out = [np.zeros(0)]
        for ids, cuts, word_cuts, hashes in self.subwords.of(column):
            logs = np.log10(self.class_probabilities(self.classes[ids], cuts)) + self.log_member[ids]
            spelt = np.power(10, np.maximum(np.add.reduceat(logs, word_cuts), -300))
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            whole = np.where(self.words[at] == hashes, self.share[at], 0)
            words = np.log10(WORD_SHARE * whole + (1 - WORD_SHARE) * spelt)
            out.append(np.add.reduceat(words, np.searchsorted(word_cuts, cuts[:-1])))
        return np.concatenate(out)


def _summed(docs: DataFrame, size: int, task: Callable[[Iterator[pa.Array]], np.ndarray]) -> np.ndarray:
    """Sum of the arrays of ``size`` numbers that ``task`` makes of each partition's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = task(batch.column(0) for batch in batches)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at], pa.float64())], names=["at", "n"])

    found = docs.select("text").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return out


def train(spark: SparkSession, docs: DataFrame, vocabulary: bytes, sample: int = 1000, steps: int = 2500) -> LanguageModel:
    """Learn from all texts of ``docs``; the attention weights start from at most ``sample`` of them."""
    chosen = F.broadcast(hashed_sample(docs.where("length(text) > 0").select("doc_id"), sample))
    texts = sorted(t or "" for t in docs.select("doc_id", "text").join(chosen, "doc_id").toArrow().column("text").to_pylist())
    model = LanguageModel(Subwords(vocabulary), pa.array(texts, pa.string()))
    if not texts:
        return model
    parts = list(model.classes_of(pa.array(texts)))
    stream = np.concatenate([np.full(WINDOW, EDGE), *(np.insert(c, cuts[:-1], EDGE) for c, cuts in parts), [EDGE]])
    random = np.random.default_rng(13)
    places = (random.integers(0, len(stream) - WINDOW, 64)[:, None] + np.arange(WINDOW + 1) for _ in range(steps))
    model.attention.fit((stream[at], 0.01 * min(1, 2 * (1 - i / steps))) for i, at in enumerate(places))
    shapes = {name: w.shape for name, w in model.attention.w.items()}
    n_ids, n_pairs, n_weights = model.subwords.size, (EDGE + 1) ** 2, sum(w.size for w in model.attention.w.values())
    started = spark.sparkContext.broadcast(model)

    def learn(columns: Iterator[pa.Array]) -> np.ndarray:
        """Subwords and class pairs of the partition's texts, weights trained on all of them, and the number of windows."""
        own, counts, pairs, seen = started.value, np.zeros(n_ids), np.zeros(n_pairs), [0]
        attention = AttentionModel()
        attention.w = {name: w.copy() for name, w in own.attention.w.items()}

        def batches() -> Iterator[tuple[np.ndarray, float]]:
            for column in columns:
                for ids, cuts, _, _ in own.subwords.of(column):
                    counts[:] += np.bincount(ids, minlength=n_ids)
                    classes = own.classes[ids]
                    before = np.insert(classes[:-1], 0, EDGE)
                    before[cuts[:-1]] = EDGE
                    pairs[:] += np.bincount(before * (EDGE + 1) + classes, minlength=n_pairs)
                    windows = training_windows(classes, cuts)
                    for at in range(0, len(windows), 64):
                        seen[0] += len(windows[at : at + 64])
                        yield windows[at : at + 64], 0.001

        attention.fit(batches())
        weights = np.concatenate([w.ravel() for w in attention.w.values()])
        return np.concatenate([seen, counts, pairs, seen[0] * weights.astype(float)])

    learnt = _summed(docs, 1 + n_ids + n_pairs + n_weights, learn)
    seen, counts, pairs, weights = np.split(learnt, np.cumsum([1, n_ids, n_pairs]))
    model.count_members(counts)
    weights = np.split(weights / seen, np.cumsum([np.prod(s) for s in shapes.values()])[:-1])
    model.attention.w = {name: w.reshape(s).astype(np.float32) for (name, s), w in zip(shapes.items(), weights)}
    pairs = pairs.reshape(EDGE + 1, EDGE + 1) + 0.1
    model.follows = (pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32)
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each text: (row_key, learn, word, n), the end of a text being a word.

    Words are lower-cased (A-Z) and hashed; ``docs`` has row_key, text and learn.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in hashing.text_slices(batch.column("text")):
                words, cuts = hashing.hashed_words(data, offsets)
                found = [np.unique(np.append(words[a:b], END_TOKEN), return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
                row = pa.array(np.repeat(np.arange(start, start + len(found)), [len(w) for w, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(row), batch.column("learn").take(row)]
                    + [pa.array(np.concatenate([w for w, _ in found]).view(np.int64)), pa.array(np.concatenate([n for _, n in found]))],
                    names=["row_key", "learn", "word", "n"],
                )

    return docs.select("row_key", "learn", "text").mapInArrow(count, "row_key long, learn boolean, word long, n long")


def word_baseline(words: DataFrame, known: DataFrame) -> DataFrame:
    """Per row_key: n_tokens, n_known, train_tokens and base_score by add-one frequencies of the ``known`` words."""
    total, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    seen = F.coalesce("c", F.lit(0))
    ends = F.sum(F.when(F.col("word") == int(END_TOKEN), F.col("n")))
    # Rows that repeat a text in full add up here; each has one end, which tells how many there are.
    return (
        words.join(known, "word", "left")
        .groupBy("row_key")
        .agg(
            (F.sum("n") / ends).cast("long").alias("n_tokens"),
            (F.sum(F.when(seen > 0, F.col("n")).otherwise(0)) / ends).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum(F.col("n") * F.log10((seen + 1) / F.lit(float(total + distinct + 1)))) / ends).alias("base_score"),
        )
    )


def probability_report(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and the model's score.

    Documents of fold 2 of 7 are held out of all learning.  A null text is scored as an empty one.  Rows without
    a doc_id are scored but not learnt from.  Both scores are base-10 logarithms of the whole text's probability, as
    words: white space between them is not predicted.  ``tokenizers`` is the folder of the public vocabulary
    file, by default the one that the environment variable ``TOKENIZER_DIR`` names; only the driver reads it.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    learn = F.coalesce(fold(F.col("doc_id"), 7) != 2, F.lit(False))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"), learn.alias("learn"))
    words = word_counts(docs)
    known = saved(spark, words.where("learn").groupBy("word").agg(F.sum("n").alias("c")))
    trained = train(spark, docs.where("learn"), vocabulary)
    trained.know_words(known)
    model = spark.sparkContext.broadcast(trained)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.log_probabilities(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), scores], names=["doc_id", "row_key", "score"]
            )

    schema = docs.select("doc_id", "row_key").schema.add("score", "double")
    scored = docs.select("doc_id", "row_key", "text").mapInArrow(score, schema)
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held_out")
    return scored.join(word_baseline(words, known), "row_key").select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
