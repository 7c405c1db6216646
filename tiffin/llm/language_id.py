"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text recognises every string that occurs
in it.  A text is parsed greedily into the longest phrases the automaton knows; the language
whose text explains it with the fewest phrases, relative to what it needs for other text of
its own, wins.

Texts are read as half bytes of their UTF-8 form, so every letter of every script stays itself and an
automaton needs just 16 columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.samples import fold

UNKNOWN = "und"
PADDING = 16
# Long texts are parsed in pieces of so many half bytes, side by side; each piece begins a new phrase.
PIECE = 1024

_letters: np.ndarray | None = None


def is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters[points]


def half_bytes(text: str) -> np.ndarray:
    """The lower-cased text in half bytes of UTF-8, each run of characters other than letters as one space.

    Nothing is left of a text without letters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = is_letter(points)
    if not letter.any():
        return np.zeros(0, dtype=np.uint8)
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = letter[1:] | letter[:-1]
    plain = np.where(letter, points, np.uint32(32))[keep].tobytes().decode("utf-32-le")
    data = np.frombuffer(plain.encode(), dtype=np.uint8)
    return np.column_stack([data >> 4, data & 15]).ravel()


def suffix_automaton(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transition table of the automaton that accepts the substrings of ``symbols``; -1 where none is.

    Row 0 is the start.  The table has at most twice as many rows as the text has symbols.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            target = step[at][c]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                clone = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(c) == target:
                    step[at][c] = clone
                    at = link[at]
                link[target] = link[new] = clone
        last = new
    table = np.full((len(step), n_symbols), -1, dtype=np.int32)
    for row, known in enumerate(step):
        table[row, list(known)] = list(known.values())
    return table


def parser_table(symbols: np.ndarray) -> np.ndarray:
    """The automaton as one flat table for parsing.

    An entry is the offset of the next row; where a phrase ends it is the complement of the offset
    after the symbol that begins the next phrase.  The last symbol is padding and changes nothing.
    """
    width = PADDING + 1
    table = suffix_automaton(symbols, width)
    restart = ~(np.maximum(table[0], 0) * width)
    table = np.where(table >= 0, table * width, restart).astype(np.int32)
    table[:, PADDING] = np.arange(len(table)) * width
    return table.ravel()


def phrase_counts(table: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Phrases that each piece (column) needs, the last one included; all pieces are parsed side by side."""
    state = np.zeros(pieces.shape[1], dtype=np.int32)
    ended = np.zeros(pieces.shape[1], dtype=np.int32)
    for symbols in pieces:
        state = table[state + symbols]
        over = state >> 31
        ended -= over
        state ^= over
    return ended + (state > 0)


@dataclass
class LanguageModel:
    """Per language a parser table and the phrases per half byte that its own text needs."""

    languages: list[str]
    tables: list[np.ndarray]
    own_rate: np.ndarray

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per text and language."""
        counts = np.array([-(-len(t) // PIECE) for t in texts])
        pieces = np.full((int(counts.sum()), PIECE), PADDING, dtype=np.uint8)
        at = 0
        for text, n in zip(texts, counts):
            pieces[at : at + n].ravel()[: len(text)] = text
            at += n
        pieces = np.ascontiguousarray(pieces.T)
        row = np.repeat(np.arange(len(texts)), counts)
        return np.column_stack(
            [np.bincount(row, phrase_counts(t, pieces), minlength=len(texts)) for t in self.tables]
        )

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        symbols = [half_bytes(t or "") for t in texts]
        known = np.array([len(s) > 0 for s in symbols], dtype=bool)
        if not self.languages or not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = self.phrases(symbols) / self.own_rate
        best = cost.argmin(axis=1)
        odds = np.exp(-np.clip((cost - cost.min(axis=1, keepdims=True)) * self.own_rate.mean() * 4, 0, 50))
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, 1 / odds.sum(axis=1), 0.0)


def learnt_text(texts: list[np.ndarray], size: int) -> np.ndarray:
    """Whole texts, in order, as long as they fit into ``size`` half bytes; if none does, the first one's beginning."""
    parts, left = [], size
    for text in texts:
        if len(text) <= left:
            parts.append(text)
            left -= len(text)
    return np.concatenate(parts) if parts else texts[0][:size]


def train(docs: DataFrame, per_language: int = 40, size: int = 120_000) -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language, none of them from fold 0 of 5.

    Texts are taken by the hash of their id, equal ones by their text; a fifth of them is set aside to measure how many
    phrases the language's own text needs, and of the others as many are learnt as fit into ``size`` half bytes.  The bounds
    are per language, so a frequent language weighs no more than a rare one, and every language
    adds at most 136 bytes a half byte (16 MB) to the model that all tasks read.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        docs.where((fold(F.col("doc_id"), 5) != 0) & F.col("lang").isNotNull() & (F.length("text") > 0))
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language)
    )
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "place", "text")
    frame = rows.toPandas().sort_values(["lang", "place", "text"])
    frame["symbols"] = [half_bytes(t) for t in frame["text"]]
    model, rates = LanguageModel([], [], np.ones(0)), []
    for language, own in frame[frame["symbols"].map(len) > 0].groupby("lang", sort=True):
        texts = list(own["symbols"])
        aside, learnt = (texts[::5], [t for i, t in enumerate(texts) if i % 5]) if len(texts) > 4 else (texts, texts)
        model.languages.append(str(language))
        model.tables.append(parser_table(learnt_text(learnt, size)))
        single = LanguageModel([str(language)], model.tables[-1:], np.ones(1))
        rates.append(single.phrases(aside).sum() / sum(map(len, aside)))
    model.own_rate = np.array(rates)
    return model


def language_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out (never learnt from), lang_pred and score (0 to 1).

    ``lang_pred`` is one of the languages learnt from, or ``und`` with score 0 for null texts and
    texts without a letter, and for every text if no labelled text exists.  Between languages that need equally many phrases
    the first by name wins.  Repeated rows are judged alike, each in a row of its own.
    """
    model = spark.sparkContext.broadcast(train(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, offsets in hashing.text_slices(batch.column("text")):
                part = batch.slice(start, len(offsets) - 1)
                names, scores = model.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    rows = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )
