"""Folds and bounded labelled samples for the trained classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def hashed_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` distinct rows, chosen by the hash of ``doc_id``: the same ones on every run."""
    return rows.distinct().orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(size)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, train: Column) -> DataFrame:
    """Up to ``per_class`` training texts of each label value: (doc_id, text, label).

    The sample has at most ``2 * per_class`` ids, so it is small enough to broadcast.
    """
    known = labels.where(train).select("doc_id", F.col(label).cast("int").alias("label"))
    ids = hashed_sample(known.where("label = 1"), per_class).union(hashed_sample(known.where("label = 0"), per_class))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def with_scores(docs: DataFrame, columns: list[str], name: str, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``columns`` of ``docs`` and a double column ``name`` that ``score`` derives from whole batches of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(batch.column("scored_text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names=[*columns, name])

    rows = docs.select(F.col("text").alias("scored_text"), *columns)
    schema = rows.select(*columns).schema.add(name, "double")
    return rows.mapInArrow(run, schema)
