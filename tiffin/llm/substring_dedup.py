"""Remove byte strings that repeat anywhere in a corpus, by prefix-free parsing.

A rolling hash places triggers: the smallest hash among the places where a string of ``length`` bytes could
hold one.  Every such string therefore contains a trigger, and equal strings have theirs at the same
offset.  Triggers cut the texts into phrases, each with the bytes that its strings reach beyond
it.  The dictionary of distinct phrases is far smaller than a repetitive corpus:

* a phrase that is the only one with its trigger holds no repeated string;
* where all phrases with a trigger are the same, all but the first occurrence repeat as a whole;
* only where different phrases share a trigger are their suffixes compared, first in runs of eight
  strings, then string by string.

Spark's shuffles bring equal phrases and equal suffixes together, in place of one sorted suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.staging import saved, small_or_shuffled

TRIGGER = 24
_PLACE_BITS = np.uint64(30)
_PLACE = np.uint64((1 << 30) - 1)

# One row per run of strings: what they have in common, their bytes, the starts of the first and last one, their
# trigger, and whether an equal run is known to come earlier.
PLACES = "group long, content long, doc_id long, row_key long, first int, last int, anchor int, repeats boolean"


def phrases(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start of each phrase, its trigger, the trigger's hash and the content's hash."""
    n, span = len(sums) - 1, length - TRIGGER + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    place = np.arange(n - TRIGGER + 1)
    grams = hashing.span_hashes(sums, place, place + TRIGGER)
    # The smallest hash in each window, the leftmost on ties: minima up to and from the borders of blocks.
    keyed = np.full(-(-len(grams) // span) * span, ~np.uint64(0))
    keyed[: len(grams)] = (grams & ~_PLACE) | place.astype(np.uint64)
    blocks = keyed.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - length + 1)
    trigger = (np.minimum(behind[starts], ahead[starts + span - 1]) & _PLACE).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[starts]
    inside = starts + length <= ends
    starts, trigger = starts[inside], trigger[inside]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    first, last, trigger = starts[first], starts[last], trigger[first]
    return first, last, trigger, grams[trigger], hashing.span_hashes(sums, first, last + length)


def _places(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows of ``PLACES`` for (row, first, last, anchor, group, content) arrays.

    Of equal contents in the batch only the earliest is left to be compared with other batches; the others are known
    to repeat and get a group of their own, so that a frequent content leaves few rows to bring together.
    """
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 6
    row, first, last, anchor, group, content = columns
    doc_id = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
    row_key = batch.column("row_key").to_numpy(zero_copy_only=False)[row]
    group, content = group.astype(np.uint64), content.astype(np.uint64)
    order = np.lexsort([first, doc_id, content])
    new = np.ones(len(row), dtype=bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))]
    repeats = np.zeros(len(row), dtype=bool)
    repeats[order] = (doc_id[order] != doc_id[earliest]) | (first[order] != first[earliest])
    alone = hashing.mix(row_key.astype(np.int64).view(np.uint64) + first.astype(np.uint64))
    group = np.where(repeats, alone, group)
    arrays = [group.view(np.int64), content.view(np.int64), doc_id, row_key]
    arrays += [c.astype(np.int32) for c in (first, last, anchor)]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, arrays), pa.array(repeats)],
        names=["group", "content", "doc_id", "row_key", "first", "last", "anchor", "repeats"],
    )


def _runs(batches: Iterator[pa.RecordBatch], length: int, step: int) -> Iterator[pa.RecordBatch]:
    """Cut the wanted phrases into runs of up to ``step`` strings, by their distance to the trigger.

    All strings of a run hold the bytes between the last one's start and the first one's end, so runs with an
    equal string agree on those.
    """
    for batch in batches:
        parts = []
        for start, data, offsets in hashing.text_slices(batch.column("text")):
            sums = hashing.prefix_sums(data)
            wanted = batch.column("wanted").slice(start, len(offsets) - 1)
            phrase = wanted.flatten()
            row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            low, high, anchor = (phrase.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
            nearest, farthest = (anchor - high) // step, (anchor - low) // step
            sizes = farthest - nearest + 1
            row, low, high, anchor = (np.repeat(x, sizes) for x in (row, low, high, anchor))
            run = np.repeat(nearest - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            end = anchor - step * run
            first, last = np.maximum(low, end - step + 1), np.minimum(high, end)
            base = offsets[row]
            common = hashing.span_hashes(sums, base + end, base + end - step + 1 + length)
            content = hashing.span_hashes(sums, base + first, base + last + length)
            parts.append((start + row, first, last, anchor, common, content))
        yield _places(batch, parts)


def _judged(rows: DataFrame) -> DataFrame:
    """Runs that repeat as a whole, and those that may still hold a repeated string: (row_key, first, last, anchor, repeats)."""
    place = F.struct("doc_id", "first")
    group = Window.partitionBy("group")
    return (
        rows.withColumn("differs", F.min("content").over(group) != F.max("content").over(group))
        .withColumn("earliest", F.min(place).over(group))
        .where(F.col("repeats") | F.col("differs") | (place > F.col("earliest")))
        .withColumn("earliest", F.min(place).over(Window.partitionBy("group", "content")))
        .withColumn("repeats", F.col("repeats") | ~F.col("differs") | (place > F.col("earliest")))
        .select("row_key", "first", "last", "anchor", "repeats")
    )


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """Byte spans covered by strings that also start earlier: (row_key, spans of first and end).

    ``docs`` has doc_id (not null), row_key and text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for start, data, offsets in hashing.text_slices(batch.column("text")):
                first, last, trigger, group, content = phrases(hashing.prefix_sums(data), offsets, length)
                row = np.searchsorted(offsets, first, side="right") - 1
                at = offsets[row]
                parts.append((start + row, first - at, last - at, trigger - at, group, content))
            yield _places(batch, parts)

    judged = saved(spark, _judged(docs.mapInArrow(parse, PLACES)))
    spans = judged.where("repeats")
    for step in (8, 1):
        open_phrases = judged.where("NOT repeats").groupBy(F.col("row_key").alias("of_row"))
        wanted = saved(spark, open_phrases.agg(F.collect_list(F.struct("first", "last", "anchor")).alias("wanted")))
        texts = docs.join(small_or_shuffled(wanted, F.size("wanted")), F.col("row_key") == F.col("of_row"))
        runs = texts.select("doc_id", "row_key", "text", "wanted").mapInArrow(
            lambda batches, step=step: _runs(batches, length, step), PLACES
        )
        judged = saved(spark, _judged(runs))
        spans = spans.union(judged.where("repeats"))
    ends = F.struct("first", (F.col("last") + length).alias("end"))
    return spans.groupBy("row_key").agg(F.collect_list(ends).alias("spans"))


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts as UTF-8 bytes without every byte that an earlier string of ``length`` bytes covers.

    Returns per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).
    A string repeats if an equal one starts in a smaller doc_id, or earlier in the same text; overlaps count.
    Null texts have no bytes.  Rows without a doc_id come before all others.  Rows that repeat both
    doc_id and text get the same result; different texts with one doc_id are ordered by their starts alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = (text or "").encode()
                kept, at, runs, removed = [], 0, 0, 0
                for span in sorted((s["first"], s["end"]) for s in spans or ()):
                    if span[0] > at or not runs:
                        kept.append(data[at : span[0]])
                        runs += 1
                        at = span[0]
                    removed += max(0, span[1] - at)
                    at = max(at, span[1])
                rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                if rows
                else [batch.column("doc_id")] + [pa.array([], k) for k in kinds],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    lowest = F.lit(-(1 << 63))
    spans = repeated_spans(spark, docs.withColumn("doc_id", F.coalesce("doc_id", lowest)), length)
    rows = docs.join(spans.withColumnRenamed("row_key", "of_row"), F.col("row_key") == F.col("of_row"), "left")
    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.select("doc_id", "text", "spans").mapInArrow(cut, schema.add("kept", "binary"))


def removal_report(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    return without_repeats(spark, docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
