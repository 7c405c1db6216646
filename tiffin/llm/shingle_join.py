"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Shingles are hashed into groups of equal hash ranges.  Two sets that reach the threshold differ in so
few shingles that, with one group more than that, some group is the same in both; such groups
bring possible partners together.  Among those, the number of shingles per group is a point,
and an R-tree over the points finds partners: an overlap is at most the sum of the smaller
coordinates, and a box of points has an upper bound in the same way.  Only texts with a partner within
the bound travel further, to be verified on the whole sets unless they are connected already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.linking import comparison_tasks, components, key_stars
from tiffin.llm.staging import keeping_columns, saved

LEAST_PERCENT = 70
LEAST_GROUPS = 16
SHINGLES_PER_GROUP = 4
FANOUT = 16
# Shingles of the sets that one task compares by their counts, and by their texts.
TASK_COUNTED = 4_000_000
TASK_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words gives one hash of all of them; one without words an empty set.
    """
    for _, data, offsets in hashing.text_slices(column):
        words, cuts = hashing.hashed_words(data, offsets)
        runs = hashing.combined(words, width)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= width or b == a:
                yield np.unique(runs[a : max(a, b - width + 1)])
            else:
                yield hashing.combined(words[a:b], b - a)


def set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int(hashing.mix(np.array([hashing.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


@cache
def size_classes(limit: int) -> np.ndarray:
    """First sizes of the classes, each about half as wide again as the last, up to beyond ``limit``."""
    starts = [1]
    while starts[-1] <= limit:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return np.array(starts)


@cache
def group_bounds(groups: int) -> np.ndarray:
    return np.array([(i << 64) // groups for i in range(1, groups)], dtype=np.uint64)


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one whenever their similarity reaches ``percent``.

    Sets meet in the size class of the smaller one, which fixes by how many shingles they may differ.
    A group without shingles gives no key: where a set has so many of them that the shared groups
    might all be empty, its keys for a twelfth more groups are added, until that cannot be.
    """
    n = len(shingles)
    starts = size_classes(1 << max(n, 1).bit_length())
    low, high = np.searchsorted(starts, [-(-n * percent // 100), n], side="right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.mix(shingles + np.uint64(1)))])
    keys = []
    for size_class in range(low, high + 1):
        differing = int(starts[size_class + 1] - 1) * (100 - percent) // percent
        groups = differing + 1 + differing // 12
        while differing:
            cuts = np.concatenate([[0], np.searchsorted(shingles, group_bounds(groups)), [n]])
            filled = np.flatnonzero(cuts[1:] > cuts[:-1])
            salt = np.uint64((size_class << 40) + (groups << 20)) + filled.astype(np.uint64)
            keys.append(hashing.mix(sums[cuts[filled + 1]] - sums[cuts[filled]] + hashing.mix(salt)))
            if len(filled) > differing:
                break
            groups += 1 + groups // 12
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def condensed_keys(keys: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, node, follows) rows that say which nodes have which keys, with one row per key.

    Only the first node of a key keeps it.  Each other node follows that one, stated once for all the keys
    they share, so a group of near copies leaves few rows under each of its many keys.
    """
    key = np.concatenate(list(keys.values()))
    node = np.repeat(np.array(list(keys), dtype=np.int64), [len(k) for k in keys.values()])
    order = np.argsort(key, kind="stable")
    key, node = key[order].view(np.int64), node[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    first = node[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    ties = np.unique(np.column_stack([first, node])[first != node], axis=0)
    follows = np.arange(new.sum() + len(ties)) >= new.sum()
    return np.concatenate([key[new], ties[:, 0]]), np.concatenate([node[new], ties[:, 1]]), follows


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles per group of equal hash ranges; the number of groups is a power of two near a share of them."""
    bits = max(LEAST_GROUPS, len(shingles) // SHINGLES_PER_GROUP).bit_length() - 1
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


class CountTree:
    """A packed R-tree over points of counts per group.

    Points are sorted by halving them along their widest coordinate; each node keeps, over the points below
    it, the largest count per group and the smallest set size.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = self._packed(counts, np.arange(len(counts)))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            most, least = self.levels[-1]
            first = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, first), np.minimum.reduceat(least, first)))

    def _packed(self, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if len(rows) <= FANOUT:
            return rows
        widest = np.ptp(counts[rows], axis=0).argmax()
        rows = rows[np.argsort(counts[rows, widest], kind="stable")]
        half = -(-len(rows) // (2 * FANOUT)) * FANOUT
        return np.concatenate([self._packed(counts, rows[:half]), self._packed(counts, rows[half:])])

    def partners(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Rows whose overlap with the given set may reach ``percent`` similarity."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            bound = np.minimum(most[nodes], counts).sum(axis=1, dtype=np.int64)
            nodes = nodes[bound * (100 + percent) >= percent * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def linked_pairs(counts: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Pairs that may reach the threshold by their group counts or, given the sets, that do reach it.

    There are as many as connect all that any such pairs connect.  Of two sets that may reach it, one has as many groups
    as the other or twice as many, which are then added up in twos.
    """
    sizes, widths = np.array([c.sum() for c in counts]), np.array([len(c) for c in counts])
    group = np.arange(len(counts))
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        points = np.stack([counts[r].reshape(width, -1).sum(axis=1, dtype=np.int32) for r in rows])
        tree = CountTree(points, sizes[rows])
        for i, own in enumerate(rows):
            others = rows[tree.partners(points[i], sizes[own], percent)]
            for other in others[(others < own) & (group[others] != group[own])]:
                if group[other] == group[own]:
                    continue
                if sets is not None:
                    overlap = len(np.intersect1d(sets[own], sets[other], assume_unique=True))
                    if 100 * overlap < percent * (sizes[own] + sizes[other] - overlap):
                        continue
                group[group == group[own]] = group[other]
                yield int(own), int(other)


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their word shingles.

    Returns per row of ``docs``: doc_id, row_key (hash of doc_id and text), n_shingles and component_id, the
    smallest doc_id reachable by links.  Texts without words link with nothing.  A row without
    doc_id links like any other but names no group; if no linked row has an id, component_id is null.
    Rows that repeat a doc_id are linked each by its own text.  ``percent`` is 70 or more: less similar sets need not
    have any group in common.
    """
    return _grouped(spark, docs, width, percent).drop("component")


def _grouped(spark: SparkSession, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` and ``component``, which names each group even without a doc_id; null for texts without words."""
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent is {percent}, but must be at least {LEAST_PERCENT}")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                (len(s), set_id(s), group_counts(s).astype(np.uint16).tobytes()) if len(s) else (0, None, None)
                for s in shingle_sets(batch.column("text"), width)
            ]
            sizes, nodes, counts = zip(*sets) if sets else ((), (), ())
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), *columns],
                names=["doc_id", "row_key", "n_shingles", "node", "counts"],
            )

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (b.column("text") for b in batches)
        for part in (t.slice(start, len(at) - 1) for t in texts for start, _, at in hashing.text_slices(t)):
            keys = {set_id(s): group_keys(s, percent) for s in shingle_sets(part, width) if len(s)}
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in condensed_keys(keys)], names=["key", "node", "follows"]
                )

    def compared(table: pa.Table, links_of: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "left", "right", "node")])
        group = np.column_stack([table.column(c).to_numpy() for c in ("component", "left", "right")])
        cuts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(axis=1), [True]]))
        nodes, found = table.column("node").to_numpy(), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            found += [(nodes[a + i], nodes[a + j]) for i, j in links_of(table.slice(a, b - a))]
        u, v = zip(*found) if found else ((), ())
        return pa.table([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    def within_bound(table: pa.Table) -> pa.Table:
        def links_of(part: pa.Table) -> Iterator[tuple[int, int]]:
            return linked_pairs([np.frombuffer(c, np.uint16) for c in part.column("counts").to_pylist()], percent)

        return compared(table, links_of)

    def verify(table: pa.Table) -> pa.Table:
        def links_of(part: pa.Table) -> Iterator[tuple[int, int]]:
            sets = list(shingle_sets(part.column("text"), width))
            return linked_pairs([group_counts(s) for s in sets], percent, sets)

        return compared(table, links_of)

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    schema = docs.select("doc_id", "row_key").schema.add("n_shingles", "long").add("node", "long").add("counts", "binary")
    rows = saved(spark, docs.mapInArrow(sketch, schema))
    # The keys are many and used once, so they go straight to the shuffle.
    stars = key_stars(spark, docs.select("text").mapInArrow(keys_of, "key long, node long, follows boolean"))

    # One row stands for each distinct set.  Its counts, far smaller than its text, meet those of all possible partners.
    points = rows.where("node is not null").select("node", "counts", F.col("n_shingles").alias("weight"))
    members = saved(spark, stars.join(points.dropDuplicates(["node"]), "node"))
    tasks = comparison_tasks(members, TASK_COUNTED).drop("weight")
    likely = components(spark, tasks.groupBy("task").applyInArrow(within_bound, "u long, v long"))

    # Only texts within the bound of another travel, as text, which is smaller than its shingles.
    chosen = rows.groupBy("node").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("weight"))
    tasks = comparison_tasks(saved(spark, chosen.join(likely, "node")), TASK_SHINGLES).drop("weight")
    texts = docs.select("row_key", "text").join(tasks, "row_key").drop("row_key")
    links = texts.groupBy("task").applyInArrow(verify, "u long, v long")
    groups = components(spark, links)
    by_set = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    of_set = by_set.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    smallest = of_set.groupBy("component").agg(F.min("first").alias("smallest"))
    named = of_set.join(smallest, "component").select(F.col("node").alias("of_node"), "smallest", "component")
    return rows.join(named, F.col("node") == F.col("of_node"), "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        "component",
    )


def one_per_group(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest doc_id stays.

    All columns are kept.  Rows without a doc_id come last.  Of rows that repeat both doc_id and text, one stays at most.
    """

    def thinned(docs: DataFrame) -> DataFrame:
        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
        judged = _grouped(spark, docs, width, percent).groupBy("row_key", "doc_id", "component").agg(F.count("*").alias("n"))
        judged = saved(spark, judged.withColumn("place", place))
        first = judged.where("component is not null").groupBy("component").agg(F.min("place").alias("first"))
        copies = judged.join(first, "component").where("place != first").select("row_key")
        repeated = judged.where("n > 1").select("row_key")
        keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
        single = keyed.join(copies.union(repeated), "row_key", "left_anti").select(*docs.columns)
        several = keyed.join(repeated.join(copies, "row_key", "left_anti"), "row_key", "left_semi")
        return single.union(several.groupBy("row_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))

    return keeping_columns(docs, thinned)
