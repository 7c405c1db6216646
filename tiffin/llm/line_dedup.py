"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised to lower-cased words.  Each distinct line gets a SimHash of its word pairs with 192 bits, cut into six
blocks, and lines with an equal block are candidates.  So are lines that share one of their rarest runs of three words (of
two in short lines): each states so many runs that the allowed edits can't break them all, so one is left in both
lines, and no similar line is missed.  The edit similarity of candidates in words is then verified, and of each connected group only
the first occurrence in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import hashing
from tiffin.llm.linking import comparison_tasks, components
from tiffin.llm.staging import keeping_columns, saved, small_or_shuffled

TASK_WORDS = 1_000_000
TASK_LINES = 5_000

# Texts are worked on in slices of about so many bytes, which fit a processor's cache.
SLICE_BYTES = 1 << 18
# Keys that are compared in one group, about, and those that are dealt to groups at once.
GROUP_KEYS = 1_000_000
DEALT_KEYS = 500_000

# Words are counted in so many counters.
COUNTERS = 1 << 17
_COUNTER_SHIFT = np.uint64(64 - 17)
_KEY_BITS, _LEVEL_BITS = 44, 9

# A key, the size of its line and the line's short id share 64 bits when they travel.
_SIZE_BITS, _ID_BITS = 6, 32
_SENT_KEY_BITS = 64 - _SIZE_BITS - _ID_BITS
# Sizes are told in steps of an eighth.
_SIZE_STEP = np.log(1.125)
_SEEDS = [np.uint64(s) for s in (0, 0x5851F42D4C957F2D, 0x14057B7EF767814F)]

# Bytes of words: ASCII letters and digits and everything outside ASCII.
_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = True
_WORD[97:123] = True
_WORD[128:] = True
# Bytes 128 to 191 continue a character.
_LETTER = _WORD.copy()
_LETTER[128:192] = False


# First two bytes of characters in scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    _UNSPACED[_first : _last + 1] = True


def split_unspaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same words, but each character of a script without spaces is a word of its own."""
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[_UNSPACED[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    if not len(lead):
        return starts, ends
    edges = np.unique(np.concatenate([lead, lead + 3 + (data[lead] >= 0xF0)]))
    word = np.searchsorted(starts, edges, side="right") - 1
    edges = edges[(edges > starts[word]) & (edges < ends[word])]
    return np.sort(np.concatenate([starts, edges])), np.sort(np.concatenate([ends, edges]))


def lines_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts, where each line's words begin, the text each line belongs to and its letters."""
    data = hashing.LOWER[data]
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    begins = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort([begins, row])
    starts, ends = split_unspaced(data, *hashing.word_spans(_WORD[data], offsets))
    words = hashing.span_hashes(hashing.prefix_sums(data), starts, ends)
    cuts = np.append(np.searchsorted(starts, begins[order]), len(words))
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_LETTER[data], out=letters[1:])
    return words, cuts, row[order], np.diff(letters[np.append(begins[order], len(data))])


# Eight counters of 8 bits side by side, one for the same bit of each byte.
_LANES = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255


def sim_hash_blocks(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Six 32-bit blocks for each run of features between two cuts (none of them empty).

    A bit is set if more than half of the features' hashes have it.  Eight bits are counted at a time; runs too long
    for a counter are counted in parts.
    """
    sizes = np.diff(cuts)
    parts = -(-sizes // _LANE_LIMIT)
    first = np.concatenate([[0], np.cumsum(parts)[:-1]])
    begins = np.repeat(cuts[:-1], parts) + (np.arange(parts.sum()) - np.repeat(first, parts)) * _LANE_LIMIT
    out = np.zeros((len(sizes), 24), dtype=np.uint8)
    for n, seed in enumerate(_SEEDS):
        hashes = hashing.mix(features + seed)
        for bit in range(8):
            counts = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begins).view(np.uint8).reshape(-1, 8)
            ones = np.add.reduceat(counts.astype(np.int64), first, axis=0) if len(parts) < len(begins) else counts.astype(np.int64)
            out[:, 8 * n : 8 * n + 8] |= (2 * ones > sizes[:, None]).astype(np.uint8) << np.uint8(bit)
    return out.view(np.uint32).astype(np.int64)


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert, delete or replace to turn one line into the other.

    Each bit of the numbers below stands for a word of ``a``: whether the distance grows or shrinks from one word to the next
    (Myers' algorithm), so a whole column of the distance table takes a few operations.
    """
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[:shorter] != b[:shorter])
    head = differs[0] if len(differs) else shorter
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[len(a) - shorter :][::-1] != b[len(b) - shorter :][::-1])
    tail = differs[0] if len(differs) else shorter
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not len(a) or not len(b):
        return len(a) + len(b)
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, len(a) - 1, len(a)
    grows, shrinks = every, 0
    for word in b.tolist():
        same = places.get(word, 0)
        level = (((same & grows) + grows) ^ grows) | same
        up, down = shrinks | every & ~(level | grows), grows & level
        distance += (up >> last & 1) - (down >> last & 1)
        up, down, same = up << 1 | 1, down << 1, same | shrinks
        grows, shrinks = (down | ~(same | up)) & every, up & same & every
    return distance


def similar_pairs(lines: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs with an edit similarity of at least ``percent``, enough of them to connect all that such pairs connect.

    Words are counted in groups by their hash, at least two groups for each word of an average line; lines share at most
    the sum of the smaller counts, so most pairs are ruled out without comparing words.
    """
    sizes = np.array([len(x) for x in lines])
    groups = max(32, 1 << int(2 * sizes.mean()).bit_length())
    counts = np.stack([np.bincount(x & (groups - 1), minlength=groups).astype(np.int32) for x in lines])
    group = np.arange(len(lines))
    for i, own in enumerate(lines):
        longest = np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * longest))
        near = near[100 * np.minimum(counts[near], counts[i]).sum(axis=1) >= percent * longest[near]]
        for j in near:
            if group[j] != group[i] and 100 * edit_distance(own, lines[j]) <= (100 - percent) * longest[j]:
                group[group == group[i]] = group[j]
                yield i, int(j)


def edits_to_break(marked: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """The fewest edits that break all marked runs of each line, whose runs begin at ``begins`` (the last entry ends them).

    An edit breaks at most ``width`` neighbouring runs, so one is needed at the first marked run, one at the next
    that it leaves whole, and so on.
    """
    following = np.append(np.flatnonzero(marked), len(marked))
    before = np.concatenate([[0], np.cumsum(marked), np.full(width, len(following) - 1)])
    line, at = np.arange(len(begins) - 1), following[before[begins[:-1]]]
    edits = np.zeros(len(line), dtype=np.int64)
    while True:
        left = at < begins[line + 1]
        line = line[left]
        if not len(line):
            return edits
        edits[line] += 1
        at = following[before[at[left] + width]]


def run_widths(percent: int) -> list[tuple[int, int, float]]:
    """Words in the runs that similar lines must share, and from which to which size lines state such runs.

    Few unrelated lines share a run of three words, but in short lines the allowed edits can break all of them; such lines
    and those of similar size state shorter runs.  At 75 percent or less only single words are certain to be left.
    """
    if percent <= 75:
        return [(1, 1, np.inf)]
    # Longer lines than these have runs enough.
    sizes = np.arange(1, 3 + 5 * percent // (4 * percent - 300))
    short = int(sizes[-(-(sizes - 2) // 3) <= (100 - percent) * sizes // percent].max())
    return [(2, 2, 100 * short // percent), (3, short + 1, np.inf)]


def word_levels(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Level from 0 to 127 of how often the words of each counter occur in all of ``docs``, and the number of all words.

    Levels only order the runs, so that lines meet at rare ones; any levels lead to the same result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in hashing.text_slices(batch.column("text"), SLICE_BYTES):
                data = hashing.LOWER[data]
                starts, ends = split_unspaced(data, *hashing.word_spans(_WORD[data], offsets))
                words = hashing.span_hashes(hashing.prefix_sums(data), starts, ends)
                tally += np.bincount((words >> _COUNTER_SHIFT).astype(np.int64), minlength=COUNTERS)
        held = np.flatnonzero(tally)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(tally[held])], names=["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = found.column("n").to_numpy()
    levels = np.zeros(COUNTERS, dtype=np.uint8)
    levels[found.column("counter").to_numpy()] = np.minimum(4 * np.log2(counts) + 1, 127)
    return levels, int(counts.sum())


def rare_runs(words: np.ndarray, cuts: np.ndarray, percent: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two lines with an edit similarity of at least ``percent`` share one, and the line of each key.

    All lines take their first runs in the same order, as many as the allowed edits can't break together.  So one of them is
    left in the other line, and the first run that both have is among those of both.
    """
    keys, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # A line's number and its run's place in the order share 64 bits, so that one sort does for all lines of a part.
    for first in range(0, len(cuts) - 1, 1 << (64 - _KEY_BITS)):
        part = cuts[first : first + (1 << (64 - _KEY_BITS)) + 1]
        sizes = np.diff(part)
        for width, fewest, most in run_widths(percent):
            stating = (sizes >= fewest) & (sizes <= most)
            if stating.any():
                own = words[part[0] : part[-1]][np.repeat(stating, sizes)]
                found, line = _first_runs(own, sizes[stating], percent, width, levels)
                keys.append(found)
                lines.append(first + np.flatnonzero(stating)[line])
    return np.concatenate(keys), np.concatenate(lines)


def _first_runs(
    words: np.ndarray, sizes: np.ndarray, percent: int, width: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first runs of ``width`` words of each line, and their lines; no line has fewer words."""
    mask = np.uint64((1 << _KEY_BITS) - 1)
    line = np.repeat(np.arange(len(sizes)), sizes)
    runs = hashing.combined(words, width)
    # Words that are rare by themselves make rare runs.
    level = levels[words >> _COUNTER_SHIFT].astype(np.uint64)
    rank = sum((level[i : i + len(runs)] for i in range(1, width)), level[: len(runs)])
    whole = line[: len(runs)] == line[width - 1 :]
    runs, line, rank = runs[whole], line[: len(runs)][whole], rank[whole] << np.uint64(_KEY_BITS - _LEVEL_BITS)
    placed = line.astype(np.uint64) << np.uint64(_KEY_BITS) | rank | (runs & (mask >> np.uint64(_LEVEL_BITS)))
    order = np.argsort(placed)
    placed = placed[order]
    # A run that repeats in its line counts once.
    once = np.concatenate([[True], placed[1:] != placed[:-1]])
    order, placed = order[once], placed[once]
    sorted_line = line[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_line, np.arange(len(sizes)))[sorted_line]
    place_at = np.full(len(line), len(line))
    place_at[order] = place
    begins = np.concatenate([[0], np.cumsum(sizes - width + 1)])
    edits = (100 - percent) * sizes // percent
    # One run more than the edits is needed at least, and ``width`` times as many do in any case.
    low, taken = edits + 1, np.minimum(width * edits, sizes - width) + 1
    low = np.minimum(low, taken)
    while (low < taken).any():
        middle = (low + taken) // 2
        enough = edits_to_break(place_at < np.repeat(middle, np.diff(begins)), begins, width) > edits
        low, taken = np.where(enough, low, np.minimum(middle + 1, taken)), np.where(enough, middle, taken)
    chosen = place < taken[sorted_line]
    return placed[chosen] & mask, sorted_line[chosen]


def packed_keys(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray, group_bits: int) -> pa.RecordBatch:
    """Keys with their lines' sizes and ids, dealt to 2**group_bits groups by key: (part, entries).

    ``entries`` holds 64 bits for each key: a part of its hash, the line's size in steps, and the low bits of its id.
    """
    keys = hashing.mix(keys.view(np.uint64)) >> np.uint64(64 - group_bits - _SENT_KEY_BITS)
    part = (keys >> np.uint64(_SENT_KEY_BITS)).astype(np.uint16)
    steps = np.minimum(np.log(sizes) / _SIZE_STEP, (1 << _SIZE_BITS) - 1).astype(np.uint64)
    entries = keys << np.uint64(_SIZE_BITS + _ID_BITS) | steps << np.uint64(_ID_BITS) | ids.view(np.uint64) & np.uint64((1 << _ID_BITS) - 1)
    order = np.argsort(part, kind="stable")
    held, begins = np.unique(part[order], return_index=True)
    cuts = (8 * np.append(begins, len(order))).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(cuts), pa.py_buffer(entries[order])])
    return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), lists], names=["part", "entries"])


def meetings(entries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Short ids (u, v) of lines that share a key, each with the first of them.

    The lines of one key are ordered by size and fall apart where the next is too long to be similar to the one before.  A
    key that only one line holds brings nobody together.  The last step of sizes stands for all larger ones too.
    """
    entries = np.sort(entries)
    apart = int(np.log(100 / percent) / _SIZE_STEP) + 1
    begins = np.ones(len(entries), dtype=bool)
    begins[1:] = np.diff(entries >> np.uint64(_ID_BITS)) > apart
    begins[1:] |= np.diff(entries >> np.uint64(_SIZE_BITS + _ID_BITS)) > 0
    short = (entries & np.uint64((1 << _ID_BITS) - 1)).view(np.int64)
    first = short[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    met = np.unique((short << _ID_BITS | first).view(np.uint64)[short != first])
    return (met >> np.uint64(_ID_BITS)).view(np.int64), (met & np.uint64((1 << _ID_BITS) - 1)).view(np.int64)


def count_widths(sizes: np.ndarray) -> np.ndarray:
    """In how many groups the words of lines of these sizes are counted: in too few, all long lines look alike."""
    return np.array([32, 128, 1024])[np.searchsorted([48, 400], sizes)]


def likely_pairs(
    group: np.ndarray, sizes: np.ndarray, counts: np.ndarray, cuts: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group (groups lie together) that may be similar by their word counts, which begin at ``cuts``.

    There are as many as connect all that any such pairs connect.  A count of 255 stands for any larger one too.
    """
    label = np.arange(len(group))
    widths = np.diff(cuts)
    open_ended = np.maximum.reduceat(counts, cuts[:-1]) == 255
    # All lines in 32 groups, and those with more groups once more in full.
    place, tables = np.zeros(len(group), dtype=np.int64), {}
    folded = np.zeros((len(group), 32), dtype=np.int32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        place[rows] = np.arange(len(rows))
        tables[width] = counts[cuts[rows, None] + np.arange(width)]
        folded[rows] = tables[width].reshape(len(rows), -1, 32).sum(axis=1)
    left = label
    for step in range(1, len(group)):
        left = left[left < len(group) - step]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return
        a = left[label[left] != label[left + step]]
        b = a + step
        longest = percent * np.maximum(sizes[a], sizes[b])
        near = 100 * np.minimum(sizes[a], sizes[b]) >= longest
        a, b, longest = a[near], b[near], longest[near]
        near = (100 * np.minimum(folded[a], folded[b]).sum(axis=1) >= longest) | open_ended[a] | open_ended[b]
        for width, table in tables.items():
            if width > 32:
                both = np.flatnonzero(near & (widths[a] == width) & (widths[b] == width) & ~open_ended[a] & ~open_ended[b])
                shared = np.minimum(table[place[a[both]]], table[place[b[both]]]).sum(axis=1, dtype=np.int64)
                near[both] = 100 * shared >= longest[both]
        a, b = a[near], b[near]
        if len(a):
            yield a, b
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label[label] != label).any():
                label = label[label]


def repeated_lines(
    spark: SparkSession, docs: DataFrame, min_words: int = 5, percent: int = 80, min_letters: int = 10
) -> DataFrame:
    """Lines to remove, per document: (row_key, repeated), a row_key being the hash of doc_id and text.

    ``repeated`` lists line numbers from 0.  Lines of fewer than ``min_words`` words and fewer than ``min_letters``
    letters and digits are never listed.  The first occurrence, by doc_id and then line number, stays; rows without a
    doc_id come last.
    """

    def long_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words of the long lines side by side, where each begins, its id, its text and its number there."""
        words, cuts, row, letters = lines_of(data, offsets)
        number = np.arange(len(row)) - np.searchsorted(row, row)
        long = (np.diff(cuts) >= min_words) | (letters >= min_letters)
        own = words[np.repeat(long, np.diff(cuts))]
        ends = np.concatenate([[0], np.cumsum(np.diff(cuts)[long])])
        up, down = hashing.powers(len(own) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[: len(own)])])
        ids = hashing.mix((sums[ends[1:]] - sums[ends[:-1]]) * down[ends[:-1]]).view(np.int64)
        return own, ends, ids, row[long], number[long]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_slices(batch.column("text"), SLICE_BYTES):
                words, ends, ids, row, number = long_lines(data, offsets)
                sizes = np.diff(ends)
                widths = count_widths(sizes)
                cuts = np.concatenate([[0], np.cumsum(widths)])
                cells = np.repeat(cuts[:-1], sizes) + (words.view(np.int64) & np.repeat(widths - 1, sizes))
                counts = np.minimum(np.bincount(cells, minlength=cuts[-1]), 255).astype(np.uint8)
                buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(counts)]
                docs_at = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(docs_at), batch.column("row_key").take(docs_at)]
                    + [pa.array(number, pa.int32()), pa.array(ids), pa.array(sizes)]
                    + [pa.Array.from_buffers(pa.binary(), len(ids), buffers)],
                    names=["doc_id", "row_key", "line", "node", "size", "counts"],
                )

    counted, n_words = word_levels(docs)
    levels = spark.sparkContext.broadcast(counted)
    # A line has about half as many keys as words.
    group_bits = min(max(3, (n_words // (2 * GROUP_KEYS)).bit_length()), 16)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for _, data, offsets in hashing.text_slices(batch.column("text"), SLICE_BYTES):
                words, ends, ids, _, _ = long_lines(data, offsets)
                # A line that repeats within the slice states its keys once; one too short for any edit only has exact repeats.
                once = np.zeros(len(ids), dtype=bool)
                once[np.unique(ids, return_index=True)[1]] = True
                once &= (np.diff(ends) > 1) & ((100 - percent) * np.diff(ends) >= percent)
                if not once.any():
                    continue
                words, ids = words[np.repeat(once, np.diff(ends))], ids[once]
                ends = np.concatenate([[0], np.cumsum(np.diff(ends)[once])])
                # Word pairs: single words are shared by too many unrelated lines.
                pairs = np.delete(hashing.combined(words, 2), ends[1:-1] - 1)
                blocks = sim_hash_blocks(pairs, ends - np.arange(len(ends))) * 8 + np.arange(6)
                runs, line = rare_runs(words, ends, percent, levels.value)
                # Runs take negative keys, blocks the others.
                keys = np.concatenate([blocks.ravel(), ~runs.view(np.int64)])
                line = np.concatenate([np.repeat(np.arange(len(ids)), 6), line])
                waiting.append((keys, np.diff(ends)[line], ids[line]))
                if sum(len(x) for x, _, _ in waiting) > DEALT_KEYS:
                    yield packed_keys(*map(np.concatenate, zip(*waiting)), group_bits)
                    waiting = []
        if waiting:
            yield packed_keys(*map(np.concatenate, zip(*waiting)), group_bits)

    def meet(table: pa.Table) -> pa.Table:
        u, v = meetings(np.frombuffer(b"".join(table.column("entries").to_pylist()), np.uint64), percent)
        return pa.table([pa.array(u), pa.array(v)], names=["u", "v"])

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "line")
    schema = "doc_id long, row_key long, line int, node long, size long, counts binary"
    found = docs.mapInArrow(find, schema).select("node", F.struct(place.alias("place"), "size", "counts").alias("own"))
    distinct = saved(spark, found.groupBy("node").agg(F.min("own").alias("own")).select("node", "own.*"))

    # Lines meet around the first line of each key.  Their counts are compared there, and only likely partners send words.
    # Ids are cut short on the way: lines that share a short id are all compared.
    keys = docs.select("text").mapInArrow(keys_of, "part int, entries binary")
    edges = saved(spark, keys.groupBy("part").applyInArrow(meet, "u long, v long").distinct())
    around = edges.select(F.col("v").alias("component"), F.col("u").alias("node")).union(edges.select("v", "v").distinct())

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "left", "right", "node")])
        group = np.column_stack([table.column(c).to_numpy() for c in ("component", "left", "right")])
        group = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]).any(axis=1)]))
        counts = table.column("counts").to_pylist()
        cuts = np.concatenate([[0], np.cumsum([len(x) for x in counts])])
        counts = np.frombuffer(b"".join(counts), np.uint8)
        nodes = table.column("node").to_numpy()
        pairs = list(likely_pairs(group, table.column("size").to_numpy(), counts, cuts, percent))
        u, v = (np.concatenate([nodes[:0], *(nodes[p[side]] for p in pairs)]) for side in (0, 1))
        return pa.table([pa.array(u), pa.array(v)], names=["u", "v"])

    dealt = comparison_tasks(around.withColumn("weight", F.lit(1)), TASK_LINES).drop("weight")
    short = F.col("node").bitwiseAND((1 << _ID_BITS) - 1).alias("short")
    dealt = dealt.withColumnRenamed("node", "short").join(distinct.select(short, "node", "size", "counts"), "short")
    candidates = components(spark, dealt.groupBy("task").applyInArrow(compare, "u long, v long").where("u != v"))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_slices(batch.column("text"), SLICE_BYTES):
                words, cuts, row, _ = lines_of(data, offsets)
                begin = np.searchsorted(row, np.arange(len(offsets)))
                wanted = batch.column("wanted").slice(first, len(offsets) - 1).to_pylist()
                found = [(w, cuts[begin[i] + w["line"]], cuts[begin[i] + w["line"] + 1]) for i, x in enumerate(wanted) for w in x]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w[c] for w, _, _ in found], pa.int64()) for c in ("component", "node")]
                    + [pa.array([b - a for _, a, b in found], pa.int64())]
                    + [pa.array([words[a:b].view(np.int64) for _, a, b in found], pa.list_(pa.int64()))],
                    names=["component", "node", "weight", "words"],
                )

    wanted = saved(
        spark,
        distinct.join(candidates, "node")
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("component", "node", "place.line")).alias("wanted")),
    )
    members = saved(
        spark,
        docs.select("row_key", "text")
        .join(small_or_shuffled(wanted, 3 * F.size("wanted")), "row_key")
        .select("text", "wanted")
        .mapInArrow(words_of, "component long, node long, weight long, words array<long>"),
    )

    def verify(table: pa.Table) -> pa.Table:
        found = []
        table = table.sort_by([(c, "ascending") for c in ("component", "left", "right", "node")])
        group = np.column_stack([table.column(c).to_numpy() for c in ("component", "left", "right")])
        cuts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(axis=1), [True]]))
        nodes, lists = table.column("node").to_numpy(), table.column("words").combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = [values[offsets[i] : offsets[i + 1]] for i in range(a, b)]
            found += [(nodes[a + i], nodes[a + j]) for i, j in similar_pairs(own, percent)]
        u, v = zip(*found) if found else ((), ())
        return pa.table([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    links = comparison_tasks(members, TASK_WORDS).groupBy("task").applyInArrow(verify, "u long, v long")
    groups = components(spark, links.where("u != v"))
    named = distinct.join(groups, "node", "left").select(
        "node", "place", F.coalesce("component", "node").alias("component")
    )
    first = named.groupBy("component").agg(F.min("place").alias("first"))
    kept = named.join(first, "component").select("node", "first")
    return (
        found.select("node", "own.place")
        .join(kept, "node")
        .where("place != first")
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_set("place.line").alias("repeated"))
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, min_words: int = 5, percent: int = 80, min_letters: int = 10
) -> DataFrame:
    """The rows of ``docs`` with repeated lines cut out of their texts, and ``n_lines_removed``.

    Lines end at line feeds.  A line of at least ``min_words`` words or ``min_letters`` letters and digits goes if it, or
    a line with an edit similarity of at least ``percent``, occurs earlier in the corpus.  In scripts without spaces each
    character counts as a word.  Null texts stay null; a text that only repeats
    others becomes empty.  ``n_chars`` is updated where the table has it; all other columns stay.
    """

    def cut(docs: DataFrame) -> DataFrame:
        repeated = saved(spark, repeated_lines(spark, docs, min_words, percent, min_letters).withColumnRenamed("row_key", "of_row"))
        kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeated", i))
        out = (
            docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
            .join(small_or_shuffled(repeated, F.size("repeated")), F.col("row_key") == F.col("of_row"), "left")
            .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines_removed", F.coalesce(F.size("repeated"), F.lit(0)))
        )
        if "n_chars" in docs.columns:
            out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        return out.select(*docs.columns, "n_lines_removed")

    return keeping_columns(docs, cut)
