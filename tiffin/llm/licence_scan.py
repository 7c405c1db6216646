"""Find licence wording with a generalised suffix automaton of licence texts.

The automaton holds every run of words that occurs in a known notice or phrase.  A text is
streamed through it word by word; at each word it tells the longest run ending there that
some notice contains, and where in the notices that run stands.  Long runs that follow one another
in the same notice are chained into the span of the notice that the text covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tokens
from tiffin.llm.licence_texts import NOTICES, PHRASES

FINDINGS = (
    "n_words long, phrases array<struct<label: string, first_word: long>>, "
    "notices array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
)
PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())])


@dataclass
class Automaton:
    """Accepts the runs of words of all texts added to it; state 0 is the start."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    # (text, index of its last word) wherever a state's runs end; filled by ``locate``.
    ends: list[list[tuple[int, int]]] = field(default_factory=list)

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _exact(self, before: int, word: int) -> int:
        """The state that ``word`` leads to, split off if it also holds longer runs."""
        target = self.step[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        split = self._state(dict(self.step[target]), self.link[target], self.length[before] + 1)
        self.link[target] = split
        while before >= 0 and self.step[before].get(word) == target:
            self.step[before][word] = split
            before = self.link[before]
        return split

    def add(self, text: list[int]) -> None:
        last = 0
        for word in text:
            if word in self.step[last]:
                last = self._exact(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in self.step[last]:
                self.step[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._exact(last, word)
            last = new

    def locate(self, texts: list[list[int]]) -> None:
        """Record where in the texts each state's runs end."""
        self.ends = [[] for _ in self.step]
        for number, text in enumerate(texts):
            state = 0
            for i, word in enumerate(text):
                state = self.step[state][word]
                self.ends[state].append((number, i))
        for state in sorted(range(1, len(self.step)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]].extend(self.ends[state])
        self.ends[0] = []

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """(state, length) of the longest known run ending at each word."""
        state = length = 0
        step, link, longest = self.step, self.link, self.length
        for word in words:
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                length = longest[state]
                following = step[state].get(word)
            if following is None:
                length = 0
            else:
                state, length = following, length + 1
            yield state, length


@dataclass
class Scanner:
    """The automaton of all phrases and notices, and how their matches are put together.

    A notice counts once runs of at least ``min_run`` of its words, at most ``max_gap`` words apart and in the
    notice's order, cover the share ``coverage`` of it.
    """

    phrases: dict[str, str]
    notices: list[tuple[str, str]]
    min_run: int = 4
    max_gap: int = 12
    coverage: float = 0.75

    def __post_init__(self):
        hashes = [tokens.hashed(t) for t in [*self.phrases, *(t for _, t in self.notices)]]
        self.vocabulary = np.unique(np.concatenate(hashes))
        texts = [np.searchsorted(self.vocabulary, h).tolist() for h in hashes]
        self.labels = [*self.phrases.values(), *(label for label, _ in self.notices)]
        self.sizes = [len(t) for t in texts]
        self.automaton = Automaton()
        for text in texts:
            self.automaton.add(text)
        self.automaton.locate(texts)
        self.shortest = min(self.min_run, *self.sizes)
        # The phrases that end wherever a state's runs end.
        whole = {}
        for number in range(len(self.phrases)):
            state = 0
            for word in texts[number]:
                state = self.automaton.step[state][word]
            whole.setdefault(state, []).append(number)
        self.ending: list[list[int]] = [[] for _ in self.automaton.step]
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = whole.get(state, []) + self.ending[self.automaton.link[state]]

    def known_runs(self, hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Runs of licence words long enough to match something: (first word, word numbers)."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.vocabulary[at] == hashes, [False]]).astype(np.int8)))
        for first, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if stop - first >= self.shortest:
                yield first, at[first:stop].tolist()

    def scan(self, hashes: np.ndarray) -> tuple[list[tuple], list[tuple]]:
        """Phrases (label, first word) and covered notices (label, first word, last word, coverage) of one text."""
        places, runs = [], {}
        for first, words in self.known_runs(hashes):
            found = list(self.automaton.statistics(words))
            for i, (state, length) in enumerate(found):
                for number in self.ending[state]:
                    if self.sizes[number] <= length:
                        places.append((self.labels[number], first + i + 1 - self.sizes[number]))
                ended = i + 1 == len(found) or found[i + 1][1] <= length
                if ended and length >= self.min_run:
                    for number, end in self.automaton.ends[state]:
                        if number >= len(self.phrases):
                            runs.setdefault(number, []).append((first + i, end, length))
        spans = [span for number, own in runs.items() for span in self.chained(number, own)]
        return places, sorted(spans, key=lambda s: (s[1], s[2], s[0]))

    def chained(self, number: int, runs: list[tuple[int, int, int]]) -> list[tuple]:
        """Spans of one notice from its matched runs (last word in the text, last word in the notice, length)."""
        chains = []  # [first word, last word, end in the notice, words covered, whether it goes on]
        recent = 0
        for last, end, length in runs:
            first = last + 1 - length
            while recent < len(chains) and chains[recent][1] < first - self.max_gap:
                recent += 1
            best = [first, last, end, length, False]
            before = None
            for chain in chains[recent:]:
                covered = chain[3] + min(length, last - chain[1], end - chain[2])
                if chain[1] < last and chain[2] < end and covered > best[3]:
                    best, before = [chain[0], last, end, covered, False], chain
            if before:
                before[4] = True
            chains.append(best)
        spans: list[tuple] = []
        for first, last, _, covered, goes_on in sorted(chains):
            share = covered / self.sizes[number]
            if goes_on or share < self.coverage:
                continue
            if spans and first <= spans[-1][2]:
                if share <= spans[-1][3]:
                    continue
                spans.pop()
            spans.append((self.labels[number], first, last, share))
        return spans


def licences(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Licence wording in every document: (doc_id, n_words, phrases, notices).

    ``phrases`` lists each place where a licence's short name stands, ``notices`` each span that covers a
    notice, with the share of the notice found.  Words count from 0.  Null and empty texts have no words and
    empty lists.  Every row is scanned by itself, so repeated rows and ids give equal rows, and an empty
    table gives none.  Other columns are ignored.
    """
    scanner = scanner or Scanner(PHRASES, NOTICES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, phrases, notices = [], [], []
            for _, hashes, bounds in tokens.word_slices(batch.column(1)):
                for start, stop in zip(bounds[:-1], bounds[1:]):
                    places, spans = scanner.scan(hashes[start:stop])
                    sizes.append(int(stop - start))
                    phrases.append([dict(zip(("label", "first_word"), p)) for p in places])
                    notices.append([dict(zip(("label", "first_word", "last_word", "coverage"), s)) for s in spans])
            columns = [pa.array(sizes, pa.int64()), pa.array(phrases, pa.list_(PLACE)), pa.array(notices, pa.list_(SPAN))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "phrases", "notices"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {FINDINGS}")


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document: places of licence names, their first and last start, and all labels.

    Returns doc_id, n_words, n_base (places), first_word and last_word (null without a place), base_labels
    (of the names), labels (of the notices too), both sorted and joined by commas, and score: the largest
    share of a notice found, 1 where a name stands, else 0.
    """
    starts = F.transform("phrases", lambda p: p["first_word"])
    named = F.transform("phrases", lambda p: p["label"])
    noticed = F.transform("notices", lambda n: n["label"])
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n["coverage"])), F.lit(0.0))
    return licences(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(share).alias("score"),
    )
