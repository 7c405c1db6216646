"""Lexical search, conversation repair and licence scan against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import DOCS, made_up_texts
from tiffin.llm import conversation_repair, lexical_search, licence_scan, licence_texts

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def split(text):
    return WORD.findall(lower(text))


# ---------------------------------------------------------------- search


def plain_search(docs, items, k):
    terms = {i: Counter(split(t)) for i, t in docs}
    total = sum(sum(c.values()) for c in terms.values())
    n_docs = sum(bool(c) for c in terms.values())
    df = Counter(w for c in terms.values() for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, own in terms.items():
            if own:
                m = 75 + 25 * sum(own.values()) * n_docs // total
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                    for w in split(text)
                    if own[w]
                )
                if score > 0:
                    scored.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("k", [1, 5, 20])
def test_search_equals_scoring_every_document(spark, k):
    texts = [*made_up_texts(400, seed=5), None, "", "..;", "Ba " * 4000, "né " * 3]
    docs = list(enumerate(texts))
    pick = random.Random(3)
    items = [(i, " ".join(pick.choices((texts[i] or "").split() + ["zz"], k=pick.randint(1, 60)))) for i in range(30)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")).repartition(7)
    benchmark = spark.createDataFrame([*items, items[0], (98, None), (99, "unknownword")], "item_id long, text string")
    found = [tuple(r) for r in lexical_search.top_documents(spark, table, benchmark, k).collect()]
    assert sorted(found) == sorted(plain_search(docs, items, k))


def test_search_in_blocks_and_on_empty_tables(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(60, seed=8)))
    items = docs[:10]
    table, benchmark = (spark.createDataFrame(rows, "doc_id long, text string") for rows in (docs, items))
    benchmark = benchmark.withColumnRenamed("doc_id", "item_id")
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", 500)
    found = [tuple(r) for r in lexical_search.top_documents(spark, table, benchmark, 3).collect()]
    assert sorted(found) == sorted(plain_search(docs, items, 3))
    assert lexical_search.top_documents(spark, table.limit(0), benchmark).count() == 0
    assert lexical_search.top_documents(spark, table, benchmark.limit(0)).count() == 0


def test_equal_scores_rank_by_id_and_null_ids_last(spark):
    rows = [(None, "ba ko"), (9, "ba ko"), (2, "ba ko"), (2, "ba ko"), (5, "ri")]
    found = lexical_search.top_documents(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("i", "KO")], "item_id string, text string")
    )
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [2, 2, 9, None]


# ---------------------------------------------------------------- repair


def plain_repair(turns):
    """Try every edit script up to the cost of deleting all turns; ``turns`` holds (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    best = (4 * len(turns) + 1,)
    stack = [(0, "", 0, ())]
    while stack:
        cost, audit, at, kept = stack.pop()
        if cost > best[0] or cost > 4 * len(turns):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            best = min(best, (cost, audit, kept))
        stack += [(cost + 3, audit + "I", at, (*kept, (r, ""))) for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            stack.append((cost + 4, audit + "D", at + 1, kept))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                stack.append((cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                stack += [(cost + 3 + extra, audit + "R", at + 1, (*kept, (r, text))) for r in ("user", "assistant")]
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, best[0], best[1]), list(best[2])


def test_repair_is_the_cheapest_of_all_edit_scripts(spark):
    # Made-up turns with every kind of fault.
    pick = random.Random(4)
    conversations = {}
    for conv in range(250):
        turns = [
            (pick.choice([None, *range(6)]), pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Hi.", "No?", "cut off", " \n", "é!"]))
            for _ in range(pick.randint(1, 4))
        ]
        conversations[conv] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows = [(conv, *turn, "x") for conv, turns in conversations.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    repaired = {}
    for r in conversation_repair.repaired_turns(table).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    found = conversation_repair.repairs(table).collect()
    assert len(found) == len(conversations)
    for conv_id, *report, digest in found:
        expected, turns = plain_repair(conversations[conv_id])
        assert tuple(report) == expected
        assert repaired.get(conv_id, []) == turns
        assert digest == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_long_and_odd_conversations(spark):
    # Made-up turns: one conversation of many, one without an id, one of nulls only.
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i not in (700, 701, 3001)]
    odd = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Yes."), (2, None, None, None)]
    table = spark.createDataFrame([*long, *odd], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in conversation_repair.repairs(table).collect()}
    assert (found[1].gaps, found[1].illegal, found[1].cost, len(found[1].audit)) == (3, 1, 3, 4998)
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert (found[2].blank, found[2].cost, found[2].audit) == (1, 4, "D")
    assert conversation_repair.repairs(table.limit(0)).count() == 0


# ---------------------------------------------------------------- licences


def test_licence_names_equal_a_scan(spark):
    pick = random.Random(6)
    parts = ["GNU General", "general public license", "Public License", "Apache", "license", "MIT License", "CC", "BY-NC", "the", "né", "in no"]
    texts = [pick.choice([" ", ", ", "\n"]).join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(300)]
    texts += [None, "", "-", "mit license " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("phrases", F.lit(1))
    for row in licence_scan.licence_report(table).collect():
        words = split(texts[row.doc_id])
        places = [
            (i, label)
            for phrase, label in licence_texts.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        names = {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(names)) and names <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1


def test_longest_runs_equal_a_search():
    pick = random.Random(7)
    texts = [[pick.randrange(4) for _ in range(pick.randint(1, 30))] for _ in range(6)]
    automaton = licence_scan.Automaton()
    for text in texts:
        automaton.add(text)
    automaton.locate(texts)
    inside = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    query = [pick.randrange(5) for _ in range(400)]
    for i, (state, length) in enumerate(automaton.statistics(query)):
        assert length == max(n for n in range(i + 2) if n == 0 or tuple(query[i + 1 - n : i + 1]) in inside)
        run = query[i + 1 - length : i + 1]
        ends = {(t, j) for t, text in enumerate(texts) for j in range(len(text)) if length and text[: j + 1][-length:] == run}
        assert set(automaton.ends[state]) == ends and len(automaton.ends[state]) == len(ends)


def test_notices_are_found_with_changed_words(spark):
    notice = {label: text.split() for label, text in licence_texts.NOTICES if len(text.split()) > 40}
    changed = [w if i % 25 else "other" for i, w in enumerate(notice["mit"], 1)]
    rows = [
        (1, " ".join(["before"] * 9 + changed + ["between"] * 30 + notice["bsd"])),
        (2, " ".join(notice["mit"][:40])),
        (3, " ".join(notice["unlicense"] if "unlicense" in notice else notice["bsd"])),
        (4, " ".join(notice["bsd"] * 3)),
    ]
    found = {r.doc_id: r.notices for r in licence_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [n.label for n in found[1]] == ["mit", "bsd"] and found[1][0].first_word == 9 and found[1][1].coverage == 1
    assert found[2] == [] and len(found[3]) == 1 and [n.coverage for n in found[4]] == [1, 1, 1]
