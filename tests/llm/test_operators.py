"""Corpus operators against brute force on small made-up texts, with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiffin.llm import (
    decontamination,
    hashing,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    shingle_join,
    substring_dedup,
    topk_search,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, node long, component string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Random syllable texts, some of them copies with a few words changed (made up for the tests)."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["ba", "ko", "ri", "tu", "né", "sol"], k=pick.randint(1, 4))) for _ in range(400)]
    texts: list[str] = []
    for _ in range(n):
        if texts and pick.random() < 0.4:
            own = pick.choice(texts).split(" ")
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = pick.choice(words)
            texts.append(" ".join(own))
        else:
            texts.append(" ".join(pick.choices(words, k=pick.randint(1, 120))).replace("ko ", "Ko\n", 2))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_up_texts(120), None, "", "   ", "ab", "x" * 5000, "la " * 3000]
    rows = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[-1]], DOCS).cache()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def words(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, docs, width, percent):
    source = docs.select("doc_id", "text").collect()
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := words(r.text)) else set() for r in source]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {k: min(source[i].doc_id for i, x in enumerate(label) if x == k) for k in set(label)}
    expected = [(r.doc_id, len(s), smallest[k] if s else r.doc_id) for r, s, k in zip(source, sets, label)]
    found = shingle_join.near_duplicates(spark, docs, width, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(rows_of(found)) == sorted(expected)


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, f"{b} more"), (3, c), (3, f"{c} more"), (4, ""), (4, ""), (5, None)]
    kept = shingle_join.one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:1]) for r in kept) == [(0, "b"), (1, "a"), (3, "c"), (4, ""), (5, "")]


def test_near_duplicates_refuse_a_low_similarity(spark, docs):
    with pytest.raises(ValueError, match="at least 70"):
        shingle_join.near_duplicates(spark, docs, 2, 45)


def test_repeated_strings_equal_a_scan(spark, docs):
    seen, expected = set(), {}
    for row in sorted(docs.select("doc_id", "text").distinct().collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        expected[row.doc_id] = (row.doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    found = rows_of(substring_dedup.removal_report(spark, docs))
    assert len(found) == docs.count()
    assert all(r == expected[r[0]] for r in found)


def test_contamination_equals_a_scan(spark, docs):
    texts = [r.text for r in docs.select("text").collect() if r.text and len(r.text.split()) > 30]
    items = [(1, " ".join(texts[0].split()[5:25])), (2, "Né, ba! qqq"), (3, None), (4, "..."), (4, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def split(text):
        return word.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))

    passages = [(i, w[s : s + 10]) for i, t in items if (w := split(t)) for s in range(max(1, len(w) - 9))]
    expected = []
    for row in docs.select("doc_id", "text").collect():
        own, hit, found = split(row.text), set(), set()
        for item, p in passages:
            for s in range(len(own) - len(p) + 1):
                if own[s : s + len(p)] == p:
                    hit |= set(range(s, s + len(p)))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((row.doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    assert sorted(rows_of(decontamination.contamination(spark, docs, benchmark))) == sorted(expected)
    none = decontamination.contamination(spark, docs, benchmark.limit(0))
    assert none.where("contaminated").count() == 0 and none.count() == docs.count()


def test_search_equals_all_products(spark):
    random_vectors = np.random.default_rng(3).normal(0, 0.3, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(7, rows[7][1]), (900, rows[0][1]), (901, None), (950, [float("nan")] * 8), (1000, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk_search.top_k(vectors, F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in rows[:402]}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(rows_of(found)) == sorted(expected)


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for s, n in (("a", 3000), ("b", 200), (None, 900)) for i in range(n)]
    report = rows_of(mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    total = sum(r[1] for r in report)
    by_size = {r[2]: r[3] for r in report}
    small, middle, large = sorted(by_size)
    assert by_size[small] == 3 * small
    assert by_size[middle] == pytest.approx(min(3 * middle, (total - 3 * small) * 3 / 4))
    assert sum(by_size.values()) == pytest.approx(total)
    for size, target in by_size.items():
        assert sum(r[4] for r in report if r[2] == size) == pytest.approx(target, rel=0.1)
    assert all(r[4] <= 3 * r[1] for r in report)


def test_repeated_lines_go_once(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, f"{line}\nshort line"), (2, f"{line.upper()}!\nshort line\nits own words stay in the text here"), (3, None), (4, line)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.without_repeated_lines(spark, table).collect()}
    assert found[1] == (rows[0][1], 0)
    assert found[2] == ("short line\nits own words stay in the text here", 1)
    assert found[3] == (None, 0)
    assert found[4] == ("", 1)


def test_short_lines_and_unspaced_scripts_repeat_too(spark):
    # Made up for the test.
    thai, chinese = "สวัสดีชาวโลกทุกคน", "今天的天气很好我们一起去公园散步吧"
    texts = ["Subscribe today\nok", "subscribe today!\nok", f"{thai}\n{chinese}", thai, chinese.replace("公", "花"), "花"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark, table).collect()}
    assert found == {0: texts[0], 1: "ok", 2: texts[2], 3: "", 4: "", 5: "花"}


def test_word_levels_count_all_texts(spark):
    texts = [(" ".join(["often"] * 7 + [f"once{i}"]),) for i in range(500)] + [(None,), ("",)]
    levels, n_words = line_dedup.word_levels(spark.createDataFrame(texts, "text string"))
    assert n_words == 8 * 500
    assert levels.max() == int(4 * np.log2(7 * 500) + 1)


def test_lines_meet_at_shared_keys_if_their_sizes_are_near():
    keys, sizes, ids = np.array([7, 7, 7, 7, 8, 9, 9]), np.array([20, 22, 60, 22, 20, 30, 31]), np.array([1, 2, 3, 2, 4, 5, 6])
    parts = line_dedup.packed_keys(keys, sizes, ids, 3)
    met = [line_dedup.meetings(np.frombuffer(x, np.uint64), 80) for x in parts.column("entries").to_pylist()]
    assert sorted((u, v) for us, vs in met for u, v in zip(us.tolist(), vs.tolist())) == [(2, 1), (6, 5)]


def test_long_lines_of_common_words_are_told_apart_by_counts():
    random = np.random.default_rng(5)
    size, width = 200, int(line_dedup.count_widths(np.array([200]))[0])
    counts = np.stack([np.bincount(random.integers(0, 5000, size) % width, minlength=width) for _ in range(40)]).astype(np.uint8)
    counts[7] = counts[3]
    cuts, none = np.arange(41) * width, np.zeros(40, dtype=int)
    pairs = line_dedup.likely_pairs(none, np.full(40, size), counts.ravel(), cuts, 80)
    assert [(a.tolist(), b.tolist()) for a, b in pairs] == [([3], [7])]


def test_lines_with_changed_words_equal_all_pairs(spark):
    pick = random.Random(4)
    # Made up for the test: lines of syllables, most of them an earlier line with words replaced, inserted or left out.
    known = ["".join(pick.choices(["ba", "ko", "ri", "tu", "sol"], k=3)) for _ in range(120)]
    lines = [pick.choices(known, k=pick.randint(5, 40)) for _ in range(60)]
    for _ in range(240):
        own = list(pick.choice(lines))
        for _ in range(pick.randint(1, 1 + len(own) // 4)):
            at = pick.randrange(len(own))
            own[at : at + pick.randint(0, 1)] = pick.choices(known, k=pick.randint(0, 1))
        lines.append(own if len(own) >= 5 else pick.choices(known, k=5))
    codes = [np.array([known.index(w) for w in x]) for x in lines]
    label = list(range(len(lines)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if label[i] != label[j] and 5 * line_dedup.edit_distance(a, b) <= max(len(a), len(b)):
                label = [label[j] if x == label[i] else x for x in label]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.without_repeated_lines(spark, table).where("n_lines_removed = 1").collect()}
    expected = {i for i, x in enumerate(label) if x in label[:i]}
    assert len(expected) > 100 and found == expected


def test_unrelated_lines_of_common_words_seldom_share_keys():
    random = np.random.default_rng(6)
    # Made up for the test: lines of 20 to 60 words out of 300 equally common ones.
    sizes = random.integers(20, 61, 1500)
    words = hashing.mix(random.integers(0, 300, sizes.sum()).astype(np.uint64))
    levels = np.full(line_dedup.COUNTERS, 50, dtype=np.uint8)
    keys, _ = line_dedup.rare_runs(words, np.concatenate([[0], np.cumsum(sizes)]), 80, levels)
    assert len(np.unique(keys)) > 0.99 * len(keys)


def test_edits_that_break_all_marked_runs():
    marked = np.array([1, 1, 0, 1, 1, 1, 0, 0, 1, 0, 0, 1], dtype=bool)
    begins = np.array([0, 5, 7, 8, 12])
    assert line_dedup.edits_to_break(marked, begins, 1).tolist() == [4, 1, 0, 2]
    assert line_dedup.edits_to_break(marked, begins, 3).tolist() == [2, 1, 0, 2]


def test_training_windows_hold_every_class_once_as_a_target():
    random = np.random.default_rng(8)
    sizes = np.array([1, 70, 5, 200, 32])
    classes = random.integers(0, lm_scoring.EDGE, sizes.sum())
    windows = lm_scoring.training_windows(classes, np.concatenate([[0], np.cumsum(sizes)]))
    assert windows.shape[1] == lm_scoring.WINDOW + 1
    targets = windows[:, 1:].ravel()
    assert targets[targets != lm_scoring.EDGE].tolist() == classes.tolist()


def test_edit_distance_of_words():
    pick = random.Random(5)
    for _ in range(200):
        a, b = (np.array(pick.choices(range(4), k=pick.randint(0, 9)), dtype=int) for _ in range(2))
        table = np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                replaced = table[i - 1, j - 1] + (a[i - 1] != b[j - 1])
                table[i, j] = min(replaced, table[i - 1, j] + 1, table[i, j - 1] + 1)
        assert line_dedup.edit_distance(a, b) == table[-1, -1]


def test_suffix_automaton_knows_every_substring():
    text = np.array(random.Random(2).choices(range(3), k=60))
    table = language_id.suffix_automaton(text, 3)

    def known(part):
        row = 0
        for c in part:
            row = table[row, c]
            if row < 0:
                return False
        return True

    inside = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, min(61, i + 6))}
    for n in range(1, 6):
        for part in np.ndindex(*[3] * n):
            assert known(part) == (part in inside)


def test_classifiers_on_held_out_texts(spark):
    pick = random.Random(9)
    good = ["".join(pick.choices(["an", "er", "lo", "mi"], k=3)) for _ in range(200)]
    rows = []
    for i in range(900):
        own = pick.choices(good, k=60)
        bad, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            own[pick.randrange(60)] = "vilex" + pick.choice(good)
        text = " ".join(own).upper() + "!!!" if bad else " ".join(own)
        rows.append((i, text, "xx", int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    odd = spark.createDataFrame([(5000, None, None, None, None), (5001, "", None, None, None)], table.schema)
    docs, labels = table.union(odd), table.select("doc_id", "quality", "toxic")
    for report, column in ((toxicity.toxicity_report, 4), (quality.quality_report, 3)):
        found = {r.doc_id: r for r in report(spark, docs, labels).collect()}
        held = [r for r in rows if found[r[0]].held_out]
        assert len(found) == 902 and len(held) > 100
        assert np.mean([found[r[0]].predicted == r[column] for r in held]) > 0.95
        assert report(spark, docs, labels.limit(0)).count() == 902
    languages = {r.doc_id: r.lang_pred for r in language_id.language_report(spark, docs).collect()}
    assert languages[5000] == languages[5001] == "und" and languages[7] == "xx"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(spark, none).count() == 0
    assert substring_dedup.removal_report(spark, none).count() == 0
    assert line_dedup.without_repeated_lines(spark, none).count() == 0
    assert mixing.mix_report(none).count() == 0


def test_word_baseline_and_model_probabilities(spark, docs):
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.select("doc_id", "text").collect()}
    learnt = [r.doc_id for r in docs.select("doc_id").collect() if zlib.crc32(str(r.doc_id).encode()) % 7 != 2]
    count = Counter(w for i in learnt for w in tokens[i])
    total = sum(count.values())
    found = lm_scoring.probability_report(spark, docs).collect()
    assert len(found) == docs.count()
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_class_probabilities_sum_to_one_and_never_look_ahead():
    model = lm_scoring.AttentionModel()
    random = np.random.default_rng(1)
    tokens = random.integers(0, lm_scoring.EDGE, (2, lm_scoring.WINDOW))
    every = [model.chosen(tokens, np.full((2, lm_scoring.SCORED), c)) for c in range(lm_scoring.EDGE + 1)]
    assert np.allclose(sum(every), 1, atol=1e-4)
    tokens[:, 20:] = 7
    assert np.allclose(every[5][:, : 20 - lm_scoring.CONTEXT], model.chosen(tokens, np.full((2, lm_scoring.SCORED), 5))[:, : 20 - lm_scoring.CONTEXT], atol=1e-6)


def test_window_scores_equal_scoring_subword_by_subword():
    texts = pa.array(["Ba ko ri " * 40, None, "tu", "sol né " * 9, "x" * 900])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY), "rb") as file:
        model = lm_scoring.LanguageModel(lm_scoring.Subwords(file.read()), texts)
    ((classes, cuts),) = model.classes_of(texts)
    found = model.class_probabilities(classes, cuts)
    scored, context, edge = lm_scoring.SCORED, lm_scoring.CONTEXT, lm_scoring.EDGE
    for first, stop in zip(cuts[:-1], cuts[1:]):
        own = [edge] * (context + 1) + classes[first:stop].tolist()
        for i in range(stop - first):
            # Only what stands before the subword, from the start of its window on.
            begin = i // scored * scored
            before = own[begin : context + 1 + i]
            window = np.array([before + [0] * (lm_scoring.WINDOW - len(before))])
            p = model.attention.chosen(window, np.full((1, scored), own[context + 1 + i]))[0, i - begin]
            share = lm_scoring.ATTENTION_SHARE
            expected = share * p + (1 - share) * model.follows[before[-1], own[context + 1 + i]]
            assert found[first + i] == pytest.approx(expected, rel=1e-3)


def test_subwords_spell_their_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY), "rb") as file:
        subwords = lm_scoring.Subwords(file.read())
    texts = ["Ba  KO\nri", None, "", "né 中文 " * 3, "x" * 350]
    ((ids, cuts, _, _),) = subwords.of(pa.array(texts))
    for text, first, stop in zip(texts, cuts[:-1], cuts[1:]):
        assert ids[stop - 1] == subwords.end
        assert subwords.encoder.decode(ids[first : stop - 1].tolist()).split() == words_text(text)


def words_text(text):
    return [w.decode() for w in words(text)]

