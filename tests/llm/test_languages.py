"""Language identification against a plain parse, and on made-up languages of scripts with many letters."""

import random

import numpy as np

from tiffin.llm import language_id


def plain_phrases(known: bytes, text: bytes) -> int:
    """Longest matches in ``known`` that ``text`` needs, one after the other, restarting with every piece."""
    phrases = 0
    for first in range(0, len(text), language_id.PIECE):
        piece = text[first : first + language_id.PIECE]
        at = 0
        while at < len(piece):
            end = at + 1
            while end < len(piece) and piece[at : end + 1] in known:
                end += 1
            phrases, at = phrases + 1, end
    return phrases


def test_phrase_counts_match_a_plain_parse():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeßжй漢字한국ไทย", k=pick.randint(1, 6))) for _ in range(80)]
    known = language_id.half_bytes("pqrstuvwxyz lmnojk " + " ".join(pick.choices(words, k=400)))
    assert set(known.tolist()) == set(range(16))
    texts = [language_id.half_bytes(" ".join(pick.choices(words, k=n))) for n in (1, 2, 30, 700)]
    texts.append(np.zeros(0, dtype=np.uint8))
    model = language_id.LanguageModel(["xx"], [language_id.parser_table(known)], np.ones(1))
    assert model.phrases(texts)[:, 0].tolist() == [plain_phrases(known.tobytes(), t.tobytes()) for t in texts]


def test_languages_with_many_letters(spark):
    # Made-up languages: 600 letters of a script each, two of them in the same script with other words.
    pick = random.Random(3)
    scripts = {"ja": 0x4E00, "zh": 0x4E00, "ko": 0xAC00, "ko2": 0xB400, "th": 0x0E01, "el": 0x03B1}
    rows = []
    for language, first in scripts.items():
        letters = [chr(first + i) for i in range(600 if first > 0x4000 else 24)]
        words = ["".join(pick.choices(letters, k=pick.randint(1, 4))) for _ in range(300)]
        for _ in range(100):
            rows.append((len(rows), " ".join(pick.choices(words, k=40)), language))
    rows += [(9000, None, "ja"), (9001, "12 ... !", "ja"), (9002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.language_report(spark, docs.union(docs.where("doc_id = 7"))).collect()
    assert len(found) == len(rows) + 1
    true = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and r.doc_id < 9000]
    assert len(held) > 80 and sum(r.lang_pred == true[r.doc_id] for r in held) > 0.97 * len(held)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id >= 9000)
