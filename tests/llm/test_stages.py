"""Each stage of the corpus pipeline on made-up documents with odd rows and columns whose names clash."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import decontamination

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row_key string, repeated int, url string, size int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up documents, labels and a benchmark, and the texts by their url."""
    pick = random.Random(11)
    words = ["".join(pick.choices(["ba", "ko", "ri", "tu", "sol", "ne"], k=4)) for _ in range(900)]
    texts = {f"plain{i}": " ".join(pick.choices(words, k=40)) for i in range(60)}
    passage = " ".join(pick.choices(words, k=12))
    texts["near"] = texts["plain3"] + " more"
    texts["leak"] = texts["plain5"][:80] + "\n" + passage.upper()
    texts["line feed"] = "\n" + texts["plain7"]
    texts["empty"], texts["null"] = "", None
    rows = [(i, t, "xx", "ab"[i % 2], len(t or ""), f"k{i}", i, url, -i) for i, (url, t) in enumerate(texts.items())]
    rows.append((None, "One two three four " + passage + " five six seven", "xx", "a", 1, "null id", 1, "leak without id", 1))
    rows.append(rows[1])
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def urls_left(corpus, rows, gone):
    return sorted(r[7] for r in rows if r[7] not in gone)


@pytest.mark.parametrize(
    "stage,gone",
    [
        ("toxicity", set()),
        ("line_dedup", {"near", "line feed"}),
        ("near_duplicates", {"near", "line feed"}),
        ("decontamination", {"leak", "leak without id"}),
    ],
)
def test_filters_keep_rows_and_columns(spark, corpus, stage, gone):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    found = [tuple(r) for r in found.collect()]
    expected = urls_left(corpus, rows, gone)
    if stage == "near_duplicates":
        expected.remove("plain1")  # of the row that comes twice
    assert sorted(r[7] for r in found) == expected
    own = {r[7]: r for r in rows}
    assert all(r[5:] == own[r[7]][5:] for r in found)


def test_mix_keeps_columns(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "copy"]
    found, own = [tuple(r) for r in mixed.collect()], {r[7]: r for r in rows}
    assert all(r[:-1] == own[r[7]] for r in found) and len({(r[7], r[-1]) for r in found}) > 40
    assert sorted(map(str, found)) == sorted(map(str, (tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, folder).collect())))


def test_whole_run(spark, corpus):
    folder, _ = corpus
    found = {r.url for r in corpus_pipeline.run(spark, folder).collect()}
    assert not found & {"near", "line feed", "leak", "leak without id"} and len(found) > 30


def test_passages_in_rows_without_id(spark, corpus):
    folder, _ = corpus
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = decontamination.contamination(spark, docs, benchmark).where(F.col("doc_id").isNull()).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in found] == [(19, 12, True)]
