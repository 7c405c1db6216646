"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index holds postings (term, document, position) of the corpus.  A passage is
found by intersecting the postings of its rarest terms, each shifted by the term's
offset in the passage: where all lists agree on a start, the passage may stand.  Only
those starts are then compared word by word.  Postings are stored for the chosen
rare terms alone, so common words never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.staging import keeping_columns, saved, small_or_shuffled

_UPPER = "".join(map(chr, range(65, 91)))
# ASCII characters that separate words: all but digits and letters.
_SEPARATORS = "".join(map(chr, [*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased.

    Null and texts without a word give an empty array.
    """
    spaced = F.trim(F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS)))
    return F.when(F.length(spaced) > 0, F.split(spaced, " +")).otherwise(F.array().cast("array<string>"))


def passages(benchmark: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` words of each item, or the whole item if it is shorter: (item_id, passage)."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    return (
        items.select("item_id", "w", F.explode(starts).alias("s"))
        .select("item_id", F.slice("w", F.col("s"), width).alias("passage"))
        .distinct()
    )


def rarest_terms(docs: DataFrame, phrases: DataFrame, n_terms: int) -> DataFrame:
    """The ``n_terms`` terms of each phrase with the fewest corpus occurrences: (phrase_id, term, offset, n_lists).

    Phrases with a term that the corpus lacks cannot occur and are left out.
    """
    terms = phrases.select("phrase_id", F.posexplode("passage").alias("offset", "term"))
    vocabulary = small_or_shuffled(saved(docs.sparkSession, terms.select("term").distinct()))
    frequency = (
        docs.select(F.explode(words_of(F.col("text"))).alias("term"))
        .join(vocabulary, "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    ranked = (
        terms.join(frequency, "term", "left")
        .groupBy("phrase_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("by_n"))
        .where(F.col("by_n")[0]["n"] > 0)
        .withColumn("by_n", F.slice("by_n", 1, n_terms))
    )
    return ranked.select("phrase_id", F.size("by_n").alias("n_lists"), F.explode("by_n").alias("t")).select(
        "phrase_id", "n_lists", "t.term", "t.offset"
    )


def phrase_starts(docs: DataFrame, phrases: DataFrame, n_terms: int = 3) -> DataFrame:
    """Where each phrase may start in each document: (doc_id, phrase_id, start).

    ``start`` counts words from 0.  All of the phrase's ``n_terms`` rarest terms stand at
    their places there; a proximity match until the words between are compared.
    """
    lists = saved(docs.sparkSession, rarest_terms(docs, phrases, n_terms))
    terms = small_or_shuffled(lists.select("term").distinct())
    postings = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term")).join(
        terms, "term", "left_semi"
    )
    return (
        postings.join(small_or_shuffled(lists), "term")
        .select("doc_id", "phrase_id", "n_lists", "offset", (F.col("position") - F.col("offset")).alias("start"))
        .where("start >= 0")
        .groupBy("doc_id", "phrase_id", "start", "n_lists")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("offset"))).alias("found"))
        .where(F.bit_count("found") == F.col("n_lists"))
        .select("doc_id", "phrase_id", "start")
    )


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Words of each document that lie in a benchmark passage.

    A passage is ``width`` (at most 31) consecutive words of an item, or a shorter item as a
    whole.  Returns per row of ``docs``: doc_id, n_words, n_hit (words inside any occurrence of
    a passage), n_items (items with an occurring passage), items_sha256 (of those items' ids,
    sorted as strings and joined by commas) and contaminated.  Null texts and texts without
    words have no hits, as do all texts when the benchmark is empty.  Rows that repeat a
    doc_id, or have none, are judged each by its own text.  Other columns of either table are ignored.
    """
    # Candidates are checked against the row's own text, so it does no harm if rows share a key.
    key = F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("text"))
    docs = docs.select("doc_id", "text", key.alias("row"))
    found = saved(spark, passages(benchmark.select("item_id", "text"), width))
    phrases = found.select("passage").distinct().withColumn("phrase_id", F.xxhash64("passage"))
    starts = saved(spark, phrase_starts(docs.select(F.col("row").alias("doc_id"), "text"), phrases))
    texts = found.groupBy("passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    candidates = (
        starts.join(texts.withColumn("phrase_id", F.xxhash64("passage")), "phrase_id")
        .groupBy(F.col("doc_id").alias("in_doc"))
        .agg(F.collect_set(F.struct("start", "passage", "items")).alias("candidates"))
    )
    matches = F.filter(
        F.coalesce("candidates", F.array().cast(candidates.schema["candidates"].dataType)),
        lambda c: F.slice(F.col("words"), c["start"] + 1, F.size(c["passage"])) == c["passage"],
    )
    hit = F.array_distinct(
        F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + F.size(m["passage"]) - 1)))
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"]))))
    return (
        docs.join(candidates, F.col("row") == F.col("in_doc"), "left")
        .select("doc_id", words_of(F.col("text")).alias("words"), "candidates")
        .select("doc_id", F.size("words").cast("long").alias("n_words"), matches.alias("matches"))
        .select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def clean_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    A document whose doc_id is null is judged like any other.
    """

    def clean(docs: DataFrame) -> DataFrame:
        marked = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
        judged = contamination(spark, marked.select(F.col("row_key").alias("doc_id"), "text"), benchmark, width)
        leaking = judged.where("contaminated").select(F.col("doc_id").alias("row_key")).distinct()
        return marked.join(leaking, "row_key", "left_anti").drop("row_key")

    return keeping_columns(docs, clean)
