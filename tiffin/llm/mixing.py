"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.staging import keeping_columns, saved, small_or_shuffled

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Target size of each source, from one row (source, source_size) per source.

    Sources in code-point order, null last, get the weights in turn and share the
    total size in proportion.  No target exceeds ``max_repeats`` times its source's
    size: what a capped source leaves over goes to the others by weight.  Sorted by
    the share at which each reaches its cap, the capped sources come first, so
    running sums find them without iterating.

    The windows here run over one row per source, never over documents.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_repeats
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)])
        .withColumn("left_size", F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("capped", cap * F.col("left_weight") <= F.col("left_size") * F.col("weight"))
    )
    free_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    free_size = (F.sum("source_size").over(everything)) - F.coalesce(
        F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0)
    )
    return ranked.select(
        "source",
        "source_size",
        F.when(F.col("capped"), cap.cast("double"))
        .otherwise(free_size.cast("double") * F.col("weight") / free_weight)
        .alias("target"),
    )


def copies_to_take(docs: DataFrame, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Each document's size, its source's size and target, and how many copies the mix takes.

    A document is taken floor(rate) times, rate being target over size of its source,
    and once more when a number drawn from the hash of its ``doc_id`` and the seed lies
    below the fraction of the rate; reruns agree.  Rows that repeat a ``doc_id`` share its
    draw.  Documents without text have size 0; a source without any words has rate 0.

    Returns the columns of ``docs`` with size, source_size, target and copies, which replace columns of these names.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(*kept, word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(docs.sparkSession, source_targets(sizes, max_repeats).withColumnRenamed("source", "target_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    return (
        sized.join(small_or_shuffled(targets), F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .select(*kept, "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: every document with all its columns once per copy taken, with ``copy`` numbered from 1."""

    def copied(docs: DataFrame) -> DataFrame:
        taken = copies_to_take(docs, max_repeats, seed).where("copies > 0")
        return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))

    return keeping_columns(docs, copied)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken of it.

    Null and empty texts have size 0 and add nothing.  Repeated rows count each.  An empty table gives an empty report.
    """
    return copies_to_take(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
