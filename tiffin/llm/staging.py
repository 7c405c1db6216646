"""Cut lineage through shared storage and broadcast only what was counted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import checkpoint_root

BROADCAST_ENTRIES = 2_000_000
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads survive the loss of any executor and never repeat the work.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def small_or_shuffled(df: DataFrame, entries: Column | int = 10, limit: int = BROADCAST_ENTRIES) -> DataFrame:
    """Ask for a broadcast of a saved table if it is small; otherwise leave a shuffle join.

    ``entries`` says how many values of a few bytes a row holds, such as the length of its array; a
    broadcast holds at most ``limit`` of them.
    """
    weight = F.lit(entries) if isinstance(entries, int) else entries
    return F.broadcast(df) if (df.agg(F.sum(weight + 2)).first()[0] or 0) <= limit else df


def keeping_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to documents with any further columns, which come back as they were.

    They travel in one struct, so no name of theirs meets a name that ``change`` uses inside.  A column that ``change`` adds
    replaces one of the same name.
    """
    others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
    if not others:
        return change(docs)
    packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")
    out = change(docs.select(*[c for c in docs.columns if c in DOCUMENT_COLUMNS], packed))
    added = [c for c in out.columns if c not in (*DOCUMENT_COLUMNS, "other_columns")]
    kept = [F.col(f"other_columns.`{c}`") if c in others else F.col(c) for c in docs.columns if c not in added]
    return out.select(*kept, *added)
