"""Grouping of place and business names that differ only in case or accents.

Names arrive as 'Dubai', 'DUBAI', 'dubai' and 'Dubái'; they are one place.
Trailing spaces are kept significant, so 'Dubai ' is another name.  The
comparison uses Spark's ICU collation ``UNICODE_CI_AI``.

Collation-aware hashing is slower than binary hashing, so large inputs are
first aggregated on the raw spelling with binary keys, and only the few
resulting rows are regrouped under the collation.  A merged group is shown
under its smallest member spelling in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import as_column

COLLATION = "UNICODE_CI_AI"


def name_key(col) -> Column:
    """The grouping key of a name: equal for spellings that differ in case or accents."""
    return F.collate(as_column(col), COLLATION)


def same_name(col, value: str) -> Column:
    """True where ``col`` names the same thing as ``value``, ignoring case and accents."""
    return name_key(col) == F.lit(value)


def merge_spellings(
    partial: DataFrame,
    names: list[str],
    keys: list[str] | None = None,
    sums: list[str] | None = None,
    mins: list[str] | None = None,
    maxes: list[str] | None = None,
) -> DataFrame:
    """Regroup per-spelling partial aggregates into per-name groups.

    ``partial`` holds one row per raw spelling of ``names`` (and ``keys``), with
    additive columns ``sums`` and extremal columns ``mins`` / ``maxes``.  Sums of
    partial sums keep SQL semantics: null only when every part is null.
    """
    keys = keys or []
    aggs = [F.min(n).alias(n) for n in names]
    aggs += [F.sum(c).alias(c) for c in sums or []]
    aggs += [F.min(c).alias(c) for c in mins or []]
    aggs += [F.max(c).alias(c) for c in maxes or []]
    grouping = [F.col(k) for k in keys] + [name_key(n).alias(f"_key_{n}") for n in names]
    out = partial.groupBy(*grouping).agg(*aggs)
    return out.select(*keys, *names, *(sums or []), *(mins or []), *(maxes or []))


def canonical_spelling(df: DataFrame, name: str) -> DataFrame:
    """Replace ``name`` with the display spelling of its group.

    For aggregates that cannot be merged from partial results (distinct counts,
    quantiles).  The lookup holds one row per distinct spelling; adaptive
    execution broadcasts it when it is small and shuffles otherwise.
    """
    spellings = df.select(F.col(name).alias("_raw")).distinct()
    lookup = spellings.where(F.col("_raw").isNotNull()).withColumn(
        "_display", F.min("_raw").over(Window.partitionBy(name_key("_raw")))
    )
    joined = df.join(lookup, df[name] == lookup["_raw"], "left")
    # Null names have no lookup row and stay null.
    return joined.withColumn(name, F.col("_display")).drop("_raw", "_display")


def with_name_group(dimension: DataFrame, name: str, group: str) -> DataFrame:
    """Add ``group``: one plain string for all spellings of a name, null for a null name.

    Facts joined to the dimension can then be grouped without collation and without
    being shuffled by name first.
    """
    return canonical_spelling(dimension.withColumn(group, F.col(name)), group)
