"""Staging of extract files and the master table they build.

A file may repeat a staging key (order, restaurant, delivery, customer); the
loader keeps the first row of each key in file order.  Master is every staged
row of every file, one copy of each distinct 22-column row.

Both steps are aggregations, combined map-side before their shuffles, so
repeated lines and copies shrink before they move and no single key or copy
group can pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.schemas import EXTRACT_NAMES, STAGING_KEY

WEEK_IN_NAME = r"-w(\d\d)"


def file_week(name) -> Column:
    """The week a file was issued for: the two digits after '-w' in its name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(name, WEEK_IN_NAME, 1).try_cast("int")


def is_supplement(name) -> Column:
    """True for a supplement file, which adds rows to its week's main file."""
    name = F.col(name) if isinstance(name, str) else name
    return name.contains("-supplement")


def load_order(name) -> list[Column]:
    """Sort columns that put files in load order: by week, a main file before its supplement."""
    name = F.col(name) if isinstance(name, str) else name
    base = F.regexp_replace(name, "-supplement", "")
    return [file_week(name), base, is_supplement(name).cast("int"), name]


def values_hash(columns: list[str]) -> Column:
    """A 64-bit hash of several columns' values, a null differing from any value.

    It tells apart rows that share a key, of which there are few, and moves in place of their long texts.
    """
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def first_row_per_key(feed: DataFrame, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """Keep, within each file, the first row (smallest row number) of each staging key.

    Rows of different files never compete, and exact copies (same file and row
    number) collapse to one.  All columns are kept unchanged.

    The first row is the minimum of a struct that leads with the row number,
    an aggregate rather than a window: it is combined map-side before the
    shuffle, so a key or a group of copies holding a large share of the rows
    reduces to one row per task instead of landing whole in one partition.
    """
    group = [file_col, *STAGING_KEY]
    rest = [c for c in feed.columns if c not in group and c != row_col]
    first = feed.groupBy(*group).agg(F.min(F.struct(row_col, *rest)).alias("_first"))
    return first.select(*[F.col(c) if c in group else F.col(f"_first.{c}").alias(c) for c in feed.columns])


def master_rows(feed: DataFrame, file_col: str = "source_file", row_col: str = "file_row") -> DataFrame:
    """Master as built from a feed: staged rows of all files, one copy per 22-column tuple."""
    return first_row_per_key(feed, file_col, row_col).select(*EXTRACT_NAMES).distinct()


def master_rows_by_file_week(feed: DataFrame) -> DataFrame:
    """Master rows with the week of the file that carried them.

    A row carried by files of two different weeks appears once per file week.
    """
    staged = first_row_per_key(feed)
    return staged.select(*EXTRACT_NAMES, file_week("source_file").alias("file_week")).distinct()
