"""Take wrongly sent extract files back out of a loaded warehouse.

A file can't be cut out row by row: its rows may have kept others out of the tables (the first row of a key wins, conflicting
values are refused), and other files may have brought the same rows.  So the weeks are loaded again from the remaining
files, next to the old warehouse, which stays whole for its readers until they switch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.schemas import STAGING_KEY
from tiffin.warehouse import LOADED, WarehouseStore, weekly_load


def load_without(store: WarehouseStore, root: str, feed: DataFrame, withdrawn: Column, weeks: list[int]) -> WarehouseStore:
    """The warehouse under ``root`` as if the withdrawn files had never existed.

    ``feed`` holds all extract files that ``store`` was loaded from, and ``withdrawn`` tells by ``source_file`` which ones go.
    Master, dimensions, facts and quarantine are written anew; the delivered rows that ``store`` builds on are shared.
    After a stop, or a second time, the same call leads to the same tables.
    """
    remaining = WarehouseStore(store.spark, root, store.base, store.buckets)
    kept = feed.where(~F.coalesce(withdrawn, F.lit(False)))
    for week in weeks:
        weekly_load(remaining, kept, week)
    return remaining


def changed_rows(before: WarehouseStore, after: WarehouseStore) -> DataFrame:
    """Every stored row that only one of two warehouses on the same delivered rows holds.

    One row each with its table, ``change`` ('removed' or 'added') and ids: all four for master, else the table's own key.  A key with
    new values gives both changes.  Equal rows cancel out in an aggregate, so each table is shuffled once.
    """
    parts = []
    for name, (key, _) in LOADED.items():
        old, new = before.inserted(name), after.inserted(name)
        sides = old.withColumn("_side", F.lit(1)).unionByName(new.withColumn("_side", F.lit(-1)))
        differing = sides.groupBy(*old.columns).agg(F.sum("_side").alias("_side")).where("_side != 0")
        ids = [(F.col(c) if c in key else F.lit(None).cast("long")).alias(c) for c in STAGING_KEY]
        change = F.when(F.col("_side") > 0, "removed").otherwise("added").alias("change")
        parts.append(differing.select(F.lit(name).alias("table_name"), change, *ids))
    return reduce(DataFrame.unionByName, parts)
