"""Readers for the warehouse's stored tables.

Every table is read with its declared schema, so nothing is inferred and the
Parquet scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiffin import schemas
from tiffin.operators.staging import master_rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) from ``folder``."""
    schema, _ = schemas.TABLES[name]
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessors for the tables that reports read, wherever they are stored."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    @property
    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")

    @property
    def customer_dim(self) -> DataFrame:
        return self.table("customer_dim")

    @property
    def restaurant_dim(self) -> DataFrame:
        return self.table("restaurant_dim")

    @property
    def order_fact(self) -> DataFrame:
        return self.table("order_fact")

    @property
    def delivery_fact(self) -> DataFrame:
        return self.table("delivery_fact")

    @property
    def master(self) -> DataFrame:
        return master_rows(self.order_feed)


@dataclass(frozen=True)
class Warehouse(Tables):
    """The tables stored as ``<name>.parquet`` under one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder, or ``source`` itself if it is a loaded warehouse."""
    return source if isinstance(source, Tables) else Warehouse(spark, source)
