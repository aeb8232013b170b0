"""Warehouse backends for job output: a directory of Parquet tables or a database schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from marginscope.sources.files import read_parquet, require_value, write_parquet
from marginscope.sources.filesystem import join_path
from marginscope.sources.jdbc import Database, ReadPartitioning
from marginscope.sources.scratch import stage
from marginscope.sources.versioned import VersionedTable

READ_SLOT = "read_slot"


class Warehouse(Protocol):
    """Interface for reading and writing tables by name. All methods raise on failure."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read the table."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """Stores each table as a :class:`VersionedTable` under ``root``, so writes are atomic."""

    spark: SparkSession
    root: str

    def table(self, table: str) -> VersionedTable:
        """Return the :class:`VersionedTable` with the given name."""
        return VersionedTable(self.spark, join_path(self.root, table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        self.table(table).replace(df)

    def append(self, table: str, df: DataFrame) -> None:
        self.table(table).merge(df)

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()


@dataclass(frozen=True)
class FolderWarehouse:
    """Stores tables as plain Parquet directories under ``root``, for tools without version support.

    Overwrites stage the data before modifying the target, so a failed computation leaves the old
    table intact. The subsequent copy is not atomic for readers.
    """

    spark: SparkSession
    root: str

    def overwrite(self, table: str, df: DataFrame) -> None:
        write_parquet(stage(df), join_path(self.root, table), "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        write_parquet(df, join_path(self.root, table), "append")

    def read(self, table: str) -> DataFrame:
        return read_parquet(self.spark, table, self.root)


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Stores tables in a single database schema.

    Each row is stored with a ``read_slot`` hash bucket, which is used to partition reads evenly
    across connections.
    """

    spark: SparkSession
    database: Database
    schema: str | None = None

    def overwrite(self, table: str, df: DataFrame) -> None:
        # Stage the data first so the connection limit does not also cap upstream parallelism.
        self.database.replace(self._qualified(table), stage(self._slotted(df)))

    def append(self, table: str, df: DataFrame) -> None:
        self.database.write(self._slotted(df), self._qualified(table), "append")

    def read(self, table: str) -> DataFrame:
        num_partitions = self.database.max_connections
        partitioning = ReadPartitioning(
            READ_SLOT, lower=0, upper=num_partitions, parts=num_partitions
        )
        return self.database.read(
            self.spark, self._qualified(table), split=partitioning
        ).drop(READ_SLOT)

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            READ_SLOT, pmod(F.hash("*"), self.database.max_connections)
        )

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


def as_warehouse(spark: SparkSession, target: Warehouse | str) -> Warehouse:
    """Return ``target`` unchanged, or wrap it in a :class:`ParquetWarehouse` if it is a path."""
    if hasattr(target, "overwrite"):
        return target
    return ParquetWarehouse(spark, require_value(target, "target"))
