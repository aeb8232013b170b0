"""A versioned Parquet table. Each write adds a directory, so a failed write cannot corrupt it."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from marginscope.operators.joins import join_lookup
from marginscope.sources.files import require_value
from marginscope.sources.filesystem import (
    join_path,
    exists,
    list_names,
    read_text,
    write_text,
)

_VERSION_DIR_PATTERN = re.compile(r"\d{8}")
_MANIFEST_FILE = "_version.json"
_SHARD_COLUMN = "table_shard"


class _Version(NamedTuple):
    """A version manifest. ``shards`` maps shard subdirectories to version IDs, oldest first."""

    label: str | None
    schema: dict
    shards: dict[str, list[str]]


class VersionedTable:
    """A merge-on-read table stored under ``path``, with one numbered directory per write.

    A write is committed once its manifest exists, so readers always see a consistent snapshot.
    Concurrent writers are not supported.

    A merge writes only the incoming rows. With ``keys`` it is an upsert that replaces all earlier
    rows with the same keys; otherwise rows are appended, and ``settle`` may reduce the accumulated
    rows on read. ``shard`` is a SQL expression for a small integer, which must be equal for rows
    that affect each other. Only shards with deltas are merged on read, and a shard is compacted
    only when it spans more than ``max_parts`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        shard: str | None = None,
        settle: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ) -> None:
        self.spark = spark
        self.path = require_value(path, "table path")
        self.keys = list(keys)
        self.shard = shard
        self.settle = settle
        self.max_parts = max_parts

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest commit, which can be used to detect a replayed write."""
        latest = self._latest()
        return latest and latest.label

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Later writes do not affect the result."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._read(latest)

    def current_paths(self) -> list[str]:
        """Return the Parquet directories in the current snapshot.

        External tools can read them directly after a :meth:`replace` or for an append-only table.
        """
        latest = self._latest()
        shards = latest.shards if latest else {}
        return [
            self._path(v, shard)
            for shard, version_ids in shards.items()
            for v in version_ids
        ]

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version_id, written_shards = self._write(df)
        self._commit(
            version_id, label, df, {shard: [version_id] for shard in written_shards}
        )

    def replace_shards(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite only the shards that have rows in ``df``."""
        version_id, written_shards = self._write(df)
        self._commit(
            version_id,
            label,
            df,
            self._shards() | {shard: [version_id] for shard in written_shards},
        )

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert or append ``df``, which must have the table's columns.

        Existing rows are read only when a shard needs compaction.
        """
        df = self.settle(df) if self.settle else df
        shards, (version_id, written_shards) = self._shards(), self._write(df)
        shards |= {
            shard: [*shards.get(shard, ()), version_id] for shard in written_shards
        }
        version = self._commit(version_id, label, df, shards)
        shards_to_compact = {
            shard: parts
            for shard, parts in shards.items()
            if len(parts) > self.max_parts
        }
        if shards_to_compact:
            self.replace_shards(
                self._read(version._replace(shards=shards_to_compact)), label
            )

    def superseded(self) -> list[str]:
        """Return old, unreferenced version directories that a retention policy can delete."""
        referenced_ids = {
            v for version_ids in self._shards().values() for v in version_ids
        }
        latest_id = self._last_completed() or ""
        return [
            self._path(v)
            for v in self._writes()
            if v < latest_id and v not in referenced_ids
        ]

    def _read(self, version: _Version) -> DataFrame:
        def read_paths(paths: Iterable[str | None]) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(version.schema))
            return reader.parquet(*filter(None, paths))

        shard_paths = [
            [self._path(v, shard) for v in parts]
            for shard, parts in version.shards.items()
        ]
        compacted_df = read_paths(paths[0] for paths in shard_paths if len(paths) == 1)
        layers = list(
            map(
                read_paths,
                zip_longest(*(paths for paths in shard_paths if len(paths) > 1)),
            )
        )
        return (
            compacted_df.unionByName(self._resolve(layers)) if layers else compacted_df
        )

    def _resolve(self, layers: list[DataFrame]) -> DataFrame:
        indexed_layers = [
            layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.union, indexed_layers)
        if self.keys:
            deltas_df = reduce(DataFrame.union, indexed_layers[1:])
            latest_layer_df = deltas_df.groupBy(*self.keys).agg(
                expr("max(_layer) AS _newest")
            )
            df = join_lookup(df, latest_layer_df, self.keys).where(
                "_layer = nvl(_newest, 0)"
            )
        df = df.drop("_layer", "_newest")
        return self.settle(df) if self.settle else df

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a new version directory and return its ID and the shards written."""
        version_id = (
            f"{max((int(name[:8]) for name in self._writes()), default=0) + 1:08d}"
        )
        version_dir = self._path(version_id)
        if self.shard is None:
            df.write.parquet(version_dir)
            return version_id, [""]
        sharded_df = df.withColumn(_SHARD_COLUMN, expr(self.shard)).hint(
            "rebalance", _SHARD_COLUMN
        )
        sharded_df.write.parquet(version_dir, partitionBy=_SHARD_COLUMN)
        return version_id, [
            name
            for name in list_names(self.spark, version_dir)
            if name.startswith(_SHARD_COLUMN)
        ]

    def _commit(
        self, version_id: str, label: str | None, df: DataFrame, shards: dict
    ) -> _Version:
        version = _Version(label, df.schema.jsonValue(), shards)
        write_text(
            self.spark,
            self._path(version_id, _MANIFEST_FILE),
            json.dumps(version._asdict()),
        )
        return version

    def _path(self, version_id: str, subpath: str = "") -> str:
        return join_path(self.path, version_id, subpath).rstrip("/")

    def _writes(self) -> list[str]:
        return list(
            filter(_VERSION_DIR_PATTERN.match, list_names(self.spark, self.path))
        )

    def _last_completed(self) -> str | None:
        committed_ids = (
            v
            for v in reversed(self._writes())
            if exists(self.spark, self._path(v, _MANIFEST_FILE))
        )
        return next(committed_ids, None)

    def _latest(self) -> _Version | None:
        version_id = self._last_completed()
        return version_id and _Version(
            **json.loads(read_text(self.spark, self._path(version_id, _MANIFEST_FILE)))
        )

    def _shards(self) -> dict[str, list[str]]:
        latest = self._latest()
        return latest.shards if latest else {}
