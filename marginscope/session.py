"""SparkSession setup and accessors for the session configuration used by operators."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_GROUP_ROWS = "spark.marginscope.smallGroupRows"
SORTED_RANGE_ROWS = "spark.marginscope.sortedRangeRows"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, and stages with many metrics come close.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs that scan their input several times would otherwise recompile the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each order line expands to 23 metric values, so even 512 KB of input justifies a task.
    "spark.sql.files.openCostInBytes": "512k",
}

# Applied outside local mode, unless already set in the cluster configuration.
CLUSTER_DEFAULTS = {
    # Streaming state grows with the number of accounts, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "marginscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if not is_local_mode(spark):
        for key, value in CLUSTER_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


class TemporarySettings:
    """Reference-counted config overrides, active while any thread is inside :meth:`applied`."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = settings
        self._lock = threading.Lock()
        self._users: Counter[SparkSession] = Counter()
        self._before: dict[SparkSession, dict[str, str | None]] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the settings for the duration of a ``with`` block."""
        with self._lock:
            if not self._users[spark]:
                self._before[spark] = {
                    key: spark.conf.get(key, None) for key in self._settings
                }
                _apply_settings(spark, self._settings)
            self._users[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users -= Counter([spark])
                if not self._users[spark]:
                    _apply_settings(spark, self._before.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def small_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group, with all their metrics, that a task may hold in memory."""
    return int(spark.conf.get(SMALL_GROUP_ROWS, "20000"))


def sorted_range_rows(spark: SparkSession) -> int:
    """Return the maximum number of values per group that a single task may sort."""
    return int(spark.conf.get(SORTED_RANGE_ROWS, "500000"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast limit for lookup tables in bytes; negative if broadcasting is disabled.

    Uses ``spark.sql.autoBroadcastJoinThreshold`` if set. Spark's default is conservative because
    it applies to size estimates. Lookup tables are measured, so the default here is higher.
    """
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "64m").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
