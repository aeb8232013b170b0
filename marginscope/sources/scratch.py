"""Checkpoint and stage intermediate results in storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from marginscope.session import TemporarySettings, is_local_mode
from marginscope.sources.filesystem import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STAGING_SETTINGS = TemporarySettings(
    {
        # Force AQE skew join handling for staged writes, regardless of the session's settings.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Upstream shuffle files are no longer needed once the table is written.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
)


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    If the setting is missing, local mode falls back to a temporary directory that is deleted on
    exit. On a cluster this raises instead, because executors cannot share a local directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _resolve_app_dir(spark)
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return join_path(get_app_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and return a DataFrame backed by a reliable checkpoint.

    Unlike caching, this truncates the lineage, survives executor loss, and cannot serve stale
    rows to a later run that reads the same path.
    """
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Return the result of :func:`materialize` and SQL ``aggregates`` computed in the same pass."""
    observation = Observation()
    metrics = {
        f"measure_{i}": F.expr(aggregate) for i, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, list(map(observation.get.get, metrics))


def stage(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later scans benefit from column pruning.

    A row group cannot be split across tasks, so use small ones when rows are expensive to process.
    """
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    return _write_and_read(df, new_scratch_path(df.sparkSession, "staged"), **options)


class StagingArea:
    """Context manager that stages DataFrames as Parquet and deletes their directories on exit.

    Each directory is uniquely named and created by this class. Use :func:`stage` for results that
    must outlive the block. Spark can optimize a skewed join only if both sides come directly from
    a shuffle, so stage an aggregate before joining it back onto skewed rows.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
        folder = new_scratch_path(df.sparkSession, "scratch")
        staged_df = _write_and_read(df, folder)
        self._folders[staged_df] = folder
        return staged_df

    def store_counting(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Stage ``df`` and count its rows, or those matching ``condition``, in a single pass."""
        observation = Observation()
        count_expr = count(lit(1)) if condition is None else count_if(condition)
        return (
            self.store(df.observe(observation, count_expr.alias("rows"))),
            observation.get["rows"],
        )

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete data staged by :meth:`store` without waiting for the block to exit."""
        for df in staged_dfs:
            fs, hadoop_path = resolve_hadoop_path(
                df.sparkSession, self._folders.pop(df)
            )
            fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, folder: str, **options: int) -> DataFrame:
    with _STAGING_SETTINGS.applied(df.sparkSession):
        df.write.options(**options).parquet(folder, mode="error")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _resolve_app_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="marginscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
