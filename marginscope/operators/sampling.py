"""Deterministic, size-limited sampling that is independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from marginscope.functions.sqltext import name


def hash_sample(
    df: DataFrame, max_rows: int, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``keys`` (all columns by default).

    With a plain limit, every task would send ``max_rows`` rows to a single task. To avoid this,
    the input is counted and prefiltered to about twice the sample size before the limit.
    """
    row_hash = shiftrightunsigned(xxhash64(*map(name, keys or df.columns)), 11)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(row_hash < fraction * 2**53).orderBy(row_hash).limit(max_rows)
