"""Update the stored watchlist. Each update writes a new version, so a failure loses no data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marginscope.operators.watchlists import apply_edits, apply_uploads
from marginscope.sources.versioned import VersionedTable


def store_uploads(
    uploads: DataFrame, target: str, initial: DataFrame | None = None
) -> DataFrame:
    """Apply ``uploads`` to the store at ``target`` and read back the new version.

    If the store does not exist yet, it is seeded with ``initial``.
    """
    return _apply_to_store(apply_uploads, uploads, target, initial)


def store_edits(
    edits: DataFrame, target: str, initial: DataFrame | None = None
) -> DataFrame:
    """Apply ``edits`` to the store, like :func:`store_uploads`. Edits may add a column."""
    return _apply_to_store(apply_edits, edits, target, initial)


def _apply_to_store(
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    changes: DataFrame,
    target: str,
    initial: DataFrame | None,
) -> DataFrame:
    store = VersionedTable(changes.sparkSession, target)
    current = store.read() if initial is None or store.exists() else initial
    store.replace(apply_changes(current, changes))
    return store.read()
