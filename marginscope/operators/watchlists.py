"""Apply uploads and edits to the analysts' watchlist, a table of entries keyed by owner.

Owners are matched exactly, and a null owner never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from marginscope.functions.sqltext import name, text
from marginscope.operators.joins import join_lookup

OWNER = "user_cred"
EDITABLE_COLUMNS = ("review_status", "remark", "assigned_team")

_UPLOAD_KEY = ("uploaded_at", "upload_id")


def append_or_replace(
    stored: DataFrame, new_rows: DataFrame, owner: str | None = None
) -> DataFrame:
    """Append ``new_rows`` to the watchlist, replacing the existing rows of ``owner`` if given."""
    if owner is not None:
        stored = stored.where(~col(OWNER).eqNullSafe(owner))
    return stored.unionByName(new_rows, allowMissingColumns=True)


def initialize_journal(
    stored: DataFrame, owner: str, column: str, value: object
) -> DataFrame:
    """Set ``column`` to ``value`` on the rows of ``owner``. A new column is null on other rows."""
    existing_value = col(name(column)) if column in stored.columns else None
    return stored.withColumn(
        column, when(col(OWNER) == owner, value).otherwise(existing_value)
    )


def apply_uploads(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Apply a batch of uploads, with the same result as applying them one by one in order."""
    return journal_to_watchlist(
        settle(open_journal(stored, uploads).unionByName(to_journal(uploads)))
    )


def to_journal(uploads: DataFrame) -> DataFrame:
    """Convert uploads to journal entries, plus a reset row for each non-null ``upload_owner``.

    Every journal row carries its upload's timestamp and id. These alone determine which entries
    are retained, so uploads can be journalled in any order and in batches of any size.
    """
    entries = uploads.drop("upload_owner").withColumn("is_reset", lit(False))
    owned_uploads = uploads.where("upload_owner IS NOT NULL")
    resets = owned_uploads.selectExpr(
        *_UPLOAD_KEY, f"upload_owner AS {OWNER}", "true AS is_reset"
    )
    return entries.unionByName(resets, allowMissingColumns=True)


def open_journal(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Convert stored entries to journal rows whose null upload key sorts before all ``uploads``."""
    null_upload_key = {
        column: lit(None).cast(uploads.schema[column].dataType)
        for column in _UPLOAD_KEY
    }
    return stored.withColumns({**null_upload_key, "is_reset": lit(False)})


def settle(journal: DataFrame) -> DataFrame:
    """Compact a journal, keeping each owner's latest reset and dropping entries older than it."""
    upload_key = f"struct({', '.join(_UPLOAD_KEY)})"
    latest_resets = (
        journal.where("is_reset")
        .groupBy(OWNER)
        .agg(expr(f"max({upload_key}) AS _last"))
    )
    entries = join_lookup(journal.where("NOT is_reset"), latest_resets, [OWNER])
    current_entries = entries.where(f"_last IS NULL OR {upload_key} >= _last").drop(
        "_last"
    )
    resets = latest_resets.selectExpr(OWNER, "_last.*", "true AS is_reset")
    return current_entries.unionByName(resets, allowMissingColumns=True)


def journal_to_watchlist(journal: DataFrame) -> DataFrame:
    """Convert a compacted journal to a watchlist by dropping reset rows and metadata columns."""
    return journal.where("NOT is_reset").drop("is_reset", *_UPLOAD_KEY)


def apply_edits(
    stored: DataFrame, edits: DataFrame, editable: Sequence[str] = EDITABLE_COLUMNS
) -> DataFrame:
    """Apply the latest edit for each owner and column to the watchlist.

    An edit may set a value to null. Edits to columns that are not in ``editable`` are ignored.
    """
    edit_struct = "struct(edited_at, edit_id, column_value)"
    latest_edit_aggs, updated_cols = {}, {}
    for column in editable:
        edit_col = f"_edit_{len(latest_edit_aggs)}"
        latest_edit_aggs[edit_col] = expr(
            f"max(if(column_name = {text(column)}, {edit_struct}, NULL)) AS {edit_col}"
        )
        existing_value = name(column) if column in stored.columns else "NULL"
        updated_cols[column] = expr(
            f"if({edit_col} IS NULL, {existing_value}, {edit_col}.column_value)"
        )
    edits_by_owner = (
        edits.where(f"{OWNER} IS NOT NULL")
        .groupBy(OWNER)
        .agg(*latest_edit_aggs.values())
    )
    return (
        join_lookup(stored, edits_by_owner, [OWNER])
        .withColumns(updated_cols)
        .drop(*latest_edit_aggs)
    )
