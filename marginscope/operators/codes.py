"""Numeric surrogate keys that replace string keys in large joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from marginscope.functions.sqltext import name
from marginscope.operators.joins import null_safe_join
from marginscope.sources.scratch import materialize


class Codebook:
    """Hash encoder for the columns of ``keys``, which must contain every key combination in use.

    Each code is the hash of its string, so encoding needs no join. Nulls are preserved. If there is
    a hash collision, all keys are left unencoded.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = materialize(keys.distinct())
        keys_sql = ", ".join(f"string({name(key)})" for key in keys.columns)
        distinct_values = self._keys.selectExpr(
            f"explode(array({keys_sql})) AS text"
        ).distinct()
        self._is_unique = (
            distinct_values.groupBy(_code("text")).count().where("count > 1").isEmpty()
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the key columns present in ``rows`` with their codes."""
        present_keys = [key for key in self._keys.columns if key in rows.columns]
        return (
            rows.withColumns({key: _code(key) for key in present_keys})
            if self._is_unique
            else rows
        )

    def decode(self, summary: DataFrame) -> DataFrame:
        """Restore the original key values. Expects all key columns and few rows per key."""
        text_cols = {key: f"_text_{i}" for i, key in enumerate(self._keys.columns)}
        lookup = self._keys.withColumns(
            {text_col: col(name(key)) for key, text_col in text_cols.items()}
        )
        joined = null_safe_join(summary, self.encode(lookup), self._keys.columns)
        return joined.selectExpr(
            *(f"{name(text_cols.get(c, c))} AS {name(c)}" for c in summary.columns)
        )


def _code(key: str) -> Column:
    return expr(f"if({name(key)} IS NULL, NULL, xxhash64(string({name(key)})))")
