"""Join lookup tables of any size to fact tables, handling skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from marginscope.functions.sqltext import name, names
from marginscope.session import broadcast_threshold, shuffle_partitions
from marginscope.sources.scratch import materialize, materialize_with_metrics

# Per-row overhead in a broadcast hash table, excluding field data: lengths, null bits, a pointer
# to the next row, and up to four 16-byte slots.
_ROW_OVERHEAD_BYTES = 96

MAX_CONSTANT_ROWS = 100

# Skewed keys cannot be detected up front in a stream, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 8


class Lookup:
    """A lookup table that is materialized and sized once, then joined to facts on ``keys``.

    If it fits the session's broadcast threshold, the facts are not shuffled. Otherwise both
    sides are shuffled, and skewed keys are salted to spread them across several tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        if not keys:
            raise ValueError("A lookup needs at least one key column")
        self.keys = list(keys)
        fields = [*table.schema, *(table.schema[key] for key in keys)]
        overhead = _ROW_OVERHEAD_BYTES + 8 * len(keys)
        size_exprs = [
            f"{overhead}L",
            *(_estimated_size_sql(name(f.name), f.dataType) for f in fields),
        ]
        total_bytes_sql = f"sum({' + '.join(size_exprs)})"
        self.table, (self.rows, size_bytes) = materialize_with_metrics(
            table, "count(1)", total_bytes_sql
        )
        self.broadcasts = (size_bytes or 0) <= broadcast_threshold(table.sparkSession)

    def onto(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns to ``facts`` using null-safe key equality.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        """
        if self.broadcasts:
            return null_safe_join(facts, broadcast(self.table), self.keys, how)
        return _salted_join(facts, self.table, self.keys, how)


def join_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``facts`` through a single-use :class:`Lookup`.

    If ``keys`` is empty, the table's single row is added to every fact row.
    """
    return (
        Lookup(table, keys).onto(facts, how)
        if keys
        else lookup_as_literals(facts, table)
    )


def lookup_as_literals(
    facts: DataFrame, table: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Emulate a left join to a table that is guaranteed to be tiny, such as one row per mode.

    The values are inlined as literals, which avoids materializing, sizing and joining the table.
    """
    limit = MAX_CONSTANT_ROWS if keys else 1
    rows = table.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"A table of constants may have {limit} rows here; use a Lookup"
        )
    values = {
        f.name: lit(None).cast(f.dataType) for f in table.schema if f.name not in keys
    }
    for row in rows:
        keys_match = lit(True)
        for key in keys:
            keys_match &= col(name(key)).eqNullSafe(row[key])
        for column, fallback in values.items():
            constant = lit(row[column]).cast(table.schema[column].dataType)
            values[column] = when(keys_match, constant).otherwise(fallback)
    return facts.withColumns(values)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    This does not handle skew, so use it where both sides have about one row per key.
    """
    key_aliases = {key: f"_twin_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{name(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    skewed_keys = (
        None if facts.isStreaming else broadcast(_find_skewed_keys(facts, keys))
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        if skewed_keys is None:
            return df.withColumn("_salts", lit(STREAM_SALT_BUCKETS))
        return null_safe_join(df, skewed_keys, keys)

    # The salt depends on row content and partition ID but not on row order, so it is
    # deterministic across task retries. The partition ID spreads out exact duplicates.
    hash_cols = names(
        f.name for f in facts.schema if isinstance(f.dataType, AtomicType)
    )
    salted = add_salt_count(facts).withColumn(
        "_salt",
        expr(f"nvl(pmod(xxhash64(spark_partition_id(), {hash_cols}), _salts), 0)"),
    )
    replicated = add_salt_count(table).withColumn(
        "_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    joined = null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _find_skewed_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys larger than an eighth of an average partition, with their salt counts.

    There are at most eight such keys per shuffle partition. Salt buckets must be this small
    because hash partitioning will assign several of them to the same partition.
    """
    max_keys = 8 * shuffle_partitions(facts.sparkSession)
    observation = Observation()
    key_counts = facts.groupBy(*map(name, keys)).agg(expr("count(*) AS _rows"))
    observed = key_counts.observe(observation, expr("sum(_rows) AS total"))
    top_keys = materialize(observed.orderBy(desc("_rows")).limit(max_keys))
    bucket_size = 1 if top_keys.isEmpty() else observation.get["total"] // max_keys + 1
    salt_count = expr(f"ceil(_rows / {bucket_size}) AS _salts")
    return top_keys.where(f"_rows > {bucket_size}").select(*keys, salt_count)


def _estimated_size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + nvl(octet_length({value}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    if isinstance(data_type, ArrayType):
        element_size = _estimated_size_sql("element", data_type.elementType)
        return f"16L + nvl(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return f"16L + 2L * nvl(octet_length(to_json({value})), 0)"
