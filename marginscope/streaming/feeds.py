"""Shared streaming utilities: file sources, upsert sinks and available-now execution.

Each job returns a configured ``DataStreamWriter``. Start it with any trigger to keep it running,
or pass it to :func:`run_available_batches`. A restarted job resumes from its checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from marginscope.functions.sqltext import name
from marginscope.sources.files import read_parquet, require_value
from marginscope.sources.filesystem import join_path, read_text
from marginscope.sources.scratch import new_scratch_path
from marginscope.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000

# Per-type sentinels that mark a column as missing from a file. They never occur in real data.
_MISSING_SENTINELS = {
    "string": r"\u0000absent",
    "int": str(-(2**31) + 7),
    "bigint": str(-(2**63) + 7),
    "double": "-1.797e308",
    "date": "0001-01-07",
    "timestamp": "0001-01-07",
    "timestamp_ntz": "0001-01-07",
}


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` in bounded micro-batches.

    Each column of ``schema`` may appear under its own name or under a source name that ``headers``
    maps to it. If a file has neither, the batch that needs the column fails.
    """
    case_sensitive = spark.conf.get("spark.sql.caseSensitive") == "true"
    read_fields, columns = [], []
    for field in StructType.fromDDL(schema):
        aliases = [
            source for source, target in (headers or {}).items() if target == field.name
        ]
        unique_names = {
            s if case_sensitive else s.lower(): s for s in [field.name, *aliases]
        }
        # Spark fills a column missing from a file with its default value, or null if none is set.
        metadata = {"EXISTS_DEFAULT": _missing_sentinel_sql(field.dataType)}
        candidates = [
            StructField(s, field.dataType, metadata=metadata)
            for s in unique_names.values()
        ]
        read_fields += candidates
        columns.append(_coalesce_present(candidates).alias(field.name))
    reader = spark.readStream.schema(StructType(read_fields))
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(require_value(source_dir, "feed folder")).select(columns)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    min_batches: int = 3,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay a table as a stream of at least ``min_batches`` batches, if it has that many rows.

    The rows are always copied, without a shuffle, into suitably small files. To stream a table in
    place, use :func:`read_file_stream`.
    """
    df = read_parquet(spark, path)
    staging_dir = new_scratch_path(spark, "feed")
    df.write.option("maxRecordsPerFile", max(df.count() // min_batches, 1)).parquet(
        staging_dir
    )
    num_files = len(read_parquet(spark, staging_dir).inputFiles())
    return read_file_stream(
        spark,
        staging_dir,
        schema,
        min(num_files // min_batches or 1, FILES_PER_BATCH),
        headers,
    )


def upsert_into(
    aggregates: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation after each micro-batch.

    The rows hold totals rather than increments, so replaying a batch after a restart is
    idempotent.
    """
    return merge_exactly_once(aggregates, table, checkpoint).outputMode("update")


def merge_exactly_once(
    stream_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    take_over: bool = False,
) -> DataStreamWriter:
    """Merge each micro-batch into ``table`` exactly once.

    Each write is labelled with its stream and batch IDs so that replayed batches are skipped. A new
    checkpoint has no record of the files already ingested, so a table written by another stream is
    rejected unless ``take_over`` confirms that the source is new.
    """
    spark = stream_df.sparkSession

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(read_text(spark, join_path(checkpoint, "metadata")))[
            "id"
        ]
        label = f"{stream_id}/{batch_id}"
        last_label = table.last_label()
        if last_label and not last_label.startswith(stream_id) and not take_over:
            raise ValueError(
                f"{table.path} belongs to a stream with another checkpoint"
            )
        if label != last_label:
            table.merge(batch_df, label)
        else:
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merge_batch
    )


def run_available_batches(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _coalesce_present(candidates: list[StructField]) -> Column:
    expected_names = " or ".join(field.name for field in candidates)
    result = raise_error(
        f"A file of the feed lacks the required column {expected_names}"
    )
    for field in candidates:
        value = col(name(field.name))
        sentinel = expr(_missing_sentinel_sql(field.dataType))
        result = when(value.eqNullSafe(sentinel), result).otherwise(value)
    return result


def _missing_sentinel_sql(data_type: DataType) -> str:
    type_name = data_type.simpleString()
    if isinstance(data_type, DecimalType):
        value = f"-{'9' * data_type.precision}e-{data_type.scale}"
    elif type_name in _MISSING_SENTINELS:
        value = _MISSING_SENTINELS[type_name]
    else:
        raise ValueError(
            f"A feed cannot tell whether files lack a column of type {type_name}"
        )
    return f"CAST('{value}' AS {type_name})"
