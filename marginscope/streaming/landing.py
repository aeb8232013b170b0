"""Ingest invoice lines into a deduplicated landing table, however late duplicates arrive.

``dropDuplicates`` would need unbounded state. Duplicates have the same ``loaded_at``, so each
batch is instead deduplicated against the matching load-time range of the landing table.
This also makes batch retries idempotent, even after a partial write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marginscope.functions.dates import month_start
from marginscope.sources.filesystem import exists

PARTITION = "load_month"

# By default, completed task output from a killed write stays hidden and is committed with the next
# write, duplicating its rows. Committer v2 commits per task, so deduplication sees those rows.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def land_invoice_lines(
    lines: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Append a stream's new rows to the Parquet table at ``target``, partitioned by load month."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch_df, _: land_batch(batch_df, target))


def land_batch(batch_df: DataFrame, target: str) -> None:
    """Append the distinct rows of ``batch_df`` that are not already in ``target``.

    A single aggregation deduplicates both within the batch and against existing rows.
    """
    incoming_df = batch_df.withColumn(
        PARTITION, month_start(col("loaded_at").cast("date"))
    )
    flagged_df = incoming_df.withColumn("is_new", lit(True))
    if exists(batch_df.sparkSession, target):
        existing_df = read_landed(batch_df.sparkSession, target, batch_df.schema).where(
            _load_time_filter(incoming_df)
        )
        flagged_df = flagged_df.unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
    deduped_df = flagged_df.groupBy(*incoming_df.columns).agg(
        expr("bool_and(is_new) AS is_new")
    )
    new_df = deduped_df.where("is_new").drop("is_new")
    new_df.write.options(**_COMMITTER_V2_OPTIONS).parquet(target, "append", [PARTITION])


def read_landed(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read the landing table, including ``load_month``. Empty if no rows have landed yet."""
    return spark.read.schema(StructType(list(schema)).add(PARTITION, "date")).parquet(
        target
    )


def _load_time_filter(incoming_df: DataFrame) -> Column:
    """Build a predicate that prunes landed partitions and files to a batch's load-time range."""
    months, min_loaded_at, max_loaded_at = incoming_df.selectExpr(
        f"collect_set({PARTITION})", "string(min(loaded_at))", "string(max(loaded_at))"
    ).first()
    bounds = (
        lit(bound).cast(incoming_df.schema["loaded_at"].dataType)
        for bound in (min_loaded_at, max_loaded_at)
    )
    return col(PARTITION).isin(months) & col("loaded_at").between(*bounds)
