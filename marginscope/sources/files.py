"""Parquet and CSV I/O on any file system. Credentials come from the session's Hadoop config."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginscope.sources.filesystem import join_path

WRITE_MODES = ("overwrite", "append", "ignore", "error")

# RFC 4180. Spark's defaults escape quotes with a backslash and trim spaces when writing.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Read the Parquet file or dataset at ``path``, relative to ``folder`` if given."""
    path = require_value(path, "source path")
    return spark.read.parquet(join_path(folder, path) if folder else path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table in ``data_dir``."""
    return join_path(require_value(data_dir, "data folder"), f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table by name from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table))


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    """Write a Parquet dataset using one of the :data:`WRITE_MODES`."""
    df.write.parquet(
        require_value(path, "target path"),
        validate_write_mode(mode),
        list(partition_by) or None,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV with a header. If no schema is given, it is inferred in an extra pass.

    Empty fields are read as null, and records that do not match the schema raise an error. With
    ``multi_line``, each file is read by a single task; disable it to let Spark split large files.
    """
    reader = spark.read.options(**_CSV_DIALECT, multiLine=multi_line, mode="FAILFAST")
    return reader.csv(
        require_value(path, "source path"), schema=schema, inferSchema=schema is None
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of UTF-8 CSV files with headers, compatible with :func:`read_csv`."""
    df.write.options(**_CSV_DIALECT).csv(
        require_value(path, "target path"), validate_write_mode(mode)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_value(value: object, description: str) -> str:
    """Return ``value`` as a string, or raise a ValueError naming ``description`` if it is empty."""
    if not value:
        raise ValueError(f"A {description} is required")
    return str(value)


def validate_write_mode(mode: str) -> str:
    """Return ``mode``, or raise a ValueError if it is not in :data:`WRITE_MODES`."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
        )
    return mode
