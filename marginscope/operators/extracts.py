"""Parse raw CSV extracts, stored as one ``csv_text`` per ``file_id``, each with its own schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    posexplode,
    size,
    when,
)

from marginscope.columns import MONEY_TYPE, ORDER_HEADER_MAPPING
from marginscope.functions.csv_text import (
    parse_csv_fields,
    quotes_are_closed,
    strict_cast,
    split_lines,
)
from marginscope.functions.headers import snake_case
from marginscope.session import shuffle_partitions

# Source headers to read from a branch extract, mapped to their data types.
EXTRACT_TYPES = {
    "LedgerID": "bigint",
    "InvoiceIDLine": "int",
    "BILL TO_CustomerID": "bigint",
    "BILL TO_CustomerName": "string",
    "InvoiceDate": "date",
    "Return?": "int",
    "ShipQty": MONEY_TYPE,
    "Net Revenue": MONEY_TYPE,
    "GrossProift": MONEY_TYPE,
}


def describe_headers(files: DataFrame) -> DataFrame:
    """Return ``position``, ``source_name``, ``clean_name`` and ``collides`` for each header field."""
    fields = _with_headers(files).selectExpr(
        "file_id", "posexplode(headers) AS (i, source_name)"
    )
    normalized = fields.select(
        "file_id",
        expr("i + 1 AS position"),
        "source_name",
        snake_case(col("source_name")).alias("clean_name"),
    )
    return normalized.withColumn(
        "collides", count("*").over(Window.partitionBy("file_id", "clean_name")) > 1
    )


def parse_records(
    files: DataFrame,
    types: Mapping[str, str] = EXTRACT_TYPES,
    header_mapping: Mapping[str, str] = ORDER_HEADER_MAPPING,
) -> DataFrame:
    """Parse each record into ``file_id``, ``record_no``, ``status``, typed values and ``raw_line``.

    ``status`` is ``bad_shape`` for an unclosed quote or a wrong field count, ``bad_value`` for a
    field that fails a strict cast, and otherwise ``ok``. Values are populated only for valid
    records. Fields are resolved by header name; missing headers and empty fields produce null.
    """
    positions = array(
        *(array_position("headers", header).cast("int") for header in types)
    )
    records = expr("array_remove(slice(lines, 2, size(lines)), '')")
    numbered = (
        _with_headers(files)
        .withColumn("lines", split_lines(col("csv_text")))
        .withColumns({"width": size("headers"), "positions": positions})
        .select(
            "file_id", "width", "positions", posexplode(records).alias("i", "raw_line")
        )
    )
    # Repartition before parsing to avoid skew, since one file may contain most of the records.
    repartitioned = numbered.repartition(
        shuffle_partitions(files.sparkSession), "file_id", "i"
    )

    raw_values = expr("transform(positions, p -> nullif(get(fields, p - 1), ''))")
    typed_columns = {
        header_mapping[header]: strict_cast(expr(f"texts[{i}]"), data_type)
        for i, (header, data_type) in enumerate(types.items())
    }
    parsed = repartitioned.withColumn("fields", parse_csv_fields(col("raw_line")))
    parsed = parsed.withColumn("texts", raw_values).withColumns(typed_columns)

    well_formed = quotes_are_closed(col("raw_line")) & expr("size(fields) = width")
    cast_failed = " OR ".join(
        f"texts[{i}] IS NOT NULL AND {column} IS NULL"
        for i, column in enumerate(typed_columns)
    )
    status = (
        when(~well_formed, "bad_shape")
        .when(expr(cast_failed), "bad_value")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).selectExpr(
        "file_id",
        "i + 1 AS record_no",
        "status",
        *(f"if(status = 'ok', {column}, NULL) AS {column}" for column in typed_columns),
        "raw_line",
    )


def _with_headers(files: DataFrame) -> DataFrame:
    first_line = split_lines(col("csv_text"), limit=2)[0]
    return files.where("csv_text != ''").withColumn(
        "headers", parse_csv_fields(first_line)
    )
