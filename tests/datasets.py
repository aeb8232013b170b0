"""Edge-case variants of the sample tables. All data quality issues injected here are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marginscope.session import SMALL_GROUP_ROWS, SORTED_RANGE_ROWS

# These settings force even tiny tables through the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_GROUP_ROWS: "10",
    SORTED_RANGE_ROWS: "10",
}

# Table name -> columns that are never null.
NON_NULL_COLUMNS = {
    "invoice_lines": {"invoice_line_id", "loaded_at"},
    "order_lines": {"ledger_id", "loaded_at"},
    "cohort_limits": {"cohort", "cost_format", "cost_metric"},
    "watchlist": set(),
    "watchlist_uploads": {"upload_id", "uploaded_at"},
    "watchlist_edits": {"edit_id", "edited_at"},
    "bill_to_accounts": {"bill_to_customer_id"},
    "product_catalog": {"product_id"},
    "commodity_codes": {"commodity_code"},
    "price_branches": {"price_branch_id"},
    "price_matrix": {"price_class_matrix_id"},
    "extract_files": {"file_id", "file_name", "delivered_at"},
}

# Tables that allow duplicates, and the column to skew so that one value gets a third of the rows.
HOT_KEY_COLUMNS = {
    "invoice_lines": "l3_customer",
    "order_lines": "bill_to_customer_id",
    "watchlist": "user_cred",
    "watchlist_uploads": "user_cred",
    "price_matrix": "effective_date",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "UNKNOWN",
    "a_b | c",
    "Ünï😀",
    'it\'s \\ "quoted"',
    "two\nlines ",
]


def write_edge_case_tables(source_dir: Path, output_dir: Path, seed: int = 7) -> str:
    """Copy the source tables, injecting nulls, edge-case values, a hot key and duplicate rows."""
    rng = random.Random(seed)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        template_row = dict(rows[-1])
        for row in rows:
            if name in HOT_KEY_COLUMNS and rng.random() < 1 / 3:
                row[HOT_KEY_COLUMNS[name]] = template_row[HOT_KEY_COLUMNS[name]]
            for column, value in row.items():
                if column not in non_null_cols and rng.random() < 0.05:
                    row[column] = _inject_edge_case(value, rng)
        if name in HOT_KEY_COLUMNS:
            rows += rng.sample(rows, len(rows) // 10) + [template_row] * (
                len(rows) // 4
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: Path, output_dir: Path) -> str:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    for name in NON_NULL_COLUMNS:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _inject_edge_case(value, rng: random.Random):
    if rng.random() < 0.6:
        return None
    if isinstance(value, str):
        return rng.choice([*EDGE_CASE_STRINGS, value.upper(), value + " "])
    if isinstance(value, Decimal):
        return rng.choice([Decimal(0), -value, value * 1000, Decimal("0.01")])
    if isinstance(value, dt.date):
        return value - dt.timedelta(days=rng.randrange(1500))
    if isinstance(value, int):
        return rng.choice([0, -1, 9])
    return value
