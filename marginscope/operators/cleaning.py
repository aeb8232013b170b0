"""Pre- and post-processing helpers for selecting, renaming, filtering and filling nulls."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, transform

from marginscope.functions.dates import subtract_months
from marginscope.functions.headers import snake_case
from marginscope.functions.labels import INDICATOR_LABELS, flag_label
from marginscope.functions.sqltext import name, text


def select_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` without duplicates, raising one error that lists any missing ones."""
    required = list(dict.fromkeys(columns))
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df.selectExpr(*map(name, required))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using ``mapping``, raising ``ValueError`` on duplicate names."""
    new_names = [mapping.get(column, column) for column in df.columns]
    duplicates = sorted(
        column for column, count in Counter(new_names).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df if new_names == df.columns else df.toDF(*new_names)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Convert column names to snake_case, raising ``ValueError`` on duplicate names."""
    headers = array(*map(lit, df.columns))
    normalized = (
        df.sparkSession.range(1).select(transform(headers, snake_case)).first()[0]
    )
    return rename_columns(df, dict(zip(df.columns, normalized)))


def latest_date(df: DataFrame, date_col: str = "invoice_date") -> dt.date | None:
    """Return the latest date in a date or timestamp column, or None if it has no values."""
    return df.agg(F.max(date_col).cast("date")).first()[0]


def on_or_after(df: DataFrame, date_col: str, start_date: dt.date | None) -> Column:
    """Build the predicate ``date_col >= start_date``, which is null if either side is null.

    The literal is cast to the column's type to allow predicate pushdown and partition pruning.
    """
    return col(name(date_col)) >= lit(start_date).cast(df.schema[date_col].dataType)


def filter_trailing_months(
    df: DataFrame,
    months: int = 24,
    date_col: str = "invoice_date",
    latest: dt.date | None = None,
) -> DataFrame:
    """Keep rows dated at most ``months`` calendar months before ``latest``, dropping null dates.

    ``latest`` defaults to the maximum date in ``df``; ``ValueError`` is raised if there is none.
    """
    latest = latest or latest_date(df, date_col)
    if latest is None:
        raise ValueError(f"No row has a value for {date_col}")
    return df.where(on_or_after(df, date_col, subtract_months(latest, months)))


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value`` or is null."""
    return df.where(col(name(column)) != value)


def exclude_combinations(
    df: DataFrame, columns: Sequence[str], combinations: Iterable[Sequence[str]]
) -> DataFrame:
    """Drop rows whose ``columns`` match a listed combination, with nulls matching any value."""
    predicates = [
        " AND ".join(
            f"{name(c)} = {text(v)}" for c, v in zip(columns, values, strict=True)
        )
        for values in combinations
    ]
    return df.where(f"NOT ({' OR '.join(predicates)})") if predicates else df


def label_flags(
    df: DataFrame, labels: Mapping[str, tuple[str, str]] = INDICATOR_LABELS
) -> DataFrame:
    """Replace 1/0 flags with their labels, skipping flag columns missing from ``df``."""
    present_flags = [flag for flag in labels if flag in df.columns]
    return df.withColumns(
        {flag: flag_label(flag, *labels[flag]) for flag in present_flags}
    )


def fill_unknown(
    df: DataFrame, placeholder: str = "UNKNOWN", columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in string columns with ``placeholder``, optionally limited to ``columns``."""
    return df.fillna(placeholder, None if columns is None else list(map(name, columns)))


def fill_by_suffix(
    df: DataFrame, defaults: Mapping[str, int | float | str]
) -> DataFrame:
    """Fill nulls using ``defaults``, which maps column name suffixes to fill values."""
    values = {
        c: value
        for c in df.columns
        for suffix, value in defaults.items()
        if c.endswith(suffix)
    }
    return df.fillna(values) if values else df


def round_measures(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Round each column in ``scales`` to its number of decimal places, with ties away from zero."""
    return df.withColumns(
        {c: expr(f"round({name(c)}, {n})") for c, n in scales.items()}
    )


def add_load_date(df: DataFrame, run_timestamp: str) -> DataFrame:
    """Add a ``load_date`` audit column identifying the run that produced each row."""
    return df.withColumn("load_date", lit(run_timestamp))
