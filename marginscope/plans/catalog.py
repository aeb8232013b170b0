"""Look up built-in reports by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginscope.plans import (
    accounts,
    distributions,
    invoices,
    models,
    orders,
    quality,
    reporting,
    storage,
    streams,
    watchlists,
)

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    reporting,
    invoices,
    distributions,
    accounts,
    orders,
    storage,
    watchlists,
    quality,
    streams,
    models,
)


def all_reports() -> dict[str, Report]:
    """Return every public function defined in the report modules, keyed by name."""
    return {
        name: member
        for module in _REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
