"""Quality gate that publishes a table only if it meets the required score."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginscope.operators.cleaning import add_load_date
from marginscope.quality.report import RESULT_COLUMNS, QualityReport, run_checks
from marginscope.quality.rules import RuleSet
from marginscope.sources.warehouse import Warehouse

VALIDATION_LOG = "data_validation_report"


class QualityGateError(RuntimeError):
    """Raised when a low quality score blocks a write. See ``report`` for the failed rules."""

    def __init__(self, table: str, report: QualityReport) -> None:
        super().__init__(
            f"{table} was not written: its quality score is {report.score:g},"
            f" and {report.required_score:g} is required"
        )
        self.report = report


def log_report(
    report: QualityReport, warehouse: Warehouse, job_name: str, run_timestamp: str
) -> DataFrame:
    """Append a report to the validation log and return the appended rows."""
    log_df = report.to_frame().select(lit(job_name).alias("job_name"), *RESULT_COLUMNS)
    log_df = add_load_date(log_df, run_timestamp)
    warehouse.append(VALIDATION_LOG, log_df)
    return log_df


def validate_and_publish(
    df: DataFrame,
    rule_set: RuleSet,
    warehouse: Warehouse,
    table: str,
    run_timestamp: str,
    reference_tables: Mapping[str, DataFrame] | None = None,
) -> QualityReport:
    """Validate ``df``, log the report under the table's name, and overwrite the table.

    Raises :class:`QualityGateError` and leaves the table unchanged if the required score is not
    met. ``df`` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    report = run_checks(df, rule_set, reference_tables)
    log_report(report, warehouse, table, run_timestamp)
    if not report.is_acceptable:
        raise QualityGateError(table, report)
    warehouse.overwrite(table, df)
    return report
