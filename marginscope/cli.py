"""Command-line interface. Cluster, checkpoint and database settings come from the Spark config."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from marginscope.columns import INVOICE_HEADER_MAPPING, ORDER_HEADER_MAPPING
from marginscope.jobs import reporting, root_cause
from marginscope.jobs.inputs import read_order_lines
from marginscope.jobs.invoice_reports import BenchmarkMethod, Grain
from marginscope.operators.priority import MODES
from marginscope.operators.quantiles import FINE_ACCURACY
from marginscope.plans.catalog import all_reports
from marginscope.quality.gate import QualityGateError
from marginscope.quality.report import RESULT_COLUMNS, run_checks
from marginscope.quality.rules import load_rule_set
from marginscope.session import build_session
from marginscope.sources.files import read_parquet, write_parquet
from marginscope.sources.jdbc import get_session_database
from marginscope.sources.warehouse import (
    DatabaseWarehouse,
    FolderWarehouse,
    ParquetWarehouse,
    Warehouse,
)

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marginscope").setLevel(logging.INFO)
    try:
        return arguments.run(arguments) or 0
    except (ValueError, FileNotFoundError, QualityGateError) as error:
        log.error("%s", error, exc_info=arguments.traceback)
        return 1


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    settings = reporting.Settings(
        validate=arguments.validate or bool(arguments.rules),
        rule_sets={table: load_rule_set(path) for table, path in arguments.rules},
        months=arguments.months,
        method=BenchmarkMethod(
            quarters=arguments.quarters,
            accuracy=FINE_ACCURACY if arguments.approximate else None,
        ),
        grain=Grain(arguments.grain),
        metrics=arguments.metrics,
        headers=_load_header_mapping(arguments, INVOICE_HEADER_MAPPING),
    )
    run_args = (
        spark,
        arguments.source,
        _warehouse(spark, arguments),
        arguments.run_timestamp,
    )
    reporting.refresh(*run_args, arguments.table or list(reporting.TABLES), settings)


def _run_investigate(arguments: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = _warehouse(spark, arguments)
    lines = read_order_lines(
        spark, arguments.source, _load_header_mapping(arguments, ORDER_HEADER_MAPPING)
    )
    result = root_cause.investigate(lines, arguments.mode)
    for kind, df in {"priority": result.cases, "extreme": result.extreme}.items():
        table = f"t_{kind}_{arguments.mode}"
        warehouse.overwrite(table, df)
        log.info("Published %s", table)


def _run_check(arguments: argparse.Namespace) -> int:
    spark = build_session()
    master_tables = {
        table: read_parquet(spark, path) for table, path in arguments.master
    }
    rule_set = load_rule_set(arguments.rules)
    report = run_checks(read_parquet(spark, arguments.source), rule_set, master_tables)
    report.to_frame().select(*RESULT_COLUMNS).show(len(report.findings), truncate=False)
    print(f"Score {report.score:g}; {report.required_score:g} is required")
    return 0 if report.is_acceptable else 1


def _run_report(arguments: argparse.Namespace) -> None:
    report_df = all_reports()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        write_parquet(report_df, arguments.output, "error")
    else:
        report_df.show()


def _list_reports(_: argparse.Namespace) -> None:
    for name, report in all_reports().items():
        print(f"{name:32}{report.__doc__.splitlines()[0]}")


def _warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.database_schema:
        return DatabaseWarehouse(
            spark, get_session_database(spark), arguments.database_schema
        )
    return (FolderWarehouse if arguments.plain else ParquetWarehouse)(
        spark, arguments.target
    )


def _load_header_mapping(
    arguments: argparse.Namespace, default: Mapping[str, str]
) -> Mapping[str, str]:
    return (
        json.loads(Path(arguments.headers).read_text())
        if arguments.headers
        else default
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marginscope", description=__doc__)
    parser.add_argument(
        "--traceback", action="store_true", help="show where an error arose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, description: str, publishes: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        if publishes:
            subparser.add_argument(
                "--source", required=True, help="Parquet path of the lines"
            )
            target_group = subparser.add_mutually_exclusive_group(required=True)
            target_group.add_argument(
                "--target", help="folder to publish Parquet tables in"
            )
            target_group.add_argument(
                "--database-schema", help="database schema to publish tables in"
            )
            subparser.add_argument(
                "--plain", action="store_true", help="write unversioned folders"
            )
            subparser.add_argument(
                "--headers", help="JSON file that maps source to standard names"
            )
        return subparser

    table_path_kwargs = {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("TABLE", "PATH"),
    }
    now = f"{dt.datetime.now(dt.UTC):%Y-%m-%d %H:%M:%S}"

    refresh = add_command(
        "refresh", _run_refresh, "publish the invoice reporting tables", publishes=True
    )
    refresh.add_argument(
        "--run-timestamp", default=now, help="repeat it to resume a stopped run"
    )
    refresh.add_argument(
        "--table", action="append", choices=reporting.TABLES, help="default: all"
    )
    refresh.add_argument("--months", type=int, default=reporting.Settings.months)
    refresh.add_argument(
        "--grain", nargs="+", default=Grain.columns, help="columns to report by"
    )
    refresh.add_argument("--metrics", nargs="+", default=reporting.Settings.metrics)
    refresh.add_argument(
        "--quarters", nargs="+", help="weight only these quarters, like Q2'23"
    )
    refresh.add_argument(
        "--approximate", action="store_true", help="allow a tiny rank error"
    )
    refresh.add_argument(
        "--validate", action="store_true", help="check each table before writing"
    )
    refresh.add_argument(
        "--rules", **table_path_kwargs, help="validate, using this rule set for TABLE"
    )

    investigate = add_command(
        "investigate", _run_investigate, "find priority accounts", publishes=True
    )
    investigate.add_argument("--mode", required=True, choices=MODES)

    check = add_command(
        "check", _run_check, "check a Parquet table; exit with 1 if it scores too low"
    )
    check.add_argument("--source", required=True)
    check.add_argument("--rules", required=True, help="rule set as a JSON or YAML file")
    check.add_argument(
        "--master", **table_path_kwargs, help="a table that foreign key rules name"
    )

    report = add_command("report", _run_report, "run a ready-made report")
    report.add_argument("name", choices=all_reports(), metavar="NAME")
    report.add_argument(
        "--data-dir", required=True, help="folder that holds the source tables"
    )
    report.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )

    add_command("list", _list_reports, "list the ready-made reports")
    return parser
