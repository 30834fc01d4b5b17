"""Command-line interface for running jobs, streams, reports and built-in queries.

Each command wraps a library function. CLI arguments are generated from the function's signature,
and each path is resolved to the DataFrame, portfolio or table folder that the function expects.
"""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from taskfolio.catalog import QUERIES
from taskfolio.jobs import inserts, load, outputs, refresh, updates
from taskfolio.learning import scoring
from taskfolio.model import FEED_SCHEMAS, TABLES
from taskfolio.operators.parallel import run_concurrently
from taskfolio.reports import register_sql_functions
from taskfolio.reports.definitions import REPORTS
from taskfolio.session import start_session
from taskfolio.sources.portfolio import (
    Portfolio,
    read_feed_files,
    read_portfolio,
    stream_feed_files,
)
from taskfolio.sources.table_folder import TableFolder
from taskfolio.streaming import intake, live, monitors, totals


def _run_report(
    report: str, portfolio: Portfolio, argument: str, search_by: str | None = None
):
    """Run a single report with the given argument."""
    return REPORTS[report].find(portfolio, argument, search_by)


def _run_query(query: str, export: str):
    """Run a built-in query against a full export and its feeds."""
    return QUERIES[query](SparkSession.active(), export)


def _list_queries():
    """List the built-in queries with their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).replace('``', '')}")


def _run_sql(portfolio: Portfolio, statement: str):
    """Run SQL with the seven tables as temp views and the ten reports as table functions."""
    spark = SparkSession.active()
    for name in TABLES:
        portfolio[name].createOrReplaceTempView(name)
    register_sql_functions(spark, portfolio)
    return spark.sql(statement)


def _read_table(tables: TableFolder, table: str):
    """Read a table from a table folder."""
    return tables.read(table)


@dataclass(frozen=True)
class _Command:
    run: Callable[..., Any]
    feed: str | None = None
    streams: bool = False
    returns_rows: bool = False


_COMMANDS = {
    "rebuild": _Command(load.rebuild),
    "adopt": _Command(load.adopt),
    "dump": _Command(load.dump),
    "compact": _Command(load.compact),
    "append-batches": _Command(inserts.append_batches, "insert_rows"),
    "append-typed": _Command(inserts.append_typed_rows),
    "load-rows": _Command(inserts.load_rows, "insert_rows"),
    "stage-rows": _Command(inserts.stage_typed_rows, "insert_rows"),
    "merge-tasks": _Command(updates.merge_task_changes, "task_changes"),
    "merge-people": _Command(updates.merge_person_changes, "person_changes"),
    "update-rows": _Command(updates.update_rows, "insert_rows"),
    "refresh": _Command(refresh.refresh_portfolio),
    "refresh-ages": _Command(updates.refresh_ages),
    "remove-keys": _Command(updates.apply_removals, "key_removals"),
    "run-calls": _Command(outputs.run_report_calls, "report_calls"),
    "task-facts": _Command(outputs.write_task_facts),
    "task-history": _Command(outputs.write_task_history, "task_changes"),
    "stream-tasks": _Command(live.maintain_tasks, "task_changes", streams=True),
    "stream-progress": _Command(totals.maintain_progress, "task_changes", streams=True),
    "stream-companies": _Command(
        totals.maintain_company_summary, "task_changes", streams=True
    ),
    "stream-alerts": _Command(
        monitors.raise_late_finish_alerts, "task_changes", streams=True
    ),
    "stream-activity": _Command(
        monitors.count_project_activity, "task_changes", streams=True
    ),
    "stream-reopened": _Command(
        monitors.spot_reopened_tasks, "task_changes", streams=True
    ),
    "stream-stalled": _Command(
        monitors.watch_stalled_tasks, "task_changes", streams=True
    ),
    "stream-inserts": _Command(intake.route_offered_rows, "insert_rows", streams=True),
    "stream-ages": _Command(intake.maintain_ages, "person_changes", streams=True),
    "train": _Command(scoring.train_models),
    "score-tasks": _Command(scoring.score_open_tasks, returns_rows=True),
    "score-projects": _Command(scoring.score_projects, returns_rows=True),
    "report": _Command(_run_report, returns_rows=True),
    "query": _Command(_run_query, returns_rows=True),
    "queries": _Command(_list_queries),
    "sql": _Command(_run_sql, returns_rows=True),
    "show": _Command(_read_table, returns_rows=True),
}

_FEED_PARAMETERS = ("offered", "changes", "updates", "requests", "calls", *FEED_SCHEMAS)
_DATE_ARGUMENT_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS: dict[str, dict[str, Any]] = {
    **{
        name: {"help": "Parquet file or folder of the feed"}
        for name in _FEED_PARAMETERS
    },
    "export": {"help": "folder with one <table>.parquet per table"},
    "portfolio": {"help": "export or table folder to read the tables from"},
    "tables": {"help": "table folder that holds the tables"},
    "target": {"help": "table folder to write to"},
    "as_of": {
        **_DATE_ARGUMENT_OPTIONS,
        "help": "day for which ages are derived; today by default",
    },
    "loaded_on": {
        **_DATE_ARGUMENT_OPTIONS,
        "help": "day for which the first ages are derived; today by default",
    },
    "models": {"help": "folder of the saved models"},
    "known_on": {
        **_DATE_ARGUMENT_OPTIONS,
        "help": "day up to which the tables are current; today by default",
    },
    "interval": {"help": "keep running, with a micro-batch every e.g. '1 minute'"},
    "idle_days": {
        "type": int,
        "help": "days without a change after which a task is stalled",
    },
    "names": {
        "nargs": "+",
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "only these tables",
    },
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
    "argument": {"help": "id or piece of a name"},
    "search_by": {"help": "ID or Name, for timeliness_search"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "statement": {"help": "SQL text"},
    "table": {"help": "name of the table"},
    "typed_rows": {"help": "Parquet file or folder with columns of the table"},
    "load": {"help": "name of this delivery, the same whenever it is run again"},
    "batch_by": {"help": "column whose values divide the rows into batches"},
}


def _format_help_text(function: Callable[..., Any]) -> str:
    """Format a docstring as help text, replacing table name constants with their values."""

    def resolve_reference(match: re.Match) -> str:
        value = function.__globals__.get(match[1])
        return f"'{value if isinstance(value, str) else match[1]}'"

    return re.sub(r"``(.+?)``", resolve_reference, inspect.getdoc(function))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="taskfolio", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        help_text = _format_help_text(command.run)
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in inspect.signature(command.run).parameters.values():
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
            elif parameter.name in _ARGUMENTS:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **_ARGUMENTS[parameter.name]
                )
        if command.returns_rows:
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="rows to print otherwise"
            )
    return parser


def _open(spark: SparkSession, command: _Command, parameter: str, value: Any) -> Any:
    if parameter in _FEED_PARAMETERS:
        reader = stream_feed_files if command.streams else read_feed_files
        return reader(spark, value, command.feed or parameter)
    if parameter == "typed_rows":
        return spark.read.parquet(value)
    if parameter in ("tables", "target"):
        return TableFolder(spark, value)
    return read_portfolio(spark, value) if parameter == "portfolio" else value


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    command = _COMMANDS[args.command]
    raw_kwargs = {
        name: value for name, value in vars(args).items() if name in _ARGUMENTS
    }
    spark = (SparkSession.getActiveSession() or start_session()) if raw_kwargs else None
    kwargs = {
        name: _open(spark, command, name, value) for name, value in raw_kwargs.items()
    }
    result = command.run(**kwargs)
    if command.streams:
        result.awaitTermination()
    if command.returns_rows and args.output:
        result.write.parquet(args.output)
    elif command.returns_rows:
        result.show(args.rows, truncate=False)
    elif folder := kwargs.get("target") or kwargs.get("tables"):
        _print_row_counts(folder)


def _print_row_counts(folder: TableFolder) -> None:
    counts = run_concurrently(
        folder.spark, lambda name: folder.read(name).count(), folder.names
    )
    print(f"{folder.path} is at version {folder.version}:")
    for name, count in zip(folder.names, counts):
        print(f"{count:>15,}  {name}")
