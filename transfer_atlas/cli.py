"""The ``transfer-atlas`` command. Every job prints its outcome as JSON and logs its progress."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.operators.quality import run_acceptance_checks
from transfer_atlas.plans import refresh
from transfer_atlas.plans.dashboard import Dashboard
from transfer_atlas.plans.training import build_model_report
from transfer_atlas.queries import discover_queries
from transfer_atlas.settings import Settings
from transfer_atlas.sources import files
from transfer_atlas.sources.inputs import REVISIONS, TERRITORIES
from transfer_atlas.sources.outputs import (
    ANNUAL,
    MONTHLY,
    SUMMARY,
    IncompleteOutputs,
    OutputFolder,
)
from transfer_atlas.streaming.indicators import (
    DeliveryIngest,
    MonthlyRiskTotals,
    RevisionsInForce,
    YearlyTrend,
)
from transfer_atlas.streaming.transactions import (
    DailyWithdrawals,
    RiskAlerts,
    UnclaimedPayments,
)

_STREAMING_JOBS = {
    job.name: job
    for job in (
        DeliveryIngest,
        RevisionsInForce,
        YearlyTrend,
        MonthlyRiskTotals,
        RiskAlerts,
        DailyWithdrawals,
        UnclaimedPayments,
    )
}
_PATH_ARG_HELP = {
    "delivery": "a CSV file, or a folder of them",
    "data_dir": "the folder of input tables",
    "output_dir": "the folder of saved outputs",
}


def _collect_records(report: DataFrame) -> list[dict[str, Any]]:
    """The rows of a report whose length does not grow with the data."""
    return [row.asDict(recursive=True) for row in report.collect()]


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Build all tables, the three models and the summary from a CSV delivery."""
    outputs = OutputFolder(spark, args.output_dir)
    if not (args.if_missing and refresh.is_finished(outputs)):
        refresh.refresh_from_files(args.delivery, outputs, args.settings)
    return _collect_records(outputs.read(SUMMARY))[0]


def _refit(spark: SparkSession, args: Namespace) -> list:
    """Fit the three models again from the saved annual and monthly tables."""
    outputs = OutputFolder(spark, args.output_dir)
    refresh.refresh_models(outputs, args.settings)
    return _collect_records(build_model_report(outputs))


def _revise(spark: SparkSession, args: Namespace) -> list:
    """Merge the table of revisions into all saved outputs."""
    revisions = REVISIONS.read(spark, args.data_dir)
    outputs = OutputFolder(spark, args.output_dir)
    changes = refresh.refresh_with_revisions(revisions, outputs, args.settings)
    return _collect_records(changes.orderBy("year"))


def _check(spark: SparkSession, args: Namespace) -> list:
    """Check the saved annual and monthly tables for completeness and plausibility."""
    outputs = OutputFolder(spark, args.output_dir)
    first_year = args.settings.monthly.first_year
    return _collect_records(
        run_acceptance_checks(outputs.read(ANNUAL), outputs.read(MONTHLY), first_year)
    )


def _dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Print the headline figures and the data of every chart for a year."""
    outputs = OutputFolder(spark, args.output_dir)
    if not refresh.is_finished(outputs):
        raise IncompleteOutputs(f"{outputs.root} holds no finished run")
    dashboard = Dashboard(outputs)
    return {
        "headline": _collect_records(dashboard.headline())[0],
        "years": _collect_records(dashboard.years()),
        "charts": {
            name: _collect_records(table)
            for name, table in dashboard.charts(args.year).items()
        },
        "scatter_plots": _collect_records(dashboard.scatter_plots(args.year)),
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming job from where it last stopped."""
    outputs = OutputFolder(spark, args.output_dir)
    kind = _STREAMING_JOBS[args.job]
    if kind is DailyWithdrawals:
        job = DailyWithdrawals(outputs, TERRITORIES.read(spark, args.data_dir))
    elif kind is UnclaimedPayments:
        job = UnclaimedPayments(outputs)
    else:
        job = kind(outputs, args.settings)
    job.start(args.data_dir, args.every, args.files_per_batch).awaitTermination()
    return {"job": job.name, "folder": job.folder}


def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query and write its result to a new Parquet folder."""
    if files.exists(spark, args.result_dir):
        raise SystemExit(f"{args.result_dir} already exists")
    discover_queries()[args.name](spark, args.data_dir).write.parquet(args.result_dir)
    return {"query": args.name, "rows": spark.read.parquet(args.result_dir).count()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="transfer-atlas", description="Cash-transfer analytics on Spark."
    )
    parser.set_defaults(settings_file=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries with what each returns.")

    def command(
        run: Callable, *locations: str, settings: bool = True
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(location, help=_PATH_ARG_HELP[location])
        if settings:
            options.add_argument(
                "--settings",
                dest="settings_file",
                type=Path,
                help="TOML file of rules to change",
            )
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return options

    command(_refresh, "delivery", "output_dir").add_argument(
        "--if-missing",
        action="store_true",
        help="leave the outputs of a finished run untouched",
    )
    command(_refit, "output_dir")
    command(_revise, "data_dir", "output_dir")
    command(_check, "output_dir")
    command(_dashboard, "output_dir", settings=False).add_argument(
        "--year", type=int, help="the year to show; by default the latest"
    )
    stream = command(_stream, "data_dir", "output_dir")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval: '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )
    query = command(_query, "data_dir", settings=False)
    query.add_argument(
        "result_dir", help="where to write the result; it must not exist yet"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    return parser


def _run_job(parser: ArgumentParser, args: Namespace) -> dict | list:
    """Check the options that need no Spark, then run the command's job."""
    try:
        text = (
            args.settings_file.read_text(encoding="utf-8") if args.settings_file else ""
        )
        args.settings = Settings.from_toml(text)
    except (OSError, ValueError) as error:
        parser.error(f"--settings: {error}")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    conf = {
        "spark.ui.enabled": "false",
        **dict(pair.split("=", 1) for pair in args.conf),
    }
    spark = SparkSession.builder.appName(parser.prog).config(map=conf).getOrCreate()
    try:
        return args.run(spark, args)
    except IncompleteOutputs as error:
        raise SystemExit(f"{error}; use the refresh command first") from None


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("transfer_atlas").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        queries = sorted(discover_queries().items())
        outcome = {
            name: inspect.getdoc(query).splitlines()[0] for name, query in queries
        }
    else:
        outcome = _run_job(parser, args)
    print(json.dumps(outcome, indent=2, ensure_ascii=False))
