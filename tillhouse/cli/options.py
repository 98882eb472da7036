"""The options that each command takes."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from tillhouse.cli import commands
from tillhouse.cli.reports import REPORTS
from tillhouse.functions.times import utc_now
from tillhouse.plans.catalog import discover_plans
from tillhouse.warehouse.tables import REFERENCE_TABLE_SCHEMAS

PLANS = discover_plans()


def _table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if not table or not path:
        raise ArgumentTypeError(f"expected TABLE=PATH, got {text!r}")
    return table, path


def _topic(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--kafka", metavar="SERVERS", help="the brokers to read from")
    origin.add_argument(
        "--archive", metavar="PATH", help="Parquet files of messages to read instead"
    )
    parser.add_argument(
        "--topic", default="till_events", help="the Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--starting-offsets",
        default="earliest",
        help="of a first run (default: %(default)s)",
    )
    parser.add_argument(
        "--allow-data-loss",
        action="store_true",
        help="go on if messages have expired unread",
    )
    parser.add_argument(
        "--max-messages",
        type=int,
        default=10_000,
        help="per batch from Kafka (default: %(default)s)",
    )
    parser.add_argument("--max-files", type=int, help="per batch from an archive")


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        default="30 seconds",
        help="the time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after what is available now"
    )


def _since(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="take the rows from this UTC time on",
    )


def _since_or_as_of(parser: ArgumentParser) -> None:
    span = parser.add_mutually_exclusive_group()
    span.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="of Bronze, take the rows from this UTC time on",
    )
    span.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="take the sales as they were known at this UTC time",
    )


def _run_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )


def _run_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-name",
        default=f"{utc_now():%Y%m%d-%H%M%S}",
        help="what the outcome is recorded under",
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="where the files lie")


def _selection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="default: 30 days before the last"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="default: today in UTC"
    )
    parser.add_argument(
        "--region",
        action="append",
        default=[],
        help="may be repeated; default: all regions",
    )


def _sensitivity(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback",
        type=int,
        default=30,
        help="days in an anomaly's baseline (default: %(default)s)",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=2,
        help="in standard deviations (default: %(default)s)",
    )


def _plan_summaries() -> str:
    return "plans:\n" + "\n".join(
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in PLANS.items()
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands; it leaves the chosen one's function in `command`."""
    parser = ArgumentParser(
        "tillhouse", description="A retail sales lakehouse on Spark."
    )
    parser.add_argument(
        "--root", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--path",
        action="append",
        default=[],
        type=_table_and_path,
        metavar="TABLE=PATH",
        help="keep a table elsewhere",
    )
    parser.add_argument(
        "--output",
        help="write result rows to this new Parquet folder instead of showing some",
    )
    parser.set_defaults(as_of=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None], **layout
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **layout
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest = add(commands.ingest, _topic, _trigger)
    ingest.add_argument(
        "--extra-field",
        action="append",
        default=[],
        help="a further text field to keep as a column",
    )
    stream = add(commands.stream, _topic, _trigger)
    stream.add_argument("job", choices=commands.TOPIC_JOBS)
    add(commands.compact)
    add(commands.recover_sales)

    add(commands.silver, _since, _run_date)
    add(commands.gold)
    add(commands.correct, _since, _run_date)
    add(commands.product_history)
    add(commands.daily_revenue)
    all_layers = add(commands.all_layers, _topic, _run_date)
    all_layers.add_argument(
        "--replay",
        action="store_true",
        help="count each message as ingested when it was sent",
    )
    refresh = add(commands.refresh, _run_date, _run_name)
    refresh.add_argument(
        "--stop-after", metavar="STAGE", help="silver, products, gold or marts"
    )
    refresh.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        metavar="SECONDS",
        help="default: %(default)s",
    )

    gate = add(commands.gate, _run_date, _run_name)
    gate.add_argument("--suite", help="a JSON file that replaces some layers' checks")
    add(commands.quarantine)

    add(commands.load_stage, _folder)
    add(commands.follow_stage, _folder, _trigger)
    add(commands.load_exports, _folder)
    load_list = add(commands.load_list, _folder)
    load_list.add_argument("--list", required=True, choices=REFERENCE_TABLE_SCHEMAS)
    add(commands.marts, _run_date)
    add(commands.check_marts, _run_name)
    add(commands.compare_marts)
    publish = add(commands.publish)
    publish.add_argument("--database", default="analytics", help="default: %(default)s")

    report = add(commands.report, _selection, _sensitivity, _since_or_as_of)
    report.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of %(choices)s"
    )
    sql = add(commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object with the values of the :name markers",
    )
    plan = add(
        commands.plan,
        epilog=_plan_summaries(),
        formatter_class=RawDescriptionHelpFormatter,
    )
    plan.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of the plans below"
    )
    return parser
