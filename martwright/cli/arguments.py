"""CLI argument parsing. Each command's help text is the first line of its function's docstring."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date

from martwright.cli import commands
from martwright.plans.compaction import MAX_FOLDERS

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright",
        description="A marketing agency's data warehouse, as Spark jobs.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument("--conf", **_key_value_argument_kwargs("a Spark setting"))
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(func: Callable, **kwargs) -> ArgumentParser:
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(func),
            description=_get_docstring_summary(func),
            **kwargs,
        )
        subparser.set_defaults(command=func)
        return subparser

    for add_group in (
        _add_warehouse_runs,
        _add_order_jobs,
        _add_transfers,
        _add_inspections,
    ):
        add_group(add)
    return parser


def _add_warehouse_runs(add: AddCommand) -> None:
    init = add(commands.init, parents=[_warehouse()])
    source_group = init.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source", metavar="LOCATION", help="import the tables at this location"
    )
    _add_database_arguments(init, source_group)
    init.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="from now on, keep views of the marts in this namespace",
    )

    daily = add(commands.daily, parents=[_build_exclusive_run_parser()])
    daily.add_argument("--date", required=True, **_day("the run date"))
    daily.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty lines instead of setting them aside",
    )
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="FOLDER", help="read the CSV files below this folder"
    )
    source_group.add_argument(
        "--staged", metavar="LOCATION", help="read the staged lines at this location"
    )
    source_group.add_argument(
        "--resume", action="store_true", help="finish a run that stopped after staging"
    )

    for func in (commands.backfill, commands.catch_up, commands.corrections):
        subparser = add(func, parents=[_build_exclusive_run_parser()])
        subparser.add_argument(
            "--staged",
            required=True,
            metavar="LOCATION",
            help="where the staged lines are",
        )
        if func is not commands.catch_up:
            subparser.add_argument(
                "--first", default=date.min, **_day("skip files of earlier days")
            )
            subparser.add_argument(
                "--last", default=date.max, **_day("skip files of later days")
            )

    compact = add(commands.compact, parents=[_build_exclusive_run_parser()])
    compact.add_argument(
        "--max-folders",
        type=int,
        default=MAX_FOLDERS,
        metavar="N",
        help="tolerated per month",
    )

    stream = add(commands.stream, parents=[_warehouse()])
    stream.add_argument("--job", required=True, choices=commands.STREAMING_JOBS)
    source_group = stream.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", metavar="FOLDER", help="watch this folder for Parquet files"
    )
    source_group.add_argument(
        "--files",
        metavar="FOLDER",
        help="for csv_staging: watch this folder for CSV files",
    )
    stream.add_argument(
        "--available-now",
        action="store_true",
        help="end once the present files are worked off",
    )
    stream.add_argument(
        "--every",
        type=float,
        default=15,
        metavar="MINUTES",
        help="the time between two batches",
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")


def _add_order_jobs(add: AddCommand) -> None:
    reload_orders = add(commands.reload_orders)
    client_spend = add(commands.client_spend)
    source_group = reload_orders.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="LOCATION", help="copy the raw tables at this location"
    )
    source_group.add_argument(
        "--sample",
        nargs=2,
        type=int,
        metavar=("CLIENTS", "ORDERS"),
        help="make up this many rows",
    )
    client_spend.add_argument(
        "--source",
        metavar="LOCATION",
        help="where the raw tables are, if not in --warehouse",
    )
    for subparser in (reload_orders, client_spend):
        target_group = subparser.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--warehouse", metavar="FOLDER")
        _add_database_arguments(subparser, target_group)


def _add_transfers(add: AddCommand) -> None:
    stage = add(commands.stage, parents=[_build_exclusive_run_parser()])
    stage.add_argument(
        "--files",
        required=True,
        metavar="FOLDER",
        help="read the CSV files below this folder",
    )
    stage.add_argument(
        "--extract-date",
        **_day("from when the extracts hold; by default the first day with a file"),
    )

    serve = add(commands.serve, parents=[_warehouse()])
    _add_database_arguments(serve, serve.add_mutually_exclusive_group(required=True))
    serve.add_argument(
        "--date",
        action="append",
        **_day("copy only this day and its month; may be repeated"),
    )

    add(commands.export, parents=[_build_location_parser()]).add_argument(
        "folder", help="where the extracts go"
    )

    sample = add(commands.sample)
    sample.add_argument("folder", help="where the files go")
    sample.add_argument(
        "--date",
        default=date.today(),
        **_day("the day of the two daily files; today by default"),
    )
    sample.add_argument("--clients", type=int, default=200, metavar="N")
    sample.add_argument("--campaigns", type=int, default=500, metavar="N")


def _add_inspections(add: AddCommand) -> None:
    add(commands.status, parents=[_warehouse()])
    query_help = "\n".join(
        f"  {name}\n      {_get_docstring_summary(func)}"
        for name, func in commands.QUERIES.items()
    )
    query = add(
        commands.query,
        parents=[_build_location_parser()],
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.epilog = f"queries:\n{query_help}"
    query.add_argument(
        "name",
        choices=commands.QUERIES,
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument(
        "--date", **_day("the run date or cutoff, for a query that has one")
    )
    sql = add(commands.sql, parents=[_build_location_parser()])
    sql.add_argument("statement")
    for subparser in (query, sql):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows to this new folder, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="without --output, the rows to print",
        )


def _warehouse() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("warehouse", help="the warehouse's folder")
    return parser


def _build_exclusive_run_parser() -> ArgumentParser:
    parser = _warehouse()
    parser.add_argument(
        "--wait",
        type=float,
        default=0,
        metavar="MINUTES",
        help="how long to wait for an active run",
    )
    return parser


def _build_location_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "location",
        help="a warehouse, or a folder with a <table>.parquet for each table",
    )
    return parser


def _add_database_arguments(subparser: ArgumentParser, exclusive_group) -> None:
    exclusive_group.add_argument(
        "--database",
        metavar="URL",
        help=f"JDBC URL; see also ${commands.PASSWORD_ENV_VAR}",
    )
    subparser.add_argument(
        "--option", **_key_value_argument_kwargs("a JDBC option, such as user")
    )
    subparser.add_argument(
        "--connections",
        type=int,
        default=8,
        metavar="N",
        help="parallel connections per table",
    )


def _day(help_text: str) -> dict:
    return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "help": help_text}


def _key_value_argument_kwargs(help_text: str) -> dict:
    return {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]
