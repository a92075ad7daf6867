"""The command line: ``python -m salesift COMMAND``, or ``spark-submit`` with ``__main__.py``."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesift import schemas
from salesift.jobs import incremental
from salesift.jobs.appending import append_csv_files
from salesift.jobs.cleanup import read_clean_tables, run_cleanup
from salesift.jobs.full_run import run_all, run_audit
from salesift.jobs.loading import ingest_csv_files
from salesift.jobs.reporting import publish_report_schema, register_reports
from salesift.jobs.strict import run_strict_cleanup
from salesift.operators.constraints import ConstraintViolation
from salesift.plans.ledger import summarize_cleanup
from salesift.queries.catalog import QUERIES
from salesift.session import build_session, build_local_session
from salesift.sources.csv import read_ordinary_csv
from salesift.sources.store import NothingPublished, Store, Version
from salesift.sources.tables import read_table, write_table
from salesift.streaming.revising import start_cleanup_stream
from salesift.streaming.runtime import StreamTarget, read_feed

_INPUT_SCHEMAS = {
    "export": schemas.EXPORT,
    "master": schemas.MASTER,
    "feed": schemas.FEED,
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn delivered CSV files into an export, and quarantine malformed lines."""
    version = ingest_csv_files(args.files, Store(spark, args.store))
    print(
        f"{version['export'].count()} records, {version['quarantine'].count()} malformed lines"
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count an export's quality problems without changing anything."""
    _show(
        run_audit(*_read_inputs(spark, args, "export", "master"), _resolve_as_of(args)),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Audit, clean, verify and report on an export."""
    export, master = _read_inputs(spark, args, "export", "master")
    result = run_all(
        export, master, args.output, _resolve_as_of(args), by_month=args.by_month
    )
    _show(result.audit["audit"].orderBy("check_no"), args)
    for name in ("summary", "verification", "headline"):
        _show(result.reports[name].orderBy(1), args)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Publish the clean lines, rejects and change log of an export."""
    export, master = _read_inputs(spark, args, "export", "master")
    job = run_strict_cleanup if args.strict else run_cleanup
    version = job(
        export,
        master,
        Store(spark, args.store),
        _resolve_as_of(args),
        by_month=args.by_month,
    )
    _show(summarize_cleanup(export, read_clean_tables(version)), args)


def start(spark: SparkSession, args: Namespace) -> None:
    """Publish a cleanup that the commands below can keep current."""
    export, master = _read_inputs(spark, args, "export", "master")
    store = Store(spark, args.store)
    started = incremental.start_cleanup(
        export, master, store, _resolve_as_of(args), monthly=True
    )
    _show_summary(started, args)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge one delivery of messages into a started cleanup."""
    (messages,) = _read_inputs(spark, args, "feed")
    store = Store(spark, args.store)
    _show_summary(
        incremental.apply_delivery(messages, store, _resolve_as_of(args)), args
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the CSV files that a started cleanup hasn't loaded yet."""
    _show_summary(append_csv_files(args.files, Store(spark, args.store)), args)


def replace_master(spark: SparkSession, args: Namespace) -> None:
    """Revise a started cleanup for a new product master."""
    (master,) = _read_inputs(spark, args, "master")
    _show_summary(incremental.apply_master(master, Store(spark, args.store)), args)


def move_cut_off(spark: SparkSession, args: Namespace) -> None:
    """Revise a started cleanup for a new cut-off, releasing rows that are no longer ahead."""
    _show_summary(
        incremental.move_cut_off(_resolve_as_of(args), Store(spark, args.store)), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Merge the files that arrive in a feed folder into a cleanup, started if need be."""
    (master,) = _read_inputs(spark, args, "master")
    target = StreamTarget(spark, args.store, args.every, args.keep)
    feed = read_feed(spark, args.feed)
    start_cleanup_stream(
        feed, master, target, args.as_of, monthly=True
    ).awaitTermination()
    _show_summary(target.store.current(), args)


def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Define the seven reports in a schema of the catalog, where they follow the store."""
    for name in publish_report_schema(Store(spark, args.store), args.schema):
        print(f"{args.schema}.{name}")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a store's tables and, if it holds clean lines, on the seven reports."""
    version = Store(spark, args.store).current()
    if "lines" in version:
        register_reports(version["lines"])
    for name in version.files:
        version[name].createOrReplaceTempView(name)
    _show_or_save(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of input tables."""
    _show_or_save(QUERIES[args.name](spark, args.data), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders of a store that its recent versions don't need."""
    for path in Store(spark, args.store, args.keep).unused_paths():
        print(path)


_COMMANDS = {
    ingest: ["--files", "--store"],
    audit: ["--export", "--master", "--as-of"],
    run: ["--export", "--master", "--output", "--as-of", "--by-month"],
    clean: ["--export", "--master", "--store", "--as-of", "--by-month", "--strict"],
    start: ["--export", "--master", "--store", "--as-of"],
    deliver: ["--feed", "--store", "--as-of"],
    append: ["--files", "--store"],
    replace_master: ["--master", "--store"],
    move_cut_off: ["--store", "--as-of"],
    stream: ["--feed", "--master", "--store", "--as-of", "--every", "--keep"],
    publish_reports: ["--store", "--schema"],
    sql: ["--store", "--save", "statement"],
    query: ["name", "--data", "--save"],
    unused: ["--store", "--keep"],
}


class _ListQueries(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        lines = (
            f"{name:30}{inspect.getdoc(function)}\n"
            for name, function in QUERIES.items()
        )
        sys.stdout.write("".join(lines))
        parser.exit()


def _build_parser() -> argparse.ArgumentParser:
    def required(help_text: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": help_text}

    arguments = {
        "--files": required("delivered CSV files: a file, folder or pattern"),
        "--export": required("the raw export: Parquet, a .csv file, or a store"),
        "--master": required("the product master: Parquet, a .csv file, or a store"),
        "--feed": required("Parquet files of export messages"),
        "--store": required("the folder of a store"),
        "--output": required("the folder for the stores audit, clean and reports"),
        "--data": required("a folder with the input tables as <name>.parquet"),
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "orders after this wall-clock time lie in the future (default: now)",
        },
        "--by-month": {
            "action": "store_true",
            "help": "partition the clean lines by month",
        },
        "--strict": {
            "action": "store_true",
            "help": "also reject lines that fail a check",
        },
        "--schema": {
            "default": "reports",
            "help": "the schema's name (default: reports)",
        },
        "--save": {
            "metavar": "PATH",
            "help": "write all rows to this new folder, as Parquet",
        },
        "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
        "--keep": {
            "type": int,
            "default": 2,
            "help": "versions to keep readable (default: 2)",
        },
        "statement": {"help": "a Spark SQL statement"},
        "name": {
            "choices": QUERIES,
            "metavar": "NAME",
            "help": "a query, as shown by --list",
        },
    }
    parser = argparse.ArgumentParser(prog="salesift")
    parser.add_argument(
        "--list", action=_ListQueries, nargs=0, help="list the queries and exit"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="tune Spark for this machine"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: 50)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, names in _COMMANDS.items():
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for argument in names:
            options.add_argument(argument, **arguments[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Runs one command and returns the process's exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_local_session(args.local) if args.local else build_session()
    try:
        args.command(spark, args)
    except (AnalysisException, ConstraintViolation, NothingPublished) as error:
        print(f"salesift: {error}", file=sys.stderr)
        return 1
    return 0


def _read_inputs(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    def read(name: str, path: str) -> DataFrame:
        store = Store(spark, path)
        schema = _INPUT_SCHEMAS[name]
        if not store.is_empty():
            return store.current()[name].select(*schema.names)
        return (read_ordinary_csv if path.endswith(".csv") else read_table)(
            spark, path, schema
        )

    return [read(name, getattr(args, name)) for name in names]


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now()


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _show_or_save(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        write_table(rows, args.save)
    else:
        _show(rows, args)


def _show_summary(version: Version, args: Namespace) -> None:
    _show(summarize_cleanup(version["export"], read_clean_tables(version)), args)
