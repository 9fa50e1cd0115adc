"""The command line. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from coursepulse.models import queries as model_queries
from coursepulse.plans import (
    cleaning,
    consolidation,
    loading,
    named_tables,
    reporting,
    updates,
)
from coursepulse.plans import queries as job_queries
from coursepulse.quality import queries as audit_queries
from coursepulse.reports import queries as report_queries
from coursepulse.schemas import UPDATE_SCHEMA
from coursepulse.session import get_session
from coursepulse.sources.catalog import Database
from coursepulse.sources.store import Store
from coursepulse.sources.tables import DEPARTMENTS, LOGS
from coursepulse.streaming import ingest
from coursepulse.streaming import queries as stream_queries

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]
Query = Callable[..., DataFrame]

QUERY_MODULES = (
    job_queries,
    audit_queries,
    report_queries,
    model_queries,
    stream_queries,
)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Every query that runs on a data folder, by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _bootstrap(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load log and department exports into a store, and audit the result."""
    database = Database(spark, args.database) if args.database else None
    return loading.bootstrap_database(
        Store(spark, args.store), args.log_folder, args.department_folder, database
    )


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load, repair and retype the log under one table name, and describe each stage."""
    database = Database(spark, args.database) if args.database else None
    return named_tables.maintain_named_tables(
        Store(spark, args.store), args.log_folder, args.department_folder, database
    )


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the log exports that are new in a folder, once or continuously."""
    store = Store(spark, args.store)
    ingest.start_log_ingestion(args.log_folder, store, args.every).awaitTermination()
    return ingest.get_file_status(store)


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn the averages of a store's log into floats."""
    return cleaning.clean_logs(Store(spark, args.store), strict=args.strict).typed


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a Parquet table of late and corrected rows to a store's log."""
    delivered = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    return updates.merge_log_updates(Store(spark, args.store), delivered)


def _consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resolve a store's log, a folder of exports and a table of updates into one trusted log."""
    store = Store(spark, args.store)
    delivered = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    return consolidation.consolidate_logs(
        store, store.read(LOGS), args.log_folder, delivered
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the semester's reports on a store's log."""
    store = Store(spark, args.store)
    tables = store.current()
    return reporting.semester_report_pack(
        store, tables.read(LOGS), tables.read(DEPARTMENTS)
    )


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a table of a store."""
    return Store(spark, args.store).read(args.table)


def _unused(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the folders of a store that its latest version no longer needs."""
    folders = Store(spark, args.store).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder or a store."""
    options = {
        name: getattr(args, name) for name in ("target", "strict") if name in args
    }
    return args.query(spark, args.data, **options)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="coursepulse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *operands: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=command.__doc__, parents=[output])
        subparser.set_defaults(command=command)
        for operand in operands:
            subparser.add_argument(operand)
        return subparser

    for first_load in (_bootstrap, _prepare):
        load = add(first_load, "store", "log_folder", "department_folder")
        load.add_argument(
            "--database", help="the catalog database to register the tables in"
        )
    watch = add(_watch, "store", "log_folder")
    watch.add_argument(
        "--every", help='keep running, and look this often, such as "5 minutes"'
    )
    clean = add(_clean, "store")
    clean.add_argument(
        "--strict", action="store_true", help="refuse the run for any faulty value"
    )
    add(_merge, "store", "updates")
    add(_consolidate, "store", "log_folder", "updates")
    add(_report, "store")
    add(_show, "store", "table")
    add(_unused, "store")

    names = commands.add_parser("query", help=_query.__doc__).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in discover_queries().items():
        subparser = names.add_parser(name, help=query.__doc__, parents=[output])
        subparser.set_defaults(command=_query, query=query)
        subparser.add_argument("data", help="a folder of <table>.parquet, or a store")
        parameters = inspect.signature(query).parameters
        if "target" in parameters:
            subparser.add_argument("--target", help="the store to save into")
        if "strict" in parameters:
            subparser.add_argument(
                "--strict", action="store_true", help="refuse any faulty value"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coursepulse").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or get_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
