"""Run one corpus query on a data directory and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coursepulse.cli import discover_queries
from coursepulse.llm import queries
from coursepulse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = discover_queries([queries])
    parser = argparse.ArgumentParser(prog="coursepulse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="a folder of <table>.parquet")
    parser.add_argument("output", help="the new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
