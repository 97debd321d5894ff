"""Run a corpus query against a folder of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries
from shoptrail.session import start_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--tables", required=True, help="the folder of corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(f"shoptrail {args.query}")
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
