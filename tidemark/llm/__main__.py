"""Run one corpus query: ``python -m tidemark.llm NAME DATA_FOLDER OUTPUT_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tidemark.llm",
        description="Apply one corpus operator to a table.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data", help="folder that holds the input tables as NAME.parquet"
            )
            subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
