"""Command-line interface with one subcommand per function in :mod:`tidemark.cli.commands`.

Function parameters map to CLI options, and those without a default are required. The Spark session is
configured through ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tidemark
from tidemark.cli.commands import COMMANDS
from tidemark.cli.options import OPTIONS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tidemark.__name__).setLevel(logging.INFO)
    command = options.pop("command")
    command(SparkSession.builder.getOrCreate(), **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=tidemark.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **required_or_default,
                **OPTIONS[parameter.name],
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
