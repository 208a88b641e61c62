"""Command-line entry point. Each job prints its report as one line of JSON; ``--help`` lists the commands."""

import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollkeeper.cli import commands
from rollkeeper.cli.arguments import build_parser
from rollkeeper.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        commands.list_queries()
        return

    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("rollkeeper").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        commands.run_query(spark, args)
        return

    for receipt in args.job(commands.open_store(spark, args), args):
        print(
            json.dumps(
                receipt.report
                | {"is_repeat": receipt.is_repeat, "kept": receipt.kept_folders()}
            )
        )
