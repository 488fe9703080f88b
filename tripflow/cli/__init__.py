"""CLI entry point. Run ``python -m tripflow <command>`` or pass ``tripflow/__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow.cli import ingest, reports, stream, warehouse
from tripflow.cli.arguments import key_value
from tripflow.session import build_session

# Use the Hive metastore so that tables remain visible across CLI invocations.
_HIVE_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Batch and streaming ELT for taxi trip data."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf", type=key_value, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (ingest, warehouse, reports, stream):
        for command in module.COMMANDS:
            command.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session(
        master=args.master, settings=_HIVE_CATALOG_CONF | dict(args.conf)
    )
    return args.run(spark, args) or 0
