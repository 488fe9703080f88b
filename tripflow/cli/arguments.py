"""Helpers for defining CLI commands, with shared options and argument types."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.times import as_datetime
from tripflow.schemas import ALL_SERVICES, METERED_SERVICES, Service
from tripflow.sinks.database import Database
from tripflow.sources.raw_tables import RawFolder, RawNamespace, RawTables

Option = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, argparse.Namespace], int | None]

MAX_DISPLAY_ROWS = 200

# Read credentials from the environment because command-line arguments are visible to other users.
_CREDENTIAL_VARIABLES = {
    "user": "TRIPFLOW_JDBC_USER",
    "password": "TRIPFLOW_JDBC_PASSWORD",
}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Handler
    options: tuple[Option, ...]

    def register(self, subparsers: argparse._SubParsersAction) -> None:
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"), help=self.run.__doc__
        )
        parser.description = self.run.__doc__
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Handler], Command]:
    return lambda handler: Command(handler, options)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI option, required unless it has a default or is a boolean flag."""
    if flag.startswith("--"):
        kwargs.setdefault(
            "required", "default" not in kwargs and kwargs.get("action") != "store_true"
        )
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def service(name: str) -> Service:
    for candidate in ALL_SERVICES:
        if candidate.name == name:
            return candidate
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(candidate.name for candidate in ALL_SERVICES)}"
    )


NAMESPACE = option("--namespace", "the namespace that holds the job's tables")
RAW = option(
    "--raw",
    "the raw tables: a folder of <table>.parquet, or a namespace if there is no slash in it",
)
SERVICES = option(
    "--services",
    "green and yellow by default",
    type=service,
    nargs="+",
    default=METERED_SERVICES,
)
MONTHS = (
    option("--first-month", "as yyyy-mm", type=month),
    option("--last-month", "included", type=month),
)
WINDOW = (
    option("--start", "a date or time", type=as_datetime),
    option("--end", "excluded", type=as_datetime),
)
FULL_REFRESH = flag_option(
    "--full-refresh", "rebuild instead of adding to what is stored"
)
JDBC_URL = option(
    "--jdbc-url",
    f"credentials are read from {' and '.join(_CREDENTIAL_VARIABLES.values())}",
)
ZONES_CSV = option(
    "--zones-csv",
    "the zone lookup, with the header locationid,borough,zone,service_zone",
)
PAYMENTS_CSV = option(
    "--payments-csv", "the payment lookup, with the header payment_type,description"
)


def get_raw_tables(spark: SparkSession, args: argparse.Namespace) -> RawTables:
    return (
        RawFolder(spark, args.raw) if "/" in args.raw else RawNamespace(spark, args.raw)
    )


def get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(spark, args.jdbc_url, credentials)


def show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
