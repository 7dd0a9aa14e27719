"""Shared CLI option groups, and factories that build objects from the parsed arguments.

Secrets are read from JSON files because command-line arguments are visible to other users of the machine.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from starforge.model.config import load_model
from starforge.sales.model import SALES
from starforge.sources.databases import Database, JdbcDatabase, ParquetDatabase
from starforge.sources.delimited import LATIN1, UTF8
from starforge.sources.layers import Layer
from starforge.storage.warehouse import Warehouse

DIALECTS = {"latin1": LATIN1, "utf8": UTF8}
FORMATS = DIALECTS | {"parquet": None}


def add_model(command: ArgumentParser) -> None:
    command.add_argument(
        "--model", type=load_model, default=SALES, help="model file; by default sales"
    )


def add_database(command: ArgumentParser) -> None:
    command.add_argument(
        "--database", required=True, help="a JDBC URL, or a folder of <table>.parquet"
    )
    command.add_argument("--owner", help="whose tables to read from a JDBC database")
    command.add_argument(
        "--credentials",
        help="JSON file with JDBC properties, such as user and password",
    )
    command.add_argument(
        "--connections", type=int, default=8, help="JDBC connections per table"
    )
    command.add_argument(
        "--table-prefix", default="", help="what the file names in a folder start with"
    )
    command.add_argument(
        "--allow", nargs="+", help="tables to land; by default the model's sources"
    )


def add_raw(command: ArgumentParser) -> None:
    command.add_argument("--raw", required=True, help="folder of the raw layer")
    command.add_argument("--raw-format", choices=FORMATS, default="latin1")


def add_silver(command: ArgumentParser) -> None:
    command.add_argument("--silver", required=True, help="folder of the silver layer")
    command.add_argument("--silver-format", choices=FORMATS, default="parquet")


def add_warehouse(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True, help="folder of the gold layer")


def add_export(command: ArgumentParser) -> None:
    command.add_argument(
        "--no-export",
        dest="export",
        action="store_false",
        help="leave the export as it is",
    )


def add_skip_unchanged(command: ArgumentParser) -> None:
    command.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="load only dates whose rows changed",
    )


def add_table(command: ArgumentParser) -> None:
    command.add_argument(
        "--table", required=True, help="the source table that the records stack onto"
    )


def add_output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the result; without it, show the first rows"
    )


def secrets(args: Namespace) -> dict[str, str]:
    return (
        json.loads(Path(args.credentials).read_text(encoding="utf-8"))
        if args.credentials
        else {}
    )


def build_jdbc_database(spark: SparkSession, args: Namespace) -> JdbcDatabase:
    if not args.owner or not args.database.startswith("jdbc:"):
        raise SystemExit(
            "reading a catalog needs a JDBC URL as --database, and --owner"
        )
    return JdbcDatabase(
        spark, args.database, args.owner, secrets(args), connections=args.connections
    )


def database(spark: SparkSession, args: Namespace) -> Database:
    if args.database.startswith("jdbc:"):
        return build_jdbc_database(spark, args)
    return ParquetDatabase(spark, args.database, args.table_prefix)


def get_allow_list(args: Namespace) -> list[str]:
    return args.allow or list(args.model.sources)


def raw(spark: SparkSession, args: Namespace) -> Layer:
    return Layer(spark, args.raw, FORMATS[args.raw_format])


def silver(spark: SparkSession, args: Namespace) -> Layer:
    return Layer(spark, args.silver, FORMATS[args.silver_format])


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.model, args.warehouse)
