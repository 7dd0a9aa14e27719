"""Which commands there are, and which options each takes."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starforge.cli import commands
from starforge.cli.options import (
    DIALECTS,
    add_database,
    add_export,
    add_model,
    add_output,
    add_raw,
    add_silver,
    add_skip_unchanged,
    add_table,
    add_warehouse,
)
from starforge.jobs import all_jobs, get_job_description
from starforge.operators.file_versions import ALL_NEW, ANY_NEW
from starforge.plans.progress import LOG
from starforge.runtime import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starforge", description="Build and maintain a star-schema warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for add_options in option_groups:
            add_options(added)
        return added

    command(commands.discover, add_model, add_database)

    draft = command(commands.draft_schema)
    draft.add_argument("--folder", required=True)
    draft.add_argument("--encoding", choices=DIALECTS, default="utf8")

    command(commands.ingest_database, add_model, add_database, add_raw)

    pages = command(commands.ingest_pages, add_model, add_table, add_raw)
    pages.add_argument("--url", required=True)
    pages.add_argument("--sign-in-url")
    pages.add_argument("--credentials", help="JSON file to post to the sign-in URL")

    folder = command(commands.ingest_folder, add_model, add_table, add_raw)
    folder.add_argument("--folder", required=True)

    silver = command(commands.silver, add_model, add_raw, add_silver)
    silver.add_argument("--policy", choices=(ANY_NEW, ALL_NEW), default=ANY_NEW)
    silver.add_argument(
        "--refuse-fanout",
        action="store_true",
        help="fail if a lookup table repeats a key",
    )

    gold = command(
        commands.gold,
        add_model,
        add_silver,
        add_warehouse,
        add_export,
        add_skip_unchanged,
    )
    gold.add_argument(
        "--newest-wins",
        action="store_true",
        help="of a key's differing rows, take the last",
    )
    gold.add_argument(
        "--skip-bad-records",
        action="store_true",
        help="set unreadable records aside and go on",
    )
    gold.add_argument(
        "--named-like-table", action="store_true", help="read only files named <table>*"
    )

    stores = add_database, add_raw, add_silver, add_warehouse
    command(commands.refresh, add_model, *stores, add_export, add_skip_unchanged)

    stream = command(commands.stream, add_model, add_warehouse, add_export)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--interval",
        help="such as '10 minutes'; without it, stop when the inbox is done",
    )

    adopt = command(commands.adopt, add_model, add_warehouse)
    adopt.add_argument(
        "--tables",
        required=True,
        help="folder with a <name>.parquet per dimension and fact",
    )

    command(commands.check, add_model, add_warehouse)
    command(commands.repair, add_model, add_warehouse)
    command(commands.backfill, add_model, add_raw, add_warehouse)

    register = command(commands.register, add_model, add_warehouse)
    register.add_argument(
        "--catalog-database", required=True, help="where to create the views"
    )

    command(commands.unused, add_model, add_warehouse)

    sql = command(commands.sql, add_model, add_warehouse, add_output)
    sql.add_argument("statement")

    jobs = all_jobs()
    run = command(commands.run, add_output)
    run.add_argument("job", choices=sorted(jobs), metavar="job")
    run.add_argument(
        "--tables", required=True, help="folder with a <name>.parquet per input table"
    )
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {get_job_description(jobs[name])}" for name in sorted(jobs)
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    LOG.setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
