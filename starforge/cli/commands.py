"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starforge.cli import options
from starforge.jobs import all_jobs
from starforge.operators.integrity import audit_star
from starforge.plans.gold import GoldResult, build_gold
from starforge.plans.ingest import (
    Landing,
    discover_tables,
    ingest_files,
    ingest_service,
    snapshot_database,
)
from starforge.plans.maintenance import backfill_model, merge_twins, take_over_warehouse
from starforge.plans.refresh import refresh_warehouse
from starforge.plans.silver import build_silver
from starforge.runtime import checkpoint
from starforge.sources.databases import ParquetDatabase
from starforge.sources.delimited_scan import scan_records
from starforge.sources.deliveries import SilverFolder
from starforge.sources.files import list_files, require_files
from starforge.sources.inspection import infer_schema
from starforge.sources.paged_service import PageClient, PagedService, SignIn
from starforge.storage.paths import Folder
from starforge.streaming.runner import StreamRun
from starforge.streaming.star import refresh_star

MAX_DISPLAY_ROWS = 1000


def discover(spark: SparkSession, args: Namespace) -> None:
    """List a JDBC database's tables and compare them with the allow-list."""
    tables_df = discover_tables(
        options.build_jdbc_database(spark, args), options.get_allow_list(args)
    )
    tables_df.orderBy("table_name").show(MAX_DISPLAY_ROWS, truncate=False)


def draft_schema(spark: SparkSession, args: Namespace) -> None:
    """Infer column types from a folder of delimited files, ready to paste into a model file."""
    require_files(list_files(spark, args.folder), "")
    folder = Folder(spark, args.folder).path
    for name, data_type in infer_schema(
        scan_records(spark, [folder], options.DIALECTS[args.encoding], folder)
    ).items():
        print(f"{name}: {data_type}")


def ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Ingest a database's allow-listed tables into the raw layer."""
    source = options.database(spark, args)
    raw_layer = options.raw(spark, args)
    snapshot_database(source, options.get_allow_list(args), raw_layer).show(
        MAX_DISPLAY_ROWS
    )


def ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Ingest records from a paginated JSON API into the raw layer."""
    sign_in = (
        SignIn(args.sign_in_url, options.secrets(args)) if args.sign_in_url else None
    )
    service = PagedService(spark, PageClient(args.url))
    schema = args.model.sources[args.table]
    _print_landing_summary(
        ingest_service(service, sign_in, args.table, schema, options.raw(spark, args))
    )


def ingest_folder(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of UTF-8 delimited files into the raw layer."""
    schema = args.model.sources[args.table]
    _print_landing_summary(
        ingest_files(args.folder, args.table, schema, options.raw(spark, args))
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver tables if the raw layer has new files."""
    result = build_silver(
        args.model,
        options.raw(spark, args),
        options.silver(spark, args),
        policy=args.policy,
        refuse_fanout=args.refuse_fanout,
    )
    print("built" if result.built else "skipped: nothing new")


def gold(spark: SparkSession, args: Namespace) -> None:
    """Load unprocessed silver files into the warehouse."""
    result = build_gold(
        SilverFolder(
            options.silver(spark, args),
            args.newest_wins,
            args.skip_bad_records,
            args.named_like_table,
        ),
        options.warehouse(spark, args),
        export=args.export,
        skip_unchanged=args.skip_unchanged,
    )
    _print_gold_summary(result)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, silver and gold stages."""
    result = refresh_warehouse(
        options.database(spark, args),
        options.get_allow_list(args),
        options.raw(spark, args),
        options.silver(spark, args),
        options.warehouse(spark, args),
        export=args.export,
        skip_unchanged=args.skip_unchanged,
    )
    result.ingest.show(MAX_DISPLAY_ROWS)
    _print_gold_summary(result.gold)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream silver runs into the warehouse as they arrive in the inbox folder."""
    stream_run = StreamRun(args.checkpoint, args.interval)
    refresh_star(
        args.inbox, options.warehouse(spark, args), stream_run, args.export
    ).awaitTermination()


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from another warehouse's tables, preserving their surrogate keys."""
    source = ParquetDatabase(spark, args.tables)
    tables = {name: source.read(name) for name in args.model.targets}
    take_over_warehouse(tables, options.warehouse(spark, args)).show(MAX_DISPLAY_ROWS)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Merge dimension members that share a natural key, and remove the duplicate fact rows they caused."""
    result = merge_twins(options.warehouse(spark, args))
    print(
        f"merged {sum(result.merged_members.values())} members, removed {sum(result.removed_rows.values())} rows"
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Add new model columns to the existing tables and backfill them from the raw layer."""
    raw_layer = options.raw(spark, args)
    model = args.model
    sources = {
        name: raw_layer.read(name, schema)
        for name, schema in model.sources.items()
        if raw_layer.has(name)
    }
    for name, columns in backfill_model(model, options.warehouse(spark, args), sources)[
        1
    ].items():
        print(f"{name}: added {', '.join(columns)}")


def check(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse's key integrity, and fail on duplicate keys or orphaned fact rows."""
    warehouse = options.warehouse(spark, args)
    for fact in args.model.facts:
        audit_df = checkpoint(
            audit_star(warehouse.read_fact(fact), fact, warehouse.read_dimensions(fact))
        )
        audit_df.show(MAX_DISPLAY_ROWS)
        if not audit_df.filter("NOT sound").isEmpty():
            raise SystemExit(f"the star of {fact.name} has faults")


def register(spark: SparkSession, args: Namespace) -> None:
    """Publish the warehouse as Spark catalog views that are refreshed on every subsequent load."""
    options.warehouse(spark, args).publish_in_catalog(args.catalog_database)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List warehouse folders that hold superseded files or failed writes and can be deleted."""
    for folder in options.warehouse(spark, args).unused_folders():
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse's dimensions, facts and calendar by name."""
    options.warehouse(spark, args).publish_views()
    _show_or_save(spark.sql(args.statement), args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    _show_or_save(all_jobs()[args.job](spark, args.tables), args.output)


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _print_landing_summary(landing: Landing) -> None:
    print(
        f"landed {landing.landed.count()} records, quarantined {landing.quarantined.count()}"
    )


def _print_gold_summary(result: GoldResult) -> None:
    if not result.loaded:
        print("nothing new to load")
    for name, changes in result.members.items():
        print(
            f"{name}: inserted {changes.insert_count} members, updated {changes.update_count}"
        )
    for name, rejected_df in result.rejected.items():
        print(f"{name}: rejected {rejected_df.count()} rows")
    for name, summary in result.exports.items():
        print(f"exported {summary.row_count} rows of {name}")
        if summary.row_count:
            summary.preview.show()
