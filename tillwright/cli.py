"""Command-line interface. Exits with code 1 if a job fails validation or a check finds violations."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import ConstraintViolation, MissingTable, VerificationFailed
from tillwright.plans.access.statements import read_account_statement, write_accounts
from tillwright.plans.changes.catch_up import catch_up_store
from tillwright.plans.changes.masters import apply_master_changes
from tillwright.plans.changes.sales import apply_sale_changes
from tillwright.plans.loading.bootstrap import bootstrap, count_table_rows
from tillwright.plans.loading.export import export_log
from tillwright.plans.loading.line_forms import FORMATS
from tillwright.plans.loading.load import load_files
from tillwright.plans.migration.migrate import MIGRATION_BLOCKERS, migrate_or_report
from tillwright.plans.quality import constraints
from tillwright.plans.quality.findings import write_findings
from tillwright.plans.reports.publish import publish_reports
from tillwright.plans.reports.routines import register_all
from tillwright.schema import AUDIT, MASTER_STATEMENTS, SALE, SALE_STATEMENTS, WIDE_LOG
from tillwright.session import build_session
from tillwright.sources.outputs import save_result
from tillwright.sources.store import Store
from tillwright.streaming import change_feed, live_reports, normalise
from tillwright.streaming.arrivals import read_file_stream, catch_up
from tillwright.workspace import scratch

_logger = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "loading",
    "migration",
    "reports",
    "changes",
    "access",
    "quality",
    "audit",
    "learning",
)
# Stream name -> (source table, job). Store streams update the store; the others write to an output directory.
_STORE_STREAMS = {
    "migrate": (WIDE_LOG, normalise.stream_migrate),
    "audit": (SALE_STATEMENTS, normalise.stream_audit),
    "register-cities": (MASTER_STATEMENTS, normalise.stream_register_cities),
}
_REPORT_STREAMS = {
    "city-revenue": (SALE, live_reports.stream_city_revenue),
    "top-products": (SALE, live_reports.stream_top_products),
    "loyal-customers": (SALE, live_reports.stream_loyal_customers),
}
_FEED_STREAMS = {
    "sale-replica": (AUDIT, change_feed.stream_sale_replica),
    "revenue-changes": (AUDIT, change_feed.stream_revenue_changes),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch(spark):
            return args.run(spark, args) or 0
    except (ConstraintViolation, MissingTable, VerificationFailed) as error:
        _logger.error("%s", error)
        return 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    packages = [*(f"plans.{subpackage}" for subpackage in _QUERY_PACKAGES), "streaming"]
    return {
        name: function
        for module in (
            import_module(f"tillwright.{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_queries() -> int:
    """List every named query with its description."""
    for name, query in discover_queries().items():
        print(f"{name:27}{query.__doc__.replace('`', '')}")
    return 0


def _bootstrap(spark: SparkSession, args: Namespace) -> int:
    """Build a new store from a directory of INSERT scripts."""
    store = bootstrap(spark, args.input, args.store)
    count_table_rows(store).show()
    return _get_migration_exit_code(store)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the sales in new files to the logs."""
    load_files(Store.open(spark, args.store), args.input, args.format)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the wide log as text files."""
    export_log(Store.open(spark, args.store)[WIDE_LOG.name], args.output, args.format)


def _migrate(spark: SparkSession, args: Namespace) -> int:
    """Insert records from the wide log that are missing from the normalised tables."""
    log_df = Store.open(spark, args.store)[WIDE_LOG.name]
    return _get_migration_exit_code(
        migrate_or_report(log_df, Store.create(spark, args.store))
    )


def _apply_sales(spark: SparkSession, args: Namespace) -> None:
    """Apply and audit a Parquet table of sale statements."""
    statements_df = spark.read.schema(SALE_STATEMENTS.ddl).parquet(args.input)
    apply_sale_changes(Store.open(spark, args.store), statements_df)


def _apply_masters(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of master data statements."""
    statements_df = spark.read.schema(MASTER_STATEMENTS.ddl).parquet(args.input)
    apply_master_changes(Store.open(spark, args.store), statements_df)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Check constraints on the store and any pending statements, and write the violations."""
    store = Store.open(spark, args.store)
    checks = [constraints.check_foreign_keys, constraints.check_stored_values]
    if SALE_STATEMENTS.name in store and MASTER_STATEMENTS.name in store:
        checks += [constraints.check_column_rules, constraints.check_unique]
    results = [
        write_findings(check.__name__, check(store), args.output) for check in checks
    ]
    return 0 if all(result.passed for result in results) else 1


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the standard reports."""
    publish_reports(spark, args.store, args.output)


def _catch_up(spark: SparkSession, args: Namespace) -> int:
    """Migrate, apply both statement queues and publish the reports; reuse the run name to resume an interrupted run."""
    return _get_migration_exit_code(
        catch_up_store(spark, args.store, args.output, args.name)
    )


def _write_accounts(spark: SparkSession, args: Namespace) -> None:
    """Write all sales by customer, seller and product to a new directory for the ``statement`` command."""
    write_accounts(Store.open(spark, args.store)[SALE.name], args.accounts)


def _statement(spark: SparkSession, args: Namespace) -> None:
    """Report the sales of one customer, seller or product in chronological order, with a running total."""
    statement_df = read_account_statement(
        spark.read.parquet(args.accounts), args.link, args.key
    )
    _save_or_show("statement", statement_df.orderBy("position"), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table fragmented by changes into a single directory."""
    Store.open(spark, args.store).compact()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the store's tables and the routines city_revenue and top_product."""
    register_all(spark, Store.open(spark, args.store))
    _save_or_show("result", spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query without modifying the store."""
    _save_or_show(
        args.name, discover_queries()[args.name](spark, args.store), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process Parquet files as they arrive in the input directory."""
    stream_df = read_file_stream(spark, args.input, args.table, args.files_per_batch)
    stores = [
        Store.open(spark, getattr(args, name))
        for name in ("store", "output")
        if name in args
    ]
    writer = args.job(stream_df, *stores)
    if args.once:
        catch_up(writer)
    else:
        writer.start().awaitTermination()


def _get_migration_exit_code(store: Store) -> int:
    return (
        1
        if MIGRATION_BLOCKERS in store and not store[MIGRATION_BLOCKERS].isEmpty()
        else 0
    )


def _save_or_show(name: str, df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        save_result(name, df, output_dir)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwright", description="Point-of-sale data on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str, description: str | None = None
    ) -> ArgumentParser:
        description = (description or handler.__doc__).splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional:
            subparser.add_argument(arg_name)
        return subparser

    add_command("bootstrap", _bootstrap, "input", "store")
    add_command("load", _load, "input", "store").add_argument(
        "--format", choices=FORMATS, required=True
    )
    add_command("export", _export, "store", "output").add_argument(
        "--format", choices=FORMATS, required=True
    )
    add_command("migrate", _migrate, "store")
    add_command("apply-sales", _apply_sales, "input", "store")
    add_command("apply-masters", _apply_masters, "input", "store")
    add_command("check", _check, "store", "output")
    add_command("publish", _publish, "store", "output")
    add_command("catch-up", _catch_up, "store", "output").add_argument(
        "name", help="of this run, such as the day"
    )
    add_command("write-accounts", _write_accounts, "store", "accounts")
    statement_parser = add_command("statement", _statement, "accounts")
    statement_parser.add_argument("link", choices=[link.name for link in SALE.links])
    statement_parser.add_argument("key")
    add_command("compact", _compact, "store")
    add_command("queries", _list_queries)
    query_parser = add_command("query", _query, "store")
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the command queries",
    )
    for command_parser in (
        query_parser,
        statement_parser,
        add_command("sql", _sql, "store", "statement"),
    ):
        command_parser.add_argument(
            "--output",
            help="a folder for all rows; without it the first rows are shown",
        )

    stream_groups = [
        (_STORE_STREAMS, ["store"]),
        (_REPORT_STREAMS, ["store", "output"]),
        (_FEED_STREAMS, ["output"]),
    ]
    for streams, dir_args in stream_groups:
        for name, (table, job) in streams.items():
            stream_parser = add_command(
                f"stream-{name}", _stream, "input", *dir_args, description=job.__doc__
            )
            stream_parser.set_defaults(table=table, job=job)
            stream_parser.add_argument(
                "--once",
                action="store_true",
                help="stop when all arrived files are processed",
            )
            stream_parser.add_argument("--files-per-batch", type=int)
    return parser
