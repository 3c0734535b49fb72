"""Build, load, stream and check the shop's tables. The exit status is 1 if a build step or a check failed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright import jobs
from martwright.checks import checks_from_toml
from martwright.functions.periods import GRAINS, utc_now
from martwright.plans.gated import STEP_NAMES, build_gated
from martwright.plans.loads import (
    audits,
    contacts,
    customers,
    events,
    guarded,
    orders,
    revenue,
)
from martwright.plans.marts import build as marts
from martwright.plans.marts.expectations import (
    BUILD_CHECKS,
    SOURCE_CHECKS,
    STRICT_CHECKS,
    record_checks,
)
from martwright.plans.marts.publishing import publish
from martwright.plans.marts.reconciling import reconcile
from martwright.plans.marts.staging import build_fact_from_sources
from martwright.plans.reports.customers import segmented
from martwright.plans.reports.finance import monthly_finance, quarterly_trend
from martwright.plans.run import Run
from martwright.session import build_session
from martwright.sources import inventory, read_lines, read_seed
from martwright.tables import PRODUCTION, Warehouse, change_grain, compact

LOADS = {
    "stg_payments": marts.load_payments,
    "fct_orders": marts.load_fact,
    "fct_orders_guarded": guarded.load_guarded_fact,
    "dim_customers": marts.load_dimension,
    "customer_history": customers.snapshot_customers,
    **orders.ORDER_LOADS,
    "daily_revenue": revenue.refresh_daily_revenue,
    "events": events.load_events,
    "event_archive": events.backfill_events,
}
REPORTS = {
    "quarterly_revenue": (quarterly_trend, "fct_orders"),
    "monthly_finance": (monthly_finance, "fct_orders", "dim_customers"),
    "customer_segments": (segmented, "dim_customers"),
}
STREAMS = [
    name.removeprefix("stream_") for name in jobs.__all__ if name.startswith("stream_")
]

MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    return options.command(options) or 0


def _build(options: Namespace) -> int:
    """Build all models behind their checks; repeat with the same --run-time to resume."""
    checks = STRICT_CHECKS if options.strict else BUILD_CHECKS
    return _show_and_get_exit_code(
        build_gated(_run(options), checks, options.only), bad=("failed", "skipped")
    )


def _marts(options: Namespace) -> None:
    """Bring staging, the order fact and the customer dimension up to date; checks never stop it."""
    _show(marts.build_report(marts.build_marts(_run(options))))


def _reconcile(options: Namespace) -> None:
    """Make the stored fact and dimension equal a full refresh, rewriting only what differs."""
    _show(reconcile(_run(options)).groupBy("change").count())


def _publish(options: Namespace) -> None:
    """Enter the built marts in a schema of the catalog, where other sessions find them by name."""
    publish(_run(options), options.schema)


def _inventory(options: Namespace) -> None:
    """List the catalog's relations that match LIKE patterns, with their kinds and row counts."""
    _write_or_show(
        inventory(
            _get_session(),
            options.schemas,
            options.names,
            options.exclude,
            options.catalog,
        ),
        options.output,
    )


def _load(options: Namespace) -> None:
    """Do one run of a single table."""
    table = LOADS[options.table](_run(options))
    print(
        f"{table.path} is at version {table.version}, after writing {table.rows_written} rows"
    )


def _check(options: Namespace) -> int:
    """Run the source checks, or those declared in a TOML file, and record their verdicts."""
    checks = (
        checks_from_toml(options.declared.read_text("utf-8"))
        if options.declared
        else SOURCE_CHECKS
    )
    verdicts = record_checks(
        Run(_get_warehouse(options), options.sources),
        checks,
        keep_rows=options.keep_rows,
    )
    return _show_and_get_exit_code(verdicts, bad=("fail", "error"))


def _stream(options: Namespace) -> None:
    """Work off the files that have arrived for a stream, once or at an interval."""
    job = getattr(jobs, f"stream_{options.stream}")
    job(
        _get_session(),
        options.sources,
        warehouse=_get_warehouse(options),
        every=options.every,
    )


def _seed(options: Namespace) -> None:
    """Replace a table with the contents of well-formed CSV files."""
    _get_warehouse(options).save(
        options.table, read_seed(_get_session(), options.files, dict(options.type))
    )


def _contacts(options: Namespace) -> None:
    """Replace the contact list from CSV files, setting invalid lines aside."""
    lines = contacts.load_contacts(
        _get_warehouse(options), read_lines(_get_session(), options.files)
    )
    _show(lines.groupBy("is_valid").count())


def _compact(options: Namespace) -> None:
    """Rewrite a table's scattered partitions, or all at another --grain, and list the folders it no longer needs."""
    table = _get_warehouse(options).table(options.table)
    if not table.exists:
        raise SystemExit(f"the table at {table.path} has not been built")
    if options.grain is None:
        compact(table)
    else:
        change_grain(table, options.grain)
    for folder in table.superseded_folders():
        print(folder)


def _report(options: Namespace) -> None:
    """Compute a report from the built marts."""
    report, *tables = REPORTS[options.report]
    _write_or_show(report(*map(_get_warehouse(options).read, tables)), options.output)


def _drift(options: Namespace) -> None:
    """List the orders in which the stored fact differs from what a full refresh would give."""
    run = _run(options)
    _write_or_show(
        audits.fact_drift(
            run.warehouse.read("fct_orders"), build_fact_from_sources(run)
        ),
        options.output,
    )


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query in which the target's tables are known by their names."""
    warehouse = _get_warehouse(options)
    for name in filter(str.isidentifier, warehouse.table_names()):
        warehouse.read(name).createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(options.query), options.output)


def _job(options: Namespace) -> None:
    """Run a ready-made job on the sources."""
    _write_or_show(
        getattr(jobs, options.job)(_get_session(), options.sources), options.output
    )


def _jobs(options: Namespace) -> None:
    """List the ready-made jobs."""
    for name in jobs.__all__:
        print(f"{name:30}{getattr(jobs, name).__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    sources, warehouse, run, output = (ArgumentParser(add_help=False) for _ in range(4))
    sources.add_argument(
        "--sources", required=True, help="folder with the source tables"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder in which the tables are kept"
    )
    warehouse.add_argument(
        "--target",
        default=PRODUCTION,
        help="any other than %(default)s sees only recent orders",
    )
    warehouse.add_argument(
        "--grain",
        choices=GRAINS,
        help="period of new tables' partitions, in place of their own",
    )
    run.add_argument(
        "--run-time",
        type=utc_time,
        default=utc_now(),
        help="the UTC time that counts as now",
    )
    run.add_argument(
        "--extract",
        choices=("prior", "raw", "later"),
        default="raw",
        help="of orders and payments",
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="build incremental tables from scratch",
    )
    run.add_argument(
        "--ignore-future",
        action="store_true",
        help="keep rows dated ahead from holding back merges",
    )
    output.add_argument(
        "--output",
        help=f"new Parquet folder for the result; otherwise {MAX_DISPLAY_ROWS} rows are shown",
    )

    parser = ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(command=command)
        return added

    build = add(_build, sources, warehouse, run)
    build.add_argument(
        "--strict",
        action="store_true",
        help="let the sources' known dirt close gates too",
    )
    build.add_argument(
        "--only",
        nargs="+",
        choices=STEP_NAMES,
        default=(),
        metavar="TABLE",
        help="with what they need",
    )
    add(_marts, sources, warehouse, run)
    add(_reconcile, sources, warehouse, run)
    add(_publish, sources, warehouse, run).add_argument("schema")
    stock = add(_inventory, output)
    stock.add_argument("schemas")
    stock.add_argument("names", nargs="?", default="%")
    stock.add_argument("--exclude", default="", help="pattern of names to leave out")
    stock.add_argument("--catalog", help="by default the session's current one")
    add(_load, sources, warehouse, run).add_argument("table", choices=LOADS)
    check = add(_check, sources, warehouse)
    check.add_argument(
        "--declared",
        type=Path,
        help="TOML file with checks on sources and stored tables",
    )
    check.add_argument(
        "--keep-rows", action="store_true", help="store each check's failing rows"
    )
    stream = add(_stream, sources, warehouse)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    seed = add(_seed, warehouse)
    seed.add_argument("table")
    seed.add_argument("files")
    seed.add_argument(
        "--type",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "TYPE"),
        help="pin a type",
    )
    add(_contacts, warehouse).add_argument("files")
    add(_compact, warehouse).add_argument("table")
    add(_report, warehouse, output).add_argument("report", choices=REPORTS)
    add(_drift, sources, warehouse, run, output)
    add(_sql, warehouse, output).add_argument("query")
    add(_job, sources, output).add_argument("job", choices=jobs.__all__, metavar="job")
    add(_jobs)
    return parser


def utc_time(text: str) -> datetime:
    """An ISO date or time as UTC clock time. One without an offset is taken to be that already."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse, options.target, options.grain)


def _run(options: Namespace) -> Run:
    logging.getLogger(__name__).info(
        "target %s, run time %s", options.target, options.run_time.isoformat()
    )
    switches = {
        "full_refresh": options.full_refresh,
        "ignore_future": options.ignore_future,
    }
    return Run(
        _get_warehouse(options),
        options.sources,
        options.run_time,
        options.extract,
        **switches,
    )


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=80)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show_and_get_exit_code(statuses: DataFrame, bad: Sequence[str]) -> int:
    """Show every row of a report, and tell whether any has a bad status."""
    statuses.show(statuses.count(), truncate=False)
    return 0 if statuses.where(statuses["status"].isin(*bad)).isEmpty() else 1
