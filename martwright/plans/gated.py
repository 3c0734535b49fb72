"""End-to-end build in which each table's checks act as a quality gate for its downstream tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.checks import Check
from martwright.folders import Folder
from martwright.functions.arguments import require_choice
from martwright.operators import ConflictingRows
from martwright.plans.loads.customers import snapshot_customers
from martwright.plans.loads.orders import ORDER_LOADS
from martwright.plans.marts.build import (
    load_dimension,
    load_fact,
    load_payments,
    offer_customers,
    offer_orders,
)
from martwright.plans.marts.expectations import (
    BUILD_CHECKS,
    get_checks_for_table,
    record_checks,
)
from martwright.plans.marts.pricing import OrderLoad, shared_payment_totals
from martwright.plans.marts.staging import MART_SOURCES
from martwright.plans.run import LATEST_EXTRACT_TIME, Run
from martwright.session import run_concurrently, create_small_dataframe
from martwright.sources import MissingColumns
from martwright.tables import PRODUCTION, Table, Warehouse

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A build step: a relation, the function that builds it, and the upstream relations that must pass first."""

    name: str
    build: Callable[[Run], Table | DataFrame]
    needs: tuple[str, ...] = ()


class Outcome(NamedTuple):
    """`status` is `done`, `done_earlier` (by a previous attempt of this run), `failed` or `skipped`."""

    relation_name: str
    status: str
    rows_written: int | None = None
    checks_run: int = 0
    checks_warned: int = 0
    reason: str | None = None
    warning: str | None = None

    @property
    def usable(self) -> bool:
        return self.status in ("done", "done_earlier")


REPORT_SCHEMA = """
    relation_name string, status string, rows_written bigint, checks_run int, checks_warned int, reason string,
    warning string"""

# Steps within a layer depend only on earlier layers and run concurrently.
LAYERS = (
    [Step(name, partial(Run.source, name=name)) for name in MART_SOURCES],
    [
        Step("stg_customers", offer_customers, ("raw_customers",)),
        Step("stg_orders", offer_orders, ("raw_orders",)),
        Step("stg_payments", load_payments, ("raw_payments",)),
        Step("customer_history", snapshot_customers, ("raw_customers",)),
    ],
    [
        Step("fct_orders", load_fact, ("stg_orders", "stg_payments")),
        *(
            Step(name, load, ("stg_orders", "stg_payments"))
            for name, load in ORDER_LOADS.items()
        ),
    ],
    [Step("dim_customers", load_dimension, ("stg_customers", "fct_orders"))],
)
STEP_NAMES = [step.name for layer in LAYERS for step in layer]


def build_gated(
    run: Run, checks: Sequence[Check] = BUILD_CHECKS, only: Collection[str] = ()
) -> DataFrame:
    """Build and check every relation, skip those downstream of a failure, and report an `Outcome` for each.

    A skipped table keeps its last good rows. A run is identified by its time: retrying with the
    same time, after an interruption or a source fix, runs only the steps that have not passed yet.
    Invalid rows that are already stored and fall outside a table's lookback window are removed only
    by a full refresh. `only` limits the build to the named relations and their upstream dependencies.
    """
    run = replace(run, payments_stored=True)
    run_type = "refresh" if run.full_refresh else "build"
    checkpoints = Folder(
        run.spark, f"{run.warehouse.path}/runs/{run_type}-{run.time:%Y%m%dT%H%M%S%f}"
    )
    outcomes: dict[str, Outcome] = {}
    for layer in _select_layers(only or STEP_NAMES):
        for outcome in _build_layer(run, layer, outcomes, checkpoints, checks):
            log.info(
                "%s: %s %s", outcome.relation_name, outcome.status, outcome.reason or ""
            )
            outcomes[outcome.relation_name] = outcome
    return create_small_dataframe(run.spark, list(outcomes.values()), REPORT_SCHEMA)


def build_all_gated(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    target: str = PRODUCTION,
    run_time: datetime = LATEST_EXTRACT_TIME,
    checks: Sequence[Check] = BUILD_CHECKS,
) -> DataFrame:
    """Build every model and the customer history with quality gates, and report the outcome of each."""
    return build_gated(
        Run(Warehouse(spark, warehouse_dir, target), source_dir, run_time), checks
    )


def _select_layers(names: Collection[str]) -> list[list[Step]]:
    for name in names:
        require_choice("relation", name, STEP_NAMES)
    selected = set(names)
    for layer in reversed(LAYERS):
        selected |= {
            dependency
            for step in layer
            if step.name in selected
            for dependency in step.needs
        }
    return [[step for step in layer if step.name in selected] for layer in LAYERS]


def _build_layer(
    run: Run,
    layer: Sequence[Step],
    upstream: Mapping[str, Outcome],
    checkpoints: Folder,
    checks: Sequence[Check],
) -> list[Outcome]:
    """Run the layer's pending steps concurrently. Order loads share a single payment aggregation."""
    outcomes = {
        step.name: _resolve_without_running(step, upstream, checkpoints)
        for step in layer
    }
    builds = {step.name: step.build for step in layer if outcomes[step.name] is None}
    planned_loads = {
        name: build.plan(run)
        for name, build in builds.items()
        if isinstance(build, OrderLoad)
    }
    with shared_payment_totals(run, planned_loads.values()) as payment_totals:
        builds |= {
            name: partial(load.carry_out, paid=payment_totals)
            for name, load in planned_loads.items()
        }
        tasks = [
            partial(_run_step, run, name, build, checkpoints, checks)
            for name, build in builds.items()
        ]
        outcomes.update(zip(builds, run_concurrently(run.spark, tasks)))
    return list(outcomes.values())


def _resolve_without_running(
    step: Step, upstream: Mapping[str, Outcome], checkpoints: Folder
) -> Outcome | None:
    if unmet_dependencies := [name for name in step.needs if not upstream[name].usable]:
        return Outcome(
            step.name, "skipped", reason=f"needs {', '.join(unmet_dependencies)}"
        )
    if f"{step.name}.json" in checkpoints.names():
        return Outcome(**checkpoints.read_note(f"{step.name}.json"))._replace(
            status="done_earlier"
        )
    return None


def _run_step(
    run: Run,
    name: str,
    build: Callable[[Run], Table | DataFrame],
    checkpoints: Folder,
    checks: Sequence[Check],
) -> Outcome:
    try:
        relation = build(run)
    except (ConflictingRows, MissingColumns) as exc:
        return Outcome(name, "failed", reason=str(exc))
    outcome = _run_quality_gate(run, name, get_checks_for_table(name, checks))
    is_table = isinstance(relation, Table)
    if is_table:
        reason = (
            outcome.reason
            and f"{outcome.reason}; repair the source, then rebuild with --full-refresh"
        )
        outcome = outcome._replace(
            rows_written=relation.rows_written,
            reason=reason,
            warning=run.warnings.get(relation.path),
        )
    # Views are session-scoped and cheap to create, so every attempt registers them again.
    if outcome.usable and (is_table or outcome.checks_run):
        checkpoints.add_note(f"{name}.json", outcome._asdict())
    return outcome


def _run_quality_gate(run: Run, name: str, checks: Sequence[Check]) -> Outcome:
    results = record_checks(run, checks).collect() if checks else []
    failures = [
        f"{row.check_name} on {row.column_name}"
        for row in results
        if row.status in ("fail", "error")
    ]
    warn_count = sum(row.status == "warn" for row in results)
    return Outcome(
        name,
        "failed" if failures else "done",
        None,
        len(results),
        warn_count,
        ", ".join(failures) or None,
    )
