"""Run a suite of checks, producing one result per check. A failing check does not stop the others."""

from __future__ import annotations

import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.checks.rule import RowRule, Rule
from martwright.functions.arguments import any_of, as_literal, require_choice
from martwright.functions.periods import utc_now
from martwright.functions.text import slugify_name
from martwright.operators.reshape import stack
from martwright.session import run_concurrently, create_small_dataframe
from martwright.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

ReadTable = Callable[[str], DataFrame]

RESULTS_TABLE = "check_results"

# Suites may run concurrently, but the results table supports only one writer at a time.
_results_lock = threading.Lock()


@dataclass(frozen=True)
class Check:
    """A rule applied to a named table, with thresholds that determine its status.

    `against` names the second table for comparison rules. `where` filters the checked table.
    `measure` is a SQL aggregate over the failing rows that overrides the rule's default failure
    count. The status is `fail` if that count satisfies `fail_if`, `warn` if it satisfies only
    `warn_if`, and `pass` otherwise; a check with severity `warn` never fails. A check that cannot
    be run, for example because its column is missing, has the status `error`.
    """

    table: str
    rule: Rule
    _: KW_ONLY
    name: str | None = None
    against: str | None = None
    where: str = "true"
    measure: str | None = None
    warn_if: str = "!= 0"
    fail_if: str = "!= 0"
    severity: str = "error"

    def __post_init__(self) -> None:
        require_choice("severity", self.severity, ("error", "warn"))

    @property
    def identity(self) -> tuple[str, str | None, str]:
        """The `table_name`, `column_name` and `check_name` that identify this check in the results."""
        return (
            self.table,
            getattr(self.rule, "column", None),
            self.name or self.rule.kind(),
        )

    @property
    def failing_rows_table(self) -> str:
        """The name of the warehouse table that holds this check's most recently saved failing rows."""
        return "failing_rows/" + "__".join(
            slugify_name(part) for part in self.identity if part
        )

    def inputs(self, read_table: ReadTable) -> list[DataFrame]:
        other_tables = [read_table(self.against)] if self.against else []
        return [read_table(self.table).where(self.where), *other_tables]

    def measured(self, failing_rows: DataFrame) -> DataFrame:
        return failing_rows.agg(
            F.expr(self.measure) if self.measure else self.rule.measure()
        )


def run_checks(
    checks: Sequence[Check],
    read_table: ReadTable,
    warehouse: Warehouse,
    *,
    keep_rows: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Evaluate the checks eagerly, append the results to the warehouse's `check_results`, and return them.

    With `keep_rows`, each check's failing rows overwrite its `failing_rows_table`. With `strict`, a
    check that cannot be run raises its exception instead of reporting the status `error`.
    """
    query_df = evaluate(
        warehouse.spark, checks, read_table, warehouse if keep_rows else None, strict
    )
    check_order = {check.identity: index for index, check in enumerate(checks)}
    results = sorted(query_df.collect(), key=lambda result: check_order[result[:3]])
    for result in results:
        log.info(
            "check %s: %s, %s failures",
            ".".join(filter(None, result[:3])),
            result.status,
            result.failures,
        )
    results_df = create_small_dataframe(warehouse.spark, results, query_df.schema)
    with _results_lock:
        warehouse.table(RESULTS_TABLE).append(
            results_df.withColumn("checked_at", as_literal(utc_now())).coalesce(1)
        )
    return results_df


def evaluate(
    spark: SparkSession,
    checks: Sequence[Check],
    read_table: ReadTable,
    failure_store: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a single query that returns one row per check, with its identity, `failures` and `status`.

    `read_table` resolves a table name to a DataFrame, like `spark.table`. Unless failing rows are saved
    to `failure_store`, all row-level checks without a custom `measure` share one scan per table.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    if duplicates := [
        name
        for name, count in Counter(c.failing_rows_table for c in checks).items()
        if count > 1
    ]:
        raise ValueError(f"give these checks different names: {duplicates}")
    read_table = cache(read_table)
    batches, unbatched = defaultdict(list), []
    for check in checks:
        if (
            isinstance(check.rule, RowRule)
            and not check.measure
            and failure_store is None
        ):
            batches[check.table].append(check)
        else:
            unbatched.append(check)

    def evaluate_check(check: Check) -> DataFrame:
        try:
            return _evaluate_single_check(check, read_table, failure_store)
        except (AnalysisException, LookupError, ValueError) as error:
            if strict:
                raise
            log.error("check %s cannot be run: %s", check.identity, error)
            return spark.range(1, numPartitions=1).select(
                *_result_columns(check, F.lit(None), F.lit("error"))
            )

    def evaluate_batch(batch: list[Check]) -> DataFrame:
        try:
            return _evaluate_checks_in_one_scan(batch, read_table(batch[0].table))
        except (AnalysisException, LookupError, ValueError):
            return stack([evaluate_check(check) for check in batch])

    tasks = [
        *(partial(evaluate_batch, batch) for batch in batches.values()),
        *(partial(evaluate_check, c) for c in unbatched),
    ]
    return stack(run_concurrently(spark, tasks))


def _evaluate_single_check(
    check: Check, read_table: ReadTable, failure_store: Warehouse | None
) -> DataFrame:
    inputs = check.inputs(read_table)
    if failure_store is not None:
        count_df = check.measured(
            failure_store.save(
                check.failing_rows_table, check.rule.failing_rows(*inputs)
            )
        )
    elif check.measure:
        count_df = check.measured(check.rule.failing_rows(*inputs))
    else:
        count_df = check.rule.failures(*inputs)
    return count_df.toDF("measured").select(
        *_evaluate_thresholds(check, "coalesce(measured, 0)")
    )


def _evaluate_checks_in_one_scan(
    checks: Sequence[Check], table: DataFrame
) -> DataFrame:
    violations = {
        f"failures_{n}": F.expr(check.where) & check.rule.violated()
        for n, check in enumerate(checks)
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in violations.items()
    ]
    result_structs = [
        F.struct(*_evaluate_thresholds(check, name))
        for check, name in zip(checks, violations)
    ]
    return (
        table.where(any_of(violations.values()))
        .agg(*counts)
        .select(F.inline(F.array(*result_structs)))
    )


def _evaluate_thresholds(check: Check, count_sql: str) -> list[Column]:
    should_fail = (
        F.expr(f"{count_sql} {check.fail_if}")
        if check.severity == "error"
        else F.lit(False)
    )
    status = (
        F.when(should_fail, "fail")
        .when(F.expr(f"{count_sql} {check.warn_if}"), "warn")
        .otherwise("pass")
    )
    return _result_columns(check, F.expr(count_sql), status)


def _result_columns(
    check: Check, failure_count: Column, status: Column
) -> list[Column]:
    column_names = ("table_name", "column_name", "check_name")
    identity_columns = [
        F.lit(part).cast("string").alias(name)
        for part, name in zip(check.identity, column_names)
    ]
    return [
        *identity_columns,
        failure_count.cast("long").alias("failures"),
        status.alias("status"),
    ]
