"""Quality-gated build that skips all models downstream of a failed check."""

from __future__ import annotations

import logging
from collections import Counter
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import SparkSession

from gridtally.plans.models import Models
from gridtally.quality.suite import CHECKS
from gridtally.session import run_concurrently
from gridtally.sources.schemas import LONG, MART_SCHEMAS, TEXT, columns
from gridtally.sources.stores import create_literal_df, replace_table
from gridtally.warehouse import applied
from gridtally.warehouse.build import CheckReport
from gridtally.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

MODEL_DEPENDENCIES = {
    "stage_readings": (),
    "stage_units": (),
    "stage_prices": (),
    "attribute_readings": ("stage_readings", "stage_units"),
    "operator_period": ("attribute_readings",),
    "fuel_mix": ("attribute_readings",),
    "national_period": ("operator_period",),
    "operator_revenue": ("operator_period", "stage_prices"),
    "operator_daily": ("operator_period", "operator_revenue", "fuel_mix"),
}

_REPORT_SCHEMA = columns(model=TEXT, status=TEXT, row_count=LONG, failed_checks=LONG)


class _ModelResult(NamedTuple):
    model: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


def build_gated(spark: SparkSession, data_dir: str, warehouse_dir: str) -> CheckReport:
    """Build and check the models in dependency order and write the results to `build_report`.

    A model is skipped if any upstream model did not pass, leaving its stored table unchanged.
    Branches that do not depend on a failed model are still built.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    models = Models(spark, data_dir).compute_once("current_blocks")
    # Only row counts are needed for these two models, so their narrow projections are enough.
    models.stage_readings = models.quantities
    models.attribute_readings = models.attributed_quantities
    results: dict[str, _ModelResult] = {}

    def build_model(name: str) -> _ModelResult:
        if any(
            results[upstream].status != "passed"
            for upstream in MODEL_DEPENDENCIES[name]
        ):
            return _ModelResult(name, "skipped")
        if name in MART_SCHEMAS:
            warehouse.store(models, name)
        model_df = getattr(models, name)
        check_results = CHECKS[name].run(model_df).collect() if name in CHECKS else []
        failed_count = sum(not check.passed for check in check_results)
        return _ModelResult(
            name, "failed" if failed_count else "passed", model_df.count(), failed_count
        )

    applied.mark_dirty(warehouse)
    sorter = TopologicalSorter(MODEL_DEPENDENCIES)
    sorter.prepare()
    while ready := sorter.get_ready():
        for result in run_concurrently(
            spark, *[partial(build_model, name) for name in ready]
        ):
            logger.info("%s: %s", result.model, result.status)
            results[result.model] = result
        sorter.done(*ready)

    results_df = create_literal_df(
        spark, _REPORT_SCHEMA, [result._asdict() for result in results.values()]
    )
    report_df = replace_table(results_df.coalesce(1), warehouse.path("build_report"))
    return CheckReport(
        report_df,
        Counter({name: result.failed_checks or 0 for name, result in results.items()}),
    )
