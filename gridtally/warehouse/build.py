"""Full build of the marts. Failed quality checks are reported but do not block the build."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridtally.operators.align import union_with_label
from gridtally.plans.marts import ENERGY_COLUMNS
from gridtally.plans.models import Models
from gridtally.quality.suite import CHECKS, run_checks
from gridtally.sources.schemas import DAY
from gridtally.sources.stores import replace_table
from gridtally.warehouse import applied
from gridtally.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """A stored quality check report and the number of failed checks per model."""

    report: DataFrame
    failed_checks: Counter[str]

    @property
    def passed(self) -> bool:
        """Whether all executed checks passed."""
        return self.failed_checks.total() == 0


def build(spark: SparkSession, data_dir: str, warehouse_dir: str) -> CheckReport:
    """Overwrite all five marts, run quality checks on the stored tables and write the report.

    No output from earlier builds is read, so rerunning recovers from an interrupted build. Later
    incremental refreshes use this build as their baseline.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    models = Models(spark, data_dir)
    # Capture the manifest first so that files arriving mid-build are picked up by the next refresh.
    manifest = applied.build_current_manifest(spark, data_dir)
    applied.mark_dirty(warehouse)
    warehouse.store_all(models)
    applied.record(manifest, models.stage_units, warehouse)
    return check(models.pick(CHECKS), warehouse)


def check_stored_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> CheckReport:
    """Run quality checks on the current prices and the stored marts, e.g. after a refresh."""
    warehouse = Warehouse(spark, warehouse_dir)
    return check(
        Models(spark, data_dir).pick(["stage_prices"]) | warehouse.read(), warehouse
    )


def check(models: Mapping[str, DataFrame], warehouse: Warehouse) -> CheckReport:
    """Run every check declared on these models and write the results to `quality_report`."""
    report_df = replace_table(run_checks(models), warehouse.path("quality_report"))
    failures = report_df.where(~col("passed")).drop("passed").collect()
    for failure in failures:
        logger.warning("%s: %s on %s failed %d time(s)", *failure)
    return CheckReport(report_df, Counter(failure.model for failure in failures))


def summarize_marts(
    marts: Mapping[str, DataFrame], check_report: CheckReport
) -> DataFrame:
    """Return row count and total energy per mart and date, with each mart's failed check count."""
    daily_summaries = {
        name: df.groupBy(DAY).agg(
            count("*").alias("row_count"),
            F.sum(ENERGY_COLUMNS[name]).alias("output_mwh"),
            lit(check_report.failed_checks[name]).cast("long").alias("failed_checks"),
        )
        for name, df in marts.items()
    }
    return union_with_label(daily_summaries, "mart")
