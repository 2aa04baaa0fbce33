"""CSV exports of the half-hourly marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from gridtally.plans.marts import ENERGY_COLUMNS
from gridtally.session import run_concurrently
from gridtally.sources.csv_files import read_csv, write_csv
from gridtally.sources.schemas import DOUBLE, LONG, NAME, TEXT, columns
from gridtally.sources.stores import create_literal_df

logger = logging.getLogger(__name__)

EXPORTED_MARTS = ("operator_period", "fuel_mix", "national_period", "operator_revenue")

_EXPORT_SUMMARY_SCHEMA = columns(
    mart=TEXT,
    header=TEXT,
    row_count=LONG,
    name_count=LONG,
    null_names=LONG,
    output_mwh=DOUBLE,
)


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], export_dir: str
) -> DataFrame:
    """Overwrite each mart's CSV folder, and return a per-mart summary of the written files."""

    def export(name: str, df: DataFrame) -> dict:
        path = f"{export_dir}/{name}"
        write_csv(df, path)
        summary = _summarize_export(name, read_csv(spark, path))
        logger.info("%s: %d rows exported to %s", name, summary["row_count"], path)
        return summary

    summaries = run_concurrently(
        spark, *[partial(export, *mart) for mart in marts.items()]
    )
    return create_literal_df(spark, _EXPORT_SUMMARY_SCHEMA, summaries)


def _summarize_export(mart_name: str, exported_df: DataFrame) -> dict:
    has_name_column = NAME in exported_df.columns
    metrics_df = exported_df.agg(
        count("*").alias("row_count"),
        (count_distinct(NAME) if has_name_column else lit(0)).alias("name_count"),
        (count_if(isnull(NAME)) if has_name_column else lit(0)).alias("null_names"),
        F.sum(col(ENERGY_COLUMNS[mart_name]).cast("double")).alias("output_mwh"),
    )
    return {
        "mart": mart_name,
        "header": ",".join(exported_df.columns),
        **metrics_df.first().asDict(),
    }
