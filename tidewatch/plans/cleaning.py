"""Cleaning jobs: silver tables, rejected-row counts and layer reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import cleanse
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import published


@published
def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders: valid creation time, ids present, one row per order, negatives kept."""
    return Layers(spark, root).clean_orders


@published
def clean_security_logs(spark: SparkSession, root: str) -> DataFrame:
    """Silver security events: valid time, required fields, one row per event id."""
    return Layers(spark, root).clean_logs


@published
def clean_admin_events(spark: SparkSession, root: str) -> DataFrame:
    """Silver admin events: valid time, required fields, one row per admin event id."""
    return Layers(spark, root).clean_admin


@published
def clean_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Silver job runs: valid start time, ids present, one row per run."""
    return Layers(spark, root).clean_runs


@published
def bad_records_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows each cleaning rule rejects, per feed and rule, zero counts included."""
    lay = Layers(spark, root)
    return cleanse.bad_records_summary(lay.landed(), lay.as_of)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed against cleaned row counts per feed, and the rows cleaning removed."""
    return cleanse.layer_reconciliation(Layers(spark, root).landed())
