"""Audit jobs: logging build-run results and reporting on build history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import audit as A
from faregrid.plans.common import load_time, ntz, warehouse
from faregrid.sources.tables import read_source

AUDIT_TABLE = "run_log"


def log_run_results(
    spark: SparkSession,
    batch: DataFrame,
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
    table: str = AUDIT_TABLE,
) -> DataFrame:
    """Flatten a batch of run results and append it to the audit table in one
    write; the table is created typed and empty if absent.  Returns the audit
    table after the append."""
    wh = warehouse(spark, warehouse_root)
    wh.create_empty(A.AUDIT_SCHEMA, table)
    wh.append(A.flatten_run_results(batch, ntz(load_time(now))), table)
    return wh.read(table)


def upsert_run_results(
    spark: SparkSession,
    batch: DataFrame,
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
    table: str = AUDIT_TABLE,
) -> DataFrame:
    """Merge a batch into the audit table by ``result_id``: logged results with
    a batch key are replaced, the rest inserted.  The merged table is written
    as a new version, so the old table stays intact if the job fails; one
    writer at a time is assumed."""
    wh = warehouse(spark, warehouse_root)
    wh.create_empty(A.AUDIT_SCHEMA, table)
    merged = A.merge_by_result_id(wh.read(table), A.flatten_run_results(batch, ntz(load_time(now))))
    return wh.replace(merged, table, load="merged")


def run_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "run_results")


def invocation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per build run."""
    return A.invocation_summary(run_results(spark, source_dir))


def slowest_nodes(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n build nodes with the highest median execution time."""
    return A.slowest_nodes(run_results(spark, source_dir), n)


def failed_node_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes that failed in any build run."""
    return A.failed_node_history(run_results(spark, source_dir))


def node_runtime_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily run count and mean execution time per build node."""
    return A.node_runtime_trend(run_results(spark, source_dir))


def test_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts and failure rate per data test."""
    return A.test_outcomes(run_results(spark, source_dir))


def audit_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key tests of the stored audit table."""
    return A.audit_key_check(read_source(spark, source_dir, "run_log"))


def repair_run_log(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the audit table by one row per result, the latest logged, with
    NULLs where the text ``None`` was logged."""
    repaired = A.repair_audit(read_source(spark, source_dir, "run_log"))
    return warehouse(spark, warehouse_root).replace(repaired, AUDIT_TABLE, load="repaired")
