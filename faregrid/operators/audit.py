"""Build-run results: flattening them into the audit table and reporting on them.

A run result is a nested record ``(invocation_id, node struct, status,
execution_time, adapter_response struct, completed_at)``.  The audit table
holds one flat, typed row per reported result; missing metrics are real
zeros or NULLs, never the text ``'None'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.merge import delete_insert
from faregrid.operators.prefix import exact_median
from faregrid.operators.quality import DataTest, run_tests

# Columns and types of the audit table, in order.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.StringType()),
        T.StructField("invocation_id", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("generated_at", T.TimestampNTZType()),
    ]
)

# Nested form of a run result as the build runner reports it.
RUN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("invocation_id", T.StringType()),
        T.StructField(
            "node",
            T.StructType(
                [
                    T.StructField("unique_id", T.StringType()),
                    T.StructField("database", T.StringType()),
                    T.StructField("schema", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("resource_type", T.StringType()),
                ]
            ),
        ),
        T.StructField("status", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField(
            "adapter_response",
            T.StructType(
                [
                    T.StructField("rows_affected", T.LongType()),
                    T.StructField("code", T.StringType()),
                    T.StructField("_message", T.StringType()),
                ]
            ),
        ),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)

FAILING = ("error", "fail")


def flatten_run_results(results: DataFrame, generated_at: Column) -> DataFrame:
    """One audit row per reported result.

    ``result_id`` is the invocation id, ``.`` and the node id; a NULL
    execution time or row count (or a missing adapter response) becomes 0,
    while -1 is kept.  ``generated_at`` is the same for the whole batch.
    """
    node = F.col("node")
    return results.select(
        F.concat(F.col("invocation_id"), F.lit("."), node["unique_id"]).alias("result_id"),
        F.col("invocation_id").cast("string"),
        node["unique_id"].alias("unique_id"),
        node["database"].alias("database_name"),
        node["schema"].alias("schema_name"),
        node["name"].alias("name"),
        node["resource_type"].alias("resource_type"),
        F.col("status").cast("string"),
        F.coalesce(F.col("execution_time").cast("double"), F.lit(0.0)).alias("execution_time"),
        F.coalesce(F.col("adapter_response")["rows_affected"].cast("long"), F.lit(0).cast("long")).alias(
            "rows_affected"
        ),
        generated_at.cast("timestamp_ntz").alias("generated_at"),
    )


def merge_by_result_id(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace every current row whose ``result_id`` is in the batch (all its
    copies), then add every batch row.  Idempotent for a repeated batch."""
    return delete_insert(current.select(*AUDIT_SCHEMA.names), batch.select(*AUDIT_SCHEMA.names), ["result_id"])


# Audit columns in which an earlier logger wrote missing values as the text None.
TEXT_NONE_COLUMNS = ("database_name", "schema_name", "name", "resource_type", "status")


def repair_audit(audit: DataFrame) -> DataFrame:
    """One row per ``result_id``: the latest logged, with real NULLs.

    Rows logged at the same time are merged, each column taking its greatest
    value; a row without a time is older than any other.  Both steps aggregate
    partially, so an often logged result is not gathered in one task.
    """
    values = [c for c in AUDIT_SCHEMA.names if c not in ("result_id", "generated_at")]
    cleaned = audit.withColumns({c: F.nullif(F.col(c), F.lit("None")) for c in TEXT_NONE_COLUMNS})
    merged = cleaned.groupBy("result_id", "generated_at").agg(*[F.max(c).alias(c) for c in values])
    latest = merged.groupBy("result_id").agg(F.max(F.struct("generated_at", *values)).alias("_latest"))
    return latest.select("result_id", "_latest.*").select(*AUDIT_SCHEMA.names)


def parse_run_results(records: DataFrame, column: str = "value") -> DataFrame:
    """Run results reported as JSON text (one record per row) as nested rows."""
    return records.select(F.from_json(F.col(column), RUN_RESULT_SCHEMA).alias("_r")).select("_r.*")


def invocation_summary(results: DataFrame) -> DataFrame:
    """One line per build run: time span, results, failures, warnings, time, rows."""
    status = F.col("status")
    return results.groupBy("invocation_id").agg(
        F.min("completed_at").alias("first_completed_at"),
        F.max("completed_at").alias("last_completed_at"),
        F.count(F.lit(1)).alias("results"),
        F.count_distinct(F.col("node.unique_id")).alias("nodes"),
        F.count(F.when(status.isin(*FAILING), 1)).alias("failures"),
        F.count(F.when(status == "warn", 1)).alias("warnings"),
        F.sum(F.coalesce(F.col("execution_time"), F.lit(0.0))).cast("double").alias("total_execution_seconds"),
        F.coalesce(F.sum(F.col("adapter_response.rows_affected")), F.lit(0)).cast("long").alias("rows_affected_total"),
    )


def slowest_nodes(results: DataFrame, n: int = 10) -> DataFrame:
    """The n nodes with the highest median execution time (exact median).

    The median comes from :func:`faregrid.operators.prefix.exact_median`, so a
    node with a very large share of the results is not gathered in one task.
    Results without a node id are ranked as one node.
    The per-node statistics are one row per node; ``orderBy().limit(n)`` plans
    as a distributed top-k, and the rank is numbered on the n kept rows.
    """
    timed = results.where(F.col("execution_time").isNotNull()).select(
        F.col("node.unique_id").alias("unique_id"), F.col("execution_time").cast("double").alias("execution_time")
    )
    stats = timed.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max("execution_time").alias("max_seconds")
    )
    medians = exact_median(timed, "unique_id", "execution_time", "median_seconds")
    medians = medians.withColumnRenamed("unique_id", "_node")
    per_node = stats.join(medians, F.col("unique_id").eqNullSafe(F.col("_node"))).drop("_node")
    top = per_node.orderBy(F.desc("median_seconds"), F.asc("unique_id")).limit(n)
    w = Window.orderBy(F.desc("median_seconds"), F.asc("unique_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unique_id", "runs", "median_seconds", "max_seconds")


def failed_node_history(results: DataFrame) -> DataFrame:
    """Nodes with at least one failing row: failures, last failure, latest status."""
    failing = F.col("status").isin(*FAILING)
    per_node = results.groupBy(F.col("node.unique_id").alias("unique_id")).agg(
        F.count(F.when(failing, 1)).alias("failures"),
        F.max(F.when(failing, F.col("completed_at"))).alias("last_failure_at"),
        F.max(F.struct("completed_at", "status")).alias("_latest"),
    )
    return per_node.where(F.col("failures") > 0).select(
        "unique_id", "failures", "last_failure_at", F.col("_latest.status").alias("last_status")
    )


def node_runtime_trend(results: DataFrame) -> DataFrame:
    """Daily run count and mean execution time per node."""
    return (
        results.where(F.col("execution_time").isNotNull())
        .groupBy(F.col("node.unique_id").alias("unique_id"), F.to_date("completed_at").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("execution_time").alias("avg_seconds"))
    )


def test_outcomes(results: DataFrame) -> DataFrame:
    """Pass, warn and failure counts and failure rate per data test."""
    status = F.col("status")
    return (
        results.where(F.col("node.resource_type") == "test")
        .groupBy(F.col("node.unique_id").alias("unique_id"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(status == "pass", 1)).alias("passes"),
            F.count(F.when(status == "warn", 1)).alias("warns"),
            F.count(F.when(status.isin(*FAILING), 1)).alias("failures"),
        )
        .withColumn("failure_rate", (F.col("failures") / F.col("runs")).cast("double"))
    )


# The audit table's key tests, in report order.
AUDIT_KEY_TESTS = [DataTest("not_null", "result_id"), DataTest("unique", "result_id")]


def audit_key_check(audit: DataFrame) -> DataFrame:
    """``result_id`` present and not logged twice."""
    return run_tests(audit, AUDIT_KEY_TESTS)
