"""Flattening run results, appending and merging them into the audit table."""

from __future__ import annotations

import datetime as dt


from faregrid.operators.audit import AUDIT_SCHEMA, RUN_RESULT_SCHEMA, flatten_run_results, merge_by_result_id, slowest_nodes
from faregrid.plans import audit as PA
from faregrid.plans.common import ntz

NOW = dt.datetime(2024, 5, 1, 6, 0, 0)


def results(spark, rows):
    return spark.createDataFrame(rows, RUN_RESULT_SCHEMA)


def node(uid, kind="model"):
    return (uid, "DB", "SCH", uid.split(".")[-1], kind)


def test_flatten_defaults_missing_metrics(spark):
    batch = results(spark, [
        ("r1", node("model.x"), "success", None, None, NOW),
        ("r1", node("model.y"), "success", 2.5, (-1, "OK", ""), NOW),
        ("r1", node("test.z", "test"), "pass", 1.0, (None, None, None), NOW),
    ])
    rows = {r.result_id: r for r in flatten_run_results(batch, ntz(NOW)).collect()}
    assert set(rows) == {"r1.model.x", "r1.model.y", "r1.test.z"}
    assert (rows["r1.model.x"].execution_time, rows["r1.model.x"].rows_affected) == (0.0, 0)
    assert rows["r1.model.y"].rows_affected == -1 and rows["r1.test.z"].rows_affected == 0
    assert rows["r1.model.x"].generated_at == NOW


def test_merge_replaces_all_copies_of_a_key(spark):
    def audit(rows):
        return spark.createDataFrame(
            [(k, "i", k, None, None, None, None, s, 0.0, 0, NOW) for k, s in rows], AUDIT_SCHEMA
        )

    current = audit([("a", "1"), ("b", "2"), ("b", "2"), (None, "9")])
    batch = audit([("b", "3"), ("c", "4"), ("c", "4")])
    got = sorted((r.result_id or "", r.status) for r in merge_by_result_id(current, batch).collect())
    assert got == [("", "9"), ("a", "1"), ("b", "3"), ("c", "4"), ("c", "4")]


def test_log_then_upsert_is_idempotent(spark, warehouse_root):
    batch = results(spark, [("r2", node("model.a"), "error", 1.0, None, NOW), ("r2", node("model.b"), "success", 2.0, (5, "", ""), NOW)])
    logged = PA.log_run_results(spark, batch, warehouse_root, NOW)
    assert logged.count() == 2
    again = PA.log_run_results(spark, batch, warehouse_root, NOW)
    assert again.count() == 4
    merged = PA.upsert_run_results(spark, batch, warehouse_root, NOW)
    assert merged.count() == 2
    twice = PA.upsert_run_results(spark, batch, warehouse_root, NOW)
    key = ["result_id", "status", "rows_affected"]
    assert sorted(map(tuple, twice.select(*key).collect())) == sorted(map(tuple, merged.select(*key).collect()))
    assert [f.name for f in twice.schema.fields] == AUDIT_SCHEMA.names


def test_delete_insert_on_keys(spark):
    from faregrid.operators.merge import delete_insert

    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v long")
    once = delete_insert(target, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, delete_insert(once, batch, ["k"]).collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_run_results_from_json(spark):
    from faregrid.operators.audit import parse_run_results

    # A made-up run result record for the test.
    text = '{"invocation_id": "r9", "node": {"unique_id": "model.q", "database": "D", "schema": "S", "name": "q", "resource_type": "model"}, "status": "success", "execution_time": 1.5, "adapter_response": {"rows_affected": 7}, "completed_at": "2024-01-02T03:04:05"}'
    rows = flatten_run_results(parse_run_results(spark.createDataFrame([(text,)], "value string")), ntz(NOW)).collect()
    assert (rows[0].result_id, rows[0].rows_affected, rows[0].execution_time) == ("r9.model.q", 7, 1.5)


def test_results_without_a_node_id_are_ranked_as_one_node(spark):
    now = dt.datetime(2024, 2, 1)
    rows = [("r", (node, "D", "S", "n", "model"), "success", seconds, None, now) for node, seconds in [(None, 4.0), (None, 4.0), (None, 7.0), ("a", 5.0), ("a", 1.0)]]
    top = slowest_nodes(spark.createDataFrame(rows, RUN_RESULT_SCHEMA))
    assert [tuple(r) for r in top.collect()] == [(1, None, 3, 4.0, 7.0), (2, "a", 2, 3.0, 5.0)]


def test_repair_keeps_the_latest_row_of_each_result(spark):
    from faregrid.operators.audit import AUDIT_SCHEMA, repair_audit

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)

    def row(result_id, status, rows, at):
        return (result_id, "i", "u", "None", "s", "n", "model", status, 1.0, rows, at)

    log = [
        row("a", "success", 9, early), row("a", "error", None, late), row("a", "None", 4, late),
        row("b", "pass", 0, None), row("b", "None", 1, early), row("c", "warn", 2, None),
    ]
    repaired = repair_audit(spark.createDataFrame(log, AUDIT_SCHEMA))
    rows = {r.result_id: (r.database_name, r.status, r.rows_affected, r.generated_at) for r in repaired.collect()}
    assert rows == {"a": (None, "error", 4, late), "b": (None, None, 1, early), "c": (None, "warn", 2, None)}
    assert sorted(repair_audit(repaired).collect()) == sorted(repaired.collect())
