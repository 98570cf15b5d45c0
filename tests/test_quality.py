"""Data tests, gates, contracts and read-back checks."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from faregrid.operators.quality import (
    DataTest,
    DataTestFailed,
    enforce_contract,
    gate,
    run_tests,
    checked_while_writing,
    verify_readable,
)
from faregrid.sources.tables import Warehouse


def test_not_null_and_unique_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    tests = [DataTest("not_null", "k"), DataTest("unique", "k")]
    rows = [tuple(r) for r in run_tests(df, tests).collect()]
    assert rows == [("not_null", "k", 2, "fail"), ("unique", "k", 1, "fail")]
    with pytest.raises(DataTestFailed):
        gate(run_tests(df, tests), tests, "keys")


def test_warn_severity_reports_without_failing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    tests = [DataTest("not_null", "x", severity="warn")]
    rows = gate(run_tests(df, tests), tests, "x")
    assert [tuple(r) for r in rows] == [("not_null", "x", 2, "warn")]


def test_contract_requires_names_and_types(spark):
    df = spark.createDataFrame([(1, "a")], "a long, b string")
    ok = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    assert enforce_contract(df, ok, "t") is df
    with pytest.raises(DataTestFailed):
        enforce_contract(df, T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]), "t")
    with pytest.raises(DataTestFailed):
        enforce_contract(df.select("b", "a"), ok, "t")


def test_verify_readable_reads_every_row(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(17).write.parquet(path)
    assert verify_readable(spark.read.parquet(path)) == 17


def test_missing_values_are_counted_while_a_table_is_written(spark, warehouse_root):
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        reads.add(1)
        yield from batches

    rows = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "k int, v string").coalesce(1).mapInPandas(count_reads, "k int, v string")
    tests = [DataTest("not_null", "v"), DataTest("unique", "k"), DataTest("not_null", "k")]
    wh = Warehouse(spark, warehouse_root)
    counted, validate = checked_while_writing(rows, tests, "made-up load")
    with pytest.raises(DataTestFailed, match=r"not_null\(v\)=1, unique\(k\)=1$"):
        wh.replace(counted, "t", validate)
    assert reads.value == 1 and wh.latest_version("t") is None
    warned, validate = checked_while_writing(rows, [DataTest("not_null", "v", severity="warn")], "made-up load")
    assert wh.replace(warned, "t", validate).count() == 3
