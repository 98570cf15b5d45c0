"""Data tests, schema contracts and read-back checks.

A data test counts failing rows or values and reports
``(test_name, column_name, failures, status)``.  ``not_null`` counts NULL rows
(and NaN for floating columns), ``unique`` counts distinct non-NULL values that
occur more than once.  All ``not_null`` tests of one table share one scan; each
``unique`` test is a partial-aggregated count per value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "test_name string, column_name string, failures long, status string"


@dataclass(frozen=True)
class DataTest:
    test_name: str  # 'not_null' or 'unique'
    column: str
    severity: str = "error"  # 'error' fails the build, 'warn' only reports


class DataTestFailed(RuntimeError):
    """Raised when a test of error severity has failures."""


def _is_missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _status(failures, severity: str):
    fail_word = "warn" if severity == "warn" else "fail"
    return F.when(failures == 0, "pass").otherwise(fail_word)


def run_tests(df: DataFrame, tests: list[DataTest]) -> DataFrame:
    """One report row per test, in the given order."""
    parts = []
    not_null = [t for t in tests if t.test_name == "not_null"]
    if not_null:
        counts = df.agg(
            *[F.count(F.when(_is_missing(df, t.column), 1)).alias(f"_nn{i}") for i, t in enumerate(not_null)]
        )
        for i, t in enumerate(not_null):
            parts.append(
                (
                    tests.index(t),
                    counts.select(
                        F.lit(t.test_name).alias("test_name"),
                        F.lit(t.column).alias("column_name"),
                        F.col(f"_nn{i}").cast("long").alias("failures"),
                    ).withColumn("status", _status(F.col("failures"), t.severity)),
                )
            )
    for t in tests:
        if t.test_name != "unique":
            continue
        c = F.col(f"`{t.column}`")
        dup_values = df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        parts.append(
            (
                tests.index(t),
                dup_values.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(t.test_name).alias("test_name"),
                    F.lit(t.column).alias("column_name"),
                    F.col("failures").cast("long"),
                    _status(F.col("failures"), t.severity).alias("status"),
                ),
            )
        )
    parts.sort(key=lambda p: p[0])
    out = parts[0][1]
    for _, p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate(report: DataFrame, tests: list[DataTest], what: str) -> list:
    """Collect a (tiny) test report and raise if an error-severity test failed."""
    rows = report.collect()
    _refuse({(r.test_name, r.column_name): r.failures for r in rows}, tests, what)
    return rows


def _refuse(failures: dict, tests: list[DataTest], what: str) -> None:
    failed = [t for t in tests if t.severity == "error" and failures[t.test_name, t.column]]
    if failed:
        raise DataTestFailed(f"{what}: " + ", ".join(f"{t.test_name}({t.column})={failures[t.test_name, t.column]}" for t in failed))


def checked_while_writing(df: DataFrame, tests: list[DataTest], what: str):
    """``df`` with its missing values counted as it is written, and a function that then
    tests the written rows and raises if an error-severity test failed.  The source is
    read once; uniqueness needs the written key columns again."""
    missing = [t for t in tests if t.test_name == "not_null"]
    unique = [t for t in tests if t.test_name == "unique"]
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)), *[F.count(F.when(_is_missing(df, t.column), 1)).alias(t.column) for t in missing])

    def validate(written: DataFrame) -> None:
        failures = {("not_null", t.column): seen.get[t.column] for t in missing}
        if unique:
            failures |= {(r.test_name, r.column_name): r.failures for r in run_tests(written, unique).collect()}
        _refuse(failures, tests, what)

    return counted, validate


def enforce_contract(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Require exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise DataTestFailed(f"{what}: schema {got} does not match contract {want}")
    return df


def verify_readable(df: DataFrame) -> int:
    """Read every row and column of ``df`` and return the row count.

    ``count()`` alone would let Spark skip the columns, so the rows go through
    the ``noop`` sink, with an observed count.
    """
    obs = Observation("read_back")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])
