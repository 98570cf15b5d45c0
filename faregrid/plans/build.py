"""The scheduled full build.

Loads the seeds, stages both taxi feeds, rebuilds every mart and the calendar,
runs the data tests and appends one result per step to the audit table.  A
step whose inputs failed is skipped and reported as such; a failing data test
of error severity marks its step ``fail`` without stopping unrelated steps.
Schedule it every ten minutes (or on file arrival) to keep the marts current;
late files are picked up because every mart is rebuilt from all rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import allocation as A
from faregrid.operators import trips as T
from faregrid.operators.audit import RUN_RESULT_SCHEMA
from faregrid.operators.calendar import calendar_dimension
from faregrid.operators.quality import DataTestFailed
from faregrid.operators.staging import tag_feed
from faregrid.plans import allocation as PA
from faregrid.plans import seeds as PS
from faregrid.plans import trips as PT
from faregrid.plans.audit import log_run_results
from faregrid.plans.common import load_time, ntz, union_all, warehouse

PROJECT = "faregrid"
LOG = logging.getLogger(__name__)


def rebuild_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
    database: str = "warehouse",
    schema: str = "analytics",
) -> DataFrame:
    """Run the full build and return the audit rows it appended."""
    started = load_time(now)
    invocation = str(uuid.uuid4())
    wh = warehouse(spark, warehouse_root)
    results: list[tuple] = []
    failed: set[str] = set()

    def step(kind: str, name: str, needs: tuple[str, ...], fn):
        unique_id = f"{kind}.{PROJECT}.{name}"
        if any(n in failed for n in needs):
            failed.add(name)
            results.append((unique_id, kind, name, "skipped", 0.0, None))
            return None
        t0 = time.perf_counter()
        rows = None
        try:
            out = fn()
            if kind == "test":
                status = out
                if status == "fail":
                    failed.add(name)
            else:
                rows = out if isinstance(out, int) else None
                status = "success"
        except DataTestFailed as err:
            LOG.warning("build step %s: %s", unique_id, err)
            status = "fail"
            failed.add(name)
        except Exception:
            LOG.exception("build step %s failed", unique_id)
            status = "error"
            failed.add(name)
        results.append((unique_id, kind, name, status, time.perf_counter() - t0, rows))
        return status

    def write(df: DataFrame, table: str) -> int:
        return wh.replace(df, table).count()

    step("seed", "taxi_zones", (), lambda: PS.load_zone_seed(spark, source_dir, wh.root).count())
    step("seed", "trip_codes", (), lambda: PS.load_code_seeds(spark, source_dir, wh.root).count())
    step("seed", "replen_demand", (), lambda: PA.load_demand_seed(spark, source_dir, wh.root).count())
    step("seed", "replen_supply", (), lambda: PA.load_supply_seed(spark, source_dir, wh.root).count())

    def outcome(report: DataFrame) -> str:
        """A test step fails on any failing error test and warns on a warning."""
        statuses = {r.status for r in report.collect()}
        return "fail" if "fail" in statuses else "warn" if "warn" in statuses else "pass"

    step("test", "zone_seed_tests", ("taxi_zones",), lambda: outcome(PS.zone_seed_tests(spark, source_dir)))
    step("test", "fhv_pickup_location_not_null", (), lambda: outcome(PS.fhv_location_check(spark, source_dir)))
    step("model", "stg_yellow_trips", ("taxi_zones",), lambda: PT.stage_yellow_trips(spark, source_dir, wh.root).count())
    step("model", "stg_green_trips", ("taxi_zones",), lambda: PT.stage_green_trips(spark, source_dir, wh.root).count())

    def monthly() -> int:
        trips = union_all(
            [tag_feed(wh.read("stg_yellow_trips"), "YELLOW"), tag_feed(wh.read("stg_green_trips"), "GREEN")]
        )
        summary = T.monthly_summary(trips, ntz(started))
        return PT.write_monthly_summary(spark, summary, wh.root).count()

    step("model", "mart_monthly_trip_summary", ("stg_yellow_trips", "stg_green_trips"), monthly)
    step(
        "model",
        "mart_orders",
        ("replen_demand", "replen_supply"),
        lambda: write(A.cascade_allocation(wh.read("replen_demand"), wh.read("replen_supply"), PA.ORDERED_ITEMS), "mart_orders"),
    )
    step(
        "model",
        "mart_supply_demand",
        ("replen_demand", "replen_supply"),
        lambda: A.preference_walk(wh.read("replen_demand"), wh.read("replen_supply"))
        .createOrReplaceTempView("mart_supply_demand"),
    )
    step("model", "dim_calendar", (), lambda: write(calendar_dimension(spark), "dim_calendar"))
    step("model", "demand_preview", ("replen_demand",), lambda: PA.demand_preview_smoke(spark, source_dir, wh.root).count())

    completed = ntz(started)
    batch = spark.createDataFrame(
        [
            (
                invocation,
                (uid, database, schema, name, kind),
                status,
                float(seconds),
                None if rows is None else (int(rows), None, None),
                None,
            )
            for uid, kind, name, status, seconds, rows in results
        ],
        RUN_RESULT_SCHEMA,
    ).withColumn("completed_at", completed)
    audit = log_run_results(spark, batch, wh.root, started)
    return audit.where(F.col("invocation_id") == invocation)
