"""Structured Streaming jobs over trip and run-result files as they arrive.

Every job reads a folder of arriving Parquet files with an explicit schema and
keeps its progress (and, for aggregates, its totals) in a checkpoint, so a
stopped job resumes where it stopped without losing or repeating a file:

* raw ingestion adds each file to the raw table that batch loads use, as a load named
  after the file, so its rows appear exactly once whoever offers it;
* the monthly and hourly marts keep one running total per group as streaming
  state in ``complete`` mode.  There is no watermark on purpose: a late file
  still updates its month or hour, as a full rebuild would.  Each micro-batch
  rewrites the whole (small) mart, so replaying a batch is harmless;
* the run-result log adds one load per micro-batch to the audit table, named by the
  stream's id and the batch id, so a replayed batch adds nothing and streams and batch
  jobs never touch each other's rows.

``trigger`` defaults to ``availableNow`` (process what has arrived, then stop);
pass ``{"processingTime": "10 minutes"}`` to keep the job running.  Each query
is named after the table it keeps (``name``), so a running one can be found
and stopped through ``spark.streams.active``.

The stateful marts keep one row per month (or hour) and feed, so their state
is small whatever the data volume; ``state_partitions`` sets how many state
partitions they use (fixed in the checkpoint at the first start).  Partial
aggregation before the shuffle keeps the per-batch shuffle small as well.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.audit import AUDIT_SCHEMA, RUN_RESULT_SCHEMA, flatten_run_results
from faregrid.operators.staging import GREEN, YELLOW, clean_trips, tag_feed
from faregrid.operators.trips import finish_monthly_summary, monthly_totals, sort_monthly_summary
from faregrid.plans.audit import AUDIT_TABLE
from faregrid.plans.ingest import ingest_files
from faregrid.sources.tables import Warehouse

DEFAULT_TRIGGER = {"availableNow": True}
KEPT_VERSIONS = 5  # of a mart that every micro-batch rewrites


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear under ``folder`` (any depth
    one below it, e.g. one folder per published file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/*")


def _run(spark: SparkSession, writer, trigger, name: str, state_partitions: int | None = None) -> None:
    """Start the query (with the state partition count set on the session only
    while it starts, which fixes it for the query) and wait until it has
    processed everything that had arrived; with ``availableNow`` it then stops,
    with another trigger it keeps running."""
    writer = writer.queryName(name)
    previous = None
    if state_partitions is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    if (trigger or DEFAULT_TRIGGER).get("availableNow"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    warehouse_root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> None:
    """Append arriving trip files to their raw tables, each file exactly once.

    ``created_at``/``updated_at`` are the time of the micro-batch that loaded
    the file.  Batch loads and other streams can fill the same tables at the same time.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch.sparkSession, batch, warehouse_root, once=True)

    writer = arriving_files(spark, landing, schema, max_files).writeStream.foreachBatch(append)
    _run(spark, writer.option("checkpointLocation", checkpoint), trigger, "raw_trip_ingest")


def _feed_streams(spark, landings: dict[str, str], schemas: dict[str, T.StructType], max_files):
    frames = []
    for label, feed in (("YELLOW", YELLOW), ("GREEN", GREEN)):
        if label in landings:
            raw = arriving_files(spark, landings[label], schemas[label], max_files)
            frames.append(tag_feed(clean_trips(raw, feed), label))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def monthly_summary_stream(
    spark: SparkSession,
    landings: dict[str, str],
    schemas: dict[str, T.StructType],
    warehouse_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    table: str = "mart_monthly_trip_summary",
    state_partitions: int = 16,
) -> DataFrame:
    """Keep the monthly trip mart current as trip files arrive.

    Month totals live in the checkpointed state; after each micro-batch the
    mart is rewritten from the full totals with that batch's time as
    ``refresh_date``.  Returns the current mart in mart order.
    """
    totals = monthly_totals(_feed_streams(spark, landings, schemas, max_files))
    wh = Warehouse(spark, warehouse_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(finish_monthly_summary(batch, F.localtimestamp()), table, keep=KEPT_VERSIONS)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(spark, writer, trigger, table, state_partitions)
    return sort_monthly_summary(wh.read(table))


def hourly_pickups_stream(
    spark: SparkSession,
    landings: dict[str, str],
    schemas: dict[str, T.StructType],
    warehouse_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    table: str = "hourly_pickups",
    state_partitions: int = 16,
) -> DataFrame:
    """Staged trips per whole pickup hour and feed, kept current as files arrive."""
    trips = _feed_streams(spark, landings, schemas, max_files).where(F.col("pickup_datetime").isNotNull())
    counts = trips.groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "taxi_type").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    wh = Warehouse(spark, warehouse_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(batch.select("taxi_type", F.col("w.start").alias("window_start"), "total_trips"), table, keep=KEPT_VERSIONS)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(spark, writer, trigger, table, state_partitions)
    return wh.read(table)


def run_results_log_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    warehouse_root: str | None = None,
    schema: T.StructType | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    table: str = AUDIT_TABLE,
) -> DataFrame:
    """Append arriving run results to the audit table, exactly once.

    Each micro-batch is a load named by the stream's id and its own number, so a
    replay after a crash finds it there.  Returns the audit table.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.create_empty(AUDIT_SCHEMA, table)

    def append(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps the id that a stream has across restarts in its checkpoint.
        stream_id = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        wh.append(flatten_run_results(batch, F.localtimestamp()), table, f"{stream_id}_{batch_id}")

    writer = arriving_files(spark, landing, schema or RUN_RESULT_SCHEMA, max_files).writeStream.foreachBatch(append)
    _run(spark, writer.option("checkpointLocation", checkpoint), trigger, "run_results_log")
    return wh.read(table)
