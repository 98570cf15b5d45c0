"""Running totals per key that stay balanced when one key is hot.

``sum(v).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key
to one task; a key holding a third of the rows would make that task hold a
third of the data.  Here the rows are range-partitioned on ``(key, order)``,
so a hot key is cut into several ordered chunks.  Each chunk sums locally,
the chunk totals (at most one row per key and chunk) give each chunk its
offset, and the offset is added back.  A chunk has an offset
only for its first key, if that began in an earlier chunk, so there are fewer
offsets than chunks and they are sent to all tasks.  The result equals the window with its
default RANGE frame: rows with equal ``(key, order)`` values land in the same
chunk and share one running total.

The chunked rows are checkpointed, which fixes the chunk of every row before
it is read twice (for the totals and for the local sums) and cuts the lineage,
so a lost executor does not recompute the range partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir


def running_total(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str,
    chunks: int | None = None,
    chunk_col: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``key`` whose
    ``order`` values are less than or equal to this row's.  Rows with a NULL
    key form a group of their own.  ``chunk_col``, if given, keeps each row's chunk number (to see how a hot key was split)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(key), *[F.col(c) for c in order]]
    # Without a chunk count, adaptive execution sizes the chunks: it may merge
    # neighbouring ranges, which keeps the chunks in order.
    ranged = df.repartitionByRange(*keys) if chunks is None else df.repartitionByRange(chunks, *keys)
    chunked = ranged.withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)
    totals = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_key"), F.col("_chunk").alias("_of"), F.sum("_chunk_total").over(before).alias("_offset")
    ).where("_offset is not null")
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    return (
        chunked.withColumn("_local", F.sum(value).over(local))
        .join(F.broadcast(offsets), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_of")), "left")
        .withColumn(out, F.col("_local") + F.coalesce("_offset", F.lit(0)))
        .withColumnRenamed("_chunk", chunk_col or "_chunk")
        .drop("_chunk", "_local", "_offset", "_key", "_of")
    )


def middle_values(df: DataFrame, key: str, value: str, chunks: int | None = None) -> DataFrame:
    """``key``, ``lower`` and ``upper`` (the two middle values in ascending order, equal
    for an odd count) and ``n`` (how many values), NULL values ignored.  A NULL key is a
    group of its own.

    ``percentile``/``median`` keep every distinct value of a group in one task;
    here equal values are counted first, so ties are one row; the position of
    each value within its key comes from the chunked running count, and the middle values are picked with a partial-aggregated ``min``
    of the values at or past the middle positions, so a hot key is never
    gathered in one place.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_ties"))
    positioned = running_total(values, key, [value], "_ties", "_pos", chunks)
    counts = positioned.groupBy(F.col(key).alias("_counted")).agg(F.sum("_ties").alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return (
        positioned.join(counts, F.col(key).eqNullSafe(F.col("_counted")))
        .groupBy(key)
        .agg(
            F.min(F.when(F.col("_pos") >= lo, F.col(value))).alias("lower"),
            F.min(F.when(F.col("_pos") >= hi, F.col(value))).alias("upper"),
            F.max("_n").alias("n"),
        )
    )


def exact_median(df: DataFrame, key: str, value: str, out: str = "median", chunks: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``key``: the mean of the two middle values
    (see :func:`middle_values`)."""
    middle = middle_values(df, key, value, chunks)
    return middle.select(key, ((F.col("lower") + F.col("upper")) / 2).cast("double").alias(out))
