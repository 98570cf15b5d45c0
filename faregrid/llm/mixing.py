"""Mixing sources to target weights.

Words are dealt out in equal blocks.  By the rule of highest quotients
(Sainte-Laguë) a source with target ``t`` holding ``k`` blocks bids
``t / (2k + 1)`` for the next one.  Closing the auction at half a block gives
each source ``round(t / block)`` blocks, so no list of bids has to be made.
A source's blocks are shared out among its shards by the same rule: whole
quotas first, then one more for the highest remaining quotients.  In a shard
the documents stand in seeded random order, and the blocks are taken from the
front of that line, starting over when it ends.

All steps are built-in DataFrame functions.  Only ids and sizes are shuffled,
and a large source is spread over many shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir

BROADCAST_ENTRIES = 1 << 17  # about 10 MB
WORD = r"[^\x20\x09-\x0D]++"
MOST_COPIES = 3


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column | str) -> Column:
    """Text key under which NULL is a source of its own."""
    source = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words wanted from each source, from rows of ``source_key`` and ``size``.

    Sources in code point order, NULL last, get the weights in turn and share
    all words by them.  None gets more than ``MOST_COPIES`` times what it has;
    what it leaves over is shared again.  The common price per weight that
    settles this is the highest one reached when sources are closed in order
    of the price at which they run out.  The windows see one row per source.
    """
    per_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = per_source.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("_weight"), (MOST_COPIES * F.col("source_size")).alias("_most")
    )
    closing = Window.orderBy(F.col("_most") / F.col("_weight"), "source_key")
    before, everything = closing.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    price = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum("_weight").over(
        closing.rowsBetween(0, Window.unboundedFollowing)
    )
    return weighted.withColumn("_price", price).select(
        "source_key", "source_size", F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_price").over(everything)).alias("target")
    )


def _lines(docs: DataFrame, weights: tuple[int, ...], block: int, shard_words: int, seed: int) -> DataFrame:
    """Each document with its end (``_end``) in its shard's line, the whole
    rounds (``_rounds``) taken from the line and the words (``_rest``) of the
    last, partial round."""
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", _source_key("source").alias("source_key"), word_count("text").alias("size")).checkpoint()
    shards = F.least(F.lit(4096), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    placed = sizes.join(source_targets(sizes, weights), "source_key").withColumn("shard", shard_of(shards, seed))
    per_shard = placed.groupBy("source_key", "shard").agg(
        F.sum("size").alias("_shard_size"), F.first("source_size").alias("_all"), F.first("target").alias("_target")
    )
    blocks = F.floor(F.col("_target") / block + 0.5)
    exact = F.when(F.col("_all") > 0, F.col("_blocks") * F.col("_shard_size") / F.col("_all")).otherwise(0.0)
    bids = Window.partitionBy("source_key").orderBy(F.desc(F.col("_exact") / (2 * F.col("_whole") + 1)), "shard")
    left = F.col("_blocks") - F.sum("_whole").over(Window.partitionBy("source_key"))
    quotas = (
        per_shard.withColumn("_blocks", blocks)
        .withColumn("_exact", exact)
        .withColumn("_whole", F.floor("_exact"))
        .withColumn("quota", F.col("_whole") + (F.row_number().over(bids) <= left).cast("long"))
        .withColumn("_words", F.least(F.col("quota") * block, MOST_COPIES * F.col("_shard_size")))
        .select(
            "source_key", "shard",
            F.when(F.col("_shard_size") > 0, F.expr("_words div _shard_size")).otherwise(0).alias("_rounds"),
            F.when(F.col("_shard_size") > 0, F.expr("_words % _shard_size")).otherwise(0).alias("_rest"),
        )
    )
    line = Window.partitionBy("source_key", "shard").orderBy(place(seed), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # The join above may have gathered each source; its shards are dealt out anew.
    return placed.repartition("source_key", "shard").withColumn("_end", F.sum("size").over(line)).join(quotas, ["source_key", "shard"])


def shard_of(shards: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards)


def place(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = 16, shard_words: int = 250_000, seed: int = 11) -> DataFrame:
    """Words that the mix takes from every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  One row comes back per row of ``docs``: ``doc_id``, ``size`` in
    words (0 for NULL), ``source_size``, ``target`` of its source, and
    ``taken``, at most three times ``size``.  Equal input gives equal output in
    any row order.
    """
    start = F.col("_end") - F.col("size")
    partly = F.greatest(F.lit(0), F.least("_end", "_rest") - start)
    return _lines(docs, weights, block, shard_words, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("_rounds") * F.col("size") + partly).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = 16, shard_words: int = 250_000, seed: int = 11, copy: str | None = None,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """The mix itself, in whole documents: every row of ``docs``, all columns,
    as often (0 to 3 times) as the mix takes it.  A document counts in the last
    round if the middle of it is taken.  Documents without words are not taken.
    ``copy`` names a column to add, which numbers the copies of a document from 1.

    Where the line ends is told by the place of its last document, so the texts
    are joined with a few numbers per shard.  Up to ``broadcast_entries`` shards
    are sent to every executor, and the texts are not shuffled; more are joined
    by source.  ``docs`` may have columns of any names.
    """
    lines = _lines(docs, weights, block, shard_words, seed)
    partly = F.col("_end") - F.col("size") / 2 < F.col("_rest")
    cuts = lines.groupBy("source_key", "shard").agg(
        F.first("source_size").alias("_source_size"), F.first("_rounds").alias("_rounds"), F.max(F.when(partly, place(seed))).alias("_last")
    )
    shards = cuts.groupBy("source_key").agg(F.collect_list(F.struct("shard", "_rounds", "_last")).alias("_shards"), F.first("_source_size").alias("_source_size"))
    n = F.least(F.lit(4096), F.greatest(F.lit(1), F.ceil(F.col("_source_size") / shard_words)))
    by_shard = shards.select("source_key", n.alias("_n"), F.map_from_entries(F.transform("_shards", lambda x: F.struct(x["shard"], x))).alias("_cuts"))
    by_shard = by_shard.checkpoint()
    entries = by_shard.agg(F.sum(F.size("_cuts"))).first()[0] or 0
    cut = F.element_at("_cuts", shard_of(F.col("_n"), seed))
    copies = F.when(F.col("_words") > 0, cut["_rounds"] + F.coalesce((F.col("_place") <= cut["_last"]).cast("long"), F.lit(0))).otherwise(0)
    packed = docs.select(
        F.struct("*").alias("_doc"), _source_key("source").alias("source_key"),
        word_count("text").alias("_words"), F.col("doc_id"), place(seed).alias("_place"),
    )
    joined = packed.join(F.broadcast(by_shard) if entries <= broadcast_entries else by_shard, "source_key")
    taken = joined.select("_doc", F.explode(F.sequence(F.lit(1), F.when(copies > 0, copies))).alias("_copy"))
    return taken.select("_doc.*", *([F.col("_copy").cast("int").alias(copy)] if copy else []))
