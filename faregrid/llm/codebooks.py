"""Short codes for vectors.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a small codebook of its position.  Codebooks are fitted to all
vectors by Lloyd's rounds: assign every part to its nearest entry, then move every
entry to the mean of its parts.  All arithmetic is on integers, so results do not
depend on how rows are spread over tasks.

A round need not compare everything again.  Each part keeps the exact distance to its
entry.  If that entry has not moved, only entries that have moved can have come
nearer, so the part is compared with those alone; the other parts are compared with
all entries.  Of equally near entries the one with the lower number wins, either way.

Vectors travel in blocks of ``BLOCK`` rows, with their numbers packed as bytes.  Rounds
keep the blocks of the last one on disk and send only the sums of each entry's parts to
the driver.  A lost executor's blocks are computed again from the table.

* Vectors that are NULL or hold NULL or non-finite components are dropped; repeated
  rows and ids stay, each with a code of its own.
* All vectors must be equally long and divide into the parts; another length is an error.
* Components beyond +-2**27 after scaling count as that bound, so distances fit a long.
* Fewer vectors than entries make smaller codebooks; no vectors give no codes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources.tables import checkpoint_dir

BLOCK = 4096
BOUND = 2**27


def finite(vector: str) -> Column:
    """Whether a vector is not NULL and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -BOUND, BOUND).astype(np.int32)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part (rows) to every entry (columns)."""
    gap = parts[:, None, :].astype(np.int64) - entries[None, :, :]
    return np.einsum("pec,pec->pe", gap, gap)


def assign(parts, entries, moved, codes=None, exact=None):
    """Nearest entry of every part and the distance to it.

    ``codes`` and ``exact`` are the answers for the entries before those marked in
    ``moved`` moved; without them every part is compared with all entries.
    """
    if codes is None:
        codes, exact = np.zeros(len(parts), np.uint8), np.zeros(len(parts), np.int64)
        afresh = np.ones(len(parts), bool)
    else:
        codes, exact, afresh = codes.copy(), exact.copy(), moved[codes]
    if afresh.any():
        d = distances(parts[afresh], entries)
        codes[afresh], exact[afresh] = d.argmin(1), d.min(1)
    fixed, active = np.flatnonzero(~afresh), np.flatnonzero(moved)
    if len(fixed) and len(active):
        d = distances(parts[fixed], entries[active])
        best, near = active[d.argmin(1)], d.min(1)
        nearer = (near < exact[fixed]) | ((near == exact[fixed]) & (best < codes[fixed]))
        codes[fixed[nearer]], exact[fixed[nearer]] = best[nearer], near[nearer]
    return codes, exact


def _bytes(column, dtype) -> np.ndarray:
    return np.frombuffer(column[0].as_py(), dtype)


@dataclass
class VectorCodes:
    """``codebooks`` (part, entry, component) and the ``codes`` of all vectors."""

    codebooks: np.ndarray
    codes: DataFrame


def compress(
    vectors: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> VectorCodes:
    """Fit codebooks to all vectors and encode them.

    Codebooks start as the vectors that come first by ``order``.  ``codes`` has the
    columns of ``vectors`` except the vector, in the column ``row``, and ``code``, a byte
    for each part, and ``error``, the squared distance between the scaled vector and
    what its code stands for.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = vectors.where(finite(vector)).withColumn(vector, F.col(vector).cast("array<double>"))
    others = T.StructType([f for f in vectors.schema if f.name != vector])
    rows = usable.select(F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("row"), F.col(vector).alias("vector"))
    first = usable.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return VectorCodes(np.zeros((parts, 0, 0), np.int64), rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")))
    size = len(first[0][0])
    if size % parts:
        raise ValueError(f"vectors of {size} components do not divide into {parts} parts")
    books = whole_numbers(np.array([r[0] for r in first]), scale).reshape(len(first), parts, -1).swapaxes(0, 1).astype(np.int64)

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                lists = block.column(1)
                if any(n != size for n in lists.value_lengths().to_pylist()):
                    raise ValueError(f"vectors have different lengths; the first has {size} components")
                ints = whole_numbers(lists.flatten().to_numpy(zero_copy_only=False), scale)
                row = block.column(0)
                nested = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
                yield pa.RecordBatch.from_arrays(
                    [nested, pa.array([ints.tobytes()], pa.binary()), pa.array([b""], pa.binary()), pa.array([b""], pa.binary()), pa.array([None], pa.list_(pa.int64()))],
                    ["rows", "numbers", "codes", "exact", "sums"],
                )

    schema = T.StructType().add("rows", T.ArrayType(others)).add("numbers", "binary").add("codes", "binary").add("exact", "binary").add("sums", T.ArrayType(T.LongType()))

    def assigned(batch, books, moved):
        """Parts, codes and distances of a block after comparing it with the codebooks."""
        numbers = _bytes(batch.column(1), np.int32).reshape(-1, parts, size // parts)
        codes = _bytes(batch.column(2), np.uint8).reshape(parts, -1)
        exact = _bytes(batch.column(3), np.int64).reshape(parts, -1)
        known = codes.shape[1] > 0
        found = [assign(numbers[:, p], books[p], moved[p], *((codes[p], exact[p]) if known else ())) for p in range(parts)]
        return numbers, np.stack([c for c, _ in found]), np.stack([d for _, d in found])

    def one_block(batches):
        return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))

    def assign_round(books, moved):
        def run(batches):
            for batch in one_block(batches):
                numbers, codes, exact = assigned(batch, books, moved)
                sums = np.zeros((parts, books.shape[1], 1 + size // parts), np.int64)
                for p in range(parts):
                    np.add.at(sums[p, :, 0], codes[p], 1)
                    np.add.at(sums[p, :, 1:], codes[p], numbers[:, p])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([codes.tobytes()], pa.binary()), pa.array([exact.tobytes()], pa.binary()), pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                    ["rows", "numbers", "codes", "exact", "sums"],
                )

        return run

    blocks = rows.mapInArrow(pack, schema)
    kept = []
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        blocks = blocks.mapInArrow(assign_round(books, moved), schema).persist(StorageLevel.DISK_ONLY)
        kept.append(blocks)
        totals = blocks.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()  # one row per codebook number
        sums = np.zeros(len(totals), np.int64)
        sums[[r["at"] for r in totals]] = [r["n"] for r in totals]
        sums = sums.reshape(parts, books.shape[1], -1)
        used = sums[:, :, :1] > 0
        means = np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), books)
        moved, books = (means != books).any(2), means
        if len(kept) > 1:
            kept.pop(0).unpersist()

    def unpack(batches):
        for batch in one_block(batches):
            _, codes, exact = assigned(batch, books, moved)
            row = batch.column(0).flatten()
            code = pa.array([c.tobytes() for c in np.ascontiguousarray(codes.T)], pa.binary())
            yield pa.RecordBatch.from_arrays([row, code, pa.array(exact.sum(0))], ["row", "code", "error"])

    codes = blocks.mapInArrow(unpack, T.StructType().add("row", others).add("code", "binary").add("error", "long")).checkpoint()
    for frame in kept:
        frame.unpersist()
    return VectorCodes(books, codes)


def approximate(code: bytes, codebooks: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[c] for book, c in zip(codebooks, code)]) / scale
