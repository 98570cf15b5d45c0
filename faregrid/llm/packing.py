"""Packing tokenized documents into training sequences.

How well pieces fit together depends on their lengths alone, and there are only
``capacity`` different lengths.  So the packing is planned on the histogram of
lengths, whose size does not depend on the corpus, and the plan is then applied
to the pieces in parallel.

The plan fills sequences exactly where it can: for the gap that the longest
remaining length leaves, it looks up one length, a pair or a triple that sums
to the gap and is still available, and uses that combination as often as the
counts allow.  Gaps without an exact complement get the longest length that
fits, and the search goes on with the rest of the gap.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir

_CACHED = 120_000


#: How a byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Names that stand for one token wherever a text holds them, with their ids.
SPECIAL = {"<|endoftext|>": 50256}


class _WhiteSpaceRun(Exception):
    """A space stands next to other white space."""


class TokenIds(dict):
    """Token ids of texts as little-endian 32-bit integers.

    A byte-level BPE never joins a word to the space after it, so a text is cut
    before every single space and the parts are looked up here.  Texts in which
    a space stands next to other white space are encoded in one go.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _WhiteSpaceRun
        if len(self) >= _CACHED:
            self.clear()
        ids = self.encode(" " + part)
        if len(part) < 100:
            self[part] = ids
        return ids

    def of(self, text: str) -> bytes:
        parts = text.split(" ")
        try:
            return self.encode(parts[0]) + b"".join(map(self.__getitem__, parts[1:]))
        except _WhiteSpaceRun:
            return self.encode(text)


@lru_cache(1)
def token_ids(path: str) -> TokenIds:
    """One per Python worker, shared by its tasks."""
    return TokenIds(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0, copy: str | None = None) -> DataFrame:
    """Cut tokenized documents into pieces of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a NULL
    text is an empty one.  Each document ends with ``end_id``.  Longer ones are
    cut so that all pieces but the first are full.  Columns: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``, the
    token ids as little-endian 32-bit integers.  Where documents are repeated,
    ``copy`` names the column that numbers their copies; it follows ``doc_id``.

    ``tokenizer`` is the path of a rank file of a byte-level BPE on every
    executor, by default ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    keys = ["doc_id", copy] if copy else ["doc_id"]
    key_types = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = token_ids(path).of
        for b in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(b.column("text").to_pylist()):
                tokens = ids_of(text or "") + end
                n, at = len(tokens) // 4, 0
                size = n % capacity or capacity
                while at < n:
                    rows.append(row)
                    piece.append((at + capacity - 1) // capacity)
                    start.append(at)
                    length.append(size)
                    ids.append(tokens[4 * at : 4 * (at + size)])
                    at, size = at + size, capacity
            columns = [*(b.column(k).take(pa.array(rows, pa.int64())) for k in keys), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "piece", "start", "length", "ids"])

    return docs.select(*keys, "text").mapInArrow(cut, f"{key_types}, piece int, start long, length long, ids binary")


def exact_complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, longest first."""
    if left[gap]:
        return (gap,)
    some = left > 0

    def pair(total: int, most: int) -> tuple[int, int] | None:
        long = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = np.flatnonzero(some[long] & some[total - long] & ((long * 2 != total) | (left[long] > 1)))
        return (int(long[fits[0]]), int(total - long[fits[0]])) if len(fits) else None

    if found := pair(gap, gap):
        return found
    for a in np.flatnonzero(some[:gap])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        some[a] = left[a] > 0
        found = pair(int(gap - a), int(a))
        left[a] += 1
        some[a] = True
        if found:
            return (int(a), *found)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with the number of sequences each one fills."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = exact_complement(gap, left)
                if found is None:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]),)
                for length in found:
                    left[length] -= 1
                    gap -= length
                chosen += found
            need = Counter(chosen)
            more = min(int(left[length]) // n for length, n in need.items())
            for length, n in need.items():
                left[length] -= more * n
            plan.append((tuple(chosen), 1 + more))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, bucket_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``
    and ``length`` of 1 to ``capacity``; other columns are kept).

    Each piece is numbered among those of its length, which tells its place in
    the plan.  Numbers are counted in buckets with an offset for each bucket,
    so a length that many pieces share is spread over many tasks.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    keys, places, used, sequences = [], [], Counter(), 0
    for lengths, times in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            keys.append((length << 48) + used[length])
            places.append((sequences - used[length], offset))
            used[length] += times
            offset += length
        sequences += times
    order = np.argsort(np.array(keys, np.int64))
    starts, places = np.array(keys, np.int64)[order], np.array(places, np.int64).reshape(-1, 2)[order]

    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = places[np.searchsorted(starts, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 0] + number.to_numpy(), "offset": found[:, 1]})

    buckets = max(16, sum(counts.values()) // bucket_rows)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "_bucket").count().select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    place = F.pandas_udf(placed, "sequence_id long, offset long")(F.col("length"), F.col("_number"))
    return (
        dealt.withColumn("_inside", inside)
        .join(offsets, ["length", "_bucket"])
        .withColumn("_number", F.col("_inside") + F.col("_before"))
        .withColumn("_place", place)
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def sequences(pieces: DataFrame, packed: DataFrame | None = None) -> DataFrame:
    """The packed sequences as ``sequence_id`` and ``ids``.  If ``pieces`` were
    packed without their ids, ``packed`` has their places, joined by ``doc_id``
    and ``piece``, so no document may be repeated.  A group holds one sequence."""
    at = pieces if packed is None else pieces.join(packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return at.groupBy("sequence_id").agg(joined.alias("ids"))
