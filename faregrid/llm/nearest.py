"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times)
turns a unit vector at random; its hash is the signed axis it then lies nearest
to.  Several rotations make several tables.  A query looks into the buckets of
the axes that it is nearest to, in every table, and the vectors found there are
ranked by their exact distance.

How many axes have to be probed depends on how near neighbours are, so it is
measured: on a bounded sample, the probes are widened until the recall against
brute force is high enough.  The sample is sparser than the table, its
neighbours are further apart, and the measured number is on the safe side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.vectors import matrix, usable_vectors


class CrossPolytopeTables:
    """Hash tables for vectors of ``dims`` numbers with norms up to ``norm``.

    Euclidean distances depend on norms too.  An extra coordinate that fills
    every vector up to norm 1 keeps vectors of different norms apart.
    """

    def __init__(self, dims: int, norm: float, tables: int, seed: int):
        self.dims, self.norm = dims, norm
        self.width = 1 << int(np.ceil(np.log2(dims + 1)))
        if self.width == 2 * dims:
            self.width = dims  # for equal norms the extra coordinate is 0; it is folded into the last one
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), (tables, 3, self.width))

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.norm
        filled = np.zeros((len(vectors), self.width), np.float32)
        filled[:, : self.dims] = scaled
        filled[:, -1] += np.sqrt(np.maximum(1 - (scaled * scaled).sum(1), 0))
        return filled

    def rotated(self, vectors: np.ndarray):
        """Yield the vectors as turned by each table's rotation."""
        start = self._on_sphere(vectors)
        for signs in self.signs:
            x = start
            for s in signs:
                x = _hadamard(x * s)
            yield x

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Nearest signed axis per table and vector; ``width + i`` is minus ``i``."""
        found = []
        for x in self.rotated(vectors):
            axis = np.abs(x).argmax(1)
            found.append(axis + self.width * (x[np.arange(len(x)), axis] < 0))
        return np.array(found)

    def candidates(self, queries: np.ndarray, buckets: np.ndarray, probes: int) -> np.ndarray:
        """Which vectors (columns) share a probed bucket with a query (row)."""
        found = np.zeros((len(queries), buckets.shape[1]), bool)
        for x, bucket in zip(self.rotated(queries), buckets):
            near = np.hstack([x, -x])
            probed = near >= np.partition(near, -probes, axis=1)[:, -probes, None]
            found |= probed[:, bucket]
        return found


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return x / np.float32(np.sqrt(width))


def nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact: ids and distances of the ``k`` nearest, ties to smaller ids."""
    away = vectors - query
    distance = np.sqrt((away * away).sum(1))
    if len(ids) > 4 * k:
        some = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        ids, distance = ids[some], distance[some]
    order = np.lexsort((ids, distance))[:k]
    return ids[order], distance[order]


def probes_needed(tables: CrossPolytopeTables, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float, queries: int = 128) -> int:
    """Smallest number of probed axes that reaches ``recall`` on these vectors."""
    if len(ids) <= k + 1:
        return 2 * tables.width
    asked = np.arange(min(queries, len(ids)))
    rank = np.full((len(asked), len(ids)), 2 * tables.width, np.int32)  # probes at which a vector is found
    buckets = tables.buckets(vectors)
    for x, bucket in zip(tables.rotated(vectors[asked]), buckets):
        order = np.argsort(np.argsort(-np.hstack([x, -x]), axis=1), axis=1)
        rank = np.minimum(rank, order[:, bucket] + 1)
    needed = []
    for q in asked:
        others = np.delete(np.arange(len(ids)), q)
        needed.append(rank[q, nearest(vectors[q], others, vectors[others], k)[0]])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def search(
    data: DataFrame, is_query, k: int = 10, vector: str = "embedding", tables: int = 16, recall: float = 0.96,
    sample: int = 4096, shard_rows: int = 32_768, block_queries: int = 8_192, seed: int = 5,
) -> DataFrame:
    """The ``k`` nearest rows of each row that satisfies ``is_query``.

    ``data`` needs ``vec_id`` and ``vector``; other columns are only seen by
    ``is_query``.  A row is no neighbour of its own id, and repeated ids count
    once.  Rows with NULL, zero or non-finite vectors take no part.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (Euclidean distance);
    fewer than ``k`` rows if there are fewer candidates.

    Blocks of queries meet shards of vectors in tasks of bounded size, and only
    the best ``k`` of each meeting are passed on.
    """
    rows = usable_vectors(data, vector)
    queries = usable_vectors(data.where(is_query), vector)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    facts = rows.agg(F.count("*").alias("n"), F.max(norm).alias("norm"), F.max(F.size("vector")).alias("dims")).first()
    asked = queries.count()
    id_type = data.schema["vec_id"].dataType.simpleString()
    result = f"query_id {id_type}, vec_id {id_type}, score double"
    if not facts["n"] or not asked:
        return data.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    index = CrossPolytopeTables(facts["dims"], facts["norm"], tables, seed)
    few = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    probes = probes_needed(index, few["vec_id"].to_numpy(), matrix(few["vector"]), k, recall)

    shards, blocks = max(24, -(-facts["n"] // shard_rows)), -(-asked // block_queries)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["asks", "vec_id"]).sort_values("vec_id")
        q, v = group[group["asks"]], group[~group["asks"]]
        found = []
        if len(q) and len(v):
            ids, vectors = v["vec_id"].to_numpy(), matrix(v["vector"])
            buckets = index.buckets(vectors)
            for at in range(0, len(q), 256):
                part = q.iloc[at : at + 256]
                asked = matrix(part["vector"])
                for q_id, x, near in zip(part["vec_id"], asked, index.candidates(asked, buckets, probes)):
                    near &= ids != q_id
                    if np.count_nonzero(near) < k:
                        near = ids != q_id  # too few: every bucket is probed
                    best, distance = nearest(x, ids[near], vectors[near], k)
                    found.append(pd.DataFrame({"query_id": q_id, "vec_id": best, "score": distance}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spread = rows.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asking = queries.select("*", F.lit(True).alias("asks"), every(shards).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    met = spread.unionByName(asking).groupBy("shard", "block").applyInPandas(meet, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
