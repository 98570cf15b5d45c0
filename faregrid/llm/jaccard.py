"""Near-duplicate texts: all links of Jaccard similarity ``threshold`` or more
between the sets of five-word n-grams, and the groups they form.

1. One pass over the texts gives each a digest of its set and a MinHash
   signature.  Texts with equal sets form a class and go on as one.
2. Classes that share a band of their signatures are linked with the band's
   smallest class first, so a band of any size gives a linear number of
   candidate links.  Those are kept if the signatures agree loosely, and the
   connected neighbourhoods tell which texts to compare.
3. The smallest class may be unlike the others, such as a long text that quotes
   them.  So where a band's classes are in several neighbourhoods, they are
   compared with each other, and neighbourhoods with a plausible pair are joined.
4. In a neighbourhood, pairs are tested in the Bayesian way: MinHash values are
   compared a few at a time, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below a tolerance.  The rest
   is decided by exact intersections.  Large neighbourhoods are cut into blocks
   that meet in separate tasks.  Links are counted there and never listed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.rows import ids_repeat, numbered
from faregrid.operators.components import connected_components
from faregrid.sources.tables import checkpoint_dir

WORDS = 5
BANDS, ROWS = 21, 6
HASHES = BANDS * ROWS
STEP = 14  # MinHash values compared between two looks at the posterior
_CACHED = 120_000
_ODD = np.random.default_rng(17).integers(0, 1 << 62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_TURNS = np.random.default_rng(18).integers(0, 1 << 31, (2, HASHES), np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_TURNS = np.random.default_rng(19).integers(0, 1 << 62, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


_words = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word n-grams of a lower-cased text.  A
    shorter text is one n-gram; a text without words has none."""
    words = (text or "").lower().split()
    h = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    if len(h) < WORDS:
        h = np.pad(h, (0, WORDS - len(h)))
    n = len(h) - WORDS + 1
    total = h[:n] * _ODD[0]
    for i in range(1, WORDS):
        total += (h[i : i + n] ^ h[i : i + n] >> np.uint64(31)) * _ODD[i]
    total ^= total >> np.uint64(32)
    total *= _ODD[0]
    return np.unique(total ^ total >> np.uint64(29))


def signature(grams: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of ``HASHES`` hash functions."""
    low, smallest = (grams >> np.uint64(32)).astype(np.uint32), np.full(HASHES, np.uint32(0xFFFFFFFF))
    for start in range(0, len(low), 512):
        mixed = (low[start : start + 512] ^ _TURNS[0][:, None]) * _TURNS[1][:, None]
        mixed ^= mixed >> np.uint32(15)
        np.minimum(smallest, (mixed * _TURNS[0][:, None]).min(1), out=smallest)
    return smallest


@lru_cache(4)
def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For every number of compared values, the fewest matches with which the
    similarity still reaches ``threshold`` with a posterior probability of
    ``tolerance``, all similarities being equally likely beforehand."""
    s = (np.arange(2000) + 0.5) / 2000
    fewest = np.zeros(HASHES + 1, np.int64)
    for n in range(STEP, HASHES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(s) + (n - m) * np.log(1 - s)
        weight = np.exp(logs - logs.max(1, keepdims=True))
        fewest[n] = np.argmax(weight[:, s >= threshold].sum(1) / weight.sum(1) >= tolerance)
    return fewest


def plausible_pairs(
    a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float, wanted: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of signature pairs that survive the incremental comparison,
    out of those marked in ``wanted``."""
    fewest = fewest_matches(threshold, tolerance)
    matches = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        matches += a[:, k, None] == b[None, :, k]
    i, j = np.nonzero((matches >= fewest[STEP]) & wanted)
    count = matches[i, j].astype(np.int64)
    for n in range(2 * STEP, HASHES + 1, STEP):
        for at in range(0, len(i), 1 << 18):
            part = slice(at, at + (1 << 18))
            count[part] += (a[i[part], n - STEP : n] == b[j[part], n - STEP : n]).sum(1)
        alive = count >= fewest[n]
        i, j, count = i[alive], j[alive], count[alive]
    return i, j


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets.  Only members found
    on both sides matter; they are taken in chunks as 0/1 matrices."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)

    def marked(sets: list[np.ndarray], chunk: np.ndarray) -> np.ndarray:
        held = np.zeros((len(sets), len(chunk)), np.float32)
        for row, members in zip(held, sets):
            members = members[np.searchsorted(members, chunk[0]) : np.searchsorted(members, chunk[-1], "right")]
            at = np.searchsorted(chunk, members)
            row[at[chunk[at] == members]] = 1
        return held

    for start in range(0, len(both), 8192):
        chunk = both[start : start + 8192]
        total += marked(a, chunk) @ marked(b, chunk).T
    return total


def linked_pairs(a: pd.DataFrame, b: pd.DataFrame, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs with similarity ``threshold`` or more, decided
    exactly; rows hold ``signature`` and ``grams``."""

    def arrays(column, kind):
        return [np.frombuffer(x, kind) for x in column]

    i, j = plausible_pairs(np.stack(arrays(a["signature"], np.uint32)), np.stack(arrays(b["signature"], np.uint32)), threshold, tolerance)
    if not len(i):
        return i, j
    rows, i = np.unique(i, return_inverse=True)
    columns, j = np.unique(j, return_inverse=True)
    sa, sb = arrays(a["grams"].iloc[rows], np.uint64), arrays(b["grams"].iloc[columns], np.uint64)
    common = shared_counts(sa, sb)[i, j].astype(np.float64)
    every = np.array([len(x) for x in sa])[i] + np.array([len(x) for x in sb])[j] - common
    linked = common >= threshold * every - 1e-9
    return rows[i[linked]], columns[j[linked]]


def _lowest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Lowest row number connected with each of ``n`` rows."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _in_blocks(rows: DataFrame, node: str) -> DataFrame:
    """Deal the rows of a group into its number of ``blocks``: each row comes
    with its ``own`` block, once for every pair ``i``, ``j`` that this is in."""
    own = F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other")


def jaccard_links(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5, loosely: float = 0.45, block_docs: int = 1024) -> DataFrame:
    """Links of every document: ``doc_id``, ``class_id`` (smallest id with the
    same set of n-grams), ``n_links`` (other documents with similarity
    ``threshold`` or more, copies included), ``group_id`` (smallest id reachable
    by links) and ``kept`` (whether that is its own).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text that
    is NULL or has no words has no links.  Rows that share an id are documents of
    their own, each with its row.  Rows without an id are left out.
    """
    if ids_repeat(docs, "doc_id"):
        rows = numbered(docs.select("doc_id", "text"), "doc_id", "_row")
        links = jaccard_links(rows.select(F.col("_row").alias("doc_id"), "text"), threshold, tolerance, loosely, block_docs)
        for column in ("doc_id", "class_id", "group_id"):
            named = rows.select(F.col("_row").alias(column), F.col("doc_id").alias("_id"))
            links = links.join(named, column).drop(column).withColumnRenamed("_id", column)
        return links.select("doc_id", "class_id", "n_links", "group_id", (F.col("group_id") == F.col("doc_id")).alias("kept"))
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        for b in batches:
            rows = []
            for text in b["text"]:
                grams = shingles(text)
                if len(grams):
                    s = signature(grams)
                    bands = (s.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_TURNS).sum(1).view(np.int64)
                    rows.append((xxhash.xxh3_128_digest(grams.tobytes()), s.tobytes(), bands))
                else:
                    rows.append((None, None, None))
            yield pd.DataFrame(rows, columns=["digest", "signature", "bands"]).assign(doc_id=b["doc_id"].to_numpy())

    sketches = texts.mapInPandas(sketch, f"digest binary, signature binary, bands array<long>, doc_id {id_type}").checkpoint()
    sketched = sketches.where("digest is not null")
    classes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    ).checkpoint()

    banded = classes.select("class_id", F.posexplode("bands").alias("band", "key"))
    lowest = banded.groupBy("band", "key").agg(F.min("class_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(lowest, ["band", "key"]).where("a != class_id").select("a", F.col("class_id").alias("b")).distinct()

    # No link is dropped here that the incremental comparison would let pass.
    loosely = min(loosely, fewest_matches(threshold, tolerance)[HASHES] / HASHES)

    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint32).reshape(-1, HASHES) for x in (a, b))
        return pd.Series((left == right).mean(1))

    signatures = classes.select("class_id", "signature")
    near = (
        candidates.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
        .where(F.pandas_udf(agree, "double")("sa", "sb") >= loosely).select("a", "b")
    )
    around = connected_components(near)
    placed = classes.join(around, F.col("class_id") == F.col("node"), "left").select(
        F.col("class_id").alias("node"), F.coalesce("component", "class_id").alias("area"), "copies", "signature", "bands"
    ).checkpoint()

    # The only pair of a band with two classes has been looked at above.
    size = F.ceil(F.count("*") / block_docs).cast("int")
    located = placed.select("node", "area", F.posexplode("bands").alias("band", "key"))
    mixed = located.groupBy("band", "key").agg(size.alias("blocks"), F.count("*").alias("n"), F.min("area").alias("low"), F.max("area").alias("high"))
    mixed = mixed.where("n > 2 and low != high").select("band", "key", "blocks")
    apart = located.join(mixed, ["band", "key"]).join(placed.select("node", "signature"), "node")

    def bridge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        area, areas = pd.factorize(group["area"], sort=True)
        mine, theirs = (np.flatnonzero(group["own"] == k) for k in key[2:])
        wanted = area[mine][:, None] != area[theirs]
        i = j = mine[:0]
        if wanted.any():
            signed = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(-1, HASHES)
            i, j = plausible_pairs(signed[mine], signed[theirs], threshold, tolerance, wanted)
        low = _lowest(len(areas), area[mine[i]], area[theirs[j]])
        found = pd.DataFrame({"a": areas, "b": areas[low]})
        return found[low < np.arange(len(areas))]

    bridges = _in_blocks(apart, "node").groupBy("band", "key", "i", "j").applyInPandas(bridge, f"a {id_type}, b {id_type}").distinct().checkpoint()
    if not bridges.isEmpty():
        joined = connected_components(bridges).withColumnRenamed("node", "area")
        placed = placed.join(joined, "area", "left").withColumn("area", F.coalesce("component", "area"))
    blocks = placed.groupBy("area").agg(size.alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = placed.join(blocks, "area")

    def spelled(batches):
        for b in batches:
            yield b.assign(grams=[shingles(t).tobytes() for t in b["text"]]).drop(columns="text")

    shape = f"node {id_type}, area {id_type}, blocks int, copies long, signature binary"
    compared = members.join(texts.withColumnRenamed("doc_id", "node"), "node").select("node", "area", "blocks", "copies", "signature", "text").mapInPandas(spelled, f"{shape}, grams binary")

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        mine, theirs = (np.flatnonzero(group["own"] == k) for k in key[1:])
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        i, j = linked_pairs(group.iloc[mine], group.iloc[theirs], threshold, tolerance) if len(mine) and len(theirs) else (mine[:0], mine[:0])
        i, j = mine[i], theirs[j]
        if key[1] == key[2]:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        found = pd.DataFrame({"node": nodes, "n": links.astype(np.int64), "low": nodes[_lowest(len(nodes), i, j)]})
        return found[found["n"] > 0]

    counted = _in_blocks(compared, "node").groupBy("area", "i", "j").applyInPandas(
        meet, f"node {id_type}, n long, low {id_type}"
    ).checkpoint()
    links = counted.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(counted.select(F.col("node").alias("a"), F.col("low").alias("b")))
    per_class = (
        classes.select("digest", "class_id", "copies").join(links, F.col("class_id") == links["node"], "left").drop("node")
        .join(groups, F.col("class_id") == groups["node"], "left")
        .select("digest", "class_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("group_id"))
    )
    return sketches.select("doc_id", "digest").join(per_class, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
        (F.coalesce("group_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all
    columns.  Of rows that share this id too, one stays.  Rows without an id all stay."""
    if not ids_repeat(docs, "doc_id"):
        return docs.join(jaccard_links(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    rows = numbered(docs.select(F.struct("*").alias("doc"), "doc_id"), "doc_id", "_row")
    links = jaccard_links(rows.select(F.col("_row").alias("doc_id"), "doc.text"))
    surplus = links.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(surplus, "_row", "left_anti").select("doc.*").union(docs.where("doc_id is null"))
