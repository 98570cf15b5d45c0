"""Near-duplicate vectors: all links of cosine ``threshold`` or more, and the
components they form.

Vectors are dealt to shards.  In a shard, tight groups are first drawn together
into balls: everything within half the threshold angle of a leader is linked to
everything else there, so a group of any number of copies becomes one node with
a centre and a radius.  The centres of a shard form a hierarchical navigable
small-world graph: each layer holds a share of the nodes of the one below,
linked to near ones, and a search descends through the layers with a beam.  It
starts from the best nodes of the small top layer.

Every ball then asks every shard for balls within reach.  Angles obey the
triangle inequality, so the radii often tell that all members of two balls are
linked or that none are; only for the rest are members compared.  Links are
counted, never listed, which keeps large groups linear.

Beams are widened until they find balls from queries planted as far away as a link
can reach often enough, and for every query whose beam holds nothing but balls in reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.vectors import matrix, unit, usable_vectors
from faregrid.operators.components import connected_components
from faregrid.sources.tables import checkpoint_dir

LINKS = 24
LAYER_SHARE = 16
TOP = 512  # a layer with at most so many nodes needs no links: queries are compared with all of them
ENTRIES = 4
_SLACK = 1e-7  # angles closer than this to a bound are compared exactly


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def draw_balls(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Leader (row number) of every unit vector: the nearest earlier leader if
    that is within ``reach``, otherwise a new one."""
    least = np.cos(reach)
    leaders, leader = np.empty(0, np.int64), np.arange(len(vectors))
    for start in range(0, len(vectors), 1024):
        block = np.arange(start, min(start + 1024, len(vectors)))
        if len(leaders):
            near = vectors[block] @ vectors[leaders].T
            best = near.argmax(1)
            held = near[np.arange(len(block)), best] >= least
            leader[block[held]] = leaders[best[held]]
            block = block[~held]
        among = vectors[block] @ vectors[block].T >= least
        free, new = np.ones(len(block), bool), []
        for i in range(len(block)):
            if free[i]:
                members = free & among[i]
                leader[block[members]] = block[i]
                free &= ~members
                free[i] = False
                new.append(block[i])
        leaders = np.concatenate([leaders, np.array(new, np.int64)])
    return leader


def centred(vectors: np.ndarray, leader: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, centre (mean direction) and radius of each leader's ball, by row
    number; a single vector is its own centre with radius 0."""
    size = np.bincount(leader, minlength=len(vectors))
    centre, radius = vectors.copy(), np.zeros(len(vectors))
    shared = np.flatnonzero(size[leader] > 1)
    total = np.zeros_like(vectors)
    np.add.at(total, leader[shared], vectors[shared])
    several = np.flatnonzero(size > 1)
    centre[several] = unit(total[several])
    np.maximum.at(radius, leader[shared], angle((vectors[shared] * centre[leader[shared]]).sum(1)) + _SLACK)
    return size, centre, radius


def _spread(vectors: np.ndarray, cosines: np.ndarray, looked_at: int, m: int) -> np.ndarray:
    """For each row of ``cosines``, ``m`` of the ``looked_at`` nearest vectors.  One that is
    nearer to a vector taken before than to the row itself comes last, so links lead in
    different directions and searches stay short in large graphs."""
    rows = np.arange(len(cosines))[:, None]
    near = np.argpartition(-cosines, looked_at - 1, axis=1)[:, :looked_at]
    near = near[rows, np.argsort(-cosines[rows, near], axis=1, kind="stable")]
    own, around = cosines[rows, near], vectors[near]
    among = around @ around.transpose(0, 2, 1)
    taken = np.zeros(near.shape, bool)
    for c in range(looked_at):
        taken[:, c] = ~(taken & (among[:, c] > own[:, c, None])).any(1)
    return near[rows, np.argsort(~taken, axis=1, kind="stable")[:, :m]]


class SmallWorld:
    """Layered graph over unit vectors, searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, seed: int):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.layers = []  # (nodes, links between them), from the bottom up
        while not self.layers or len(order) > TOP:
            self.layers.append((order, self._linked(order)))
            order = order[: -(-len(order) // LAYER_SHARE)]
        self.top = order

    def _linked(self, nodes: np.ndarray) -> np.ndarray:
        """Links of a layer by node number: to near nodes in different directions, to
        some that chose this node, and to the next in random order, so that every
        node can be reached."""
        table = np.full((len(self.vectors), 2 * LINKS + 1), -1, np.int32)
        table[nodes, -1] = np.roll(nodes, -1)
        m, looked_at = min(LINKS, len(nodes) - 1), min(4 * LINKS, len(nodes) - 1)
        if m < 1:
            return table
        own = self.vectors[nodes]
        for start in range(0, len(nodes), 1024):
            near = own[start : start + 1024] @ own.T
            near[np.arange(len(near)), start + np.arange(len(near))] = -2
            table[nodes[start : start + 1024], :m] = nodes[_spread(own, near, looked_at, m)]
        chosen, by = table[nodes, :m].ravel(), np.repeat(nodes, m)
        order = np.argsort(chosen, kind="stable")
        chosen, by = chosen[order], by[order]
        number = np.arange(len(chosen)) - np.searchsorted(chosen, chosen)
        fits = number < LINKS
        table[chosen[fits], LINKS + number[fits]] = by[fits]
        table.sort(1)
        table[:, 1:][table[:, 1:] == table[:, :-1]] = -1  # a node met twice would take two places in a beam
        return table

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found per query and their cosines."""
        queries = np.ascontiguousarray(queries, np.float32)
        entries = min(ENTRIES, len(self.top))
        near = queries @ self.vectors[self.top].T
        nodes = self.top[np.argpartition(-near, entries - 1, axis=1)[:, :entries]]
        for depth, (members, links) in reversed(list(enumerate(self.layers))):
            nodes, cosines = self._descend(queries, nodes, links, min(beam if depth == 0 else ENTRIES, len(members)))
        return nodes, cosines

    def _descend(self, queries, entry, links, beam):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        nodes = np.full((len(queries), beam), -1, np.int64)
        cosines = np.full((len(queries), beam), -3, np.float32)
        done = np.ones((len(queries), beam), bool)
        fresh = entry
        active = np.arange(len(queries))
        while len(active):
            new = ~seen[active[:, None], fresh] & (fresh >= 0)
            seen[active[:, None], fresh] = True
            near = np.einsum("qmd,qd->qm", self.vectors[fresh], queries[active])
            near[~new] = -3
            all_nodes, all_near = np.hstack([nodes[active], fresh]), np.hstack([cosines[active], near])
            all_done = np.hstack([done[active], ~new])
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            at = rows[: len(active)]
            nodes[active], cosines[active], done[active] = all_nodes[at, top], all_near[at, top], all_done[at, top]
            waiting = np.where(done[active], -4, cosines[active])
            pick = waiting.argmax(1)
            more = waiting[at[:, 0], pick] > -3
            active, pick = active[more], pick[more]
            done[active, pick] = True
            fresh = links[nodes[active, pick]]
        return nodes, cosines

    def audited_beam(self, reach: np.ndarray, recall: float, seed: int, planted: int = 1024) -> int:
        """Smallest beam (growing by half from 16) that finds nodes from queries planted
        at the angle ``reach`` of each often enough.  Nodes that reach further than the
        others are audited on their own as well."""
        rng = np.random.default_rng(seed)
        beam, far = 16, np.flatnonzero(reach > reach.min())
        for nodes in filter(len, (np.arange(len(self.vectors)), far)):
            nodes = rng.choice(nodes, planted)
            own, away = self.vectors[nodes].astype(np.float64), reach[nodes, None]
            side = rng.normal(size=own.shape)
            side = unit(side - (side * own).sum(1, keepdims=True) * own + 1e-30)
            queries = np.cos(away) * own + np.sin(away) * side
            while beam < len(self.vectors) and (self.search(queries, beam)[0] == nodes[:, None]).any(1).mean() < recall:
                beam += beam // 2
        return min(beam, len(self.vectors))

    def within(self, queries: np.ndarray, reach: np.ndarray, beam: int):
        """Yield ``(query number, node)`` arrays of nodes within ``reach``."""
        asked = np.arange(len(queries))
        beam = min(beam, len(self.vectors))
        while len(asked):
            full = []
            for start in range(0, len(asked), 512):
                part = asked[start : start + 512]
                nodes, cosines = self.search(queries[part], beam)
                near = angle(cosines) <= reach[part, None] + 1e-3  # single precision; callers decide exactly
                near &= cosines > -3
                crowded = near.all(1) & (beam < len(self.vectors))
                full.append(part[crowded])
                q, n = np.nonzero(near & ~crowded[:, None])
                yield part[q], nodes[q, n]
            asked, beam = np.concatenate(full), min(4 * beam, len(self.vectors))


def near_duplicates(
    data: DataFrame, threshold: float = 0.9, vector: str = "embedding", recall: float = 0.99, shard_rows: int = 32_768, seed: int = 3
) -> DataFrame:
    """Links of every vector: ``vec_id``, ``n_links`` (other vectors with cosine
    ``threshold`` or more), ``component_id`` (smallest id reachable by links,
    its own included) and ``kept`` (whether that is its own).

    ``data`` needs ``vec_id`` and ``vector``; other columns are ignored.  NULL, zero
    and non-finite vectors have no links.  Rows that share an id are vectors of their
    own, each with its row.  Rows without an id are left out.
    """
    checkpoint_dir(data.sparkSession)
    # Numbers in the order of the ids stand for the rows from here on.
    rows = data.where(F.col("vec_id").isNotNull()).select("vec_id", F.col(vector).alias("vector"))
    rows = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    links = _links(rows.select(F.col("_row").alias("vec_id"), "vector"), threshold, recall, shard_rows, seed)
    ids = rows.select("_row", "vec_id")
    named = links.join(ids.toDF("_row", "id"), F.col("vec_id") == F.col("_row")).drop("_row")
    named = named.join(ids.toDF("_row", "component"), F.col("component_id") == F.col("_row"))
    return named.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def _links(data: DataFrame, threshold: float, recall: float, shard_rows: int, seed: int, vector: str = "vector") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of rows with unique ids."""
    id_type = data.schema["vec_id"].dataType.simpleString()
    limit = float(np.arccos(threshold))
    rows = usable_vectors(data, vector)
    shards = max(8, -(-rows.count() // shard_rows))

    def balls(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        vectors = unit(matrix(group["vector"]))
        leader = draw_balls(vectors, limit / 2 - _SLACK)
        size, centre, radius = centred(vectors, leader)
        ids = group["vec_id"].to_numpy()
        return pd.DataFrame({
            "shard": group["shard"], "vec_id": ids, "vector": list(vectors), "ball": ids[leader],
            "centre": [c if n else None for c, n in zip(centre, size)], "size": size, "radius": radius,
        })

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    shape = f"shard int, vec_id {id_type}, vector array<double>, ball {id_type}, centre array<double>, size long, radius double"
    members = dealt.groupBy("shard").applyInPandas(balls, shape).checkpoint()
    leaders = members.where("vec_id = ball").select("shard", "ball", F.col("centre").alias("vector"), "size", "radius")

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["asks", "ball"])
        there, asking = group[~group["asks"]], group[group["asks"]]
        none = pd.DataFrame({"a": [], "b": [], "size_a": [], "size_b": [], "whole": []})
        if there.empty or asking.empty:
            return none
        v, q = matrix(there["vector"]), matrix(asking["vector"])
        ids, asks = there["ball"].to_numpy(), asking["ball"].to_numpy()
        radius, own = there["radius"].to_numpy(), asking["radius"].to_numpy()
        graph = SmallWorld(v, seed)
        reach = limit + own + radius.max()
        beam = graph.audited_beam(limit + np.where(radius > 0, radius + own.max(), 0), recall, seed)
        found = [none]
        for i, j in graph.within(q, reach, beam):
            once = asks[i] != ids[j]
            i, j = i[once], j[once]
            cosine = (q[i] * v[j]).sum(1)
            between, spare = angle(cosine), own[i] + radius[j]
            single = spare == 0
            whole = np.where(single, cosine >= threshold, between + spare <= limit - _SLACK)
            near = whole | (~single & (between - spare <= limit + _SLACK))
            i, j, whole = i[near], j[near], whole[near]
            swap = asks[i] > ids[j]
            sizes = asking["size"].to_numpy()[i], there["size"].to_numpy()[j]
            found.append(pd.DataFrame({
                "a": np.where(swap, ids[j], asks[i]), "b": np.where(swap, asks[i], ids[j]),
                "size_a": np.where(swap, sizes[1], sizes[0]), "size_b": np.where(swap, sizes[0], sizes[1]), "whole": whole,
            }))
        return pd.concat(found[1:] or found)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Members of two balls that are linked across, with their numbers."""
        a, b = group[group["ball"] == key[0]], group[group["ball"] == key[1]]
        va, vb = matrix(a["vector"]), matrix(b["vector"])
        count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        for start in range(0, len(a), 1024):
            linked = va[start : start + 1024] @ vb.T >= threshold
            count_a[start : start + 1024] = linked.sum(1)
            count_b += linked.sum(0)
        found = pd.DataFrame({"a": key[0], "b": key[1], "vec_id": pd.concat([a["vec_id"], b["vec_id"]]), "n": np.concatenate([count_a, count_b])})
        return found[found["n"] > 0]

    blocks = -(-shards // 8)  # of balls that ask together

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("ball", F.lit(seed)), F.lit(blocks)).cast("int")
    there = leaders.select("shard", every(blocks).alias("block"), F.lit(False).alias("asks"), "ball", "vector", "size", "radius")
    asking = leaders.select(every(shards).alias("shard"), block.alias("block"), F.lit(True).alias("asks"), "ball", "vector", "size", "radius")
    met = there.unionByName(asking).groupBy("shard", "block").applyInPandas(meet, f"a {id_type}, b {id_type}, size_a long, size_b long, whole boolean")
    pairs = met.distinct().checkpoint()

    unsure = pairs.where("not whole").select("a", "b", F.explode(F.array("a", "b")).alias("ball"))
    compared = unsure.join(members, "ball").select("a", "b", "ball", "vec_id", "vector").groupBy("a", "b")
    across = compared.applyInPandas(compare, f"a {id_type}, b {id_type}, vec_id {id_type}, n long").checkpoint()

    whole = pairs.where("whole")
    per_ball = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("n")).union(whole.select("b", "size_a")).groupBy("ball").agg(F.sum("n").alias("_whole"))
    per_vector = across.groupBy("vec_id").agg(F.sum("n").alias("_across"))
    joined = connected_components(whole.select("a", "b").union(across.select("a", "b")))
    sizes = leaders.select("ball", F.col("size").alias("_size"))
    linked = (
        members.select("vec_id", "ball").join(sizes, "ball").join(per_ball, "ball", "left").join(per_vector, "vec_id", "left")
        .join(joined, F.col("ball") == F.col("node"), "left")
        .select(
            "vec_id",
            (F.col("_size") - 1 + F.coalesce("_whole", F.lit(0)) + F.coalesce("_across", F.lit(0))).alias("n_links"),
            F.coalesce("component", "ball").alias("component_id"),
        )
    )
    alone = data.where(F.col("vec_id").isNotNull()).join(linked.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)
