"""Repair of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system row and then user and
assistant rows in turn, an assistant row last.  Rows may be blank, repeated, cut off,
missing or have the wrong role.  Each row is kept (K), given the role user or assistant
(R, cost 2) or deleted (D, cost 3), and empty user or assistant rows are inserted (I,
cost 2).  Blank and repeated rows must go; a cut-off row that stays adds 1.  Of equally
cheap repairs the one whose letters come first in ASCII order is taken.

Costs are computed from a conversation's end to its start: before each row, the least
cost from there on, for each kind of row that may have been written last.  Rows are
ordered by conversation and turn and cut into chunks, so a very long conversation is
spread over tasks.  A chunk does not know the costs behind it and starts from
speculative ones.  Chunks whose neighbour then reports others are run again, only until
old and new costs differ by a constant, which changes no decision; passes end when no
chunk is out of date.  The decisions are then read off from the start.

* A NULL role or text counts as one space, a NULL turn comes first, and rows without a
  conversation id are a conversation of their own.
* Rows of one turn are taken by role, then text; equal rows count as repeats.
* Roles other than system, user and assistant (by their first letter) cannot be kept.
* Texts of any length are only hashed and copied; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir

# What was written last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)  # what a new row must be
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_END = (0, 4, 2, 0)  # cost of completing a conversation that ends here
MUST_GO = 8  # a row's kind: this, or twice its role (OTHER if unknown) plus 1 if it is cut off
OTHER = START
_ID = ["conv", "at", "role", "digest"]
_BLANKS = " \t\n\x0b\f\r"


def _kept(role: int, last: int) -> int | None:
    """What is written last after keeping a row, or None if it may not stay."""
    if role == SYSTEM:
        return SYSTEM if last == START else None
    return role if role == _NEXT[last] else None


@lru_cache(None)
def costs_before(kind: int, after: tuple) -> tuple:
    """Costs before a row from those after it, less their first (differences are small and few)."""
    best = [3 + a for a in after]
    if kind != MUST_GO:
        role, cut = divmod(kind, 2)
        for last in range(4):
            keep = _kept(role, last)
            best[last] = min(best[last], 2 + cut + after[_NEXT[last]], best[last] if keep is None else cut + after[keep])
        best[USER], best[ASSISTANT] = min(best[USER], 2 + best[ASSISTANT]), min(best[ASSISTANT], 2 + best[USER])
        best[START], best[SYSTEM] = min(best[START], 2 + best[USER]), min(best[SYSTEM], 2 + best[USER])
    return tuple(b - best[0] for b in best)


@lru_cache(None)
def cheapest_edits(kind: int, last: int, after: tuple) -> tuple[str, int]:
    """Letters of the first of the cheapest edits up to and including a row, and what is written last then."""
    role, cut = divmod(kind, 2)

    def options(last: int, inserts: int):
        yield 3 + after[last] + 2 * inserts, "I" * inserts + "D", last
        if kind != MUST_GO:
            yield 2 + cut + after[_NEXT[last]] + 2 * inserts, "I" * inserts + "R", _NEXT[last]
            keep = _kept(role, last)
            if keep is not None:
                yield cut + after[keep] + 2 * inserts, "I" * inserts + "K", keep
            if inserts < 2:
                yield from options(_NEXT[last], inserts + 1)

    return min(options(last, 0))[1:]


def _runs(chunk: pd.DataFrame):
    """Kinds of the rows of each conversation in a chunk."""
    starts = (chunk["conv"] != chunk["conv"].shift()).to_numpy().nonzero()[0].tolist()
    for i, j in zip(starts, [*starts[1:], len(chunk)]):
        yield i, j, chunk["kind"].iloc[i:j].tolist()


def _back(kinds: list[int], after: tuple) -> list[tuple]:
    """Costs after each row, and before the first one at the end of the list."""
    out = [after]
    for kind in reversed(kinds):
        out.append(costs_before(kind, out[-1]))
    return out


def _whole(batches) -> pd.DataFrame | None:
    frames = [b for b in batches if len(b)]
    return pd.concat(frames, ignore_index=True) if frames else None


def _boundaries(rows: DataFrame) -> dict:
    """For each chunk: the costs behind its last row, what was written before its first,
    and whether its last conversation goes on in the next chunk.

    One short row per chunk comes to the driver.
    """
    light = rows.select("chunk", "conv", "kind")

    def speculate(batches):
        chunk = _whole(batches)
        if chunk is not None:
            _, _, kinds = next(_runs(chunk))
            yield pd.DataFrame([(chunk["chunk"][0], chunk["conv"][0], chunk["conv"].iloc[-1], _back(kinds, _END)[-1])], columns=["chunk", "first", "last", "costs"])

    found = sorted(light.mapInPandas(speculate, "chunk int, first string, last string, costs array<int>").collect())
    n = len(found)
    split = [i + 1 < n and found[i].last == found[i + 1].first for i in range(n)]  # goes on in the next chunk
    through = [split[i] and found[i].first == found[i].last for i in range(n)]  # holds nothing but such a conversation
    ahead = [tuple(f.costs) for f in found]
    assumed = [_END] * n
    while True:
        stale = {found[i].chunk: (assumed[i], ahead[i + 1], ahead[i]) for i in range(n) if through[i] and ahead[i + 1] != assumed[i]}
        if not stale:
            break

        def fix_up(batches):
            chunk = _whole(batches)
            if chunk is not None:
                old, new, known = stale[chunk["chunk"][0]]
                for kind in reversed(chunk["kind"].tolist()):
                    old, new = costs_before(kind, old), costs_before(kind, new)
                    if old == new:  # from here on, costs differ by a constant
                        new = known
                        break
                yield pd.DataFrame([(chunk["chunk"][0], new)], columns=["chunk", "costs"])

        fixed = {r.chunk: tuple(r.costs) for r in light.where(F.col("chunk").isin(list(stale))).mapInPandas(fix_up, "chunk int, costs array<int>").collect()}
        assumed = [stale[f.chunk][1] if f.chunk in stale else a for f, a in zip(found, assumed)]
        ahead = [fixed.get(f.chunk, a) for f, a in zip(found, ahead)]

    after = {found[i].chunk: ahead[i + 1] if split[i] else _END for i in range(n)}
    entry = [START] * n
    if any(split):

        def leave(batches):
            """What is written last, for all that may have been written before the chunk's last conversation."""
            chunk = _whole(batches)
            if chunk is not None:
                *_, (_, _, kinds) = _runs(chunk)
                behind = _back(kinds, after[chunk["chunk"][0]])[-2::-1]
                lasts = list(range(4))
                for kind, costs in zip(kinds, behind):
                    lasts = [cheapest_edits(kind, last, costs)[1] for last in lasts]
                yield pd.DataFrame([(chunk["chunk"][0], lasts)], columns=["chunk", "lasts"])

        parted = light.where(F.col("chunk").isin([f.chunk for f, s in zip(found, split) if s]))
        lasts = {r.chunk: r.lasts for r in parted.mapInPandas(leave, "chunk int, lasts array<int>").collect()}
        for i in range(n - 1):
            if split[i]:
                before = entry[i] if found[i].first == found[i].last else START
                entry[i + 1] = lasts[found[i].chunk][before]
    return {f.chunk: (after[f.chunk], e, s) for f, e, s in zip(found, entry, split)}


def read_turns(conversations: DataFrame) -> DataFrame:
    """Rows with NULLs as one space, the hash of their text and their last visible character."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit(" ")).alias("conv"),
        F.coalesce(F.col("turn").cast("string"), F.lit(" ")).alias("at"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.right(F.rtrim(text, F.lit(_BLANKS)), F.lit(1)).alias("ending"),
    )


def find_repairs(conversations: DataFrame, chunks: int | None = None) -> DataFrame:
    """The edits of every row of ``(conv_id, turn, role, text)``, equal rows together.

    ``conv``, ``at`` (the turn) and ``role`` are texts, ``row`` numbers the rows in order,
    ``copies`` counts equal ones, ``fault`` is the first one's blank, duplicate or
    truncated, ``edits`` has the letters up to the next row and ``roles`` the roles
    written for K, R and I.  ``text`` is NULL if no copy stays.
    """
    checkpoint_dir(conversations.sparkSession)
    turns = read_turns(conversations)
    rows = turns.withColumn("opening", F.left("text", F.lit(32))).groupBy(*_ID, "turn", "opening", "ending").agg(F.count(F.lit(1)).alias("copies"))
    seen = rows.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("_first"))
    rows = rows.join(seen, ["conv", "role", "digest"])
    fault = (
        F.when(F.col("ending") == "", "blank").when(~F.col("turn").eqNullSafe(F.col("_first")), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    order = ["conv", "turn", "role", "opening", "digest"]
    rows = rows.repartitionByRange(*order) if chunks is None else rows.repartitionByRange(chunks, *order)
    rows = rows.sortWithinPartitions(*order).select(*_ID, "copies", fault.alias("fault"))
    rows = rows.withColumns({"kind": kind, "chunk": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    boundaries = _boundaries(rows)

    def decide(batches):
        chunk = _whole(batches)
        if chunk is None:
            return
        after, entry, goes_on = boundaries[chunk["chunk"][0]]
        edits, written = [], []
        for i, j, kinds in _runs(chunk):
            costs = _back(kinds, after if j == len(chunk) else _END)[-2::-1]
            last = entry if i == 0 else START
            for kind, behind, copies, role in zip(kinds, costs, chunk["copies"].iloc[i:j], chunk["role"].iloc[i:j]):
                letters, _ = cheapest_edits(kind, last, behind)
                roles = []
                for letter in letters:
                    if letter != "D":
                        last = _kept(kind // 2, last) if letter == "K" else _NEXT[last]
                        roles.append(role if letter == "K" else _NAMES[last])
                edits.append(letters + "D" * (copies - 1))
                written.append(roles)
            if j < len(chunk) or not goes_on:
                while _END[last]:
                    last = _NEXT[last]
                    edits[-1] += "I"
                    written[-1].append(_NAMES[last])
        yield chunk.drop(columns=["kind", "chunk"]).assign(edits=edits, roles=written)

    decided = rows.mapInPandas(decide, "conv string, at string, role string, digest binary, copies long, fault string, row long, edits string, roles array<string>")
    texts = turns.groupBy(*_ID).agg(F.first("text").alias("text"))
    stays = F.col("edits").rlike("[KR]")
    return decided.join(texts, _ID).withColumn("text", F.when(stays, F.col("text"))).drop("digest")


def repaired_rows(repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv, row, place, role, text)``, in order of row and place."""
    rows = repairs.select("conv", "row", F.translate("edits", "D", "").alias("_letters"), "text", F.posexplode("roles").alias("place", "role"))
    inserted = F.col("_letters").substr(F.col("place") + 1, F.lit(1)) == "I"
    return rows.select("conv", "row", "place", "role", F.when(inserted, "").otherwise(F.col("text")).alias("text"))


SUMMARY = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """Counts of one conversation, fed with its rows in order."""

    def __init__(self, conv: str):
        self.conv, self.turns, self.low, self.high, self.at = conv, 0, None, None, " "
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial, self.cost, self.audit = 0, "", 0, []
        self.hash, self.begun = hashlib.sha256(), False

    def add(self, at, role, copies, fault, edits, roles, text):
        if at != " " and at != self.at:
            self.at, self.turns = at, self.turns + 1
            self.low, self.high = int(at) if self.low is None else self.low, int(at)
        if fault:
            self.faults[fault] += copies if fault == "blank" else 1
        if fault != "blank":
            self.faults["duplicate"] += copies - 1
        self.illegal += copies - 1
        self.illegal += bool(self.audit) and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.audit.append(edits)
        letters = edits.replace("D", "")
        self.cost += 3 * (len(edits) - len(letters)) + 2 * (letters.count("I") + letters.count("R"))
        self.cost += fault == "truncated" and letters.strip("I") != ""
        for letter, written in zip(letters, roles):
            line = f"{written}:{'' if letter == 'I' else text}"
            self.hash.update(("\n" * self.begun + line).encode("utf-8", "surrogatepass"))
            self.begun = True

    def result(self):
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def summarize(repairs: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``, those without rows included: missing
    turns, faults, neighbouring rows in an illegal order, and the cost, letters and SHA-256
    of the repair.

    The hash needs a conversation's texts one after the other, so they stream through one
    task, a batch at a time; a third of all rows in one conversation takes time, not memory.
    """

    def run(batches):
        summary = None
        for batch in batches:
            done = []
            for conv, *row in batch.itertuples(index=False, name=None):
                if summary is None or summary.conv != conv:
                    if summary is not None:
                        done.append(summary.result())
                    summary = _Summary(conv)
                summary.add(*row)
            yield pd.DataFrame(done, columns=names)
        if summary is not None:
            yield pd.DataFrame([summary.result()], columns=names)

    names = [c.split()[0] for c in SUMMARY.split(", ")]
    rows = repairs.repartition("conv").sortWithinPartitions("conv", "row").select("conv", "at", "role", "copies", "fault", "edits", "roles", "text")
    ids = conversations.select("conv_id").distinct().withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit(" ")))
    found = ids.join(rows.mapInPandas(run, SUMMARY), "conv", "left").drop("conv")
    return found.fillna(0, [n for n in names if n not in ("conv", "audit", "repaired_sha256")]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
