"""Test items that leaked into training texts.

The words of all test items form a generalised suffix automaton: one small
automaton that recognises every run of words of every item, and never a run that
crosses from one item into the next.  Training texts stream through it word by
word.  It tracks the longest run that ends at the current word, so a leak is found
as soon as a run reaches the limit: ``window`` words of an item, or the whole of an
item that has fewer.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.

The automaton is broadcast, so its size is bounded: items are dealt to blocks of at
most ``block_words`` words (and one part of ``PART_WORDS``), each with an automaton
of its own.  Almost always there is one block.  With more, texts pass one after the
other, checkpointed in between, so that a worker never holds two.

* NULL and empty texts have no words and no leaks.
* Items without an id or without words are left out; items that share an id are
  one item; repeated documents are judged one by one.
* Very long texts are taken in pieces, very long items in overlapping parts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.prefix import running_total
from faregrid.sources.tables import checkpoint_dir

PART_WORDS = 10_000
_PIECE = 1 << 20  # bytes of a text taken at a time
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_NORMAL = bytes(c if c in _WORD_BYTES else 32 for c in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
LEAKS = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"


def words(text: bytes | None):
    """Lists of the words of a text, a piece of the text at a time."""
    text = (text or b"").translate(_NORMAL)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


@dataclass
class Automaton:
    """Suffix automaton of item parts.

    ``following[s]`` maps the next word's number to a state, ``shorter[s]`` is the
    state of the longest run that ends alike but more ways, ``lengths[s]`` the longest
    run of the state.  ``windows[s]`` is the state of the last ``window`` words, or -1;
    ``wholes[s]`` lists the states of whole short items that end the run.  ``owners``
    names the items that contain a window, by its state, and those that are a whole
    short item, by its negative state.
    """

    window: int
    numbers: dict[bytes, int]
    following: list[dict[int, int]]
    shorter: list[int]
    lengths: list[int]
    windows: list[int]
    wholes: dict[int, tuple]
    owners: dict[int, frozenset]


def build(parts, window: int) -> Automaton:
    """Automaton of ``parts``, pairs of an item's id and a list of its words."""
    numbers: dict[bytes, int] = {}
    following, shorter, lengths = [{}], [-1], [0]

    def state(length: int, steps: dict, link: int) -> int:
        following.append(steps)
        shorter.append(link)
        lengths.append(length)
        return len(lengths) - 1

    def split(p: int, w: int, q: int) -> int:
        """The state of exactly the runs of ``p`` followed by ``w``, taken out of ``q``."""
        if lengths[q] == lengths[p] + 1:
            return q
        copy = state(lengths[p] + 1, dict(following[q]), shorter[q])
        while p >= 0 and following[p].get(w) == q:
            following[p][w] = copy
            p = shorter[p]
        shorter[q] = copy
        return copy

    def extend(last: int, w: int) -> int:
        if w in following[last]:
            return split(last, w, following[last][w])
        new = state(lengths[last] + 1, {}, 0)
        p = last
        while p >= 0 and w not in following[p]:
            following[p][w] = new
            p = shorter[p]
        if p >= 0:
            shorter[new] = split(p, w, following[p][w])
        return new

    parts = [(item, [numbers.setdefault(w, len(numbers)) for w in run]) for item, run in parts]
    for _, run in parts:
        reduce(extend, run, 0)

    # States lie behind those of their shorter runs when taken by length.
    windows, wholes = [-1] * len(lengths), {}
    by_length = np.argsort(lengths, kind="stable")[1:].tolist()
    for s in by_length:
        up = shorter[s]
        windows[s] = windows[up] if lengths[up] >= window else s if lengths[s] >= window else -1
    owners: dict[int, set] = {}
    for item, run in parts:
        s = 0
        for w in run:
            s = following[s][w]
            if windows[s] >= 0:
                owners.setdefault(windows[s], set()).add(item)
        if len(run) < window:  # nothing stands before a whole item, so it is the longest run of its state
            owners.setdefault(-s, set()).add(item)
    for s in by_length:
        found = wholes.get(shorter[s], ()) + ((s,) if -s in owners else ())
        if found:
            wholes[s] = found
    return Automaton(window, numbers, following, shorter, lengths, windows, wholes, {k: frozenset(v) for k, v in owners.items()})


def leaks(automaton: Automaton, text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, spans of leaked words and ids of the items they come from."""
    a, window = automaton, automaton.window
    following, shorter, lengths, windows, wholes = a.following, a.shorter, a.lengths, a.windows, a.wholes
    number = a.numbers.get
    spans: list[tuple[int, int]] = []
    seen = set()
    at = s = run = 0
    for piece in words(text):
        for at, w in enumerate(map(number, piece), at + 1):
            if w is None:
                s = run = 0
                continue
            steps = following[s]
            if w in steps:
                run += 1
            else:
                while s >= 0 and w not in following[s]:
                    s = shorter[s]
                if s < 0:  # no item holds this run's end and the word
                    s = run = 0
                    continue
                run = lengths[s] + 1
                steps = following[s]
            s = steps[w]
            hit = 0
            if run >= window:
                hit = run
                seen.add(windows[s])
            if s in wholes:
                for whole in wholes[s]:
                    if lengths[whole] <= run:
                        hit = max(hit, lengths[whole])
                        seen.add(-whole)
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
    return at, spans, set().union(*(a.owners[k] for k in seen))


def _item_parts(items: DataFrame, window: int) -> DataFrame:
    """Items cut into parts ``(item_id, part, run, size)``; neighbours overlap, so that
    every window lies in one part."""

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                run = [w for piece in words(text) for w in piece]
                last = max(1, len(run) - window + 1)
                for i in range(0, last if run else 0, PART_WORDS):
                    part = run[i : i + PART_WORDS + window - 1]
                    rows.append((item, i, b" ".join(part), len(part)))
            yield pd.DataFrame(rows, columns=["item_id", "part", "run", "size"])

    texts = items.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return texts.mapInPandas(cut, "item_id string, part long, run binary, size long")


def item_blocks(items: DataFrame, window: int, block_words: int) -> DataFrame:
    """Parts of the items with their ``block``."""
    parts = running_total(_item_parts(items, window).distinct().withColumn("_all", F.lit(0)), "_all", ["item_id", "part", "run"], "size", "_upto")
    return parts.withColumn("block", F.floor((F.col("_upto") - F.col("size")) / block_words)).drop("_all", "_upto").checkpoint()


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 1_000_000, out: str = "leaks") -> DataFrame:
    """``docs`` with a column ``out``: the number of words, the spans of word positions
    (from 0, ``stop`` excluded) that come from ``items``, and the ids of those items."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    parts = item_blocks(items, window, block_words)
    blocks = [r.block for r in parts.select("block").distinct().orderBy("block").collect()]  # one row per block
    found = docs.withColumn(out, F.lit(None).cast(LEAKS))
    for i, block in enumerate(blocks or [None]):
        rows = parts.where(F.col("block") == block).select("item_id", "run").collect()  # at most a block's words
        automaton = spark.sparkContext.broadcast(build([(r.item_id, bytes(r.run).split()) for r in rows], window))

        @F.pandas_udf(LEAKS)
        def scan(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text, spans, ids in zip(texts, before["spans"], before["items"]):
                n, new, names = leaks(automaton.value, text)
                if spans is not None:
                    new = _merged([*new, *((s["start"], s["stop"]) for s in spans)])
                    names = names.union(ids)
                rows.append((n, [{"start": a, "stop": b} for a, b in new], sorted(names)))
            return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        found = found.withColumn(out, scan(F.col("text").cast("binary"), out))
        if i + 1 < len(blocks):
            found = found.checkpoint()
    return found


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def leaked_words(leaks: str = "leaks") -> Column:
    """Number of words inside the leaked spans."""
    return F.aggregate(F.col(leaks)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, leaked in zip(texts, spans):
        if text is not None and len(leaked):
            raw = text.encode("utf-8", "surrogatepass")
            stops, kept, end, at = list(leaked), [], 0, 0
            for n, word in enumerate(_WORD.finditer(raw)):
                if at < len(stops) and n == stops[at]["start"]:
                    kept.append(raw[end : word.start()])
                if at < len(stops) and n == stops[at]["stop"] - 1:
                    end = word.end()
                    at += 1
            text = b"".join([*kept, raw[end:]]).decode("utf-8", "surrogatepass")
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` with leaked spans cut out of their texts.  Documents of which more than
    ``max_share`` of the words leaked are dropped."""
    out = "leaks"
    while out in map(str.lower, docs.columns):
        out += "_"
    found = find_leaks(docs, items, window, out=out)
    kept = found.where(leaked_words(out) <= max_share * F.col(out)["n_words"])
    return kept.withColumn("text", _cut("text", F.col(out)["spans"])).select(docs.columns)
