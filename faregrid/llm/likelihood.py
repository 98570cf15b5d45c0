"""Log-likelihood of whole documents under a language model of their corpus.

Words are counted over all training texts.  The most frequent ones are the
vocabulary of a gated recurrent network (``recurrent``); all others share one
entry there and are told apart by their counts, so every text has a proper
probability, whatever words it holds.

The network is trained where the data is: every task trains a copy on its texts
and the copies are averaged, weighted by words, for a few rounds.  Every text is
used in one of the rounds.  Texts are dealt to them by id, so the copies of a
text that occurs often are spread over all rounds.

Counts of frequent words travel with the tasks.  Rarer words, of which there is
no bounded number, are looked up with a join.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.recurrent import RecurrentModel
from faregrid.sources.tables import checkpoint_dir

END = b""  # closes each text; no word is empty
_FLUSH = 400_000
_BLOCK = 4096


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and its count ``c`` over all texts, ends included."""

    def count(batches):
        seen: Counter = Counter()
        for b in batches:
            for text in b["text"]:
                seen.update(tokens(text))
                if len(seen) >= _FLUSH:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


class Vocabulary:
    """The ``frequent`` words with their counts; the first ``modelled`` of them,
    and always the end, have a number in the network."""

    def __init__(self, frequent: list[tuple[bytes, int]], total: int, distinct: int, modelled: int):
        own = dict(frequent[:modelled]) | {w: c for w, c in frequent if w == END}
        own.setdefault(END, 1)
        rest = max(total - sum(own.values()), 0) + max(distinct - len(own), 0) + 1
        entries = sorted([*((c, w) for w, c in own.items()), (rest, b" other")], key=lambda e: (-e[0], e[1]))
        self.entry_counts = np.array([c for c, _ in entries], np.float64)
        number = {w: i for i, (_, w) in enumerate(entries)}
        self.other = number.pop(b" other")
        self.end = number[END]
        #: word -> its place in ``number`` (in the network) and ``logs`` (log10(count + 1)),
        #: whose last entries are those of all other words
        self.places = {w: i for i, (w, _) in enumerate(frequent)}
        self.number = np.array([*(number.get(w, self.other) for w, _ in frequent), self.other], np.int32)
        self.logs = np.array([*(float(np.log10(c + 1)) for _, c in frequent), 0.0])
        self.log_rest, self.log_all = float(np.log10(rest)), float(np.log10((total + 1) * 1.0 + distinct))
        self.total = total

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word, -1 if it is not among the frequent ones."""
        return np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return self.number[self.find(words)]


def average(copies: DataFrame, ways: int = 64) -> np.ndarray:
    """Weighted mean of vectors given as rows of ``block``, ``part`` (a block's
    numbers) and ``weight``; ``ways`` tasks share a block's rows first."""

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        weight = group["weight"].to_numpy()
        parts = np.stack([np.frombuffer(p, np.float32) for p in group["part"]])
        return pd.DataFrame({"block": group["block"].iloc[:1], "part": [(weight @ parts / weight.sum()).astype(np.float32).tobytes()], "weight": [weight.sum()]})

    shape = "block int, part binary, weight double"
    some = copies.groupBy("block", F.pmod("task", F.lit(ways))).applyInPandas(mean, shape)
    rows = some.groupBy("block").applyInPandas(mean, shape).orderBy("block").collect()
    return np.concatenate([np.frombuffer(bytes(r.part), np.float32) for r in rows]) if rows else np.empty(0, np.float32)


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words above a count that at most ``most`` words exceed, most frequent
    first.  The count is found on a histogram in steps of 5%, so that no task
    sends more than its share of these words."""
    step = F.floor(F.log("c") / np.log(1.05)).cast("int")
    left, cut = most, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        left -= r["count"]
        if left < 0:
            break
        cut = r["step"]
    rows = [] if cut is None else counts.where(step >= cut).collect()
    return sorted(((bytes(r.word), r.c) for r in rows), key=lambda w: (-w[1], w[0]))


def train_model(docs: DataFrame, vocabulary: Vocabulary, share: float, rounds: int) -> RecurrentModel:
    model = RecurrentModel(vocabulary.entry_counts, vocabulary.end)
    slot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000 * rounds))

    for k in range(rounds):
        def trained(batches):
            from pyspark import TaskContext

            words = 0
            for b in batches:
                texts = [vocabulary.numbers(tokens(t)) for t in b["text"]]
                if texts:
                    model.train(texts, most=min(256, max(8, sum(map(len, texts)) // 2000)), steps=32)
                    words += sum(map(len, texts))
            if words:
                vector = model.vector()
                parts = [vector[i : i + _BLOCK].tobytes() for i in range(0, len(vector), _BLOCK)]
                yield pd.DataFrame({"block": range(len(parts)), "part": parts, "weight": float(words), "task": TaskContext.get().partitionId()})

        part = docs.where((slot >= 1000 * k) & (slot < 1000 * k + 1000 * share)).select("text")
        vector = average(part.mapInPandas(trained, "block int, part binary, weight double, task int"))
        if len(vector):
            model.set_vector(vector)
    return model


def score_documents(
    docs: DataFrame, training: Column, frequent: int = 131_072, modelled: int = 2_047, share: float = 1.0, rounds: int = 2
) -> DataFrame:
    """Score every text with a model of the texts that satisfy ``training``.

    ``docs`` needs ``doc_id`` and ``text``; NULL is an empty text, and other columns
    are only seen by ``training``.  Rows that share an id are scored each on its
    own.  Columns: ``doc_id``,
    ``n_tokens``, ``n_known`` (of these, seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies with one added) and
    ``score`` (log10 probability by the network).  All training texts are
    counted, and ``share`` of them, by default all, go through the network.
    """
    checkpoint_dir(docs.sparkSession)
    learned = docs.where(training)
    counts = count_words(learned).checkpoint()
    sums = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    vocabulary = Vocabulary(frequent_words(counts, frequent), sums["total"], sums["distinct"], modelled)
    model = train_model(learned, vocabulary, share, rounds)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches):
        for b in batches:
            rows, numbers = [], []
            for text in b["text"]:
                words = tokens(text)
                found = vocabulary.find(words)
                rare = [words[i] for i in np.flatnonzero(found < 0)]
                numbers.append(vocabulary.number[found])
                logs, other = vocabulary.logs[found], numbers[-1] == vocabulary.other
                rows.append((len(words), len(words) - len(rare), sum(logs.tolist()), sum(logs[other].tolist()), int(other.sum()), rare))
            scored = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "others", "n_others", "rare"])
            yield scored.assign(doc_id=b["doc_id"].to_numpy(), network=model.score(numbers) / np.log(10))

    scored = docs.select("doc_id", "text").mapInPandas(
        read, f"doc_id {id_type}, n_tokens long, n_known long, logs double, others double, n_others long, rare array<binary>, network double"
    ).withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    # Rare words by hash: eight bytes each, however long the word is.
    looked_up = scored.select("_row", F.explode("rare").alias("word")).select("_row", F.xxhash64("word").alias("h")).groupBy("_row", "h").count()
    less_frequent = counts.select(F.xxhash64("word").alias("h"), "c")
    found = looked_up.join(less_frequent, "h").groupBy("_row").agg(
        F.sum("count").alias("_known"), F.sum(F.col("count") * F.log10(F.col("c") + 1)).alias("_logs")
    )
    more, known = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.drop("rare").join(found, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * vocabulary.log_all).alias("base_score"),
        (F.col("network") + F.col("others") + more - F.col("n_others") * vocabulary.log_rest).alias("score"),
    )
