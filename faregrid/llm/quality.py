"""Text quality: a linear support-vector machine on naive Bayes features.

A text is described by which n-grams it contains, not by how often.  Two kinds
of n-gram are used:

* single lower-cased words;
* runs of one to three word *shapes*.  A shape keeps the kinds of character of
  a word and their order (``Hello,`` is ``Aa,`` and ``EDTH!!`` is ``A!``), and
  marks a word that repeats its predecessor.  Shapes reveal shouting, symbol
  noise, tables and stuck words in any vocabulary.

Each indicator is scaled by the log ratio of its rates in the two classes, and
a hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  Margins become probabilities through a logistic curve fitted on rows
that the model has not seen.  Many texts are dealt into parts, each part fits a
model of its own, and these are averaged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.labelled import labelled_texts
from faregrid.sources.tables import checkpoint_dir

BITS = 18
_KINDS = ((re.compile(r"[^\W\d_]+"), None), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w])\1+"), r"\1"))
_CACHED = 60_000


def _letters(m: re.Match) -> str:
    word = m[0]
    return "a" if word.islower() else "A" if word.isupper() else "Aa"


class _Words(dict):
    """Word -> (hash of the word, its shape), worked out once per distinct word."""

    def __missing__(self, word: str) -> tuple[int, str]:
        shape = _KINDS[0][0].sub(_letters, word)
        for pattern, by in _KINDS[1:]:
            shape = pattern.sub(by, shape)
        if len(self) >= _CACHED:
            self.clear()
        found = self[word] = (crc32(word.lower().encode("utf-8", "replace")) >> (32 - BITS), shape)
        return found


class _Runs(dict):
    """Run of shapes -> hash."""

    def __missing__(self, run: tuple) -> int:
        if len(self) >= _CACHED:
            self.clear()
        found = self[run] = crc32(" ".join(run).encode("utf-8", "replace") + b" shape") >> (32 - BITS)
        return found


_words, _runs = _Words(), _Runs()


def ngram_indicators(text: str | None) -> np.ndarray:
    """Sorted hashes of the n-grams that the whole text contains."""
    tokens = (text or "").split()
    distinct = {w: _words[w] for w in set(tokens)}
    shapes = ["="] * len(tokens)
    before = None
    for i, w in enumerate(tokens):
        if w != before:
            shapes[i] = distinct[w][1]
            before = w
    runs = chain(((s,) for s in set(shapes)), set(zip(shapes, shapes[1:])), set(zip(shapes, shapes[1:], shapes[2:])))
    found = {h for h, _ in distinct.values()}
    found.update(map(_runs.__getitem__, runs))
    return np.fromiter(sorted(found), np.int32, len(found))


def dual_coordinate_descent(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, c: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Weights and bias minimising ``|w|^2 / 2 + c * sum(hinge loss)`` over rows
    of scaled indicators of unit length; ``y`` is -1 or 1."""
    values = [_unit(scale[r]) for r in rows]
    w, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r, v = rows[i], values[i]
            margin = y[i] * (w[r] @ v + bias)
            new = min(max(alpha[i] + (1 - margin) / 2.0, 0.0), c)  # 2: unit row plus bias input
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[r] += step * v
                bias += step
                alpha[i] = new
    return w, bias


def _unit(v: np.ndarray) -> np.ndarray:
    length = np.sqrt(v @ v)
    return v / length if length else v


def logistic_curve(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of ``y = 1`` by margin, fitted by
    Newton's method to smoothed targets so that separable data stay finite."""
    ones = int(y.sum())
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * beta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


@dataclass
class QualityModel:
    """``weights`` is None if the labels did not hold both classes; every text
    then scores ``prior``."""

    prior: float
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams] @ _unit(self.scale[grams])) + self.bias

    def probability(self, text: str | None) -> float:
        if self.weights is None:
            return self.prior
        z = self.slope * self.margin(ngram_indicators(text)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score(self, text: Column | str) -> Column:
        """Probability that a text is good; NULL counts as the empty text."""

        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series([self.probability(t) for t in texts], dtype="float64")

        return F.pandas_udf(scores, "double")(text)


def _fit_part(grams: list[np.ndarray], y: np.ndarray, scale: np.ndarray, c: float, epochs: int, seed: int) -> QualityModel:
    """Weights from three quarters of some rows, the logistic curve from the others."""
    held = np.random.default_rng(seed).random(len(y)) < 0.25
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    fitted = np.flatnonzero(~held)
    w, bias = dual_coordinate_descent([grams[i] for i in fitted], 2.0 * y[fitted] - 1, scale, c, epochs, seed)
    model = QualityModel(float(y.mean()), scale.astype(np.float32), w.astype(np.float32), bias)
    unseen = np.flatnonzero(held) if held.any() else fitted
    model.slope, model.intercept = logistic_curve(np.array([model.margin(grams[i]) for i in unseen]), y[unseen])
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", part_rows: int = 12_000, c: float = 1.0, epochs: int = 12, seed: int = 7
) -> QualityModel:
    """Fit to all labelled documents, in parts of about ``part_rows``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label``;
    other columns are ignored.  Repeated rows simply count again.  Tasks read the
    texts and fit the parts; the driver gets counts and averages per n-gram.
    """
    checkpoint_dir(docs.sparkSession)

    def indicators(batches):
        for b in batches:
            yield pd.DataFrame({"place": b["place"], "grams": [ngram_indicators(t).tobytes() for t in b["text"]], "y": b["y"]})

    texts = labelled_texts(docs, labels, label).select(F.xxhash64("id").alias("place"), "text", "y")
    learned = texts.mapInPandas(indicators, "place long, grams binary, y int").checkpoint()
    rows = np.zeros(2, np.int64)
    for r in learned.groupBy("y").count().collect():
        rows[r.y] = r["count"]
    prior = QualityModel(prior=float((rows[1] + 1) / (rows.sum() + 2)))
    if not rows.all():
        return prior

    def holders(batches):
        n = np.zeros((2, 1 << BITS), np.int64)
        for b in batches:
            for g, y in zip(b["grams"], b["y"]):
                n[y, np.frombuffer(g, np.int32)] += 1
        found = np.flatnonzero(n.any(0))
        yield pd.DataFrame({"gram": found, "junk": n[0, found], "good": n[1, found]})

    held = learned.select("grams", "y").mapInPandas(holders, "gram int, junk long, good long")
    held = held.groupBy("gram").agg(F.sum("junk").alias("junk"), F.sum("good").alias("good")).toPandas()
    counts = np.ones((2, 1 << BITS))
    counts[:, held["gram"]] += held[["junk", "good"]].to_numpy().T
    rates = counts / (rows[:, None] + 2)
    scale = np.log(rates[1] / rates[0])
    scale[counts.sum(0) < 5] = 0.0  # seen in fewer than three texts

    def fitted(part: pd.DataFrame) -> pd.DataFrame:
        """Non-zero weights by n-gram, then bias, slope and intercept as -1, -2 and -3."""
        part = sorted(zip(part["grams"], part["y"]))  # the fit does not depend on arrival order
        y = np.array([k for _, k in part])
        if len(set(y)) < 2:
            return pd.DataFrame({"gram": [], "value": []})
        model = _fit_part([np.frombuffer(g, np.int32) for g, _ in part], y, scale, c, epochs, seed)
        found = np.flatnonzero(model.weights)
        values = np.concatenate([model.weights[found].astype(float), [model.bias, model.slope, model.intercept]])
        return pd.DataFrame({"gram": np.concatenate([found, [-1, -2, -3]]), "value": values})

    parts = F.lit(-(-int(rows.sum()) // part_rows))
    models = learned.groupBy(F.pmod("place", parts).alias("part")).applyInPandas(fitted, "gram int, value double")
    total = models.groupBy("gram").agg(F.sum("value").alias("value"), F.count("value").alias("n")).toPandas().set_index("gram")
    if total.empty:  # no part holds both classes
        return prior
    mean = total["value"] / total["n"][-1]
    weights = np.zeros(1 << BITS, np.float32)
    found = mean.index[mean.index >= 0]
    weights[found] = mean[found]
    return QualityModel(float(rows[1] / rows.sum()), scale.astype(np.float32), weights, float(mean[-1]), float(mean[-2]), float(mean[-3]))
