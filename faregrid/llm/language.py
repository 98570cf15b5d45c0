"""Language of a text by n-gram membership.

Every language has a Bloom filter of its character 4-grams.  The filters are
bit-sliced: one table of bitmasks, a bit per language, serves all of them, so
two look-ups and an AND return every language that contains an n-gram.  A text
goes to the language that contains most of its n-grams, after subtracting the
hits that a filter of that fill would give by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOT_BITS = 21
_HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_CHUNK = 2_000_000  # characters taken at a time


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]):
    """Yield ``(text numbers, 4-gram codes, whether texts hold a letter)`` of
    lower-cased texts in chunks of about ``_CHUNK`` characters.  Anything but
    letters counts as a space; n-grams of spaces only are left out."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (size == 0 or size + len(texts[end] or "") <= _CHUNK):
            size += len(texts[end] or "") + 3
            end += 1
        lowered = [(t or "").lower() for t in texts[start:end]]
        codes = np.frombuffer(("   " + "   ".join(lowered) + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes & 0xFFFF, 32).astype(np.uint64)
        n = len(codes) - 3
        grams = codes[:n] << 48 | codes[1 : n + 1] << 32 | codes[2 : n + 2] << 16 | codes[3 : n + 3]
        some = letter[:n] | letter[1 : n + 1] | letter[2 : n + 2] | letter[3 : n + 3]
        # A window belongs to the text in which its last character lies, or
        # which ended at most three spaces before.
        lengths = np.array([len(t) + 3 for t in lowered])
        which = np.repeat(np.arange(start, end), lengths)[:n]
        yield which[some], grams[some]
        start = end


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams ^ grams >> np.uint64(29)) * h >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in _HASHES]


@dataclass
class LanguageModel:
    languages: list[str]
    masks: np.ndarray  # slots x words of 64 languages
    by_chance: np.ndarray  # per language: rate of false hits
    common: int  # the most frequent language, for texts that match none

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        total = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for which, grams in ngrams(texts):
            first, second = slots(grams)
            total += np.bincount(which, minlength=len(texts))
            for w in range(self.masks.shape[1]):
                found = self.masks[first, w] & self.masks[second, w]
                for bit, row in enumerate(hits[64 * w : 64 * w + 64]):
                    row += np.bincount(which[found >> np.uint64(bit) & np.uint64(1) == 1], minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        real = np.maximum(hits - self.by_chance[:, None] * total, 0) / (1 - self.by_chance[:, None])
        real[self.common] += 1e-9  # ties and texts without a hit
        best = real.argmax(0)
        share = real.max(0) / real.sum(0)
        share[total == 0] = 0.0
        return [self.languages[b] if t else UNKNOWN for b, t in zip(best, total)], share

    def detect(self, text: Column | str) -> Column:
        """Struct of ``lang`` and ``score``, the language's share of all hits.
        A text that is NULL or has no letter is ``und`` with score 0."""

        def decided(texts: pd.Series) -> pd.DataFrame:
            lang, score = self.decide([t if isinstance(t, str) else None for t in texts])
            return pd.DataFrame({"lang": lang, "score": score})

        return F.pandas_udf(decided, "lang string, score double")(text)


def fit_languages(docs: DataFrame, per_language: int = 4_000) -> LanguageModel:
    """Learn from the columns ``text``, ``lang`` and ``doc_id`` of ``docs``.

    About ``per_language`` texts of each language are used, picked by a hash of
    the id; rows with a NULL text or language are not.  An n-gram belongs to a
    language if it is at least a fifth as frequent there as in the language
    that uses it most, so foreign passages do not spread n-grams around.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 1), np.uint64), np.zeros(0), 0)
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    number = {k: i for i, k in enumerate(languages)}

    def counts(batches):
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                codes = [g for _, g in ngrams(list(texts))]
                grams, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pd.DataFrame({"gram": grams.view(np.int64), "lang": number[lang], "n": n})

    counted = known.where(spot < share[F.col("lang")]).mapInPandas(counts, "gram long, lang int, n long")
    rows = counted.groupBy("gram", "lang").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    grams, row = np.unique(rows["gram"].to_numpy(np.int64), return_inverse=True)
    rate = np.zeros((len(languages), len(grams)))
    rate[rows["lang"], row] = rows["n"]
    rate /= np.maximum(rate.sum(1, keepdims=True), 1)
    member = (rate > 0) & (rate >= rate.max(0, initial=0) / 5)
    masks = np.zeros((1 << SLOT_BITS, (len(languages) + 63) // 64), np.uint64)
    by_chance = np.zeros(len(languages))
    for i, row in enumerate(member):
        word, bit = i // 64, np.uint64(1 << i % 64)
        for s in slots(grams[row].view(np.uint64)):
            masks[s, word] |= bit
        by_chance[i] = np.mean(masks[:, word] & bit != 0) ** len(_HASHES)
    return LanguageModel(languages, masks, by_chance, languages.index(max(languages, key=sizes.get)))
