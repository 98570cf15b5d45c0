"""Toxicity of text that may be disguised.

Abuse is often written so that word lists miss it: digits for letters
(``1d10t``), letters pulled apart (``i d i o t``), or repeated (``idiiiot``).
Writing is treated as a noisy channel.  A suspicious token becomes a lattice in
which every character may stand for itself, for a letter it resembles, or for
nothing, and the Viterbi path that is likeliest under a character trigram model
of ordinary words is taken as the intended word.  Tokens of plain letters
have one path only and are left as they are.  Only those with a doubled letter may be
either: they count as written and as decoded (``idioot``).

The restored words are then looked up in a learned lexicon of words and word
beginnings.  It is chosen greedily from labelled texts: each entry is the one
that occurs in most of the toxic texts not yet explained while rarely occurring
in others.  A text counts as explained once several entries have matched it, so
that words which usually occur together all get in.  Beginnings let unseen
endings count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.labelled import labelled_texts
from faregrid.sources.tables import checkpoint_dir

#: Letters that a digit or symbol is used for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "!": "i", "$": "s", "+": "t", "@": "a", "|": "il", "€": "e",
}
BEGINNINGS = range(4, 8)
_APART = re.compile(r"(?<![^\s])(?:\S[ ._*-]){3,}\S(?![^\s.,;:!?])")
_SINGLES = re.compile(r"[ ._*-]\S[ ._*-]\S[ ._*-]")  # within all that is written apart, and faster to look for
_THRICE = re.compile(r"(.)\1\1")
_TWICE = re.compile(r"(.)\1")
_EDGES = ".,;:?\"'()[]{}<>#%&*_-~`=/\\"
_CACHED = 60_000
_COUNTED = 400_000
# Costs (negative log probabilities) of the channel's edits.
_SWAP, _SKIP, _UNSTUTTER, _UNDOUBLE, _KEEP_SYMBOL = 1.0, 1.5, 0.5, 4.0, 9.0


@dataclass
class CharacterModel:
    """Trigram model over the letters of words, backing off to bigrams."""

    trigrams: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.bigrams, self.letters, self.after_two, self.after_one = Counter(), Counter(), Counter(), Counter()
        for g, n in self.trigrams.items():
            self.bigrams[g[1:]] += n
            self.letters[g[2]] += n
            self.after_two[g[:2]] += n
            self.after_one[g[1]] += n
        self.total = sum(self.letters.values()) + 100
        self.costs: dict[str, float] = {}

    def cost(self, two: str, letter: str) -> float:
        gram = two + letter
        if gram not in self.costs:
            one = (self.letters.get(letter, 0) + 1) / self.total
            pair = (self.bigrams.get(gram[1:], 0) + 5 * one) / (self.after_one[two[1]] + 5)
            self.costs[gram] = -log((self.trigrams.get(gram, 0) + 5 * pair) / (self.after_two[two] + 5))
        return self.costs[gram]


def _read(paths: dict[str, tuple[float, str]], options: list[tuple[str, float]], model: CharacterModel) -> dict[str, tuple[float, str]]:
    """Cheapest path to each pair of last letters after one more character, given what it may stand for."""
    reached: dict[str, tuple[float, str]] = {}
    for two, (cost, text) in paths.items():
        for letter, edit in options:
            state = two[1] + letter if letter else two
            total = cost + edit + (model.cost(two, letter) if letter else 0.0)
            if state not in reached or total < reached[state][0]:
                reached[state] = (total, text + letter)
    return reached


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest intended word behind a lower-case token.

    Letters that stand for themselves only are taken over as they are once a single path is left."""
    unclear = [i for i, c in enumerate(token) if not c.isalpha() or c == token[i - 1 : i]]
    paths = {"^^": (0.0, "")}
    start = 0
    for i in (*unclear, len(token)):
        while start < i and len(paths) > 1:
            paths = _read(paths, [(token[start], 0.0)], model)
            start += 1
        if start < i:
            [(two, (cost, text))] = paths.items()
            paths = {(two + token[start:i])[-2:]: (cost, text + token[start:i])}
        if i == len(token):
            break
        c = token[i]
        options = [(c, 0.0 if c.isalpha() else _KEEP_SYMBOL), *((x, _SWAP) for x in LOOKALIKES.get(c, ""))]
        if not c.isalnum():
            options.append(("", _SKIP))
        if i and token[i - 1] == c:
            stutter = (i > 1 and token[i - 2] == c) or (i + 1 < len(token) and token[i + 1] == c)
            options.append(("", _UNSTUTTER if stutter else _UNDOUBLE))
        paths = _read(paths, options, model)
        start = i + 1
    return min((cost + model.cost(two, "$"), text) for two, (cost, text) in paths.items())[1]


class _Heads(dict):
    """First three letters of a word -> the upper half of its entries' codes."""

    def __missing__(self, letters: str) -> int:
        if len(self) >= _CACHED:
            self.clear()
        found = self[letters] = crc32(letters.encode("utf-8", "replace")) >> 1
        return found


_heads = _Heads()


def _entry(word: str, kind: int) -> int:
    """Code of a lexicon entry; the upper half tells how it begins, the last three bits
    what kind it is."""
    return _heads[word[:3]] << 32 | crc32(word.encode("utf-8", "replace")) & ~7 | kind


def _entries(word: str) -> tuple[int, ...]:
    written = word.encode("utf-8", "replace")
    if len(written) > len(word):  # letters of several bytes
        return (_entry(word, 7), *(_entry(word[:n], n - BEGINNINGS[0]) for n in BEGINNINGS if len(word) >= n))
    head = _heads[word[:3]] << 32
    return (head | crc32(written) | 7, *[head | crc32(written[:n]) & ~7 | n - BEGINNINGS[0] for n in BEGINNINGS[: max(len(word) - 3, 0)]])


def _undoubled(letters: str) -> set[str]:
    """What is left of some letters if any of those that repeat the one before are dropped."""
    left = {letters[:1]}
    for before, c in zip(letters, letters[1:]):
        left = {x + c for x in left} | (left if c == before else set())
    return left


class _Telling(dict):
    """First six letters of a plain word -> whether it may hold an entry with one of these
    ``heads``, however it is restored."""

    def __init__(self, heads):
        super().__init__()
        self.heads = frozenset(heads)

    def __missing__(self, letters: str) -> bool:
        if len(self) >= _CACHED:
            self.clear()
        if not _TWICE.search(letters):
            found = _heads[letters[:3]] in self.heads
        else:  # unless a letter stands three times, six letters leave three or more
            found = bool(_THRICE.search(letters)) or any(_heads[x[:3]] in self.heads for x in _undoubled(letters))
        self[letters] = found
        return found


class WordReader(dict):
    """Token -> lexicon entries of its restored word, worked out once per
    distinct token; ``text_entries`` gives those of a whole text.  If only ``known``
    entries count, plain words that begin like none of them are passed over."""

    def __init__(self, model: CharacterModel, known: frozenset | None = None):
        super().__init__()
        self.model, self.known = model, known
        self.telling = None if known is None else _Telling(e >> 32 for e in known)
        self.before: dict[str, tuple[int, ...]] = {}  # tokens of the last full cache

    def __reduce__(self):
        return WordReader, (self.model, self.known)

    def word(self, token: str) -> str:
        plain = token.strip(_EDGES + "!")
        if plain.isalpha() and not _THRICE.search(plain):
            return plain
        token = token.strip(_EDGES)
        if not any(c.isalpha() for c in token):
            return token
        return restore(token, self.model)

    def _kept(self, codes) -> tuple[int, ...]:
        return tuple(codes) if self.known is None else tuple(c for c in codes if c in self.known)

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= _CACHED:
            self.before = dict(self)
            self.clear()
        if token in self.before:
            found = self[token] = self.before[token]
            return found
        plain = token.strip(_EDGES + "!")
        if self.telling is not None and plain.isalpha() and not self.telling[plain[:6]]:
            found = self[token] = ()
            return found
        word = self.word(token)
        entries = _entries(word)
        if word.isalpha() and _TWICE.search(word):
            entries += _entries(restore(word, self.model))
        found = self[token] = self._kept(entries)
        return found

    def text_entries(self, text: str | None) -> set[int]:
        text = (text or "").lower()
        found: set[int] = set()
        tokens = set(text.split())
        if self.telling is not None:
            tokens = [t for t in tokens if not t.isalpha() or self.telling[t[:6]]]
        found.update(*map(self.__getitem__, tokens))
        for m in _APART.finditer(text) if _SINGLES.search(text) else ():
            if len(set(m[0])) > 3:  # else one letter and its separator, over and over
                joined = restore(re.sub(r"[ ._*-]", "", m[0]), self.model)
                found.update(self._kept(_entries(joined)))  # one word of any length
                for i in range(len(joined) - BEGINNINGS[0] + 1):
                    found.update(self._kept(_entry(joined[i : i + n], 7) for n in range(BEGINNINGS[0], 16)))
                    found.update(self._kept(_entries(joined[i : i + BEGINNINGS[-1]])))
        return found


@dataclass
class ToxicityModel:
    """``lexicon`` maps entries to the share of toxic texts among those that
    hold them; ``otherwise`` is the share among texts without any entry."""

    characters: CharacterModel
    lexicon: dict[int, float]
    otherwise: float

    def restored(self, text: Column | str) -> Column:
        """The text in lower case with disguised tokens spelled out."""
        reader = WordReader(self.characters)

        def words(texts: pd.Series) -> pd.Series:
            def apart(m: re.Match) -> str:
                return restore(re.sub(r"[ ._*-]", "", m[0]), reader.model)

            return pd.Series([None if t is None else " ".join(map(reader.word, _APART.sub(apart, t.lower()).split())) for t in texts], dtype="object")

        return F.pandas_udf(words, "string")(text)

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic; NULL counts as the empty text."""
        reader, lexicon, otherwise = WordReader(self.characters, frozenset(self.lexicon)), self.lexicon, self.otherwise

        def probability(text: str | None) -> float:
            clean = 1.0 - otherwise
            for entry in sorted(reader.text_entries(text)):
                clean *= 1.0 - lexicon[entry]
            return 1.0 - clean

        return F.pandas_udf(lambda texts: pd.Series([probability(t) for t in texts], dtype="float64"), "double")(text)


def choose_lexicon(texts: list[np.ndarray], toxic: np.ndarray, times: np.ndarray, matches: int = 4, share: float = 0.5) -> dict[int, float]:
    """Greedy cover of each toxic text by up to ``matches`` entries.
    ``times`` tells how many texts hold the same entries.

    An entry qualifies if it occurs in at least 3 and 1% of the toxic texts and
    the lower bound (95%) of the share of toxic texts among those that hold it
    reaches ``share``.  Of a word and its beginnings that occur equally often,
    the longest, most specific one wins and stands for the others.  An entry is
    refused if, in texts without any entry chosen before it, it mostly occurs in
    clean ones: then it only keeps company with abuse."""
    least = max(3, int(times[toxic].sum()) // 100)
    codes, which = np.unique(np.concatenate([np.empty(0, np.int64), *texts]), return_inverse=True)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])

    def count(some=slice(None)) -> np.ndarray:
        return np.bincount(which[some], times[doc[some]], len(codes))

    bad, n = count(toxic[doc]), count()
    rate, z2 = bad / np.maximum(n, 1), 1.96**2
    bound = (rate + z2 / (2 * n) - 1.96 * np.sqrt(rate * (1 - rate) / n + z2 / (4 * n * n))) / (1 + z2 / n) if len(codes) else rate
    usable = (bound >= share) & (bad >= least)
    seen = n - bad
    keep = usable[which] & toxic[doc]
    which, doc = which[keep], doc[keep]
    lexicon: dict[int, float] = {}
    matched = np.zeros(len(texts), int)
    while len(which):
        gain = count() * bound
        best = max(np.flatnonzero(gain >= gain.max() * 0.999), key=lambda k: codes[k] & 7)
        held = doc[which == best]
        if times[held].sum() < least:
            break
        if seen[best] > times[held][matched[held] == 0].sum():
            which, doc = which[which != best], doc[which != best]
            continue
        lexicon[int(codes[best])] = float((bad[best] + 0.5) / (n[best] + 1))
        matched[held] += 1
        # Entries that hardly ever occur without this one say the same thing.
        same = count(np.isin(doc, held)) >= 0.95 * np.maximum(count(), 1)
        left = ~same[which] & (matched[doc] < matches) & (which != best)
        which, doc = which[left], doc[left]
    return lexicon


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit to all labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label``;
    other columns are ignored.  Repeated texts count once.  Tasks read the texts;
    the driver gets letter trigrams, the entries that at least 1% of the toxic texts
    hold, and how many texts hold the same telling ones.
    """
    checkpoint_dir(docs.sparkSession)
    learned = labelled_texts(docs, labels, label).select("text", "y").dropDuplicates().checkpoint()

    def spelled(batches):
        """Letter trigrams of the plain words, once for each text and word."""
        grams: Counter = Counter()
        words: Counter = Counter()

        def spell():
            for w, n in words.items():
                if w.isalpha() and not _THRICE.search(w):
                    w = f"^^{w}$"
                    for i in range(len(w) - 2):
                        grams[w[i : i + 3]] += n
            words.clear()

        for b in batches:
            for t in b["text"]:
                words.update({w.strip(_EDGES + "!") for w in set(t.lower().split())})
                if len(words) >= _COUNTED:
                    spell()
        spell()
        yield pd.DataFrame({"gram": list(grams), "n": list(grams.values())})

    counted = learned.mapInPandas(spelled, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    characters = CharacterModel({r.gram: r.n for r in counted.collect()})
    least = max(3, learned.where("y = 1").count() // 100)

    def holders(texts: DataFrame, reader: WordReader) -> DataFrame:
        """Entries that at least ``least`` texts hold, with the number of these."""

        def occurring(batches):
            n: Counter = Counter()
            for b in batches:
                for text in b["text"]:
                    n.update(reader.text_entries(text))
                    if len(n) >= _COUNTED:
                        yield pd.DataFrame({"entry": list(n), "n": list(n.values())})
                        n.clear()
            yield pd.DataFrame({"entry": list(n), "n": list(n.values())})

        return texts.mapInPandas(occurring, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    # Only what occurs mostly in toxic texts can enter the lexicon.
    bad = {r.entry: r.n for r in holders(learned.where("y = 1"), WordReader(characters)).collect()}
    clean = {r.entry: r.n for r in holders(learned.where("y = 0"), WordReader(characters, frozenset(bad))).collect()}
    candidates = WordReader(characters, frozenset(e for e, n in bad.items() if n >= clean.get(e, 0)))

    def entries(batches):
        for b in batches:
            yield pd.DataFrame({"entries": [np.array(sorted(candidates.text_entries(t)), np.int64).tobytes() for t in b["text"]], "y": b["y"]})

    alike = learned.mapInPandas(entries, "entries binary, y int").groupBy("entries", "y").count()
    rows = sorted((bytes(r.entries), r.y, r["count"]) for r in alike.collect())
    times = np.array([n for *_, n in rows], np.int64)
    toxic = np.array([y == 1 for _, y, _ in rows], bool)
    texts = [np.frombuffer(e, np.int64) for e, *_ in rows]
    lexicon = choose_lexicon(texts, toxic, times)
    codes = np.array(sorted(lexicon), np.int64)
    rest = np.array([not np.isin(t, codes).any() for t in texts], bool)
    return ToxicityModel(characters, lexicon, float((times[rest & toxic].sum() + 0.5) / (times[rest].sum() + 5)))
