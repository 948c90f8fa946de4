"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each character of a word
from those before it.  The n-grams of all languages share sorted arrays of
hashes; each holds one column of values per language.  A text belongs to the
language whose model needs the fewest nats per character.  Texts that even this
model predicts worse than nearly all texts it was calibrated on are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WordTable, by_slices, split_words, strings, struct_of

ORDER = 4
START, END = "\x02", "\x03"
UNKNOWN = "und"
# Short texts scatter more: this much, over the root of the characters, is added to the limit of a language.
SHORT_TEXT = 7.0
PRIME = np.uint64(0x9E3779B97F4A7C15)


def letters_of(words: list[str]) -> list[str]:
    return ["".join(filter(str.isalpha, w)).lower() for w in words]


def hashes(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each predicted character: hashes of the n-grams that end there, and of the contexts before it, by length.

    The third result is the position of the character's word in ``words``.
    """
    padded = [START * (ORDER - 1) + w + END for w in words]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place >= ORDER - 1)

    def ending(last: np.ndarray, longest: int) -> list[np.ndarray]:
        found, value, power = [], np.zeros(len(last), np.uint64), np.uint64(1)
        for k in range(longest):
            value = value + (codes[last - k] + np.uint64(1)) * power
            power = power * PRIME
            mixed = (value ^ (value >> np.uint64(29))) * PRIME
            found.append(mixed ^ (mixed >> np.uint64(32)))
        return found

    with np.errstate(over="ignore"):
        return ending(at, ORDER), ending(at - 1, ORDER - 1), owner[at]


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Rows of ``values`` for hashes in the sorted array ``keys``."""
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), missing, np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(missing))


@dataclass
class LanguageModels:
    """``shares[k]``: discounted share of an n-gram of length k + 1 in its context; ``rest[k]``: the part left to shorter ones."""

    languages: list[str]
    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    rest: list[np.ndarray]
    unseen: float
    limits: np.ndarray

    def nats(self, words: list[str]) -> np.ndarray:
        """Per word: the nats that each language's model needs for it, and its characters in the last column."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        letters = letters_of(words)
        some = [i for i, w in enumerate(letters) if w]
        if not some or not self.languages:
            return out
        kept = [letters[i] for i in some]
        grams, contexts, owner = hashes(kept)
        chance = find(self.grams[0], self.shares[0], grams[0], 0) + np.float32(self.unseen)
        for k in range(1, ORDER):
            share = find(self.grams[k], self.shares[k], grams[k], 0)
            chance = share + find(self.contexts[k - 1], self.rest[k - 1], contexts[k - 1], 1) * chance
        sums = np.zeros((len(kept), len(self.languages) + 1))
        for j in range(len(self.languages)):
            sums[:, j] = np.bincount(owner, -np.log(chance[:, j]), len(kept))
        sums[:, -1] = np.bincount(owner, minlength=len(kept))
        out[some] = sums
        return out


def word_counts(texts: DataFrame) -> pd.DataFrame:
    """How often each language uses each word, of rows ``(lang, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch.text.map(split_words)
            rows = pd.DataFrame({"lang": batch.lang, "word": words}).explode("word").dropna()
            rows["n"] = 1
            yield rows.groupby(["lang", "word"], as_index=False).n.sum().astype({"lang": object, "word": object})

    counted = texts.mapInPandas(run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()


def build(words: pd.DataFrame, discount: float = 0.75) -> LanguageModels:
    """Models from the table of :func:`word_counts`."""
    words = words.assign(word=letters_of(words.word.tolist()))
    words = words[words.word != ""].groupby(["lang", "word"], as_index=False).n.sum()
    languages = sorted(words.lang.unique())
    index = {name: i for i, name in enumerate(languages)}
    if not languages:
        empty = [np.zeros(0, np.uint64)] * ORDER
        none = [np.zeros((0, 0), np.float32)] * ORDER
        return LanguageModels([], empty, none, empty, none, 1.0, np.zeros(0))
    every = words.word.tolist()
    grams, contexts, owner = hashes(every)
    lang = words.lang.map(index).to_numpy()[owner]
    table = pd.DataFrame({"lang": lang, "n": words.n.to_numpy()[owner].astype(float),
                          **{f"g{k}": g for k, g in enumerate(grams)}, **{f"c{k}": c for k, c in enumerate(contexts, 1)}})
    table["c0"] = np.uint64(0)
    levels = []
    for k in range(ORDER - 1, -1, -1):  # below the longest, a count is the number of longer n-grams that end so
        level = table.groupby(["lang", f"g{k}"], as_index=False).agg(
            **{"n": ("n", "sum"), **{f"{x}{i}": (f"{x}{i}", "first") for x in "gc" for i in range(k + (x == "c"))}})
        levels.append((k, level))
        table = level.assign(n=1.0)

    def spread(keys: pd.Series, lang: pd.Series, value: pd.Series, missing: float) -> tuple[np.ndarray, np.ndarray]:
        names, at = np.unique(keys.to_numpy(np.uint64), return_inverse=True)
        values = np.full((len(names), len(languages)), missing, np.float32)
        values[at, lang.to_numpy()] = value
        return names, values

    found = {}
    for k, level in levels:
        total = level.groupby(["lang", f"c{k}"]).n.agg(["sum", "size"])
        own = level.join(total, on=["lang", f"c{k}"])
        shares = spread(own[f"g{k}"], own.lang, (own.n - discount).clip(lower=0) / own["sum"], 0)
        total = total.reset_index()
        taken = total["size"] * discount / total["sum"]
        found[k] = (*shares, *spread(total[f"c{k}"], total.lang, taken.clip(upper=1), 1))
    order = range(ORDER)
    letters = len(found[0][0]) + 1
    return LanguageModels(languages, [found[k][0] for k in order], [found[k][1] for k in order],
                          [found[k][2] for k in order[1:]], [found[k][3] for k in order[1:]],
                          float(found[0][3].mean()) / (10 * letters), np.full(len(languages), np.inf))


class Identifier:
    """Applies models to texts; results of words are kept."""

    def __init__(self, models: LanguageModels, evidence: float = 10.0):
        self.models, self.evidence = models, evidence
        self.words = WordTable(lambda w: [row.tobytes() for row in models.nats(w)])

    def __call__(self, texts: list[str | None]) -> pd.DataFrame:
        languages = self.models.languages
        words = [split_words(t) for t in texts]
        self.words.learn(words)
        rows = np.zeros((len(texts), len(languages) + 1))
        for i, w in enumerate(words):
            found = np.frombuffer(b"".join(map(self.words.__getitem__, w)), np.float32)
            rows[i] = found.reshape(-1, len(languages) + 1).sum(0, dtype=float)
        size = rows[:, -1]
        known = size > 0
        if not languages or not known.any():
            return pd.DataFrame({"lang": strings([UNKNOWN] * len(texts)), "score": 0.0, "nats": np.nan, "accepted": False})
        nats = rows[:, :-1] / np.maximum(size, 1)[:, None]
        best = nats.argmin(1)
        least = nats[np.arange(len(texts)), best]
        score = 1 / np.exp((least[:, None] - nats) * self.evidence).sum(1)
        return pd.DataFrame({"lang": strings(np.where(known, np.array(languages, object)[best], UNKNOWN)),
                             "score": np.where(known, score, 0.0), "nats": np.where(known, least, np.nan),
                             "accepted": known & (least <= self.models.limits[best] + SHORT_TEXT / np.sqrt(np.maximum(size, 1)))})


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id",
          per_language: int = 500, false_rejections: float = 0.001, margin: float = 0.5) -> LanguageModels:
    """Fit one model per language on a bounded sample of labelled texts.

    About ``per_language`` documents of each language are used, chosen by a hash
    of their id; this bounds the models' size.  Rows without a language or text
    are left out.  A model's limit lies ``margin`` nats per character above what
    all but a share of ``false_rejections`` of the sample need.
    """
    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"),
                           F.xxhash64(id_column).alias("chosen_by")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return build(pd.DataFrame({"lang": [], "word": [], "n": []}))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(1e6 * min(1, per_language / n)))])
    sample = rows.where(F.pmod("chosen_by", F.lit(1_000_000)) < share[F.col("lang")]).where("text is not null").select("lang", "text")
    models = build(word_counts(sample))
    need = sample.select("lang", identify(F.col("text"), models).alias("found")).where("found.lang = lang")
    limits = need.groupBy("lang").agg(F.percentile_approx("found.nats", 1 - false_rejections, 10_000).alias("most")).collect()
    for r in limits:
        models.limits[models.languages.index(r["lang"])] = r["most"] + margin
    return models


def identify(text: Column, models: LanguageModels) -> Column:
    """``struct(lang, score, nats, accepted)`` of a text column.

    ``lang`` is ``und`` with score 0, and not accepted, where the text is null or
    has no letter.  ``score`` is the language's share among all, from 0 to 1;
    ``nats`` is the cross-entropy per character.
    """
    result = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("nats", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("lang string, score double, nats double, accepted boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = Identifier(models)

        def work(texts: list[str | None]) -> pa.Array:
            found = apply(texts)
            return struct_of(result, (found[field.name] for field in result))

        return by_slices(batches, result, work)

    return run(text)
