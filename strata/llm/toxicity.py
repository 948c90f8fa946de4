"""Toxicity scores that see through spelling tricks.

Writers hide words from filters: ``1d10t``, ``looooser``, ``s c u m``.  Such a
spelling is a noisy version of an ordinary one, so each suspicious token becomes
a lattice of what its characters may stand for, and the likeliest path under a
character language model of the corpus is taken (Viterbi).  The restored words
are then scored by stems that mark toxic documents in labelled data.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WordTable, by_slices, split_words, struct_of, text_slices

# What a character may stand for when it is used in place of a letter.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "€": "e"}
SEPARATORS = ".-_~'·"
PUNCTUATION = ".,;:!?%&#*\"'()[]{}<>…“”„«»¿¡"
EDGE = " "
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){3,}(?!\S)")
REPEATED = re.compile(r"(.)\1\1")
ORNAMENT = re.compile(r"([^\w\s])\1\1+$")
LAST_LETTER = "\u024f"  # the language model covers Latin letters; others count as one
OTHER = "\uffff"
KEEP_SYMBOL, READ_AS_LETTER, DROP_SEPARATOR, SHORTEN, JOIN_LETTERS = -12.0, -0.5, -0.3, -1.0, -0.7
TOXIC = 0.3  # score from which a text counts as toxic
RARE = -7.0  # log-probability below which a third equal letter looks like a stretched word


def plain(word: str) -> str:
    """The letters of a word in lower case."""
    if word.isascii() and word.isalpha():
        return word.lower()
    return "".join(c if c <= LAST_LETTER else OTHER for c in word.lower() if c.isalpha())


class Characters:
    """Interpolated trigram model of the letters of words."""

    def __init__(self, counts: dict[str, float]):
        self.three, self.two, self.one = counts, Counter(), Counter()
        self.after_two, self.after_one = Counter(), Counter()
        for gram, n in counts.items():
            self.two[gram[1:]] += n
            self.one[gram[2]] += n
            self.after_two[gram[:2]] += n
            self.after_one[gram[1]] += n
        self.total = sum(self.one.values()) + 1
        self.known: dict[str, float] = {}

    def __call__(self, gram: str) -> float:
        """Log-probability of the third character after the first two."""
        found = self.known.get(gram)
        if found is None:
            p = (self.one[gram[2]] + 0.01) / self.total
            p = (self.two[gram[1:]] + 5 * p) / (self.after_one[gram[1]] + 5)
            p = (self.three.get(gram, 0) + 5 * p) / (self.after_two[gram[:2]] + 5)
            found = self.known[gram] = math.log(p)
        return found


def lattice(token: str, spaced: bool) -> list[list[tuple[str, float]]]:
    """For each run of equal characters: what it may stand for, with log-weights."""
    steps = []
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        c, n = run[1].lower(), len(run[0])
        if spaced and c in " \t":
            steps.append([("", JOIN_LETTERS), (EDGE, 0.0)])
        elif c.isalpha():
            c = c[0]
            steps.append([(c * min(n, 3), 0.0)] + [(c * k, SHORTEN) for k in (1, 2) if k < n])
        elif c in SEPARATORS:
            steps.append([("", DROP_SEPARATOR)])
        else:
            choices = [(c * n, KEEP_SYMBOL * n)]
            for letter in LOOKALIKES.get(c, ""):
                choices += [(letter * k, READ_AS_LETTER * k + SHORTEN * (k < n)) for k in {1, 2, min(n, 3)} if k <= n]
            steps.append(choices)
    return steps


def restore(token: str, model: Characters, spaced: bool = False) -> str:
    """The likeliest ordinary spelling of a token, or of letters with blanks between them."""
    best: dict[str, tuple[float, tuple]] = {EDGE + EDGE: (0.0, ())}
    for choices in [*lattice(token, spaced), [(EDGE, 0.0)]]:
        after: dict[str, tuple[float, tuple]] = {}
        for state, (score, path) in best.items():
            for text, weight in choices:
                now, total = state, score + weight
                for c in text:
                    if c.isalpha() or c == EDGE:
                        total += model(now + (c if c <= LAST_LETTER else OTHER))
                        now = EDGE + EDGE if c == EDGE else now[1] + (c if c <= LAST_LETTER else OTHER)
                if now not in after or total > after[now][0]:
                    after[now] = (total, (path, text))
        best = after
    _, path = max(best.values(), key=lambda x: x[0])
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts)).strip()


@dataclass
class ToxicityModel:
    """The language model's counts, the evidence by stem, and the weights that turn a text's evidence into a score."""

    letters: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0, 0.0]))


class Restorer:
    """Restored words by written word."""

    def __init__(self, letters: dict[str, float]):
        self.model = Characters(letters)

    def word(self, written: str) -> str:
        core = ORNAMENT.sub("", written).strip(PUNCTUATION)
        return restore(core, self.model) if core and self.suspicious(core) else core

    def suspicious(self, word: str) -> bool:
        """Letters mixed with other signs, or a letter unusually often in a row."""
        if not word.isalpha():
            return any(map(str.isalpha, word))
        repeated = REPEATED.search(word)
        return repeated is not None and self.model(plain(repeated[0])) < RARE

    def text(self, text: str | None) -> str:
        """A text with spaced-out letters joined again."""
        return SPACED.sub(lambda m: restore(m[0], self.model, spaced=True), text) if text else ""


def stems(word: str) -> list[str]:
    """A word and its beginnings; ``$`` marks a whole word."""
    word = plain(word)
    return [word[:k] for k in range(4, min(len(word), 8) + 1)] + [word + "$"] if len(word) > 2 else []


def letter_counts(words: Counter) -> pd.DataFrame:
    """Letter trigrams, as codes of 21 bits a letter, of counted words; two edges stand before a word and one behind."""
    kept, times = [], []
    for word, n in words.items():
        word = word.strip(PUNCTUATION)
        if word.isalpha():
            kept.append(f"{EDGE}{EDGE}{plain(word)}{EDGE}")
            times.append(n)
    codes = np.frombuffer("".join(kept).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, kept), np.int64, len(kept))
    weights = np.repeat(np.array(times, float), sizes)
    first = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    first[ends - 1] = first[ends - 2] = False
    at = np.flatnonzero(first)
    grams, place = np.unique(codes[at] << 42 | codes[at + 1] << 21 | codes[at + 2], return_inverse=True)
    return pd.DataFrame({"gram": grams, "n": np.bincount(place, weights[at], len(grams))})


def count_letters(docs: DataFrame) -> dict[str, float]:
    """Letter trigrams of all texts in column ``text``; their number is bounded by the Latin letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size = Counter(), 0
        for _, texts in text_slices(batches, "text"):
            for text in texts:
                words.update(split_words(text))
                size += len(text or "")
            if size >= 1_000_000:
                yield pa.RecordBatch.from_pandas(letter_counts(words), preserve_index=False)
                words, size = Counter(), 0
        if words:
            yield pa.RecordBatch.from_pandas(letter_counts(words), preserve_index=False)

    counted = docs.select("text").mapInArrow(run, "gram long, n double").groupBy("gram").agg(F.sum("n").alias("n"))
    return {"".join(chr(r["gram"] >> k & 0x1FFFFF) for k in (42, 21, 0)): r["n"] for r in counted.collect()}


def stem_counts(batches: Iterator[pa.RecordBatch], letters: dict[str, float], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each stem; the empty stem counts all texts.

    Counts are handed on in parts, whenever there are more than ``most`` of them, so a stem may come several times.
    """
    restorer = Restorer(letters)
    table = WordTable(lambda words: [EDGE.join(stems(restorer.word(w))) for w in words])

    def part() -> pa.RecordBatch:
        found = list(counts[0] | counts[1])
        return pa.RecordBatch.from_pydict({"stem": pa.array(found, pa.string()), "toxic": pa.array([counts[1][s] for s in found], pa.int64()),
                                           "clean": pa.array([counts[0][s] for s in found], pa.int64())})

    counts = Counter(), Counter()
    for rows, texts in text_slices(batches, "text"):
        for text, toxic in zip(texts, rows.column("toxic").to_pylist()):
            words = list(set(split_words(restorer.text(text))))
            table.learn([words])
            counts[toxic].update({"", *EDGE.join(map(table.__getitem__, words)).split(EDGE)})
            if len(counts[0]) + len(counts[1]) > most:
                yield part()
                counts = Counter(), Counter()
    if counts[0] or counts[1]:
        yield part()


def features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score depends on: the evidence, its density, and the length of the text."""
    return np.stack([np.ones(len(words)), np.log1p(evidence), np.log1p(100 * evidence / (words + 20)), np.log1p(words)], 1)


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id",
          label_column: str = "toxic", labelled_rows: int = 10_000, least_share: float = 0.6) -> ToxicityModel:
    """Learn the spelling model from all texts, and toxic stems from labelled ones.

    ``labels`` holds ids and labels (1 or 0; null is ignored, and of repeated ids
    the highest counts).  At most about ``labelled_rows`` of them are used, chosen
    by a hash of the id, so the join with them is a broadcast of bounded size.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    letters = count_letters(texts)
    known = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col(label_column).cast("int")).alias("toxic"))
    share = min(1.0, labelled_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * share))
    spelled = texts.sparkSession.sparkContext.broadcast(letters)

    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic")
    found = sample.mapInArrow(
        lambda batches: stem_counts(batches, spelled.value), "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = found.where((F.col("stem") == "") | (F.col("toxic") >= 3) & (F.col("toxic") > 2 * F.col("clean"))).collect()
    toxic, clean = next(((r["toxic"], r["clean"]) for r in rows if r["stem"] == ""), (0, 0))
    if not toxic:
        return ToxicityModel(letters)
    base = min(toxic / (toxic + clean), 0.99)
    marks = {}
    for r in rows:
        n, m = r["toxic"], r["clean"]
        part = (n + base) / (n + m + 1)
        gain = n * math.log(part / base) + m * math.log((1 - part) / (1 - base))
        if r["stem"] and part >= least_share and gain >= 9:  # less may be chance among so many stems
            marks[r["stem"]] = math.log(part / (1 - part) / base * (1 - base))
    model = ToxicityModel(letters, marks)
    rows = sample.select("toxic", evidence(F.col("text"), model).alias("found")).select("toxic", "found.*").toPandas()
    model.weights = fit_weights(features(rows.evidence.to_numpy(), rows.words.to_numpy()), rows.toxic.to_numpy())
    return model


def evidence(text: Column, model: ToxicityModel) -> Column:
    """``struct(evidence double, words double)``: the summed weight of a text's marked words, and its number of words."""
    shared = _broadcast(model)

    result = pa.struct([("evidence", pa.float64()), ("words", pa.float64())])

    @F.arrow_udf("evidence double, words double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        restorer, marks = Restorer(model.letters), model.stems

        def weigh(words: list[str]) -> list[bytes]:
            found = [max((marks.get(s, 0.0) for w in restorer.word(word).split(EDGE) for s in stems(w)), default=0.0)
                     for word in words]
            return [w.tobytes() for w in np.array(found)]

        table = WordTable(weigh)

        def work(texts: list[str | None]) -> pa.Array:
            words = [split_words(restorer.text(t)) for t in texts]
            table.learn(words)
            sums = [np.frombuffer(b"".join(map(table.__getitem__, w))).sum() for w in words]
            return struct_of(result, (sums, [float(len(w)) for w in words]))

        return by_slices(batches, result, work)

    return run(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text from 0 to 1: the chance that people would label it toxic.

    Null and empty texts have no evidence and are scored like any other text without it.
    """
    found = evidence(text, model)

    def score(row: Column) -> Column:
        one, amount, density, length = (float(w) for w in model.weights)
        linear = (F.lit(one) + F.log1p(row["evidence"]) * amount
                  + F.log1p(row["evidence"] * 100 / (row["words"] + 20)) * density + F.log1p(row["words"]) * length)
        return 1 / (1 + F.exp(-linear))

    return F.transform(F.array(found), score)[0]


def restored_text(text: Column, model: ToxicityModel) -> Column:
    """The text with suspicious words in their likeliest ordinary spelling; line ends become blanks."""
    shared = _broadcast(model)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(shared.value.letters)
        for batch in batches:
            yield pd.Series([None if t is None else " ".join(restorer.word(w) for w in split_words(restorer.text(t)))
                             for t in batch], dtype=object)

    return run(text)


def _broadcast(model: ToxicityModel):
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().sparkContext.broadcast(model)
