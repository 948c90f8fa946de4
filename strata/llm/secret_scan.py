"""Finding secrets in texts: fixed patterns, and strings that look random.

Passwords and keys that follow a known pattern are found by regular expressions.
Others are found by their letters: one Markov model describes random strings, a
second one ordinary identifiers and words, and a string is a secret if the first
explains it far better.  Everything is a DataFrame expression on the row itself,
so no row moves between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of secrets with a fixed form: pattern, the group whose length counts, and its least length.
FIXED = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = [*FIXED, RANDOM]
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
MASK = "[SECRET]"
SPAN = "struct<start:int,end:int,place:int,kind:string>"


@dataclass
class StringModels:
    """Log-likelihood ratio, random over ordinary, of each character after each other one (row by row)."""

    ratios: list[float]
    least: float


def pairs(token: Column) -> Column:
    """Every two neighbouring characters of a string."""
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substring(token, i, F.lit(2)))


def train(samples: DataFrame, least: float = 15.0) -> StringModels:
    """Fit both models to rows ``(token string, random boolean)``.

    ``least`` is the log-ratio that a whole string must reach to count as random.
    Nulls and strings under two characters are ignored.  Both models keep a part
    of each row for transitions they never saw: half of it for random strings,
    as any character may follow any other there, and little for ordinary ones.
    """
    counts = samples.where("random is not null and length(token) > 1").select(
        "random", F.explode(pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count()
    size = len(ALPHABET)
    tables = {label: [[0.1] * size for _ in ALPHABET] for label in (True, False)}
    for r in counts.collect():  # at most two rows for each pair of letters
        a, b = ALPHABET.find(r["pair"][0]), ALPHABET.find(r["pair"][1])
        if a >= 0 and b >= 0:
            tables[r["random"]][a][b] += r["count"]

    def chances(label: bool, unseen: float) -> list[float]:
        return [(1 - unseen) * n / sum(row) + unseen / size for row in tables[label] for n in row]

    return StringModels([math.log(x / y) for x, y in zip(chances(True, 0.5), chances(False, 0.05))], least)


def at_least(size: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= size


def samples(docs: DataFrame, text_column: str = "text", documents: int = 5000) -> DataFrame:
    """Labelled strings of about ``documents`` texts: what the fixed patterns find, and all other tokens.

    The texts are chosen by a hash, so the sample's size is bounded.
    """
    text = F.col(text_column)
    share = min(1.0, documents / max(1, docs.count()))
    chosen = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * share))
    secrets, rest = [], F.col("text")
    for pattern, group, least in FIXED.values():
        secrets.append(F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), at_least(least)))
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_-]{6,}"), F.lit(0))
    return chosen.select(F.explode(F.array(
        F.struct(F.concat(*secrets).alias("tokens"), F.lit(True).alias("random")),
        F.struct(ordinary.alias("tokens"), F.lit(False).alias("random")))).alias("part")).select(
        F.explode("part.tokens").alias("token"), "part.random")


def log_ratio(token: Column, models: StringModels) -> Column:
    """How much better the model of random strings explains a token than that of ordinary ones."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in models.ratios)), ",").cast("array<double>")

    def ratio(pair: Column) -> Column:
        row, column = (F.position(F.substring(pair, i, 1), F.lit(ALPHABET)) for i in (1, 2))
        return F.coalesce(F.get(table, (row - 1) * len(ALPHABET) + column - 1), F.lit(0.0))

    return F.aggregate(pairs(token), F.lit(0.0).cast("double"), lambda total, pair: total + ratio(pair))


def positions(text: Column, gaps: Column, kind: str, pattern: str, group: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches whose ``group`` is accepted.

    ``gaps`` is the text split by the pattern.  The lengths of gaps and matches
    add up to the positions, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.zip_with(gaps, F.zip_with(found, value, lambda f, v: F.struct(F.length(f).alias("size"), v.alias("value"))),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match["size"].alias("size"), match["value"].alias("value")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["size"].isNotNull() & accept(step["value"]),
                                                F.concat(done["spans"], F.array(span).cast(f"array<{SPAN}>")))
                        .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")).cast(f"struct<at:int,spans:array<{SPAN}>>")
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(gaps) > 1, F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, models: StringModels, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """Add column ``into``: an array of ``struct(start, end, place, kind)``, by start and then kind.

    Positions count code points from 0, the end is exclusive.  Spans of the fixed
    kinds are always kept and may overlap each other; ``random`` ones are added
    unless fixed ones cover them completely.  Null and empty texts have no spans.
    """
    names = {kind: f"{into} {kind} {len(docs.columns)}" for kind in KINDS}
    patterns = {kind: pattern for kind, (pattern, _, _) in FIXED.items()} | {RANDOM: TOKEN}
    text = F.coalesce(F.col(text_column), F.lit(""))
    cut = docs.withColumns({names[kind]: F.split(text, pattern, -1) for kind, pattern in patterns.items()})
    fixed = F.concat(*[positions(text, F.col(names[kind]), kind, pattern, group, at_least(least))
                       for kind, (pattern, group, least) in FIXED.items()])
    random = positions(text, F.col(names[RANDOM]), RANDOM, TOKEN, 0, lambda value: log_ratio(value, models) >= models.least)
    both = cut.withColumns({names["assign"]: F.array_sort(fixed), names[RANDOM]: random}).drop(names["access"], names["hex"])
    fixed, random = F.col(names["assign"]), F.col(names[RANDOM])

    def covered(r: Column) -> Column:
        """Whether the fixed spans, which are sorted, reach from its start to its end without a gap."""
        return F.aggregate(fixed, r["start"], lambda at, f: F.when(f["start"] <= at, F.greatest(at, f["end"])).otherwise(at)) >= r["end"]

    more = F.filter(random, lambda r: ~covered(r))
    return both.withColumn(into, F.array_sort(F.concat(fixed, more))).drop(names["assign"], names[RANDOM])


def masked(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with each secret replaced by ``mask``; overlapping ones are replaced together."""
    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["text"], before, F.lit(mask)))
                        .otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rebuilt = F.aggregate(secrets, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rebuilt).otherwise(text)
