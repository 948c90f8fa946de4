"""Licence notices in texts: ordered signature rules behind a keyword filter.

One search finds the keywords that a text holds, and only the rules that need them
run.  A detection that lies within another of the same or a better rank is dropped,
so "GNU General Public License, version 3" is not a mention of the family as well.
All of it consists of built-in functions; a text never leaves its row.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.license_rules import Rule, license_rules

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OPENS, CLOSES = "\x01", "\x02"  # can't occur among the words
RANKS = 1, 2, 3
RULE_TABLE = "map<string, array<struct<at: int, label: string, rank: int, pattern: string, firm: boolean>>>"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, each between blanks; null has none."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " ")), F.lit(" "))


def word_count(text: Column) -> Column:
    """How many words :func:`plain_words` has."""
    return once(plain_words(text), lambda words: F.when(
        F.length(words) > 2, F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).otherwise(0).cast("long"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often and deep in lambdas it is used."""
    return F.transform(F.array(value), use)[0]


def running_max(values: Column) -> Column:
    """Each element's maximum with all before it, in steps that double their reach."""
    reach = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(reach, values, lambda so_far, k: F.transform(
        so_far, lambda x, i: F.greatest(x, F.get(so_far, i - F.call_function("shiftleft", F.lit(1), k)))))


def _places(words: Column, rule: Column) -> Column:
    """Every match of one rule: its first word, and the word behind its last."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f" {OPENS}$1{CLOSES}")), " ")

    def where(marked: Column, found: Callable[[Column], Column]) -> Column:
        return F.filter(F.transform(marked, lambda w, i: F.when(found(w), i)), lambda i: i.isNotNull())

    both = once(marked, lambda m: F.arrays_zip(where(m, lambda w: F.startswith(w, F.lit(OPENS))).alias("first"),
                                               where(m, lambda w: F.endswith(w, F.lit(CLOSES))).alias("last")))
    return F.transform(both, lambda place: F.struct(
        (place["first"] - 1).alias("start"), (-place["last"]).alias("back"), rule["rank"].alias("rank"), rule["at"].alias("at"),
        rule["label"].alias("label"), rule["firm"].alias("firm")))


def find_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text", into: str = "licenses") -> DataFrame:
    """Add column ``into``: the licence notices of every whole text, by their first word.

    Each has ``start`` and ``end``, counted in words (end exclusive), ``label``,
    ``rank`` (1 certain, 2 a family, 3 a hint) and ``firm``, true for phrases that
    stay even within a better detection.  Of equal detections the earlier rule's
    stays.  Null and empty texts have none; repeated rows stay.
    """
    rules = license_rules() if rules is None else rules
    places = [{"at": at, "label": rule.label, "rank": rule.rank, "pattern": f" ({rule.pattern})(?= )", "firm": rule.firm}
              for at, rule in enumerate(rules)]
    # Of keywords that start at the same word only the longest is found, so it also stands for those that it begins with.
    keywords = sorted({rule.keyword for rule in rules}, reverse=True)
    table = {k: [place for place, rule in zip(places, rules) if f"{k} ".startswith(f"{rule.keyword} ")] for k in keywords}
    by_keyword = F.from_json(F.lit(json.dumps(table)), RULE_TABLE)  # one constant, which Spark reads while it plans
    by_letter = (f"{letter}(?:{'|'.join(k[1:] for k in same)})" for letter, same in groupby(keywords, lambda k: k[0]))
    gate = F.lit(f" (?=({'|'.join(by_letter)}) )")

    def detections(words: Column) -> Column:
        hits = F.array_distinct(F.regexp_extract_all(words, gate, F.lit(1)))
        gated = F.array_distinct(F.flatten(F.transform(hits, lambda k: by_keyword[k])))
        matching = F.filter(gated, lambda rule: F.regexp_like(words, rule["pattern"]))
        return F.array_sort(F.flatten(F.transform(matching, lambda rule: _places(words, rule))))

    def uncovered(found: Column) -> Column:
        # Of detections with one start the longest stands first, so what covers a detection stands before it.
        furthest = F.array(*[running_max(F.transform(found, lambda d: F.when(d["rank"] <= rank, -d["back"]).otherwise(-1))) for rank in RANKS])
        return once(furthest, lambda covers: F.filter(
            found, lambda d, i: d["firm"] | (i == 0) | (F.get(F.get(covers, d["rank"] - 1), i - 1) < -d["back"])))

    kept = once(plain_words(F.col(text_column)), lambda words: once(detections(words), uncovered))
    return docs.withColumn(into, F.transform(kept, lambda d: F.struct(
        d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["rank"].alias("rank"), d["firm"].alias("firm"))))


def certainty(licenses: Column) -> Column:
    """From 0 to 1: how sure it is that a text has a licence notice, from the ranks of its distinct labels."""
    def doubt(rank: int, rest: float) -> Column:
        labels = F.array_distinct(F.transform(F.filter(licenses, lambda d: d["rank"] == rank), lambda d: d["label"]))
        return F.pow(F.lit(rest), F.size(labels))

    return 1 - doubt(1, 0.05) * doubt(2, 0.3) * doubt(3, 0.8)
