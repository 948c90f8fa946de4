"""Licence notices against plain Python; the texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from strata.llm.license_rules import license_rules
from strata.llm.license_scan import BETWEEN_WORDS, certainty, find_licenses, running_max, word_count

PIECES = ["Licensed under the MIT License.", "Apache License, Version 2.0", "apache license version 2", "CC BY-NC 4.0", "CC-BY-NC-SA",
          "under the GNU Lesser General Public License v2.1 or later", "GPL", "the gnu general public license, version 3",
          "Creative Commons Attribution-ShareAlike 3.0", "all rights reserved", "mit", "license", "é", "word", "\n", "3", "ſee LICENSE"]


def _by_hand(text, rules):
    """Every rule on every text; a detection goes if one of the same or a better rank covers it."""
    words = re.sub(BETWEEN_WORDS, " ", (text or "").lower()).split(" ")
    line = f" {' '.join(w for w in words if w)} "
    found = []
    for at, rule in enumerate(rules):
        for m in re.finditer(f" ({rule.pattern})(?= )", line):
            start = line[:m.start()].count(" ")
            found.append((start, -(start + m[1].count(" ") + 1), rule.rank, at, rule.label, rule.firm))
    found.sort()
    kept = [d for i, d in enumerate(found) if d[5] or not any(e[2] <= d[2] and e[1] <= d[1] for e in found[:i])]
    return [(start, -back, label, rank, firm) for start, back, rank, _, label, firm in kept], line.count(" ") - 1 if line.strip() else 0


def test_notices_equal_all_rules_on_all_texts(spark):
    draw, rules = random.Random(2), license_rules()
    texts = [None, "", " ", "...", "MIT", "x " * 5000 + "GPL v2 " * 3000]
    texts += [" ".join(draw.choices(PIECES, k=draw.choice([1, 4, 12]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i int, text string, words string")
    got = find_licenses(docs, rules).select("i", "licenses", word_count(F.col("text")).alias("n"), certainty(F.col("licenses")).alias("score"))
    for r in got.collect():
        if r["i"] == 5:
            assert len(r["licenses"]) == 3000 and {x["label"] for x in r["licenses"]} == {"gpl-2"}
        else:
            assert ([tuple(x) for x in r["licenses"]], r["n"]) == _by_hand(texts[r["i"]], rules)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["licenses"])


def test_rules_find_their_own_keywords():
    """Without its optional parts, a pattern still holds the keyword that lets it run."""
    rules = license_rules()
    assert len(rules) > 200
    for rule in rules:
        least = re.sub(r"\(\?:[^()]*(?:\([^()]*\)\??[^()]*)*\)\?", "", rule.pattern)
        assert rule.keyword in least.replace("[cs]", "s") or rule.keyword in least.replace("[cs]", "c"), rule


def test_running_maximum(spark):
    values = [[3, 1, 4, 1, 5, 9, 2, 6], [7], [], list(range(100, 0, -1))]
    rows = spark.createDataFrame([(v,) for v in values], "v array<int>").select(running_max(F.col("v"))).collect()
    assert [r[0] for r in rows] == [[max(v[:i + 1]) for i in range(len(v))] for v in values]


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).count() == 0
