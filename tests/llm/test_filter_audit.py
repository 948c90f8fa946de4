"""The filter audit against plain Python; texts and labels are made up for the test."""

import itertools
import re

from strata.llm.filter_audit import audit_filters

MANY = " ".join(f"word{i}" for i in range(60))


def _fails(rows, i):
    doc, text, _ = rows[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def test_every_order_equals_filtering_one_by_one(spark):
    rows = [(1, MANY, "a"), (2, MANY, "b"), (3, MANY, "b"), (3, MANY, "b"), (4, "same " * 80, "a"), (5, None, "a"), (6, "", None),
            (7, MANY + " 5 % #", "a"), (8, "LOUD WORDS\u000bA B", "b"), (None, MANY, "a"), (9, MANY.upper(), "a"), (10, "é|" * 20_000, "b")]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (8, None, 1), (9, 1, None), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, mask string, cells int")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic = ({d for d, *flags in labels if flags[k] == 1} for k in (0, 1))
    fails = [_fails(rows, i) for i in range(len(rows))]
    expected, total = {}, {}
    for part in ("", "a", "b"):
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(mine)
            for step, f in enumerate(order, 1):
                failing = {i for i in mine if fails[i][f]}
                gone = failing & left
                expected[part, order, step] = (
                    len(left - gone), len(gone), len(failing - left), sum(sum(fails[i].values()) == 1 for i in failing),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone))
                total[part, f] = total.get((part, f), 0) + len(gone)
                left -= gone
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    assert found == {(p, o, s): (*v, total[p, o[s - 1]]) for (p, o, s), v in expected.items()}


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
