import os
import re
import xml.etree.ElementTree as ET
from html.entities import name2codepoint

import duckdb
import pytest
from pyspark.sql import functions as F

from strata import bibliography as bib
from strata.plans import bibliography as jobs
from strata.sources.xml_records import parse_records

XML_NAMES = {"amp", "lt", "gt", "quot", "apos"}


def _numeric(m):
    name = m.group(1)
    if name in XML_NAMES or name not in name2codepoint:
        return m.group(0)
    return f"&#{name2codepoint[name]};"


def _text(el):
    return None if el is None else "".join(el.itertext()).strip(" \t\r\n\x0b\x0c")


def brute_records(folder):
    """Reference parse with Python's XML parser, one chunk at a time."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT seq, chunk FROM read_parquet('{folder}/pub_xml.parquet')").fetchall()
    out = []
    for seq, chunk in rows:
        text = bytes(chunk).decode("latin-1")
        text = re.sub(r"<\?xml[^>]*\?>|<!DOCTYPE[^>]*>|</?dblp>", "", text)
        text = re.sub(r"&([A-Za-z][A-Za-z0-9]*);", _numeric, text)
        root = ET.fromstring(f"<r>{text}</r>")
        for pos, rec in enumerate(root):
            def last(name):
                found = rec.findall(name)
                return _text(found[-1]) if found else None
            year = last("year")
            who = "editor" if rec.tag == "proceedings" else "author"
            out.append((seq, pos, rec.tag, rec.get("key"), last("title"), last("journal"),
                        last("booktitle"), int(year) if year and year.isdigit() else None,
                        tuple(_text(a) for a in rec.findall(who))))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_matches_xml_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = sorted(brute_records(folder))
    got = sorted((r.seq, r.pos, r.kind, r.pubkey, r.title, r.journal, r.booktitle, r.year,
                  tuple(r.authors)) for r in jobs.xml_record_scan(spark, folder).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = brute_records(folder)
    kept = [r for r in recs if r[2] in ("article", "inproceedings") and r[3] and r[3].strip()]
    first = {}
    for r in sorted(kept, key=lambda r: (r[0], r[1])):
        first.setdefault((r[2], r[3]), r)
    arts = {k[1]: (v[4], v[5], v[7]) for k, v in first.items() if k[0] == "article"}
    procs = {k[1]: (v[4], v[6], v[7]) for k, v in first.items() if k[0] == "inproceedings"}
    pairs = {(r[3], a) for r in kept for a in r[8] if a}
    got_arts = {r.pubkey: (r.title, r.journal, r.year) for r in jobs.articles(spark, folder).collect()}
    got_procs = {r.pubkey: (r.title, r.booktitle, r.year) for r in jobs.inproceedings(spark, folder).collect()}
    got_pairs = {(r.pubkey, r.author) for r in jobs.authorship(spark, folder).collect()}
    assert got_arts == arts
    assert got_procs == procs
    assert got_pairs == pairs
    rejects = {(r[0], r[1]) for r in recs if r[2] in ("article", "inproceedings") and not (r[3] or "").strip()}
    got_rej = {(r.seq, r.pos) for r in bib.rejects(jobs.xml_record_scan(spark, folder)).collect()}
    assert got_rej == rejects
    counts = {}
    for r in recs:
        c = counts.setdefault(r[2], [0, 0, 0])
        c[0] += 1
        c[1] += r[3] is not None
        c[2] += len(r[8])
    got_counts = {r.kind: [r.records, r.with_key, r.author_names]
                  for r in jobs.record_kind_counts(spark, folder).collect()}
    assert got_counts == counts


def test_reports_match_brute_force(spark, small):
    pairs = {(r.pubkey, r.author) for r in jobs.authorship(spark, small).collect()}
    per_author = {}
    for k, a in pairs:
        per_author.setdefault(a, set()).add(k)
    got = {r.author: r.publications for r in jobs.author_publication_counts(spark, small).collect()}
    assert got == {a: len(ks) for a, ks in per_author.items()}
    top = [(r.place, r.author, r.publications) for r in jobs.top_authors(spark, small).collect()]
    ranked = sorted(per_author.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    assert top == [(i + 1, a, len(ks)) for i, (a, ks) in enumerate(ranked)]
    by_key = {}
    for k, a in pairs:
        by_key.setdefault(k, set()).add(a)
    shared = {}
    for authors in by_key.values():
        for x in authors:
            for y in authors:
                if x < y:
                    shared[(x, y)] = shared.get((x, y), 0) + 1
    got_pairs = {(r.author_a, r.author_b): r.shared for r in jobs.coauthor_pairs(spark, small).collect()}
    assert got_pairs == shared
    ranks = {r.author: r.rank for r in jobs.coauthor_pagerank(spark, small).collect()}
    assert set(ranks) == set(per_author)
    assert abs(sum(ranks.values()) - 100) < 1e-9


def test_author_name_decode_law(spark, small):
    rows = jobs.author_name_decode(spark, small).collect()
    assert all(r.occurrences >= 1 for r in rows)
    by_name = {}
    for r in rows:
        by_name.setdefault(r.name, []).append(r.raw)
    # Spellings that differ only in how a letter is written meet on one name.
    assert any(len(v) > 1 for v in by_name.values())
    for r in rows:
        if "&" not in r.raw and "<" not in r.raw:
            assert r.name == r.raw.strip(" \t\r\n")


def test_parse_odd_fragments(spark):
    # Made-up records covering the awkward cases of real dumps.
    chunks = [
        '<?xml version="1.0" encoding="ISO-8859-1"?>\n<!DOCTYPE dblp SYSTEM "dblp.dtd">\n<dblp>',
        '<article key="a/1" mdate="x"><author>J&ouml;rg &#263;  0001</author>'
        '<title> On <i>k</i>-means &amp; &lt;more&gt; &unknownref; </title><year> 19?? </year>'
        '<title>Second</title></article><inproceedings key="a/1"><journal>J</journal>'
        '<year>2001</year><author></author></inproceedings>',
        '<article mdate="y"><title>No key</title><year>2O14</year></article>',
        "<proceedings key='p/1'><editor>Ed &#x107;</editor><author>Au</author></proceedings>",
        "</dblp>",
    ]
    df = spark.createDataFrame([(i, c.encode("latin-1")) for i, c in enumerate(chunks)],
                               "seq BIGINT, chunk BINARY")
    got = {(r.seq, r.pos): r for r in parse_records(df).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0), (3, 0)}
    a = got[(1, 0)]
    assert a.pubkey == "a/1" and a.title == "Second" and a.year is None
    assert a.authors == ["Jörg ć  0001"]
    b = got[(1, 1)]
    assert b.kind == "inproceedings" and b.booktitle is None and b.journal == "J" and b.authors == [""]
    assert got[(2, 0)].pubkey is None and got[(2, 0)].year is None
    assert got[(3, 0)].authors == ["Ed ć"] and got[(3, 0)].pubkey == "p/1"
    one = spark.createDataFrame([(0, b"<article key='k'><title> x &amp;lt; <b>y</b> &bogus; </title></article>")],
                                "seq BIGINT, chunk BINARY")
    assert parse_records(one).first().title == "x &lt; y &bogus;"


def test_load_is_repeatable_and_resumable(spark, small, scratch):
    chunks = jobs._chunks(spark, small)
    for name, stored in [("articles", "stored_articles"), ("inproceedings", "stored_inproceedings"),
                         ("authorship", "stored_authorship")]:
        for target in ("a", "b"):
            spark.read.parquet(os.path.join(small, f"{stored}.parquet")).write.parquet(
                f"{scratch}/{target}/{name}")
    first = {r.table_name: r for r in jobs.load_bibliography(spark, chunks, f"{scratch}/a").collect()}
    expect = {
        "articles": jobs.articles_to_insert(spark, small).count(),
        "inproceedings": jobs.inproceedings_to_insert(spark, small).count(),
        "authorship": jobs.authorship_to_insert(spark, small).count(),
    }
    for name, n in expect.items():
        assert first[name].rows_added == n
        assert first[name].rows_after == first[name].rows_before + n
    again = {r.table_name: r.rows_added for r in jobs.load_bibliography(spark, chunks, f"{scratch}/a").collect()}
    assert again == {"articles": 0, "inproceedings": 0, "authorship": 0}
    # A stop after part of the articles were appended: the rerun completes the rest.
    part = jobs.articles_to_insert(spark, small).limit(5)
    part.write.mode("append").parquet(f"{scratch}/b/articles")
    jobs.load_bibliography(spark, chunks, f"{scratch}/b")
    for name, keys in jobs.STORED_KEYS.items():
        a = spark.read.parquet(f"{scratch}/a/{name}")
        b = spark.read.parquet(f"{scratch}/b/{name}")
        assert a.count() == b.count() == a.select(*keys).distinct().count()
        assert a.exceptAll(b).count() == 0
    assert spark.read.parquet(f"{scratch}/a/rejects").count() == \
        jobs.bibliography_rejects(spark, small, f"{scratch}/r").count()


def test_duplicates_and_years(spark, odd):
    records = jobs.xml_record_scan(spark, odd)
    dups = jobs.duplicate_pubkeys(spark, odd).collect()
    multi = (bib.kept_records(records).groupBy("kind", "pubkey").count().where("count >= 2").count())
    assert len(dups) == multi
    kept = {}
    for x in bib.kept_records(records).collect():
        kept.setdefault((x.kind, x.pubkey), []).append(x)
    for r in dups:
        recs = kept[(r.kind, r.pubkey)]
        assert r.records == len(recs)
        assert r.first_seq == min(x.seq for x in recs)
        assert r.titles_differ == (len({x.title for x in recs}) > 1)
        assert r.authors_differ == (len({frozenset(x.authors) for x in recs}) > 1)
    years = {(r.author): (r.first_year, r.last_year, r.active_years)
             for r in jobs.author_active_years(spark, odd).collect()}
    assert all((v[0] is None) == (v[2] == 0) for v in years.values())
    approx = {r.kind: r.authors for r in jobs.approx_distinct_authors(spark, odd).collect()}
    pubs = bib.publications(records)
    exact = {r.kind: r.n for r in bib.authorship(records).join(pubs, "pubkey")
             .groupBy("kind").agg(F.countDistinct("author").alias("n")).collect()}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_load_into_a_new_target_creates_the_tables(spark, small, scratch):
    chunks = jobs._chunks(spark, small)
    result = {r.table_name: r for r in jobs.load_bibliography(spark, chunks, f"{scratch}/new").collect()}
    assert result["articles"].rows_before == 0
    assert result["articles"].rows_after == jobs.articles(spark, small).count()
    assert result["authorship"].rows_after == jobs.authorship(spark, small).count()
    stored = spark.read.parquet(f"{scratch}/new/inproceedings")
    assert stored.columns == ["pubkey", "title", "booktitle", "year"]
    assert stored.exceptAll(jobs.inproceedings(spark, small)).count() == 0


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_pub = {}
    for pub, author in pairs:
        by_pub.setdefault(pub, []).append(author)
        find(author)
    for authors in by_pub.values():
        for other in authors[1:]:
            a, b = find(authors[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_coauthor_components_equal_union_find(spark):
    # Made-up authorship pairs: a long chain, a star, a loner and a repeated pair.
    chain = [(f"p{i}", f"c{i:02d}") for i in range(12)] + [(f"p{i}", f"c{i + 1:02d}") for i in range(12)]
    star = [("s", "hub"), ("s", "x"), ("s", "y"), ("t", "y"), ("t", "z")]
    rows = chain + star + [("solo", "alone"), ("s", "x")]
    got = {r.author: (r.component, r.authors) for r in
           bib.coauthor_components(spark.createDataFrame(rows, "pubkey STRING, author STRING")).collect()}
    assert got == _components_by_union_find(rows)
    assert got["c12"] == ("c00", 13)


def test_coauthor_components_on_tables(spark, small):
    pairs = jobs.authorship(spark, small)
    got = {r.author: (r.component, r.authors) for r in jobs.coauthor_components(spark, small).collect()}
    assert got == _components_by_union_find([tuple(r) for r in pairs.select("pubkey", "author").collect()])
