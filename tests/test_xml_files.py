"""XML files, comments, CDATA sections, strict loading and stored changes; all records are made up."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from strata import author_names
from strata import bibliography as bib
from strata.plans import bibliography as jobs
from strata.session import settings
from strata.sources.xml_files import read_xml_chunks
from strata.sources.xml_records import parse_records, raw_author_texts

CHUNKS = "dump string, seq long, chunk binary"


def _article(key, title="T", extra=""):
    return f'<article mdate="2020-01-01" key="{key}"><author>J&ouml;rg É</author><title>{title}</title>{extra}</article>'


def _file(folder, name, records):
    with open(f"{folder}/{name}", "wb") as f:
        f.write(f'<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE dblp SYSTEM "dblp.dtd">\n<dblp>{"".join(records)}</dblp>\n'.encode("latin-1"))


@pytest.mark.parametrize("split", ["300", "4000", "10m"])
def test_records_do_not_depend_on_splits(spark, scratch, split):
    records = [_article(f"a{i}", "x" * (i * 37 % 900)) if i % 3 else f"<data key='d{i}'><title>é</title></data>\n" for i in range(60)]
    records.insert(30, _article("long", "y" * 9000))
    records.insert(31, '<www key="w/1"/>')
    _file(scratch, "1.xml", records)
    _file(scratch, "2.xml", records[:5])
    _file(scratch, "3.xml", [])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1"}):
        chunks = read_xml_chunks(spark, scratch).checkpoint()
    found = parse_records(chunks).withColumn("dump", F.substring("dump", -5, 5)).orderBy("dump", "seq", "pos").collect()
    keys = [r.split("key=")[1][1:].split(r.split("key=")[1][0])[0] for r in records]
    assert [r["pubkey"] for r in found if r["dump"] == "1.xml"] == keys
    assert [r["pubkey"] for r in found if r["dump"] == "2.xml"] == keys[:5]
    assert {len(r["title"]) for r in found if r["pubkey"] == "long"} == {9000}
    whole = open(f"{scratch}/1.xml", "rb").read()
    for r in chunks.where("dump like '%1.xml'").collect():  # a chunk's position is its first byte's
        assert whole[r["seq"]:r["seq"] + len(r["chunk"])] == r["chunk"]


def test_files_into_tables(spark, scratch):
    folder = f"{scratch}/in"
    os.mkdir(folder)
    _file(folder, "a.xml", [_article("k", "First", "<year>2000</year><journal>J</journal>"), "<article><title>No key</title></article>"])
    _file(folder, "b.xml", [_article("k", "Second").replace("J&ouml;rg", "Ann"), "<inproceedings key='p'><booktitle>B</booktitle></inproceedings>"])
    got = {tuple(r[:5]): r["authors"] for r in jobs.bibliography_from_files(spark, folder, f"{scratch}/out").collect()}
    assert got == {("article", "k", "First", "J", 2000): ["Ann É", "Jörg É"], ("inproceedings", "p", None, "B", None): []}
    assert [spark.read.parquet(f"{scratch}/out/{t}").count() for t in ("articles", "inproceedings", "authorship", "rejects")] == [1, 1, 2, 1]


def test_comments_and_cdata(spark):
    text = ('<!-- <article key="no"/> --><article key="a"><author>J<!-- <author>c</author> -->o</author>'
            '<title><![CDATA[a < b & c &amp; <i>d</i>]]> &amp; <i>e</i></title></article>')
    chunk = spark.createDataFrame([("d", 1, text.encode())], CHUNKS)
    row = parse_records(chunk).collect()
    assert [(r["pubkey"], r["title"], r["authors"]) for r in row] == [("a", "a < b & c &amp; <i>d</i> & e", ["Jo"])]
    assert [tuple(r) for r in bib.author_name_decode(raw_author_texts(chunk)).collect()] == [("J<!-- <author>c</author> -->o", "Jo", 1)]


def test_a_faulty_dump_adds_nothing(spark, scratch):
    good = [("good", 1, _article("g1", extra="<year> </year>")), ("good", 2, _article("g2", extra="<year>1999</year>"))]
    bad = [("bad", 3, _article("b1")), ("bad", 4, "<article><year>19?? </year><year>2O14</year><year>2000</year></article>"),
           ("bad", 5, "<www><year>x</year></www>")]
    chunks = spark.createDataFrame([(d, s, t.encode("latin-1")) for d, s, t in good + bad], CHUNKS)
    faults = jobs.load_bibliography_strict(spark, chunks, f"{scratch}/t")
    assert faults.columns == ["dump", "seq", "pos", "kind", "fault", "value"]
    assert {tuple(r) for r in faults.collect()} == {
        ("bad", 4, 0, "article", "missing_key", None), ("bad", 4, 0, "article", "bad_year", "2O14"), ("bad", 5, 0, "www", "bad_year", "x")}
    assert {r["pubkey"] for r in spark.read.parquet(f"{scratch}/t/articles").collect()} == {"g1", "g2"}
    assert spark.read.parquet(f"{scratch}/t/authorship").count() == 2
    assert jobs.load_bibliography_strict(spark, chunks.where("dump = 'good'"), f"{scratch}/t").count() == 0


def test_stored_changes(spark):
    stored = spark.createDataFrame([("same", None, "", 1), ("gone", "t", "v", 1), ("new", "t", "", None)], "pubkey string, title string, journal string, year int")
    current = spark.createDataFrame([("same", None, "", 1), ("new", "T", None, None), ("other", "t", "v", 1)], stored.schema)
    assert {tuple(r) for r in bib.stored_changes(stored, current, "articles", ["pubkey"]).collect()} == {
        ("articles", "gone", None, "withdrawn", None, None, None), ("articles", "new", None, "changed", True, True, False)}
    pairs = spark.createDataFrame([("a", "x"), ("a", "y")], "pubkey string, author string")
    assert [tuple(r)[:4] for r in bib.stored_changes(pairs, pairs.limit(1), "authorship", ["pubkey", "author"]).collect()] == [("authorship", "a", "y", "withdrawn")]


def test_merge_candidates(spark):
    rows = {"p1": ["José 0001", "Jose", "Ann"], "p2": ["JOSE", "Bob"], "p3": ["Jose 0002", "Bob"], "p4": ["José 0001", "Bob"],
            "p5": ["josé 0001", "Cid"], "p6": ["Jøse", "Bob"], "p7": ["한글", "Bob"], "p8": [unicodedata.normalize("NFD", "한글"), "Bob"]}
    pairs = spark.createDataFrame([(k, a) for k, names in rows.items() for a in names], "pubkey string, author string")
    works = {a: {k for k, names in rows.items() if a in names} for names in rows.values() for a in names}
    near = {a: {b for k in ks for b in rows[k]} - {a} for a, ks in works.items()}

    def bare(name):
        letters = name[:-5] if name[-4:].isdigit() else name
        return "".join(c for c in unicodedata.normalize("NFD", letters) if unicodedata.category(c) != "Mn").lower()

    expected = set()
    for a in works:
        for b in works:
            numbers = {n[-4:] for n in (a, b) if n[-4:].isdigit()}
            both = len(works[a] & works[b]), len((near[a] & near[b]) - {a, b})
            if a < b and bare(a) == bare(b) and len(numbers) < 2 and any(both):
                expected.add((a, b, *both))
    assert len(expected) > 3 and {tuple(r) for r in author_names.merge_candidates(pairs).collect()} == expected
