import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from strata import bibliography as bib
from strata import graph, ratings
from strata.sources.link_lines import link_rejects, parse_link_lines
from strata.sources.xml_records import parse_records
from strata.streaming import bibliography as sbib
from strata.streaming import links as slinks
from strata.streaming import ratings as sratings
from strata.streaming.runner import stream_table

LINES = ["1: 2 3", "2:3", "x: 1", "4: 1 1 x12", "", "5:", "3: 3", "1: 2", "7\t4  4 ", "2: 3"]

DOC_SCHEMA = "rating_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, summary STRING"


def _feed(spark, rows, schema, source, cuts, update, out):
    """Append ``rows`` to ``source`` in slices ending at ``cuts``, running the job after each."""
    start = 0
    for end in list(cuts) + [len(rows)]:
        if end > start:
            spark.createDataFrame(rows[start:end], schema).write.mode("append").parquet(source)
            update(stream_table(spark, source, schema), out)
        start = end


def _rows(df, keys):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r)
                   for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _lose_last_commit(out, name):
    """Remove the newest commit record, as if the run stopped right after writing its output."""
    commits = sorted(glob.glob(f"{out}/_checkpoints/{name}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("cuts", [[], [3, 6], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_in_degrees_equal_batch_for_any_slicing(spark, scratch, cuts):
    rows = [(i + 1, line) for i, line in enumerate(LINES)]
    schema = "line_no BIGINT, line STRING"
    _feed(spark, rows, schema, f"{scratch}/src", cuts, slinks.update_in_degrees, f"{scratch}/out")
    lines = spark.createDataFrame(rows, schema)
    pages = spark.createDataFrame([(i, "t") for i in range(1, 6)], "id BIGINT, title STRING")
    expected = graph.in_degrees(pages, parse_link_lines(lines)).select("dst", "links")
    assert _rows(slinks.current_in_degrees(spark, f"{scratch}/out"), ["dst"]) == _rows(expected, ["dst"])
    assert (_rows(slinks.current_link_rejects(spark, f"{scratch}/out"), [])
            == _rows(link_rejects(lines), []))


def test_in_degrees_survive_replay_of_a_batch(spark, scratch):
    rows = [(i + 1, line) for i, line in enumerate(LINES)]
    schema = "line_no BIGINT, line STRING"
    out = f"{scratch}/out"
    _feed(spark, rows, schema, f"{scratch}/src", [4], slinks.update_in_degrees, out)
    before = _rows(slinks.current_in_degrees(spark, out), ["dst"])
    _lose_last_commit(out, "in_degrees")
    slinks.update_in_degrees(stream_table(spark, f"{scratch}/src", schema), out)
    assert _rows(slinks.current_in_degrees(spark, out), ["dst"]) == before
    assert dict(before)[3] == 4


def _docs():
    ts = "2020-03-{:02d} {:02d}:00:00"
    base = [
        (10, 1, 4.0, ts.format(20, 10), None),
        (11, 1, 1.99, ts.format(20, 23), "great"),
        (12, 2, None, ts.format(21, 0), "ok"),
        (13, 2, float("nan"), ts.format(21, 5), None),
        (14, 1, 2.0, ts.format(1, 9), None),      # 19 days before the latest seen
        (15, 3, 3.99, ts.format(22, 1), None),
        (16, 1, 5.0, ts.format(22, 2), "bad"),
    ]
    copies = [base[0], base[2], base[4]]          # re-imported copies, arriving later
    return base + [(17, 3, 0.0, ts.format(22, 3), None)] + copies


def _doc_frame(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA.replace("TIMESTAMP", "STRING")) \
        .withColumn("rated_at", F.to_timestamp("rated_at"))


def _doc_rows(spark):
    return [tuple(r) for r in _doc_frame(spark, _docs()).collect()]


@pytest.mark.parametrize("cuts", [[], [4], [2, 5, 8, 9]])
def test_label_counts_count_each_document_once(spark, scratch, cuts):
    rows = _doc_rows(spark)
    _feed(spark, rows, DOC_SCHEMA, f"{scratch}/src", cuts, sratings.update_label_counts, f"{scratch}/out")
    docs = ratings.distinct_rating_documents(spark.createDataFrame(rows, DOC_SCHEMA))
    expected = ratings.label_counts(ratings.label_ratings(docs))
    got = sratings.current_label_counts(spark, f"{scratch}/out")
    assert _rows(got, ["summary"]) == _rows(expected, ["summary"])
    assert sum(r[1] for r in _rows(got, [])) == 8


@pytest.mark.parametrize("cuts", [[], [5], [1, 3, 6, 9]])
def test_daily_ratings_include_late_documents(spark, scratch, cuts):
    rows = _doc_rows(spark)
    _feed(spark, rows, DOC_SCHEMA, f"{scratch}/src", cuts, sratings.update_daily_ratings, f"{scratch}/out")
    docs = ratings.distinct_rating_documents(spark.createDataFrame(rows, DOC_SCHEMA))
    expected = docs.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(ratings.usable_rating()).alias("average_rating"))
    got = sratings.current_daily_ratings(spark, f"{scratch}/out")
    assert _rows(got, ["day"]) == _rows(expected, ["day"])


def test_daily_ratings_with_a_lateness_bound(spark, scratch):
    rows = _doc_rows(spark)
    _feed(spark, rows, DOC_SCHEMA, f"{scratch}/src", [2, 6], lambda d, o: sratings.update_daily_ratings(d, o, late_days=20),
          f"{scratch}/out")
    docs = ratings.distinct_rating_documents(spark.createDataFrame(rows, DOC_SCHEMA))
    expected = docs.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(ratings.usable_rating()).alias("average_rating"))
    assert _rows(sratings.current_daily_ratings(spark, f"{scratch}/out"), ["day"]) == _rows(expected, ["day"])


@pytest.mark.parametrize("cuts", [[], [3, 7]])
def test_movie_counts_equal_batch(spark, scratch, cuts):
    rows = _doc_rows(spark)
    out = f"{scratch}/out"
    _feed(spark, rows, DOC_SCHEMA, f"{scratch}/src", cuts, sratings.update_movie_counts, out)
    docs = ratings.distinct_rating_documents(spark.createDataFrame(rows, DOC_SCHEMA))
    expected = docs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.avg(ratings.usable_rating()).alias("average_rating"))
    assert _rows(sratings.current_movie_counts(spark, out), []) == _rows(expected, [])
    _lose_last_commit(out, "movie_counts")
    sratings.update_movie_counts(stream_table(spark, f"{scratch}/src", DOC_SCHEMA), out)
    assert _rows(sratings.current_movie_counts(spark, out), []) == _rows(expected, [])


# Made-up bibliography records for the test.
CHUNKS = [
    '<?xml version="1.0" encoding="ISO-8859-1"?>\n<!DOCTYPE dblp SYSTEM "dblp.dtd">\n<dblp>',
    '<article key="a/1"><author>Ann Lee</author><title>First</title><journal>J</journal><year>2001</year></article>',
    '<inproceedings key="c/1"><author>Bo G&ouml;tz</author><title>Conf</title><booktitle>C</booktitle>'
    '<year>19??</year></inproceedings>',
    '<article><author>No Key</author><title>Lost</title></article>',
    '<article key="a/1"><author>Ann  Lee</author><author>Cy Dee</author><title>Second</title></article>',
    '<article key="a/2"><title>Two</title><year>2002</year></article><www key="w/1"><author>W</author></www>',
    '<inproceedings key="a/1"><author>Dee Cy</author><title>Other kind</title></inproceedings>',
    '<article key="a/2"><author>Late Author</author><title>Two again</title></article>',
    '</dblp>',
]


def _chunk_rows():
    return [(i, "dump.xml", text.encode("latin-1")) for i, text in enumerate(CHUNKS)]


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_bibliography_ingest_equals_first_wins_tables(spark, scratch, cuts):
    rows = _chunk_rows()
    schema = "seq BIGINT, dump STRING, chunk BINARY"
    out = f"{scratch}/out"
    _feed(spark, rows, schema, f"{scratch}/src", cuts, sbib.ingest_available, out)
    records = parse_records(spark.createDataFrame(rows, schema).select("seq", "chunk"))
    expected = bib.publications(records)
    got = sbib.current_publications(spark, out)
    assert _rows(got, []) == _rows(expected, [])
    assert ("article", "a/1", "First", "J", 2001) in _rows(got, [])
    assert _rows(sbib.current_authorship(spark, out), []) == _rows(bib.authorship(records), [])
    assert [r["title"] for r in sbib.current_rejects(spark, out).collect()] == ["Lost"]


def test_bibliography_ingest_survives_replay(spark, scratch):
    rows = _chunk_rows()
    schema = "seq BIGINT, dump STRING, chunk BINARY"
    out = f"{scratch}/out"
    _feed(spark, rows, schema, f"{scratch}/src", [3, 6], sbib.ingest_available, out)
    before = (_rows(sbib.current_publications(spark, out), []), _rows(sbib.current_authorship(spark, out), []))
    _lose_last_commit(out, "publications")
    sbib.ingest_available(stream_table(spark, f"{scratch}/src", schema), out)
    after = (_rows(sbib.current_publications(spark, out), []), _rows(sbib.current_authorship(spark, out), []))
    assert after == before
