"""Inputs that once lost rows or ended a job.  All records and links here are made up."""

import pytest
from pyspark.sql import functions as F

from strata import ratings
from strata.functions.xml_text import decode_references
from strata.operators.components import connected_components
from strata.operators.ordered import running_max_before
from strata.plans import bibliography, graph
from strata.plans import ratings as rating_jobs
from strata.sources.link_lines import link_rejects, parse_link_lines
from strata.sources.numbered_text import number_lines
from strata.sources.xml_records import parse_records
from strata.streaming.bibliography import CHUNK_SCHEMA, current_publications, ingest_available


def _chunks(spark, *texts, dump="a"):
    rows = [(i, dump, t.encode("iso-8859-1")) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def test_bad_id_tokens_are_skipped_alone(spark):
    lines = spark.createDataFrame([(1, "1: 2\r 3 4\u0085 5  6"), (2, "7 : 8")], "line_no long, line string")
    assert [r["dst"] for r in parse_link_lines(lines).orderBy("pos").collect()] == [3, 6]
    assert link_rejects(lines).count() == 4


def test_zero_padded_references_decode(spark):
    row = spark.createDataFrame([("&#00000233;x&#x000000E9;&#0;",)], "t string").select(decode_references(F.col("t"))).first()
    assert row[0] == "éxé&#0;"


def test_odd_xml_fragments(spark):
    records = parse_records(_chunks(
        spark, '<article key="b"/>', '<article key="c"><title/><author/><!-- <author>No</author> --></article>',
        '<article note="x > y" key="d"><author>Ann</author><title>T</title></article>').select("seq", "chunk"))
    found = {r["pubkey"]: (r["title"], r["authors"]) for r in records.collect()}
    assert found == {"b": (None, []), "c": ("", [""]), "d": ("T", ["Ann"])}


def test_rejects_of_a_second_dump_are_kept(spark, scratch):
    keyless = "<article><title>{}</title></article>"
    for dump in "ab":
        for _ in range(2):  # a rerun adds nothing
            bibliography.load_bibliography(spark, _chunks(spark, keyless.format(dump), dump=dump), f"{scratch}/t")
    assert sorted(r["title"] for r in spark.read.parquet(f"{scratch}/t/rejects").collect()) == ["a", "b"]


def test_streamed_keys_survive_any_order(spark, scratch):
    for seq in (2, 1, 3):
        text = f'<article key="k{seq}"><title>t</title></article>'.encode()
        spark.createDataFrame([(seq, "a", text)], CHUNK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        ingest_available(spark.readStream.schema(CHUNK_SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/out")
    assert sorted(r["pubkey"] for r in current_publications(spark, f"{scratch}/out").collect()) == ["k1", "k2", "k3"]


def test_carriage_returns_stay_in_their_line(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", newline="") as f:
        f.write("a\rb\nc\n")
    assert [tuple(r) for r in number_lines(spark, f"{scratch}/lines.txt").orderBy("line_no").collect()] == [(1, "a\rb"), (2, "c")]


def test_empty_inputs(spark, scratch):
    pages, links = spark.createDataFrame([], "id long, title string"), spark.createDataFrame([], "src long, dst long")
    assert graph.pagerank_resumable(spark, pages, links, f"{scratch}/state").count() == 0
    assert running_max_before(spark.createDataFrame([], "a long, b long"), "a", "b", "c").count() == 0


def test_ratings_without_a_column_are_refused(spark, scratch):
    spark.range(1).withColumnRenamed("id", "rating_id").write.parquet(f"{scratch}/movie_ratings.parquet")
    with pytest.raises(ValueError, match="rating"):
        rating_jobs.read_ratings(spark, scratch)


def test_genre_filter_reaches_the_scan(spark, small):
    plan = ratings.count_genre_year(rating_jobs.read_ratings(spark, small))._jdf.queryExecution().toString()
    assert "genre.Animation" in plan.split("PushedFilters: ", 1)[1].split("]", 1)[0]


def test_connected_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101), (7, 7), (200, 200), (None, 1)]
    found = dict(connected_components(spark.createDataFrame(chain, "a int, b int")).collect())
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 200: 200}
