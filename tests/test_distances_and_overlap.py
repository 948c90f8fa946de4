"""Link distances, film overlap and JSON documents on rows made up for the test."""

import datetime
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.film_overlap import similar_movies
from strata.operators.distances import link_distances, search_further
from strata.plans import graph as graph_jobs
from strata.sources.json_documents import read_json_documents

GRAPHS = {
    "chain": ([(i, i + 1) for i in range(1, 120)] + [(120, 5), (50, 300), (201, 202), (202, 203), (203, 201), (203, 204)], 1),
    "through a ring": ([(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (4, 2), (9, 9)], 2),
    "no start": ([(1, 2)], 77),
    "start in a chain": ([(1, 2), (2, 3), (3, 4), (4, 5)], 3),
    "nothing": ([], 1),
}


def _search(pages, links, start):
    out, clicks, queue = defaultdict(set), {p: None for p in pages}, deque()
    for a, b in links:
        out[a].add(b)
    if start in clicks:
        clicks[start] = 0
        queue.append(start)
    while queue:
        page = queue.popleft()
        for other in out[page] & set(pages):
            if clicks[other] is None:
                clicks[other] = clicks[page] + 1
                queue.append(other)
    return clicks


def _check(spark, pages, links, start, **settings):
    found = link_distances(spark.createDataFrame([(p,) for p in pages], "id long"), spark.createDataFrame(links, "src long, dst long"), start, **settings)
    assert found.dtypes == [("id", "bigint"), ("clicks", "int")]
    assert sorted(map(tuple, found.collect())) == sorted(_search(pages, links, start).items())


@pytest.mark.parametrize("name", GRAPHS)
def test_distances_of_small_graphs(spark, name):
    links, start = GRAPHS[name]
    _check(spark, sorted({p for link in links for p in link if p != 300} | {1, 500}), links, start)


def test_distances_of_a_random_graph_with_a_hub(spark):
    draw = random.Random(4)
    links = [(draw.randrange(1, 250), draw.randrange(1, 300)) for _ in range(500)] + [(7, p) for p in range(100, 240)] * 2
    _check(spark, range(1, 260), links, 3, links_per_partition=50)


def test_a_round_shuffles_no_links(spark, small):
    """The links keep their layout: a round only shuffles what it found, and lays nothing out anew by source."""
    from strata.session import checkpoint_root, static_plans
    checkpoint_root(spark)
    with static_plans(spark):
        even = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1).alias("steps")).repartition(8, "src").checkpoint()
        state = spark.range(100).select("id", F.lit(0).cast("long").alias("clicks"), F.lit(True).alias("fresh"), F.lit(None).cast("boolean").alias("busy")).repartition(8, "id").checkpoint()
        plan = search_further(state, even, even.limit(0).checkpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1 and "Exchange hashpartitioning(dst" in plan


def test_distances_from_tables(spark, small):
    clicks = {r["id"]: r["clicks"] for r in graph_jobs.link_distances(spark, small).collect()}
    links = [(r["src"], r["dst"]) for r in graph_jobs.adjacency_scan(spark, small).collect()]
    assert clicks == _search(list(clicks), links, 1) and max(c or 0 for c in clicks.values()) > 1


@pytest.mark.parametrize("tile", [3, 500])
def test_film_overlap_equals_brute_force(spark, tile):
    draw = random.Random(6)
    rows = [(u, m, draw.choice([1.0, 4.0, 5.0, None, float("nan")])) for u in range(40) for m in range(25) if draw.random() < (0.9 if u < 3 else 0.4)]
    rows += rows[:100] + [(99, 77, 5.0)]
    fans = defaultdict(set)
    for user, movie, rating in rows:
        if rating and rating >= 4:
            fans[movie].add(user)
    expected = set()
    for a in fans:
        near = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and len(fans[a] & fans[b]) >= 3)[:4]
        expected |= {(a, i, b, -s, len(fans[a] & fans[b])) for i, (s, b) in enumerate(near, 1)}
    docs = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    assert len(expected) > 50 and {tuple(r) for r in similar_movies(docs, k=4, min_common=3, tile=tile).collect()} == expected


def test_film_overlap_makes_no_row_per_pair(spark):
    """Every user likes every film, so joining the fans' films would give 120,000 rows."""
    docs = spark.range(30 * 90).selectExpr("id div 90 as user_id", "id % 90 as movie_id", "5D as rating")
    found = similar_movies(docs, k=2)
    rows = found.collect()
    assert len(rows) == 180 and {(r["similarity"], r["common_users"]) for r in rows} == {(1.0, 30)}
    assert {r["similar_movie_id"] for r in rows} == {0, 1, 2}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan and "FlatMapCoGroupsInPandas" in plan


def test_json_documents(spark, scratch):
    good = ['{"i": 9007199254740993, "t": "ä\\n\\u0000😀", "d": 4, "at": "2020-01-02T03:04:05.000006Z", "g": {"a": true}}', '{"t": null, "extra": [1]}']
    bad = ['{"i": 1, "t"', '{"i": "four"}', '{"i": 1} x', '{"i": 1}{"i": 2}', '{"i": 1},{"i": 2}', '{"t": 5}', '{"at": 5}', '{"d": "NaN"}', '{"i": 1.5}',
           "[1]", "null", "", '{"g": {"a": "true"}}', "{'i': 1}"]
    with open(f"{scratch}/docs.json", "w", encoding="utf-8") as f:
        f.write("\n".join([*good, *bad]) + "\n")
    schema = T.StructType.fromDDL("i long, t string, d double, at timestamp, g struct<a: boolean>")
    rows = read_json_documents(spark, scratch, schema).collect()
    assert Counter(r["malformed"] for r in rows if r["malformed"] is not None) == Counter(bad)
    assert all(v is None for r in rows if r["malformed"] is not None for v in r[:5])
    first, second = (r for r in rows if r["malformed"] is None)
    assert tuple(first)[:3] == (9007199254740993, "ä\n\0😀", 4.0) and first["g"]["a"] is True and tuple(second) == (None,) * 6
    assert first["at"].replace(tzinfo=None).time() == datetime.datetime(2020, 1, 2, 3, 4, 5, 6).time()
