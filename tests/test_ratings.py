import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import ratings
from strata.plans import ratings as jobs
from strata.plans import ratings_sql as sql
from tests.compare import assert_same, duck

EXACT = [
    ("count_genre_year", sql.COUNT_GENRE_YEAR_SQL),
    ("young_repeat_viewers", sql.YOUNG_REPEAT_VIEWERS_SQL),
    ("label_counts", sql.LABEL_COUNTS_SQL),
    ("top_rated_in_genre", sql.TOP_RATED_IN_GENRE_SQL),
    ("label_counts_by_year", sql.LABEL_COUNTS_BY_YEAR_SQL),
    ("rating_reports", sql.RATING_REPORTS_SQL),
    ("rating_document_checks", sql.RATING_DOCUMENT_CHECKS_SQL),
    ("genre_rating_summary", sql.GENRE_RATING_SUMMARY_SQL),
    ("user_rating_stats", sql.USER_RATING_STATS_SQL),
    ("movie_rating_stats", sql.MOVIE_RATING_STATS_SQL),
    ("ratings_by_age_band", sql.RATINGS_BY_AGE_BAND_SQL),
    ("genre_year_counts", sql.GENRE_YEAR_COUNTS_SQL),
    ("age_genre_ratings", sql.AGE_GENRE_RATINGS_SQL),
    ("movie_title_conflicts", sql.MOVIE_TITLE_CONFLICTS_SQL),
    ("user_profile_conflicts", sql.USER_PROFILE_CONFLICTS_SQL),
    ("late_ratings", sql.LATE_RATINGS_SQL),
    ("genre_pair_counts", sql.GENRE_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("name,statement", EXACT, ids=[n for n, _ in EXACT])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, statement):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, statement))


def test_late_ratings_medium(spark, medium):
    assert_same(jobs.late_ratings(spark, medium), duck(medium, sql.LATE_RATINGS_SQL))


def test_approx_median_within_rank_error(spark, medium):
    docs = jobs._docs(spark, medium)
    got = {r.genre: r.median_rating for r in jobs.approx_median_rating_by_genre(spark, medium).collect()}
    vals = {}
    for r in ratings.with_true_genres(docs.where(ratings.usable())).select("genre_name", "rating").collect():
        vals.setdefault(r.genre_name, []).append(r.rating)
    assert set(got) == set(vals)
    for g, xs in vals.items():
        xs.sort()
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == got[g]]
        assert ranks, g
        best = min(abs(r - n / 2) for r in ranks)
        assert best <= 0.01 * n + 1, (g, best, n)


def test_approx_distinct_raters(spark, medium):
    df = jobs.read_ratings(spark, medium)
    exact = {r.movie_id: r.n for r in df.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.movie_id: r.raters for r in jobs.approx_distinct_raters_by_movie(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 20:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def _docs(spark, rows):
    genre = {g: False for g in jobs.GENRE_FLAGS}
    full = []
    for i, (rating, summary, age, release, horror) in enumerate(rows):
        g = None if horror is None else {**genre, "Horror": horror, "Adventure": True}
        full.append((i, i % 3, age, "F", "other", "00000", i % 2, f"T{i % 2}", release, None, None, g,
                     rating, dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), summary))
    return spark.createDataFrame(full, jobs.RATING_SCHEMA)


def test_label_boundaries(spark):
    nan = float("nan")
    rows = [(1.99, None, 14, "4-Feb-1971", True), (2.0, "great", 14, "", True),
            (3.99, None, 15, None, True), (4.0, None, 30, "01-Jan-1995", False),
            (None, "ok", 30, "01-Jan-1995", None), (nan, "bad", 30, "x", False), (nan, None, None, "", False),
            (0.0, None, 70, "12-Dec-2000", True)]
    labelled = ratings.label_ratings(_docs(spark, rows)).orderBy("rating_id")
    assert [r.summary for r in labelled.collect()] == ["bad", "ok", "ok", "great", "ok", "bad", None, "bad"]
    counts = {r.summary: r.ratings for r in ratings.label_counts(labelled).collect()}
    assert counts == {"bad": 3, "ok": 3, "great": 1, None: 1}
    years = {(r.year, r.summary): r["count"] for r in ratings.label_counts_by_year(labelled).collect()}
    assert years == {("971", "bad"): 1, ("1995", "great"): 1, ("1995", "ok"): 1, ("2000", "bad"): 1}
    young = [r.user_id for r in ratings.young_repeat_viewers(_docs(spark, rows)).collect()]
    assert young == []
    checks = {r.check_name: r.rows for r in ratings.rating_document_checks(_docs(spark, rows)).collect()}
    assert checks["rating_nan"] == 2 and checks["rating_null"] == 1
    assert checks["rating_out_of_range"] == 1 and checks["stale_summary"] == 1
    assert checks["genre_null"] == 1 and checks["age_null"] == 1
    assert checks["release_date_unreadable"] == 4 and checks["repeated_document"] == 0


def test_late_ratings_over_many_ranges(spark):
    base = dt.datetime(2020, 1, 1)
    offsets = [0, 5, 3, 10, 2, 11, 11, 1, 30, 29]
    rows = [(i, base + dt.timedelta(hours=h)) for i, h in enumerate(offsets)]
    docs = spark.createDataFrame(rows, "rating_id BIGINT, rated_at TIMESTAMP")
    got = sorted((r.rating_id, r.lateness_seconds) for r in ratings.late_ratings(docs, range_rows=3).collect())
    assert got == [(2, 7200), (4, 28800), (7, 36000)]


def test_distinct_documents_keep_their_flags_in_few_bytes(spark):
    """Rows are made up; every state of a flag and of the struct comes back."""
    genres = [None, (None, None), (True, False), (False, None), (None, True), (True, True)]
    rows = [(i, 20 + i, g, 4.0) for i, g in enumerate(genres)]
    docs = spark.createDataFrame(rows * 2, "rating_id long, age int, genre struct<Action: boolean, War: boolean>, rating double")
    distinct = ratings.distinct_rating_documents(docs)
    assert distinct.schema["genre"].dataType == docs.schema["genre"].dataType
    assert sorted((r[0], r[1], r[2] and tuple(r[2]), r[3]) for r in distinct.collect()) == rows
    plan = ratings.age_genre_ratings(distinct)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
