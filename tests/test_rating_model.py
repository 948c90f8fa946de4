import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from strata.plans import ratings as jobs

SCHEMA = ("rating_id BIGINT, user_id BIGINT, age INT, gender STRING, movie_id BIGINT, "
          "rating DOUBLE")


def _made_up_ratings(n_users=12, n_movies=9, seed=7):
    """Made-up ratings: users rate random films; some rate all, one rates none usable."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for u in range(1, n_users + 1):
        age = rnd.choice([None, 9, 14, 15, 30, 60])
        gender = rnd.choice(["M", "F", "X", None, "?"])
        films = range(1, n_movies + 1) if u == 1 else rnd.sample(range(1, n_movies + 1), rnd.randint(1, 6))
        for m in films:
            rid += 1
            rating = None if u == 2 else rnd.choice([1.0, 2.0, 3.5, 4.0, 5.0, float("nan")])
            rows.append((rid, u, age, gender, m, rating))
    rows.append((rid + 1, 3, 30, "F", 1, 4.0))           # the same film rated twice
    return rows


def _brute_force(model, docs_pd, k):
    """Score every (user, unrated film) pair and keep each user's best k."""
    film = dict(model.film.toPandas().itertuples(index=False))
    user = dict(model.user.toPandas().itertuples(index=False))
    aud = {(s, m): v for s, m, v in model.audience.toPandas().itertuples(index=False)}
    films = sorted(docs_pd.movie_id.unique())
    out = {}
    for u, g in docs_pd.groupby("user_id"):
        seg = g.sort_values("rating_id").iloc[-1]["segment"]
        seen = set(g.movie_id)
        scored = [(-(film.get(m, 0.0) + aud.get((seg, m), 0.0)), m) for m in films if m not in seen]
        best = sorted(scored)[:k]
        out[u] = [(m, min(5.0, max(1.0, model.mean + user.get(u, 0.0) - s))) for s, m in best]
    return out


def test_predictor_meets_quality_and_covers_its_rows(spark, medium):
    pred = jobs.rating_predictor(spark, medium)
    docs = jobs._docs(spark, medium)
    usable = docs.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    held = F.pmod(F.floor(F.col("rating_id") / 100), F.lit(10)) == 0
    expected_ids = docs.where(~(F.col("rating").isNotNull() & ~F.isnan("rating")) | held).select("rating_id")
    assert pred.count() == expected_ids.count() == pred.select("rating_id").distinct().count()
    assert pred.join(expected_ids, "rating_id", "left_anti").count() == 0
    train = usable.where(~held)
    assert train.count() >= 10_000
    mean = train.agg(F.avg("rating")).first()[0]
    scored = pred.where("holdout").join(usable.select("rating_id", "rating"), "rating_id")
    model_rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating"), 2)))).first()[0]
    mean_rmse = scored.agg(F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2)))).first()[0]
    assert model_rmse <= 0.95 * mean_rmse
    assert pred.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
