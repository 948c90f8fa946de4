"""Films whose fans overlap: exact set similarity of all films with a common fan.

A user's films form as many pairs as their number squared, so pairs never become rows.
The films are dealt to blocks, and each pair of blocks is one group: it counts the
common fans of one film at a time with all films of the other block, and returns only
the best partners.  A fan's films are sent to a group once for each block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.ratings import usable
from strata.session import checkpoint_root

PARTNERS = "movie_id long, similar_movie_id long, similarity double, common_users long"


def best_partners(left: pd.DataFrame, right: pd.DataFrame, k: int, min_common: int) -> pd.DataFrame:
    """For each film of ``left`` the ``k`` films of ``right`` whose fans overlap most with its own.

    Both hold distinct pairs ``(user_id, movie_id)``, with all fans of each film.
    """
    films, film = np.unique(right["movie_id"].to_numpy(), return_inverse=True)
    users, user = np.unique(right["user_id"].to_numpy(), return_inverse=True)
    fans = np.bincount(film, minlength=len(films))
    listed = film[np.argsort(user, kind="stable")]  # the films of the first user, then those of the second one ...
    first = np.concatenate([[0], np.cumsum(np.bincount(user, minlength=len(users)))])

    left = left.sort_values("movie_id")
    place = np.searchsorted(users, left["user_id"].to_numpy())
    place[place == len(users)] = 0
    known = users[place] == left["user_id"].to_numpy() if len(users) else np.zeros(len(left), bool)
    movies, begins = np.unique(left["movie_id"].to_numpy(), return_index=True)
    found = []
    for movie, begin, end in zip(movies, begins, [*begins[1:], len(left)]):
        own = place[begin:end][known[begin:end]]
        sizes = first[own + 1] - first[own]
        ends = np.cumsum(sizes)
        rows = np.repeat(first[own] - ends + sizes, sizes) + np.arange(sizes.sum())
        common = np.bincount(listed[rows], minlength=len(films))
        near = np.flatnonzero((common >= max(min_common, 1)) & (films != movie))
        similarity = common[near] / (end - begin + fans[near] - common[near])
        if len(near) > k:
            best = similarity >= np.partition(similarity, -k)[-k]  # with all that tie for the last place
            near, similarity = near[best], similarity[best]
        order = np.lexsort((films[near], -similarity))[:k]
        near = near[order]
        found.append((np.full(len(near), movie), films[near], similarity[order], common[near]))
    columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * 4
    return pd.DataFrame(dict(zip(("movie_id", "similar_movie_id", "similarity", "common_users"), columns)))


def similar_movies(docs: DataFrame, k: int = 10, min_common: int = 5, tile: int = 50_000, likes_per_block: int = 4_000_000) -> DataFrame:
    """For each film, the ``k`` films whose fans overlap most with its own.

    A fan gave the film at least one rating of 4 or more.  ``similarity`` is the number
    of common fans by that of users who are fans of either; ties go to the smaller id.
    Pairs with fewer than ``min_common`` common fans are left out.  A block has about
    ``tile`` films and ``likes_per_block`` fans of films at most.
    """
    checkpoint_root(docs.sparkSession)
    likes = docs.where(usable() & (F.col("rating") >= 4)).select("user_id", "movie_id").dropna().distinct().checkpoint()
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_common).checkpoint()
    films, n = fans.agg(F.count(F.lit(1)), F.coalesce(F.sum("fans"), F.lit(0))).first()
    # Twelve blocks make 78 groups, enough to keep many cores busy; small tables need fewer.
    blocks = max(1, math.ceil(films / tile), math.ceil(n / likes_per_block), min(12, n // 20_000))
    dealt = likes.join(fans, "movie_id", "left_semi").withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    low = dealt.select("user_id", "movie_id", F.col("block").alias("i"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("j"))
    high = dealt.select(F.col("user_id").alias("user_id"), F.col("movie_id").alias("movie_id"), F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))

    def partners(key: tuple, low: pd.DataFrame, high: pd.DataFrame) -> pd.DataFrame:
        found = best_partners(low, high, k, min_common)
        return found if key[0] == key[1] else pd.concat([found, best_partners(high, low, k, min_common)])

    scored = low.groupBy("i", "j").cogroup(high.groupBy("i", "j")).applyInPandas(partners, PARTNERS)
    order = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), "similar_movie_id")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select(
        "movie_id", "place", "similar_movie_id", "similarity", "common_users")
