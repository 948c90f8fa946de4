"""Exact links between items that share a bucket of a locality-sensitive hash.

Buckets may be of any size.  A large one is cut into tiles, and every two tiles
meet in a task of their own, so work spreads over the cluster and each task holds
two tiles at most.  Tasks return sums and a spanning forest, never the pairs: a
group of near copies yields rows in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import return_freed_memory

Similar = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def shared_buckets(items: DataFrame, tile_rows: int = 1500, tile_size: int = 1_000_000) -> DataFrame:
    """``(key, places)``: the buckets in which an item meets others, as ``array<struct(bucket, tiles)>``.

    ``items`` has a unique ``key``, its ``size`` and its ``buckets``.  Of buckets with
    the same members only the one with the smallest number is kept, as every pair
    is judged in its smallest common bucket.
    """
    rows = items.select("key", "size", F.explode("buckets").alias("bucket"))
    members = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y"))
    kept = members.where("n > 1").groupBy("n", "size", "x", "y").agg(F.min("bucket").alias("bucket"))
    tiles = F.ceil(F.greatest(F.col("n") / tile_rows, F.col("size") / tile_size)).cast("int")
    return rows.select("key", "bucket").join(kept.select("bucket", tiles.alias("tiles")), "bucket").groupBy("key").agg(
        F.collect_list(F.struct("bucket", "tiles")).alias("places"))


def judged_elsewhere(buckets: list[np.ndarray], current: int) -> np.ndarray:
    """Matrix of the pairs that also share a smaller bucket."""
    n = len(buckets)
    done = np.zeros((n, n), bool)
    if n <= 6:
        sets = [set(b[b < current].tolist()) for b in buckets]
        for i in range(n):
            for j in range(i):
                done[i, j] = done[j, i] = not sets[i].isdisjoint(sets[j])
        return done
    flat = np.concatenate(buckets)
    owner = np.repeat(np.arange(n), [len(b) for b in buckets])
    owner, flat = owner[flat < current], flat[flat < current]
    order = np.argsort(flat, kind="stable")
    owner, flat = owner[order], flat[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]]) if len(flat) else np.zeros(0, int)
    for a, b in zip(starts, np.r_[starts[1:], len(flat)]):
        if b - a > 1:
            done[np.ix_(owner[a:b], owner[a:b])] = True
    return done


def row_blocks(n: int, size: int = 256) -> list[slice]:
    """The rows of a matrix in parts, so that intermediate results never take up a whole one."""
    return [slice(start, start + size) for start in range(0, n, size)]


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix: the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        near = np.concatenate([np.where(linked[part], label, len(linked)).min(1) for part in row_blocks(len(linked))])
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link(items: DataFrame, similar: Similar) -> DataFrame:
    """``(key, other, links)`` rows of all similar pairs that share a bucket.

    ``items`` has ``key``, ``copies`` (how many it stands for), ``buckets``, ``places``
    as from :func:`shared_buckets`, and an array ``value``.  ``similar`` gets the
    values and a matrix of the pairs in question, and returns the matrix of those
    that are similar.  Summed by key, ``links`` counts the copies of linked items;
    ``key`` and ``other`` connect what is linked.  A repeated key counts once.
    """
    placed = items.select("key", "copies", "buckets", "value", F.explode("places").alias("place"))
    tile = F.pmod(F.hash("key", F.lit(7)), F.col("place.tiles"))
    placed = placed.withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("place.tiles") - 1)))
    placed = placed.select("key", "copies", "buckets", "value", "tile", F.col("place.bucket").alias("bucket"),
                           F.least("tile", "with").alias("p"), F.greatest("tile", "with").alias("q"))

    def judge(group: dict[str, list], a: int, b: int, out: list[tuple]) -> None:
        """Add the links among rows ``a`` to ``b``, which all belong to the same two tiles."""
        keys = group["key"]
        rows = sorted({keys[i]: i for i in range(a, b)}.values(), key=keys.__getitem__)
        if len(rows) < 2:
            return
        open_ = ~judged_elsewhere([group["buckets"][i] for i in rows], group["bucket"][a])
        np.fill_diagonal(open_, False)
        if group["p"][a] != group["q"][a]:
            tile = np.array([group["tile"][i] for i in rows])
            open_ &= tile[:, None] != tile
        if not open_.any():
            return
        linked = similar([group["value"][i] for i in rows], open_) & open_
        found = np.flatnonzero(linked.any(1))
        if len(found):
            copies = np.array([group["copies"][i] for i in rows])
            sums = np.concatenate([linked[found[part]] @ copies for part in row_blocks(len(found))])
            least = smallest_reached(linked)[found]
            out += [(keys[rows[i]], keys[rows[j]], n) for i, j, n in zip(found, least, sums)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return_freed_memory()
        held: dict[str, list] = {}
        for batch in batches:
            group = {name: held.get(name, []) + batch[name].tolist() for name in batch.columns}
            place = np.array([group["bucket"], group["p"], group["q"]])
            ends = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1).tolist()]
            out: list[tuple] = []
            for a, b in zip(ends, ends[1:]):
                judge(group, a, b, out)
            held = {name: column[ends[-1]:] for name, column in group.items()}
            yield pd.DataFrame(out, columns=["key", "other", "links"])
        out = []
        if held:
            judge(held, 0, len(held["key"]), out)
        yield pd.DataFrame(out, columns=["key", "other", "links"])

    met = placed.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q")
    return met.mapInPandas(run, "key binary, other binary, links long")
