"""Near-duplicate vectors: all pairs of one label whose cosine reaches a threshold.

Many directions ("filters") are spread over the sphere, and each vector goes to
all those whose cap it lies in, that is, whose product with it exceeds a certain
height; two close vectors share a cap almost surely.  A filter joins one code word
for the first half of the coordinates with one for the second half, so a vector's
filters are read off two sorted lists instead of being tried one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bucket_links import link, row_blocks, shared_buckets
from strata.llm.similar_texts import classes
from strata.llm.words import strings
from strata.session import checkpoint_root


def largest(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, the largest first."""
    if n < scores.shape[1]:
        some = np.argpartition(-scores, n - 1, 1)[:, :n]
        return np.take_along_axis(some, largest(np.take_along_axis(scores, some, 1), n), 1)
    return np.argsort(-scores, 1, kind="stable")


class CapFilters:
    """The filters, of ``words ** 2``, in whose caps vectors of ``size`` components lie.

    Vectors are turned at random first, so that every pair meets with the same
    chance, whatever its direction.  The caps' ``height`` is the greatest with which
    the share ``recall`` of sampled pairs right at the threshold have one in common.
    """

    def __init__(self, size: int, words: int, threshold: float, recall: float, pairs: int = 4000):
        draw = np.random.default_rng(11)
        width = max(size, 16)  # a half of few components has too few directions for code words
        self.turn = np.linalg.qr(draw.standard_normal((width, size)))[0].T
        self.half = width // 2
        self.codes = [c / np.linalg.norm(c, axis=1, keepdims=True)
                      for c in (draw.standard_normal((words, self.half)), draw.standard_normal((words, width - self.half)))]
        self.words = words
        one, other = draw.standard_normal((2, pairs, size))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(1, keepdims=True) * one
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
        cosine = min(1.0, max(-1.0, threshold)) if size > 1 else 1.0
        other = cosine * one + math.sqrt(1 - cosine ** 2) * other
        met = [self.meeting_heights(one[part], other[part]) for part in self.parts(pairs, 16)]
        self.height = float(np.quantile(np.concatenate(met), 1 - recall, method="lower"))

    def parts(self, rows: int, room: int = 1) -> list[slice]:
        """Slices of the rows, so small that their products with all code words take a few megabytes."""
        return row_blocks(rows, max(1, 500_000 // (self.words * room)))

    def products(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products of each vector's halves with the code words; a filter's product is the sum of two."""
        turned = units @ self.turn
        return turned[:, :self.half] @ self.codes[0].T, turned[:, self.half:] @ self.codes[1].T

    def meeting_heights(self, one: np.ndarray, other: np.ndarray, tried: int = 1024) -> np.ndarray:
        """For each pair: the height up to which one of the first vector's ``tried`` nearest filters holds both."""
        (a, b), (x, y) = self.products(one), self.products(other)
        tried = min(tried, self.words ** 2)
        first, second = (largest(n, min(tried, self.words)) for n in (a, b))
        # The sum of the i-th and j-th best words has i * j sums at least as good, itself included.
        i, j = np.array([(i, j) for i in range(first.shape[1]) for j in range(min(second.shape[1], tried // (i + 1)))]).T
        i, j = first[:, i], second[:, j]
        take = np.take_along_axis
        return np.minimum(take(a, i, 1) + take(b, j, 1), take(x, i, 1) + take(y, j, 1)).max(1)

    def __call__(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """Numbers of each unit vector's filters: all that exceed the height, or the nearest one if none does."""
        for part in self.parts(len(units)):
            first, second = self.products(units[part])
            order = np.argsort(-second, 1)
            for a, b, o in zip(first, np.take_along_axis(second, order, 1), order):
                height = min(self.height, a.max() + b[0])
                i = np.flatnonzero(a + b[0] >= height)
                n = np.maximum(np.searchsorted(-b, a[i] - height, "right"), 1)
                j = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(i, n) * self.words + o[j]


@lru_cache(maxsize=64)
def cap_filters(size: int, words: int, threshold: float, recall: float) -> CapFilters:
    """Filters that later batches and tasks of the same worker use again."""
    return CapFilters(size, words, threshold, recall)


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", threshold: float = 0.98, recall: float = 0.999) -> DataFrame:
    """``(id, component_id, n_links)`` for every row.

    ``n_links`` counts the other rows of the same label (an integer) whose cosine,
    in double precision, is at least ``threshold``; ``component_id`` is the smallest
    id that can be reached over links.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, nor do rows without a label or vectors
    of unequal length.  About the share ``recall`` of pairs right at the threshold is
    found, and more of those above it.  The number of filters grows with the
    rows, and the height of their caps follows from it.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("value"),
                          F.col(label_column).cast("long").alias("label"))
    words = max(16, int(math.sqrt(rows.count() / 16)))

    @F.pandas_udf("key binary, buckets array<long>")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for values, labels in batches:
            keys, buckets = np.full(len(values), None, object), np.full(len(values), None, object)
            by_size: dict[int, list[int]] = {}
            for i, (v, label) in enumerate(zip(values, labels)):
                if v is not None and not pd.isna(label) and len(v) and np.isfinite(v.astype(float)).all() and v.any():
                    by_size.setdefault(len(v), []).append(i)
            for size, found in by_size.items():
                whole = scaled(np.stack([values.iat[i] for i in found]).astype(float))
                units = whole / np.linalg.norm(whole, axis=1, keepdims=True)
                for i, own in zip(found, cap_filters(size, words, threshold, recall)(units)):
                    kind = np.array([int(labels.iat[i]), size], np.int64).tobytes()
                    keys[i] = xxhash.xxh3_128_digest(kind + values.iat[i].astype(float).tobytes())
                    # Each label and length has buckets of its own, counted from a random number on.
                    buckets[i] = np.sort((own.astype(np.uint64) + np.uint64(xxhash.xxh3_64_intdigest(kind))).view(np.int64))
            yield pd.DataFrame({"key": strings(keys), "buckets": strings(buckets)})

    placed = rows.select("id", "value", "label", place("value", "label").alias("found")).select("id", "value", "label", "found.*").checkpoint()
    items = placed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("buckets").alias("buckets"),
        F.first("value").alias("value"), F.lit(1).alias("size"))
    links = link(items.join(shared_buckets(items), "key"), cosine(threshold)).checkpoint()
    return classes(placed, items.select("key", "first", "copies"), links).select(
        F.col("id").alias(id_column), F.col("class_id").alias("component_id"), "n_links")


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings it near length one, so that no square under- or overflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def cosine(threshold: float):
    """Judge all pairs of vectors by products of matrices."""
    def similar(vectors: list[np.ndarray], open_: np.ndarray) -> np.ndarray:
        whole = scaled(np.stack(vectors).astype(float))
        sizes = np.linalg.norm(whole, axis=1)
        return np.concatenate([whole[part] @ whole.T >= threshold * np.outer(sizes[part], sizes) for part in row_blocks(len(whole))])

    return similar
