"""Near-duplicate texts: a similarity join on sets of word n-grams.

Two texts are linked if the Jaccard similarity of their n-gram sets reaches the
threshold.  MinHash signatures are cut into bands; texts that agree in a band
meet there and are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bucket_links import link, row_blocks, shared_buckets
from strata.llm.words import by_slices, struct_of, text_slices
from strata.operators.components import connected_components
from strata.session import checkpoint_root

MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)``: as many rows as possible, so that few unlike texts meet, while pairs at the threshold do.

    A pair of similarity ``s`` meets with chance ``1 - (1 - s ** rows) ** bands``.
    """
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        chance = threshold ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


class WordHashes(dict):
    """64-bit hashes by word."""

    def __missing__(self, word: str) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word.encode())
        return found


class NGrams:
    """Sets of hashed word n-grams of texts."""

    def __init__(self, n: int, limit: int = 150_000):
        self.n, self.limit, self.words = n, limit, WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct n-grams, sorted; a shorter text is one n-gram, and a text without words has none."""
        words = text.split() if text else []
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.words) > self.limit:
            self.words.clear()
        codes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = min(self.n, len(codes))
        grams = np.zeros(len(codes) - size + 1, np.uint64)
        for k in range(size):
            grams = grams * MIX + codes[k:len(codes) - size + 1 + k]
        grams ^= grams >> np.uint64(31)
        return np.unique(grams * MIX)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(id, written, key, size, buckets)`` of rows ``(id, text)``.

    ``key`` stands for the n-gram set, null if it is empty; ``written`` is a hash of the text where the id is null.
    """
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, np.uint64) | np.uint64(1)
    weights = np.random.default_rng(6).integers(1, 2**63, (bands, rows), np.uint64) | np.uint64(1)
    numbers = np.arange(bands, dtype=np.uint64)

    def buckets(grams: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(grams), 4096):
            least = np.minimum(least, (factors[:, None] * grams[i:i + 4096]).min(1))
        mixed = (least ^ (least >> np.uint64(32))).reshape(bands, rows) * weights
        mixed ^= mixed >> np.uint64(29)
        return ((mixed.sum(1) + numbers) * MIX).view(np.int64)

    result = pa.struct([("key", pa.binary()), ("size", pa.int64()), ("buckets", pa.list_(pa.int64()))])

    @F.arrow_udf("key binary, size long, buckets array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = NGrams(n)

        def work(texts: list[str | None]) -> pa.Array:
            found = [(xxhash.xxh3_128_digest(s.tobytes()), len(s), np.unique(buckets(s))) if len(s) else (None, 0, None)
                     for s in map(ngrams, texts)]
            return struct_of(result, zip(*found))

        return by_slices(batches, result, work)

    return docs.select("id", F.expr("if(id is null, xxhash64(text), null)").alias("written"), run("text").alias("found")).select(
        "id", "written", "found.*")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two sets have in common, from products of their incidence matrix."""
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[shared]
    column = (np.cumsum(times > 1, dtype=np.int32) - 1)[column[shared]]
    del grams, shared
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        lo, hi = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        for block in row_blocks(len(sets)):
            common[block] += part[block] @ part.T
    return common


def jaccard(threshold: float):
    """Judge pairs of n-gram sets: one by one if they are few, else all together."""
    def similar(sets: list[np.ndarray], open_: np.ndarray) -> np.ndarray:
        sizes = np.array([len(s) for s in sets], np.float32)
        out = np.zeros(open_.shape, bool)
        for part in row_blocks(len(sets)):  # sets of very different sizes can't be similar
            own = sizes[part, None]
            out[part] = open_[part] & (np.minimum(own, sizes) >= np.float32(threshold - 1e-6) * np.maximum(own, sizes))
        if np.count_nonzero(out) <= 8 * len(sets):
            for i, j in np.argwhere(np.triu(out)).tolist():
                both = len(np.intersect1d(sets[i], sets[j], True))
                out[i, j] = out[j, i] = both >= threshold * (len(sets[i]) + len(sets[j]) - both) - 1e-9
            return out
        common = common_counts(sets)
        for part in row_blocks(len(sets)):
            both = common[part].astype(float)
            out[part] &= both >= threshold * (sizes[part, None].astype(float) + sizes - both) - 1e-9
        return out

    return similar


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5,
                  threshold: float = 0.8, recall: float = 0.999, broadcast_rows: int = 500_000) -> DataFrame:
    """``(id, class_id, n_links)`` for every row.

    ``n_links`` counts the other rows whose n-gram set has at least ``threshold``
    similarity, exact copies included; ``class_id`` is the smallest id that can be
    reached over links.  Words are what white space separates, as written.  Null
    and empty texts link with nothing and keep their own id; so does a null id
    without links.  Rows with a null id link like others.  At least the share ``recall`` of pairs right at the threshold
    is found, and more of those above it.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = signatures(rows, n, *choose_bands(threshold, recall)).checkpoint()
    items = signed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.min("written").alias("written"), F.count(F.lit(1)).alias("copies"),
        F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    meeting = items.join(shared_buckets(items), "key").checkpoint()
    few = meeting.count() <= broadcast_rows
    chosen = rows.join(F.broadcast(meeting.select("first")) if few else meeting.select("first"), rows["id"] == F.col("first"), "left_semi")
    nameless = rows.where("id is null").select("text").distinct().join(  # texts that no id stands for
        meeting.where("first is null").select("written"), F.xxhash64("text") == F.col("written"), "left_semi")
    values = chosen.select("text").union(nameless).mapInArrow(_sets(n), "key binary, value array<long>")  # no filter moves below this
    full = values.join(meeting, "key")
    links = link(full, jaccard(threshold)).checkpoint()
    return classes(signed, items.select("key", "first", "copies"), links).withColumnRenamed("id", id_column)


def _sets(n: int):
    """Keys and n-gram sets of rows ``(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = NGrams(n)
        for _, texts in text_slices(batches, "text"):
            sets = [ngrams(t) for t in texts]
            yield pa.RecordBatch.from_pydict({"key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                                              "value": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def classes(rows: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, class_id, n_links)`` of ``rows (id, key)``, from what :func:`strata.llm.bucket_links.link` found between their keys."""
    reached = connected_components(links.select("key", "other")).withColumnRenamed("node", "key")
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    groups = items.join(reached, "key")
    smallest = groups.groupBy("component").agg(F.min("first").alias("class_id"))
    linked = groups.join(smallest, "component").join(counted, "key").select("key", "class_id", "links")
    known = items.where("copies > 1").select("key", "first", "copies").join(linked, "key", "full_outer").select(
        "key", F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    return rows.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
