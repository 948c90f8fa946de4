"""Exact top-k search by inner product, with branch and bound over columns.

Candidates are stored by dimension.  Scores are added up one block of dimensions
at a time; after each block, candidates drop out whose best possible rest can no
longer reach the k-th best score, and the columns are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id long, query_key long, vec_id long, score long"


class Columns:
    """Integer vectors in vertical layout, with the norm of what is left after each block of dimensions."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, block: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.block = ids[order], block
        self.columns = np.ascontiguousarray(vectors[order].T.astype(float))
        self.starts = range(0, len(self.columns), block)
        self.rests = [np.sqrt((self.columns[s + block:] ** 2).sum(0)) for s in self.starts]

    def top(self, query: np.ndarray, own: int, k: int, seeds: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, but for one row with id ``own`` and the query's vector; ties go to the smaller id."""
        alive = np.arange(len(self.ids))
        a, b = (np.searchsorted(self.ids, own, side) for side in ("left", "right"))
        same = np.flatnonzero((self.columns[:, a:b] == query[:, None]).all(0))
        alive = np.delete(alive, a + same[:1])
        if len(alive) > seeds:
            some = alive[:: len(alive) // seeds]
            first = query @ self.columns[:, some]
            bound = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
        else:
            bound = -np.inf
        score = np.zeros(len(alive))
        for start, rest in zip(self.starts, self.rests):
            part = slice(start, start + self.block)
            score += query[part] @ self.columns[part][:, alive]
            left = np.sqrt((query[start + self.block:] ** 2).sum())
            keep = score + left * rest[alive] * (1 + 1e-9) >= bound
            alive, score = alive[keep], score[keep]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
            vector_column: str = "embedding", query_rows: int = 4096, candidate_rows: int = 8192, block: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other vectors by inner product.

    Components ``x`` count as ``floor(scale * x)``.  ``is_query`` picks the queries
    among the rows.  Queries and candidates are dealt into blocks of bounded size,
    and every two blocks meet in one task.  Ties go to the smaller id.  Vectors
    that are null, empty, or hold null or non-finite components take no part, nor
    do rows without an id.  Only vectors of equal length are compared.  Where an id
    repeats, every row is a candidate for all others, and each different vector
    among the queries gets its own ranks.
    """
    value = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & sound).select(
        F.col(id_column).alias("id"), value.alias("value"), is_query.alias("is_query"))
    rows = rows.groupBy("id", "value").agg(F.max("is_query").alias("is_query"), F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("key", F.xxhash64("value"))
    total = vectors.count()
    chosen = vectors.where(is_query).count()
    across, down = -(-max(1, chosen) // query_rows), -(-max(1, total) // candidate_rows)

    def block_of(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Beside its own row, a query can use k copies of a row at most.
    candidates = rows.withColumn("copies", F.least("copies", F.lit(k + 1))).select(
        "id", "key", "value", "copies", F.lit(False).alias("asks"), block_of(down).alias("down"), every(across).alias("across"))
    queries = rows.where("is_query").select("id", "key", "value", F.lit(1).cast("long").alias("copies"), F.lit(True).alias("asks"), every(down).alias("down"), block_of(across).alias("across"))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        sizes = rows.value.map(len)
        for _, part in rows.groupby(sizes):
            part = part.loc[part.index.repeat(part.copies)]
            asks = part.asks.to_numpy()
            whole, ids = np.stack(part.value.tolist()).astype(float), part.id.to_numpy()
            if asks.any() and not asks.all():
                columns = Columns(whole[~asks], ids[~asks], block)
                for query, own, key in zip(whole[asks], ids[asks], part.key.to_numpy()[asks]):
                    best, score = columns.top(query, own, k)
                    found.append(pd.DataFrame({"query_id": own, "query_key": key, "vec_id": best, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")

    hits = candidates.union(queries).groupBy("across", "down").applyInPandas(meet, HITS)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
