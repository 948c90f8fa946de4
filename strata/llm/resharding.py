"""Resharding with the fewest bytes moved.

Rows of each old shard are grouped into blocks by a hash of their content.  Old
shard sizes and new capacities form a small flow network: a byte that stays costs
nothing, one that moves costs one.  The cheapest flow says how much goes from
where to where, and whole blocks are then dealt out to match it.  Only shards
whose rows change are written anew.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import work_dir


def cheapest_flow(supply: list[int], capacity: list[int]) -> list[list[int]]:
    """Amounts from each old shard to each new one that cost the least.

    Shards of equal number are the same place.  Successive shortest paths: send as
    much as possible along the cheapest way left, with ways back where an earlier
    amount can be redirected.
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards have less room than the old ones hold")
    olds, news = len(supply), len(capacity)
    flow = [[0] * news for _ in supply]
    left, room = list(supply), list(capacity)
    for i in range(min(olds, news)):  # the cheapest ways of all: what can stay, stays
        flow[i][i] = min(left[i], room[i])
        left[i] -= flow[i][i]
        room[i] -= flow[i][i]
    while any(left):
        cost: dict[tuple[int, int], int] = {(0, i): 0 for i in range(olds) if left[i]}
        came: dict[tuple[int, int], tuple[int, int]] = {}
        changed = True
        while changed:  # costs may be negative on ways back, so relax until nothing improves
            changed = False
            for side, k in list(cost):
                ways = [((1, j), int(k != j)) for j in range(news)] if side == 0 else [
                    ((0, i), -int(i != k)) for i in range(olds) if flow[i][k]]
                for node, price in ways:
                    if cost[side, k] + price < cost.get(node, 1 << 60):
                        cost[node], came[node], changed = cost[side, k] + price, (side, k), True
        end = min((n for n in cost if n[0] == 1 and room[n[1]]), key=lambda n: cost[n])
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        amount = min([left[path[0][1]], room[end[1]], *(flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == 1)])
        for a, b in zip(path, path[1:]):
            if a[0] == 0:
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return flow


def deal_blocks(blocks: list[tuple[int, int, int]], flow: list[list[int]]) -> dict[tuple[int, int], int]:
    """New shard by ``(old shard, block)``, for blocks ``(old shard, block, bytes)``.

    From the largest block down, each goes where most of its old shard's flow is still open.
    """
    open_ = [[(-amount, j) for j, amount in enumerate(row) if amount] or [(0, i % len(row))] for i, row in enumerate(flow)]
    for row in open_:
        heapq.heapify(row)
    placed = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        amount, new = open_[old][0]
        placed[old, block] = new
        heapq.heapreplace(open_[old], (amount + size, new))
    return placed


@dataclass
class Resharded:
    """The rows with ``shard`` and ``slot``; the shards written anew, and the bytes that changed their shard."""

    rows: DataFrame
    written: list[int]
    moved: int


def reshard(docs: DataFrame, old_shard: Column, capacities: int | list[int], id_column: str = "doc_id",
            text_column: str = "text", old_shards: int | None = None, block_bytes: int = 32_000_000, file_bytes: int = 128_000_000) -> Resharded:
    """Move documents to new shards and write the shards that change.

    ``old_shard`` numbers the shard that a row is in now, from 0; null counts as 0.  ``capacities``
    holds the bytes of each new shard, or their number for equal ones.  A row
    weighs the UTF-8 bytes of its text plus 8; a null text has none.  ``slot``
    numbers a shard's rows from 0 without gaps.  Equal rows may be told apart by
    nothing but their slot.  A shard has at least 1024 blocks, and so many that they
    hold about ``block_bytes`` at most.  The plan needs one total for each block:
    some three million for 100 TB, whatever the number of rows.
    Result columns: id, text, ``size``, ``shard``, ``slot``.
    """
    spark = docs.sparkSession
    news = capacities if isinstance(capacities, int) else len(capacities)
    olds = old_shards or news
    text = F.col(text_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    old = F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old")
    largest = docs.groupBy(old).agg(F.sum(size).alias("size")).agg(F.max("size")).first()[0] or 0
    blocks = max(1024, -(-largest // block_bytes))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), size.alias("size"), old,
                       F.pmod(F.xxhash64(F.col(id_column), text), F.lit(blocks)).cast("int").alias("block"))
    totals = rows.groupBy("old", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    supply = [0] * olds
    for t in totals:
        supply[t["old"]] += t["size"]
    room = [sum(supply) // news + 1] * news if isinstance(capacities, int) else capacities
    placed = deal_blocks([(t["old"], t["block"], t["size"]) for t in totals], cheapest_flow(supply, room))
    moved = sum(t["size"] for t in totals if placed[t["old"], t["block"]] != t["old"])
    changed = {s for t in totals for s in (t["old"], placed[t["old"], t["block"]]) if placed[t["old"], t["block"]] != t["old"]}
    plan, used, filled = [], [0] * news, [0] * news
    for t in sorted(totals, key=lambda t: (t["old"], t["block"])):
        new = placed[t["old"], t["block"]]
        plan.append((t["old"], t["block"], new, used[new], filled[new] // file_bytes, new in changed))
        used[new] += t["n"]
        filled[new] += t["size"]
    target = spark.createDataFrame(plan, "old int, block int, shard int, first long, file long, changed boolean")
    inside = Window.partitionBy("shard", "file", "old", "block").orderBy("id", "text")
    dealt = rows.join(F.broadcast(target), ["old", "block"])

    def numbered(part: DataFrame) -> DataFrame:
        return part.repartition("shard", "file").withColumn("slot", F.col("first") + F.row_number().over(inside) - 1).select(
            "id", "text", "size", "slot", "shard")

    folder = work_dir(spark, "shards")
    numbered(dealt.where("changed")).write.partitionBy("shard").parquet(folder)
    out = spark.read.schema("id {}, text string, size long, slot long, shard int".format(
        rows.schema["id"].dataType.simpleString())).parquet(folder)
    if any(not p[5] for p in plan):
        out = out.union(numbered(dealt.where("not changed")))
    return Resharded(out.withColumnsRenamed({"id": id_column, "text": text_column}), sorted(changed), moved)
