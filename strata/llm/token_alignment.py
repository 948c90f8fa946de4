"""Aligning the tokens that two tokenizers make of the same text.

Where a token of each ends at the same byte, the text can be cut for both.  Such a
cut is sought near the middle of a stretch by bisecting the other side's ends, and
both halves are searched alike; a stretch without a cut inside is a group, the
smallest unit in which both say the same.  All stretches of many texts are searched
at once, one round for each depth of the recursion.

Tokens whose bytes overlap are linked.  How often a pair of ids is linked in the
whole corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.byte_pairs import UNSETTLED, printable_bytes
from strata.llm.words import text_slices
from strata.session import work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEAR = 16  # ends tried one by one around the middle; after that, a stretch is searched as a whole

GROUPS = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))
ALIGNED = "n_a long, n_b long, n_groups long, groups {}, links array<struct<a: int, b: int, times: int>>"
AS_ARRAYS, AS_TEXT = "array<struct<a: array<int>, b: array<int>>>", "string"


class ByteTokens:
    """Byte-level BPE in the ``tokenizers`` JSON format; strings of special tokens are plain text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer
        model = json.loads(definition)["model"]
        as_byte = printable_bytes()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in model["vocab"].items()
                 if all(c in as_byte for c in token)}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        in_order = merged == list(range(merged[0], merged[0] + len(merged))) if merged else False
        ranks = {token: i for token, i in ranks.items() if len(token) == 1 or in_order and i >= merged[0]}
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The quicker encoder merges by id; it takes texts on whose letters all Unicode versions agree."""
        return [self.fast.encode_to_numpy(t) if self.fast and not UNSETTLED.search(t)
                else np.array(self.exact.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]


class PieceTokens:
    """SentencePiece model with byte fallback; it puts a space in front of a text by itself."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=definition)
        self.bytes_of = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                         else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Indices of the ``ends_a`` that ``ends_b`` has too, by divide and conquer.

    Both are ascending; ``known`` holds the indices of some shared ends, the last among them.
    """
    found = [known]
    low, high, tries = np.append(0, known[:-1] + 1), known, np.zeros(len(known), np.int64)
    while len(low):
        inside = tries < high - low  # ends that are left to try; without any, the stretch is a group
        low, high, tries = low[inside], high[inside], tries[inside]
        at = (low + high - 1) // 2 + np.where(tries % 2, tries + 1, -tries) // 2
        cut = ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
        for i in np.flatnonzero(~cut & (tries == NEAR)).tolist():
            rest = ends_a[low[i]:high[i]]
            common = np.flatnonzero(ends_b[np.searchsorted(ends_b, rest)] == rest)
            if len(common):
                at[i], cut[i] = low[i] + common[np.abs(common - len(rest) // 2).argmin()], True
            else:
                tries[i] = high[i] - low[i]
        found.append(at[cut])
        low, high, tries = (np.concatenate([low[cut], at[cut] + 1, low[~cut]]), np.concatenate([at[cut], high[cut], high[~cut]]),
                            np.concatenate([np.zeros(2 * int(cut.sum()), np.int64), tries[~cut] + 1]))
    return np.sort(np.concatenate(found))


class Aligner:
    """Groups and links of many texts at once."""

    def __init__(self, a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens, written: bool = False):
        self.sides = a, b
        # Every id as text, with what may follow it: another id of its side, or its group's end.
        self.names = [f"{i}{mark}" for side, end in zip(self.sides, "|;") for mark in ("," + end) for i in range(len(side.bytes_of))] if written else []
        self.sizes = [np.array(list(map(len, side.bytes_of)), np.int64) for side in self.sides]

    def tokens(self, texts: list[str | None]) -> list[list[np.ndarray]]:
        """Ids of both sides by text; none where either side's bytes are not those of the text with a space in front."""
        ids_a, ids_b = self.sides[0].encode([f" {t or ''}" for t in texts]), self.sides[1].encode([t or "" for t in texts])
        none = np.zeros(0, np.uint32)
        for i, text in enumerate(texts):
            raw = f" {text}".encode()
            if not text or any(b"".join(map(side.bytes_of.__getitem__, ids[i].tolist())) != raw
                               for side, ids in zip(self.sides, (ids_a, ids_b))):
                ids_a[i] = ids_b[i] = none
        return [ids_a, ids_b]

    def __call__(self, texts: list[str | None]) -> pa.StructArray:
        sides = self.tokens(texts)
        counts = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in sides]
        a, b = (np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64) for ids in sides)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last = np.cumsum(counts[0])[counts[0] > 0] - 1
        cuts = shared_cuts(ends_a, ends_b, last) if len(a) else last
        doc = np.repeat(np.arange(len(texts)), counts[0])
        per_text = np.append(0, np.cumsum(np.bincount(doc[cuts], minlength=len(texts))))
        borders = ends_a[cuts]
        groups = (self.write(a, b, np.searchsorted(cuts, np.arange(len(a))), np.searchsorted(borders, ends_b), counts[0] + counts[1])
                  if self.names else self.nest(a, b, cuts, np.searchsorted(ends_b, borders), per_text))
        # Between two neighbouring ends, of either side, exactly one pair of tokens overlaps.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
        left, right = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        wide = len(self.sizes[1])
        span = len(self.sizes[0]) * wide
        pairs, times = np.unique(doc[left] * span + a[left] * wide + b[right], return_counts=True)
        linked = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (pairs % span // wide, pairs % wide, times)], fields=list(LINKS.value_type))
        links = pa.ListArray.from_arrays(_offsets(np.searchsorted(pairs, np.arange(len(texts) + 1) * span)), linked)
        return pa.StructArray.from_arrays([pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(per_text)), groups, links],
                                          names=["n_a", "n_b", "n_groups", "groups", "links"])

    @staticmethod
    def nest(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, per_text: np.ndarray) -> pa.Array:
        """Groups as nested arrays, from the last token that each has on either side."""
        sides = [pa.ListArray.from_arrays(_offsets(np.append(0, last + 1)), pa.array(ids, pa.int32())) for ids, last in ((a, last_a), (b, last_b))]
        return pa.ListArray.from_arrays(_offsets(per_text), pa.StructArray.from_arrays(sides, fields=list(GROUPS.value_type)))

    def write(self, a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Groups as text, from the group of each token and the number of tokens of each text."""
        first, wide = 2 * len(self.sides[0].bytes_of), len(self.sides[1].bytes_of)
        names = np.concatenate([a + (np.diff(of_a, append=-1) != 0) * (first // 2), b + first + (np.diff(of_b, append=-1) != 0) * wide])
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        parts = list(map(self.names.__getitem__, names[order].tolist()))
        ends = np.cumsum(sizes).tolist()
        return pa.array(["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)], pa.string())


def _offsets(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.int32())


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, text_column: str = "text", into: str = "aligned",
          written: bool = False) -> DataFrame:
    """Add column ``into``: how two tokenizers' tokens of each whole text correspond.

    A struct of ``n_a`` and ``n_b``, the numbers of tokens; ``n_groups`` and ``groups``,
    in order, with the ids ``a`` and ``b`` of each, or if ``written`` as text like
    ``a1,a2|b1;a3|b2,b3``; and ``links``, the distinct pairs of ids
    whose bytes overlap, with how many ``times`` they do so in the text.

    ``byte_vocabulary`` and ``piece_model`` are paths that the driver reads.  The
    text gets a space in front.  Null and empty texts have no tokens, nor have texts
    that either tokenizer alters, such as one that holds U+2581.  Repeated rows stay.
    """
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        definitions = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = definitions.value
        aligner = Aligner(ByteTokens(first), PieceTokens(second), written)
        for rows, texts in text_slices(batches, text_column):
            found = aligner(texts)
            yield pa.RecordBatch.from_arrays([*rows.columns, found], schema=rows.schema.append(pa.field(into, found.type)))

    kept = docs.drop(into)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(into, T._parse_datatype_string(ALIGNED.format(AS_TEXT if written else AS_ARRAYS)))]))


class PairCounts:
    """Counts of the frequent pairs of ids, looked up for many texts at once."""

    def __init__(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray, best: np.ndarray):
        keys = a.astype(np.int64) << 32 | b.astype(np.int64)
        order = np.argsort(keys)
        # A key above all others stands behind them, so that every search ends inside.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.counts = np.append(counts[order].astype(np.int64), 0)
        self.best = np.append(best[order].astype(np.int64), 0)

    def __call__(self, links: pa.ListArray) -> list[pa.Array]:
        """Per text: links, best links and summed counts of frequent pairs, and the pairs that aren't frequent."""
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(links), 0).to_numpy(zero_copy_only=False)))
        a, b, times = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in links.flatten().flatten())
        wanted = a << 32 | b
        at = np.searchsorted(self.keys, wanted)
        rare = self.keys[at] != wanted
        known = np.where(rare, 0, times)
        sums = [np.append(0, np.cumsum(x))[ends] for x in (times, known * self.best[at], known * self.counts[at], rare)]
        rest = pa.StructArray.from_arrays([pa.array(x[rare], pa.int32()) for x in (a, b, times)], fields=list(LINKS.value_type))
        return [*(pa.array(np.diff(x)) for x in sums[:3]), pa.ListArray.from_arrays(_offsets(sums[3]), rest)]


def link_scores(aligned: DataFrame, links_column: str = "links", frequent: int = 500_000) -> DataFrame:
    """Replace the links of :func:`align` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is how many links of all rows hold it.  ``n_best``: links whose
    count is the highest that their ``b`` id reaches, ties included; ``count_sum``:
    the counts of all links.  Null links count as none; repeated rows count each.

    Pairs that take a share of 1 / ``frequent`` of all links are sent to every
    task: there can't be more than ``frequent`` of them.  All others are looked up by
    a join, in which none of them is a hot key, being rare.
    """
    spark = aligned.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        table.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    rows = stored(aligned.withColumnRenamed(links_column, "_links"), "token-links")
    links = rows.select(F.explode("_links").alias("l")).select("l.*")
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "token-pairs")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # at most a row per id of the vocabulary
    judged = counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    least = (counts.agg(F.sum("count")).first()[0] or 0) / frequent
    common = judged.where(F.col("count") >= least).toPandas()
    shared = spark.sparkContext.broadcast(PairCounts(*(common[c].to_numpy() for c in ("a", "b", "count", "best"))))
    new = pa.schema([("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("_rest", LINKS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, links = batch.columns
            yield pa.RecordBatch.from_arrays([*kept, *shared.value(links)], schema=pa.schema([*list(batch.schema)[:-1], *new]))

    kept = rows.drop("_links", "n_links", "n_best", "count_sum")
    schema = T.StructType([*kept.schema, *T._parse_datatype_string(
        "n_links long, n_best long, count_sum long, _rest array<struct<a: int, b: int, times: int>>")])
    scored = stored(rows.select(*kept.columns, "_links").mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()),
                    "token-scores")
    rare = (scored.select("_row", F.explode("_rest").alias("l")).select("_row", "l.*").join(judged, ["a", "b"]).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("count")).alias("_sum")))
    return scored.join(rare, "_row", "left").select(
        *kept.columns, "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
