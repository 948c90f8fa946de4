"""Records of large XML files, read in parallel.

A file is read in as many splits as it has blocks, and a split rarely starts at a
record.  Spark's text reader hands out whole stretches between two ``</``, whoever's
split they end in, so in file order each stretch starts with the name of an element
that closes.  Where that is a record's, a chunk ends.  What stands before the first
and behind the last such place of a split is joined with its neighbours' afterwards:
two pieces a split, and never more than a record at one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import work_dir

RECORD_KINDS = ("article", "inproceedings", "proceedings", "book", "incollection", "phdthesis", "mastersthesis", "www")
CLOSE = b"</"
WHOLE, HEAD, TAIL = 0, 1, 2  # a split without any record's end is one piece of kind HEAD, and ends no chunk
PIECES = "dump string, block long, start long, kind int, ends boolean, chunk binary"


def _pieces(batches: Iterator[pa.RecordBatch], record_end: re.Pattern) -> Iterator[list[tuple]]:
    """Rows of ``PIECES`` from the stretches of whole splits; ``start`` counts from the split's first stretch."""
    split, parts, start, at, kind, out = None, [], 0, 0, HEAD, []
    for batch in batches:
        for path, block, stretch in zip(*(column.to_pylist() for column in batch.columns)):
            if (path, block) != split:
                if split:
                    out.append((*split, start, kind if kind == HEAD else TAIL, False, CLOSE.join(parts)))
                split, parts, start, at, kind = (path, block), [], 0, 0, HEAD
            end = record_end.match(stretch)
            if end:
                out.append((*split, start, kind, True, CLOSE.join([*parts, end[0]])))
                parts, start, kind = [stretch[end.end():]], at + end.end(), WHOLE
            else:
                parts.append(stretch)
            at += len(stretch) + len(CLOSE)
        yield out
        out = []
    if split:
        yield [(*split, start, kind if kind == HEAD else TAIL, False, CLOSE.join(parts))]


def read_xml_chunks(spark: SparkSession, path: str | list[str], record_kinds: tuple[str, ...] = RECORD_KINDS) -> DataFrame:
    """Chunks of whole records: ``(dump, seq, chunk)``, with the file's path and the chunk's first byte in it.

    Where a file is split changes nothing.  Records of other kinds share a chunk with
    the next one of a known kind.  A comment or CDATA section must not hold the closing
    tag of a record.  The pieces are written once to the shared work folder.
    """
    record_end = re.compile(rb"(?:%s)\s*>" % b"|".join(kind.encode() for kind in record_kinds))
    schema = pa.schema([("dump", pa.string()), ("block", pa.int64()), ("start", pa.int64()), ("kind", pa.int32()),
                        ("ends", pa.bool_()), ("chunk", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches, record_end):
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    stretches = spark.read.option("lineSep", CLOSE.decode()).text(path).select(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary"))
    stored = work_dir(spark, "xml-pieces")
    stretches.mapInArrow(cut, PIECES).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    # A split's last piece tells its size.  One row per split, so windows over a file's splits are small.
    earlier = Window.partitionBy("dump").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.where(~F.col("ends")).select("dump", "block", (F.col("start") + F.length("chunk") + len(CLOSE)).alias("size"))
    splits = sizes.select("dump", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(splits, ["dump", "block"]).select("dump", (F.col("before") + F.col("start")).alias("seq"), "kind", "chunk")
    edges = placed.where(F.col("kind") != WHOLE)
    # A chunk over a border starts with a split's last piece; splits without a record's end only carry it on.
    so_far = Window.partitionBy("dump").orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, 0)
    joined = edges.withColumn("group", F.count(F.when(F.col("kind") == TAIL, 1)).over(so_far)).groupBy("dump", "group").agg(
        F.array_sort(F.collect_list(F.struct("seq", "kind", "chunk"))).alias("parts"))
    whole = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["chunk"],
                        lambda so_far, part: F.concat(so_far, F.lit(CLOSE), part["chunk"]))
    return placed.where(F.col("kind") == WHOLE).select("dump", "seq", "chunk").union(
        joined.select("dump", F.col("parts")[0]["seq"], whole))
