"""Numbering the lines of text files from 1, in file order, across many splits.

Text files carry no row index, and numbering in one task does not scale.  Each
line is tagged with its split (file path and split start offset) and with
``monotonically_increasing_id``, which rises by one per row inside a partition;
the lines of one split are consecutive rows of one partition.  The per-split
counts are a small table (one row per split), whose running sum gives each
split's first line number.  Spark broadcasts that table back while it is small,
so the numbering costs one extra pass over the tagged lines.

The tagged lines are checkpointed once so that the ids used for the counts are
the ids used for the numbering, even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def number_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(line_no, title)`` for every line of the text file(s), 1-based.

    Several files are numbered one after another in path order.  Blank lines
    are kept, so later numbers never shift.  Content is returned unchanged.
    """
    checkpoint_root(spark)
    paths = [path] if isinstance(path, str) else list(path)
    tagged = (spark.read.option("lineSep", "\n").text(paths)
              .select(F.col("value").alias("title"),
                      F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("rid"))
              .checkpoint(eager=True))
    splits = (tagged.groupBy("file", "block")
              .agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid")))
    # One row per split: a tiny table, so a single ordered window over it is cheap.
    ordered = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "block", "first_rid",
        F.coalesce(F.sum("n").over(ordered), F.lit(0)).alias("before"))
    return (tagged.join(offsets, ["file", "block"])
            .select((F.col("before") + (F.col("rid") - F.col("first_rid")) + 1).alias("line_no"),
                    "title"))
