"""Streaming in-link counts over adjacency lines as they arrive.

Lines are parsed exactly as in the batch scan; each micro-batch adds its link
rows to a per-page count kept in Spark's state store (partial counts are
combined map-side, so a page receiving a large share of links is no hot task).
Unreadable lines and tokens are quarantined by a second, stateless query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.sources.link_lines import link_rejects, parse_link_lines
from strata.streaming.runner import all_rows, appended, keyed_updates, latest_rows, run_available

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])
IN_DEGREE_SCHEMA = T.StructType([T.StructField("dst", T.LongType()),
                                 T.StructField("links", T.LongType())])
REJECT_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                              T.StructField("reason", T.StringType()),
                              T.StructField("pos", T.IntegerType()),
                              T.StructField("token", T.StringType())])


def in_degree_writers(lines: DataFrame, out: str) -> list[DataStreamWriter]:
    """Writers for the in-degree table and the rejects table under ``out``."""
    counts = (parse_link_lines(lines.select("line_no", "line"))
              .groupBy("dst").agg(F.count(F.lit(1)).alias("links")))
    return [keyed_updates(counts, f"{out}/in_degrees", f"{out}/_checkpoints/in_degrees"),
            appended(link_rejects(lines.select("line_no", "line")), f"{out}/rejects",
                     f"{out}/_checkpoints/rejects")]


def update_in_degrees(lines: DataFrame, out: str) -> None:
    """Consume every line available now (resuming from the checkpoint), then stop."""
    run_available(in_degree_writers(lines, out))


def current_in_degrees(spark: SparkSession, out: str) -> DataFrame:
    """``(dst, links)`` over all lines consumed so far."""
    return latest_rows(spark, f"{out}/in_degrees", IN_DEGREE_SCHEMA, ["dst"])


def current_link_rejects(spark: SparkSession, out: str) -> DataFrame:
    return all_rows(spark, f"{out}/rejects", REJECT_SCHEMA)
