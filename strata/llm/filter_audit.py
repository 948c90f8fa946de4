"""What each filter of a cleaning pipeline removes, for every order in which the filters could run.

A document's failures are a mask with one bit per filter.  Counted by part and mask,
a corpus of any size shrinks to at most ``2 ** filters`` cells a part.  A recursive
query then extends orders of filters by one unused filter at a time: it carries the
bits applied so far, and every level of the recursion sums that step's figures over
the cells.  Orders that begin alike share their first steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root, settings

STEPS_SQL = """
WITH RECURSIVE steps AS (
    SELECT part, cells, filters, '' AS filter_order, 0 AS applied, 0 AS step,
           0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {cells}
    UNION ALL
    SELECT s.part, s.cells, s.filters, s.filter_order || f.letter, s.applied | f.bit, s.step + 1,
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask & (s.applied | f.bit) = 0, c.documents, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.documents, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask & f.bit <> 0 AND c.mask & s.applied <> 0, c.documents, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask = f.bit, c.documents, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.good, 0L)),
           aggregate(s.cells, 0L, (n, c) -> n + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.toxic, 0L))
    FROM steps s LATERAL VIEW explode(filter(s.filters, f -> s.applied & f.bit = 0)) AS f
)
SELECT * EXCEPT (cells, filters, applied) FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on a whole text alone; null counts as empty.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are capital letters A to Z.  D: a sign of code or markup.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": capitals * 100 > F.length(text) * 5, "D": text.rlike(r"[#$%&*|]")}


def mask_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part_column: str = "source",
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents by ``part`` and failure ``mask``: ``documents``, ``good`` and ``toxic`` ones.

    Bit k belongs to the k-th filter; the bit after the last one marks texts that
    a row with a smaller id has too, in any part.  Copies are counted per text and
    part before they meet, so a text repeated in a third of all rows is a few rows.
    """
    bits = [F.when(fails, F.lit(1 << k)).otherwise(0) for k, fails in enumerate(filters.values())]
    marked = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("mask"))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    flags = [F.coalesce(flag, F.lit(0)).cast("long").alias(flag) for flag in ("good", "toxic")]
    rows = marked.join(known, "id", "left").select("id", "part", "digest", "mask", *flags).groupBy(
        "id", "part", "digest", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    # Per text and kind of row: all rows, and those of the smallest id; rows without an id are nobody's copy.
    kinds = rows.groupBy("digest", "part", "mask", "good", "toxic", F.col("id").isNull().alias("nameless")).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"))
    first = F.min("first").over(Window.partitionBy("digest"))
    spared = F.when(F.col("nameless"), F.col("n")).when(F.col("first") == first, F.col("n_first")).otherwise(0)
    split = kinds.withColumn("spared", spared).select(
        "part", "good", "toxic",
        F.explode(F.array(F.struct("mask", F.col("spared").alias("n")),
                          F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("spared")).alias("n")))).alias("cell"))
    n = F.col("cell.n")
    return split.groupBy("part", "cell.mask").agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, copies: str = "E",
                  part_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per part, order of all filters and step, zeros included.

    ``filters`` maps single letters to failure conditions over the documents'
    columns, by default :func:`text_filters`; ``copies`` names one more, for texts
    that a smaller id has too.  ``kept``: documents left after the step.  ``removed``:
    those it removes; ``redundant``: those it would, had they not gone earlier;
    ``unique_fails``: those that fail this filter only.  ``good_lost`` and
    ``toxic_lost``: removed here, and labelled ``quality`` or ``toxic`` 1.
    ``shapley``: what the step's filter removes, summed over all orders.

    Null parts and texts count as empty ones; a condition that is null is no failure.
    Repeated rows count each, without being copies of their own id, and so do rows
    without an id.  Empty tables give no rows.  Up to seven filters are sensible.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    filters = text_filters(F.col(text_column)) if filters is None else filters
    letters = [*filters, copies]
    cells = mask_cells(docs, labels, filters, part_column, id_column, text_column).groupBy("part").agg(
        F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells")).checkpoint()
    bits = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(1 << k).alias("bit")) for k, letter in enumerate(letters)])
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "-1"}):  # rows grow with the number of parts
        steps = spark.sql(STEPS_SQL, cells=cells.withColumn("filters", bits)).checkpoint()
    orders = steps.where(F.col("step") == len(letters)).select(
        "part", F.col("filter_order").alias("whole"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("upto"))
    joined = orders.join(steps.withColumnRenamed("part", "of"), (F.col("part") == F.col("of"))
                         & (F.expr("substring(whole, 1, upto)") == F.col("filter_order")))
    everywhere = Window.partitionBy("part", F.substring("filter_order", -1, 1))
    return joined.select("part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
                         "good_lost", "toxic_lost", F.sum("removed").over(everywhere).alias("shapley"))
