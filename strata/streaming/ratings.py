"""Streaming counts over rating documents as they arrive.

Re-imported copies of a document repeat its ``rating_id`` and may arrive well
after the original, so every job first drops rows whose ``rating_id`` was seen
before, with Spark's streaming deduplication (the ids seen are operator state,
checkpointed with the query).  The counts themselves are streaming aggregates
kept in the state store and written in update mode; each aggregate combines
map-side first, so a film holding a tenth of the stream is no hot task.

Daily counts accept documents however late they arrive: the state per day is
one small row, so keeping every day costs little.  Where the input guarantees a
bound on lateness, ``late_days`` adds a watermark on ``rated_at`` so the job
forgets ids and days older than that bound; documents later than it would then
be ignored, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.ratings import label_ratings, usable_rating
from strata.streaming.runner import keyed_updates, latest_rows, run_available

LABEL_COUNT_SCHEMA = T.StructType([T.StructField("summary", T.StringType()),
                                   T.StructField("ratings", T.LongType())])
DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                             T.StructField("ratings", T.LongType()),
                             T.StructField("average_rating", T.DoubleType())])
MOVIE_COUNT_SCHEMA = T.StructType([T.StructField("movie_id", T.LongType()),
                                   T.StructField("ratings", T.LongType()),
                                   T.StructField("average_rating", T.DoubleType())])


def _checkpoint(out: str, name: str) -> str:
    return f"{out}/_checkpoints/{name}"


# Label counts ----------------------------------------------------------------

def label_count_writer(docs: DataFrame, out: str) -> DataStreamWriter:
    counts = (label_ratings(docs.select("rating_id", "rating", "summary"))
              .dropDuplicates(["rating_id"])
              .groupBy("summary").agg(F.count(F.lit(1)).alias("ratings")))
    return keyed_updates(counts, f"{out}/label_counts", _checkpoint(out, "label_counts"))


def update_label_counts(docs: DataFrame, out: str) -> None:
    run_available([label_count_writer(docs, out)])


def current_label_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(summary, ratings)``; NULL is a label of its own."""
    return latest_rows(spark, f"{out}/label_counts", LABEL_COUNT_SCHEMA, ["summary"])


# Daily counts ----------------------------------------------------------------

def daily_rating_writer(docs: DataFrame, out: str, late_days: int | None = None) -> DataStreamWriter:
    """Per UTC day of ``rated_at``: distinct documents and mean usable rating.

    With ``late_days`` the watermark trails the latest ``rated_at`` by one day
    more than that bound, so a document exactly ``late_days`` late still counts.
    """
    rows = docs.select("rating_id", "rated_at", "rating")
    if late_days is not None:
        rows = rows.withWatermark("rated_at", f"{late_days + 1} days")
        rows = rows.dropDuplicates(["rating_id", "rated_at"])
        day_key = F.window("rated_at", "1 day")
        # Windows are aligned to the epoch, i.e. to UTC days, whatever the session zone.
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    else:
        rows = rows.dropDuplicates(["rating_id"])
        day_key = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int")).alias("day")
        day = F.col("day")
    per_day = (rows.groupBy(day_key)
               .agg(F.count(F.lit(1)).alias("ratings"),
                    F.avg(usable_rating()).alias("average_rating"))
               .select(day.alias("day"), "ratings", "average_rating"))
    return keyed_updates(per_day, f"{out}/daily_ratings", _checkpoint(out, "daily_ratings"))


def update_daily_ratings(docs: DataFrame, out: str, late_days: int | None = None) -> None:
    run_available([daily_rating_writer(docs, out, late_days)])


def current_daily_ratings(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, f"{out}/daily_ratings", DAILY_SCHEMA, ["day"])


# Per-film counts -------------------------------------------------------------

def movie_count_writer(docs: DataFrame, out: str) -> DataStreamWriter:
    per_movie = (docs.select("rating_id", "movie_id", "rating")
                 .dropDuplicates(["rating_id"])
                 .groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("ratings"),
                      F.avg(usable_rating()).alias("average_rating")))
    return keyed_updates(per_movie, f"{out}/movie_counts", _checkpoint(out, "movie_counts"))


def update_movie_counts(docs: DataFrame, out: str) -> None:
    run_available([movie_count_writer(docs, out)])


def current_movie_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, f"{out}/movie_counts", MOVIE_COUNT_SCHEMA, ["movie_id"])
