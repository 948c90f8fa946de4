"""Movie-rating jobs over a folder holding ``movie_ratings``.

Documents are read with a declared schema, so a folder with a drifting or
partial schema fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import film_overlap, rating_model, ratings
from strata.session import checkpoint_root, work_dir
from strata.sinks import write_and_read, write_table
from strata.sources.json_documents import read_json_documents
from strata.sources.tables import table_path

GENRE_FLAGS = ["unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
               "Documentary", "Drama", "Fantasy", "Film_Noir", "Horror", "Musical", "Mystery",
               "Romance", "Sci_Fi", "Thriller", "War", "Western"]

RATING_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("video_release_date", T.StringType()),
    T.StructField("imdb_url", T.StringType()),
    T.StructField("genre", T.StructType([T.StructField(g, T.BooleanType()) for g in GENRE_FLAGS])),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("summary", T.StringType()),
])


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's rating documents; a table without one of the columns is refused."""
    missing = set(RATING_SCHEMA.names) - set(spark.read.parquet(table_path(folder, "movie_ratings")).columns)
    if missing:
        raise ValueError(f"movie_ratings lacks {', '.join(sorted(missing))}")
    return spark.read.schema(RATING_SCHEMA).parquet(table_path(folder, "movie_ratings"))


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.distinct_rating_documents(read_ratings(spark, folder))


def ratings_from_json(spark: SparkSession, path: str | list[str], out: str | None = None) -> DataFrame:
    """Rating documents from JSON lines, with the names of their genres; malformed lines are kept and set aside.

    ``out`` must be new; it gets ``documents``, which is returned, and ``rejects``.
    """
    out = out or work_dir(spark, "rating_documents")
    docs = read_json_documents(spark, path, RATING_SCHEMA)
    genres = F.when(F.col("malformed").isNull(), F.array_sort(ratings.true_genres(GENRE_FLAGS)))
    read = write_and_read(spark, docs.select("rating_id", "user_id", "age", "movie_id", "movie_title", "release_date", genres.alias("genres"),
                                             "rating", "rated_at", "summary", "malformed"), f"{out}/documents")
    write_table(read.where("malformed is not null").select("malformed"), f"{out}/rejects")
    return read


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films whose fans overlap most with each film's own."""
    return film_overlap.similar_movies(read_ratings(spark, folder))


def count_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.count_genre_year(read_ratings(spark, folder))


def young_repeat_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.young_repeat_viewers(read_ratings(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.label_counts(ratings.label_ratings(read_ratings(spark, folder)))


def top_rated_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.top_rated_in_genre(read_ratings(spark, folder))


def label_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.label_counts_by_year(ratings.label_ratings(read_ratings(spark, folder)))


def rating_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label every document, write the labelled snapshot, then write the five reports.

    The snapshot is the input of every report, so labelling runs once.
    Returns ``(report, rows)`` per report.
    """
    out = out or work_dir(spark, "rating_reports")
    write_table(ratings.label_ratings(read_ratings(spark, folder)), f"{out}/labelled")
    labelled = spark.read.schema(RATING_SCHEMA).parquet(f"{out}/labelled")
    reports = {
        "count_genre_year": ratings.count_genre_year(labelled),
        "young_repeat_viewers": ratings.young_repeat_viewers(labelled),
        "label_counts": ratings.label_counts(labelled),
        "top_rated_in_genre": ratings.top_rated_in_genre(labelled),
        "label_counts_by_year": ratings.label_counts_by_year(labelled),
    }
    counts = []
    for name, report in reports.items():
        # One row per viewer has no bound; the other reports are short and fit one file.
        partitions = None if name == "young_repeat_viewers" else 1
        written = write_and_read(spark, report, f"{out}/{name}", partitions=partitions)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def rating_document_checks(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_document_checks(read_ratings(spark, folder))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_rating_summary(_docs(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_rating_stats(_docs(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_stats(_docs(spark, folder))


def ratings_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_by_age_band(_docs(spark, folder))


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_year_counts(_docs(spark, folder))


def age_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.age_genre_ratings(_docs(spark, folder))


def movie_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_title_conflicts(_docs(spark, folder))


def user_profile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_profile_conflicts(_docs(spark, folder))


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.late_ratings(_docs(spark, folder))


def approx_median_rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.approx_median_rating_by_genre(_docs(spark, folder))


def approx_distinct_raters_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.approx_distinct_raters_by_movie(read_ratings(spark, folder))


def rating_predictor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train the rating model on non-holdout documents, keep it, and score with it.

    Returns one row per holdout document and per document without a usable
    rating: ``rating_id, predicted_rating, holdout``.  The model is saved under
    ``out/model`` and the scores come from the saved copy.
    """
    out = out or work_dir(spark, "rating_predictor")
    docs = _docs(spark, folder)
    held = ratings.usable() & rating_model.holdout_rule()
    rating_model.fit(docs.where(~held)).save(f"{out}/model")
    model = rating_model.RatingModel.load(spark, f"{out}/model")
    targets = docs.where(held | ~ratings.usable())
    return model.predict(targets).select("rating_id", "predicted_rating", held.alias("holdout"))


def movie_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best unrated films, from the model trained on all documents."""
    checkpoint_root(spark)
    docs = _docs(spark, folder).select("rating_id", "user_id", "age", "gender", "movie_id", "movie_title",
                                       "rating").checkpoint()
    model = rating_model.fit(docs)
    titles = docs.groupBy("movie_id").agg(F.min_by("movie_title", "rating_id").alias("movie_title"))
    return (rating_model.recommend(model, docs, k).join(titles, "movie_id")
            .select("user_id", "place", "movie_id", "movie_title", "predicted_rating"))


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct documents and mean usable rating per pair of genres set together."""
    return ratings.genre_pair_counts(_docs(spark, folder))
