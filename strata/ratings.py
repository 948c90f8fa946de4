"""Movie-rating documents: labelling and reports.

A rating document holds one rating with the rater's and the film's fields
copied in, including a struct of genre flags.  Re-imported copies repeat a
``rating_id``; reports that count documents use ``distinct_rating_documents``,
while the classic reports count every stored row.

A usable rating is neither NULL nor NaN.  Spark orders NaN above every number,
so every comparison on ratings is guarded by ``usable``.

Reports per genre turn the flag struct into the names of the true flags and
explode only those, so a document produces one row per genre it belongs to.
All aggregations here combine map-side first, so a film or user holding a large
share of the documents does not become one hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordered import running_max_before
from strata.operators.topk import top_k
from strata.session import checkpoint_root

# Release dates such as 01-Jan-1995 or 4-Feb-1971 (English month abbreviations).
RELEASE_DATE_PATTERN = r"^[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"


def usable(rating: Column | None = None) -> Column:
    r = F.col("rating") if rating is None else rating
    return r.isNotNull() & ~F.isnan(r)


def usable_rating() -> Column:
    """The rating where usable, else NULL (so averages skip it)."""
    return F.when(usable(), F.col("rating"))


def label_rule(rating: Column) -> Column:
    """``great`` from 4, ``ok`` from 2 up to 4, ``bad`` below 2 (usable ratings only)."""
    return (F.when(rating >= 4, F.lit("great"))
            .when(rating >= 2, F.lit("ok"))
            .otherwise(F.lit("bad")))


def label_ratings(df: DataFrame) -> DataFrame:
    """Set ``summary`` from the rating; documents without a usable rating keep their label."""
    return df.withColumn("summary", F.when(usable(), label_rule(F.col("rating")))
                         .otherwise(F.col("summary")))


def genre_names(df: DataFrame) -> list[str]:
    return list(df.schema["genre"].dataType.fieldNames())


def distinct_rating_documents(df: DataFrame) -> DataFrame:
    """One row per ``rating_id`` (copies are equal, so any copy serves).

    Meanwhile the genre flags are one number with two bits a flag, true and false.  A
    struct takes eight bytes a flag, and can't be aggregated without sorting all rows.
    """
    names = genre_names(df) if "genre" in df.columns else []
    if not 0 < len(names) <= 31:
        return df.dropDuplicates(["rating_id"])
    bits = [F.when(F.col("genre")[g], F.lit(1 << 2 * i)).when(~F.col("genre")[g], F.lit(2 << 2 * i)).otherwise(F.lit(0)).cast("long")
            for i, g in enumerate(names)]
    packed = F.when(F.col("genre").isNotNull(), reduce(Column.bitwiseOR, bits))
    flags = F.struct(*[F.when(F.col("genre").bitwiseAND(F.lit(3 << 2 * i)) != 0, F.col("genre").bitwiseAND(F.lit(1 << 2 * i)) != 0).alias(g)
                       for i, g in enumerate(names)])
    return (df.withColumn("genre", packed).dropDuplicates(["rating_id"])
            .withColumn("genre", F.when(F.col("genre").isNotNull(), flags)))


def flag(genre: str) -> Column:
    """The genre flag, false when the struct or the flag is NULL."""
    return F.coalesce(F.col("genre").getField(genre), F.lit(False))


def true_genres(names: list[str]) -> Column:
    """The names of the flags that are true."""
    return F.filter(F.array(*[F.when(flag(g), F.lit(g)) for g in names]), lambda x: x.isNotNull())


def with_true_genres(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per document and genre whose flag is true, as column ``genre_name``."""
    return df.withColumn("genre_name", F.explode(true_genres(names or genre_names(df))))


def age_band() -> Column:
    """Age band of the document's age; NULL age is 'unknown'."""
    age = F.col("age")
    return (F.when(age.isNull(), F.lit("unknown"))
            .when(age < 15, F.lit("under_15"))
            .when(age <= 24, F.lit("15_24"))
            .when(age <= 34, F.lit("25_34"))
            .when(age <= 44, F.lit("35_44"))
            .when(age <= 54, F.lit("45_54"))
            .otherwise(F.lit("55_plus")))


# Classic reports (every stored row counts) ---------------------------------

def count_genre_year(df: DataFrame, genre: str = "Animation", year: str = "1995") -> DataFrame:
    return (df.where(F.col("genre").getField(genre) & F.col("release_date").contains(year))
            .agg(F.count(F.lit(1)).alias("ratings")))


def young_repeat_viewers(df: DataFrame, genre: str = "Horror", age_below: int = 15,
                         more_than: int = 1) -> DataFrame:
    return (df.where((F.col("age") < age_below) & F.col("genre").getField(genre))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > more_than)
            .select("user_id").orderBy("user_id"))


def label_counts(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("summary").agg(F.count(F.lit(1)).alias("ratings"))
            .orderBy(F.col("ratings").asc(), F.col("summary").asc_nulls_first()))


def top_rated_in_genre(df: DataFrame, genre: str = "Adventure", min_count: int = 100,
                       k: int = 20) -> DataFrame:
    groups = (df.where(F.col("genre").getField(genre))
              .groupBy("movie_title")
              .agg(F.count(F.lit(1)).alias("n"), F.avg(usable_rating()).alias("average_rating"))
              .where(F.col("n") >= min_count)
              .select("movie_title", "average_rating"))
    return top_k(groups, [F.col("average_rating").desc_nulls_last(), F.col("movie_title").asc()], k)


def release_year_text(offset0: int = 7) -> Column:
    """Release date from a fixed 0-based offset to the end; NULL or short gives ''."""
    return F.substring(F.coalesce(F.col("release_date"), F.lit("")), offset0 + 1, 1 << 30)


def label_counts_by_year(labelled: DataFrame, limit: int = 100) -> DataFrame:
    return (labelled.select(release_year_text().alias("year"), "summary")
            .where(F.col("year") != "")
            .groupBy("year", "summary").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("year").asc(), F.col("summary").desc_nulls_last())
            .limit(limit))


# Document checks ------------------------------------------------------------

def rating_document_checks(df: DataFrame) -> DataFrame:
    """Rows failing each check, in one pass over the documents."""
    names = genre_names(df)
    r = F.col("rating")
    flags = F.array(*[F.col("genre").getField(g) for g in names])
    checks = {
        "rating_null": r.isNull(),
        "rating_nan": F.coalesce(F.isnan(r), F.lit(False)),
        "rating_out_of_range": usable() & ((r < 1) | (r > 5)),
        "genre_null": F.col("genre").isNull(),
        "genre_flag_null": F.col("genre").isNotNull() & F.exists(flags, lambda x: x.isNull()),
        "age_null": F.col("age").isNull(),
        "release_date_unreadable": ~F.coalesce(F.col("release_date").rlike(RELEASE_DATE_PATTERN),
                                               F.lit(False)),
        "stale_summary": F.col("summary").isNotNull() & usable()
                         & (F.col("summary") != label_rule(r)),
    }
    aggs = [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()]
    totals = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    ids = df.groupBy("rating_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_document"))
    stacked = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("rows"))
               for n in checks]
    per_check = totals.select(F.explode(F.array(*stacked)).alias("c")).select("c.*")
    repeated = ids.select(F.lit("repeated_document").alias("check_name"),
                          F.col("repeated_document").cast("bigint").alias("rows"))
    return per_check.unionByName(repeated)


# Profiles over distinct documents ------------------------------------------

def genre_rating_summary(docs: DataFrame) -> DataFrame:
    names = genre_names(docs)
    per = (with_true_genres(docs, names).groupBy("genre_name")
           .agg(F.count(F.lit(1)).alias("ratings"),
                F.count(usable_rating()).alias("rated"),
                F.avg(usable_rating()).alias("average_rating"),
                F.countDistinct("user_id").alias("users")))
    all_genres = docs.sparkSession.createDataFrame([(g,) for g in names], "genre_name STRING")
    return (all_genres.join(per, "genre_name", "left")
            .select(F.col("genre_name").alias("genre"),
                    F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                    F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
                    "average_rating",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def user_rating_stats(docs: DataFrame) -> DataFrame:
    return docs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(usable_rating()).alias("average_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def movie_rating_stats(docs: DataFrame) -> DataFrame:
    good = usable_rating()
    return docs.groupBy("movie_id").agg(
        F.min_by("movie_title", "rating_id").alias("movie_title"),
        F.count(F.lit(1)).alias("ratings"),
        F.count(good).alias("rated"),
        F.avg(good).alias("average_rating"),
        F.count(F.when(good >= 4, F.lit(1))).alias("great"),
        F.count(F.when((good >= 2) & (good < 4), F.lit(1))).alias("ok"),
        F.count(F.when(good < 2, F.lit(1))).alias("bad"))


def ratings_by_age_band(docs: DataFrame) -> DataFrame:
    return docs.groupBy(age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(usable_rating()).alias("average_rating"),
        F.countDistinct("user_id").alias("users"))


def release_year() -> Column:
    """Last four characters of the release date as INT when they are four digits."""
    tail = F.substring(F.col("release_date"), -4, 4)
    return F.when(tail.rlike(r"^[0-9]{4}$") & (F.length("release_date") >= 4), tail.cast("int"))


def genre_year_counts(docs: DataFrame) -> DataFrame:
    return (with_true_genres(docs).groupBy(F.col("genre_name").alias("genre"),
                                           release_year().alias("release_year"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg(usable_rating()).alias("average_rating")))


def age_genre_ratings(docs: DataFrame) -> DataFrame:
    return (with_true_genres(docs).groupBy(age_band().alias("age_band"),
                                           F.col("genre_name").alias("genre"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg(usable_rating()).alias("average_rating")))


def movie_title_conflicts(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("movie_title")
            .agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"),
                 F.count(F.lit(1)).alias("ratings"))
            .where(F.size("movie_ids") >= 2))


def user_profile_conflicts(docs: DataFrame) -> DataFrame:
    return (docs.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("age")).alias("ages"),
                 F.array_sort(F.collect_set("gender")).alias("genders"),
                 F.count(F.lit(1)).alias("documents"))
            .where((F.size("ages") >= 2) | (F.size("genders") >= 2)))


def late_ratings(docs: DataFrame, tolerance_seconds: int = 3600, range_rows: int = 250_000) -> DataFrame:
    """Documents rated more than ``tolerance_seconds`` before an earlier arrival.

    The two columns are checkpointed, since finding the ranges reads them several times.
    """
    checkpoint_root(docs.sparkSession)
    fronted = running_max_before(docs.select("rating_id", "rated_at").checkpoint(), "rating_id", "rated_at",
                                 "front", range_rows)
    gap = F.unix_micros("front") - F.unix_micros("rated_at")
    return (fronted.where(gap > tolerance_seconds * 1_000_000)
            .select("rating_id", "rated_at", F.floor(gap / 1_000_000).cast("bigint").alias("lateness_seconds")))


def approx_median_rating_by_genre(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median usable rating per genre; rank error at most n / accuracy."""
    return (with_true_genres(docs.where(usable()))
            .groupBy(F.col("genre_name").alias("genre"))
            .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


def approx_distinct_raters_by_movie(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct raters per film from mergeable HLL sketches (~0.8% standard error).

    Small counts stay in the sketch's exact list mode, so they are exact.
    """
    return (df.groupBy("movie_id")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)))
                 .cast("bigint").alias("raters")))


def genre_pair_counts(docs: DataFrame) -> DataFrame:
    """Per unordered pair of genre flags set together: documents and mean usable rating.

    Each document's true flags form a sorted array, and the pairs are built
    from it with array functions, so a document yields its own pairs (at most
    one per pair of declared genres) without any join.  ``genre_a < genre_b``.
    """
    names = genre_names(docs)
    tags = F.array_sort(true_genres(names))
    pairs = F.flatten(F.transform(
        tags, lambda x, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                                       lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    return (docs.select(F.explode(pairs).alias("p"), usable_rating().alias("r"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("r").alias("average_rating")))
