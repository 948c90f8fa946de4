"""Reference SQL (DuckDB dialect) for the movie-rating jobs, over ``movie_ratings``."""

from __future__ import annotations

from strata.plans.ratings import GENRE_FLAGS

_USABLE = "(rating IS NOT NULL AND NOT isnan(rating))"
_GOOD = f"CASE WHEN {_USABLE} THEN rating END"
_LABEL = (f"CASE WHEN {_USABLE} THEN (CASE WHEN rating >= 4 THEN 'great' WHEN rating >= 2 THEN 'ok' "
          f"ELSE 'bad' END) ELSE summary END")
_DOCS = "docs AS (SELECT * FROM movie_ratings QUALIFY row_number() OVER (PARTITION BY rating_id) = 1)"
_LABELLED = f"labelled AS (SELECT * REPLACE ({_LABEL} AS summary) FROM movie_ratings)"
_BAND = """CASE WHEN age IS NULL THEN 'unknown' WHEN age < 15 THEN 'under_15'
  WHEN age <= 24 THEN '15_24' WHEN age <= 34 THEN '25_34' WHEN age <= 44 THEN '35_44'
  WHEN age <= 54 THEN '45_54' ELSE '55_plus' END"""
_TRUE_GENRES = " UNION ALL ".join(
    f"SELECT d.*, '{g}' AS genre_name FROM docs d WHERE coalesce(d.genre.{g}, false)"
    for g in GENRE_FLAGS)
_GENRE_ROWS = f"doc_genres AS ({_TRUE_GENRES})"

COUNT_GENRE_YEAR_SQL = """SELECT count(*) AS ratings FROM movie_ratings
WHERE coalesce(genre.Animation, false) AND coalesce(contains(release_date, '1995'), false)"""

YOUNG_REPEAT_VIEWERS_SQL = """SELECT user_id FROM movie_ratings
WHERE age < 15 AND coalesce(genre.Horror, false)
GROUP BY user_id HAVING count(*) > 1 ORDER BY user_id"""

LABEL_COUNTS_SQL = f"""WITH {_LABELLED}
SELECT summary, count(*) AS ratings FROM labelled GROUP BY summary
ORDER BY ratings, summary NULLS FIRST"""

TOP_RATED_IN_GENRE_SQL = f"""WITH g AS (
  SELECT movie_title, avg({_GOOD}) AS average_rating FROM movie_ratings
  WHERE coalesce(genre.Adventure, false) GROUP BY movie_title HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST, movie_title) AS INTEGER) AS place,
       movie_title, average_rating
FROM g ORDER BY average_rating DESC NULLS LAST, movie_title LIMIT 20"""

LABEL_COUNTS_BY_YEAR_SQL = f"""WITH {_LABELLED},
y AS (SELECT substr(coalesce(release_date, ''), 8) AS year, summary FROM labelled)
SELECT year, summary, count(*) AS count FROM y WHERE year <> ''
GROUP BY year, summary ORDER BY year, summary DESC NULLS LAST LIMIT 100"""

RATING_REPORTS_SQL = f"""
SELECT 'count_genre_year' AS report, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'young_repeat_viewers', count(*) FROM ({YOUNG_REPEAT_VIEWERS_SQL})
UNION ALL SELECT 'label_counts', count(*) FROM ({LABEL_COUNTS_SQL})
UNION ALL SELECT 'top_rated_in_genre', count(*) FROM ({TOP_RATED_IN_GENRE_SQL})
UNION ALL SELECT 'label_counts_by_year', count(*) FROM ({LABEL_COUNTS_BY_YEAR_SQL})"""

_FLAG_NULL = " OR ".join(f"genre.{g} IS NULL" for g in GENRE_FLAGS)
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

RATING_DOCUMENT_CHECKS_SQL = f"""
SELECT 'rating_null' AS check_name, count(*) FILTER (WHERE rating IS NULL) AS rows FROM movie_ratings
UNION ALL SELECT 'rating_nan', count(*) FILTER (WHERE isnan(rating)) FROM movie_ratings
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE {_USABLE} AND (rating < 1 OR rating > 5)) FROM movie_ratings
UNION ALL SELECT 'genre_null', count(*) FILTER (WHERE genre IS NULL) FROM movie_ratings
UNION ALL SELECT 'genre_flag_null', count(*) FILTER (WHERE genre IS NOT NULL AND ({_FLAG_NULL})) FROM movie_ratings
UNION ALL SELECT 'age_null', count(*) FILTER (WHERE age IS NULL) FROM movie_ratings
UNION ALL SELECT 'release_date_unreadable',
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(release_date, '[0-9]{{1,2}}-({_MONTHS})-[0-9]{{4}}'), false))
  FROM movie_ratings
UNION ALL SELECT 'stale_summary', count(*) FILTER (WHERE summary IS NOT NULL AND {_USABLE}
  AND summary <> (CASE WHEN rating >= 4 THEN 'great' WHEN rating >= 2 THEN 'ok' ELSE 'bad' END)) FROM movie_ratings
UNION ALL SELECT 'repeated_document', count(*) - count(DISTINCT rating_id) FROM movie_ratings"""

GENRE_RATING_SUMMARY_SQL = f"""WITH {_DOCS}, {_GENRE_ROWS},
names AS (SELECT unnest({GENRE_FLAGS!r}) AS genre),
per AS (SELECT genre_name, count(*) AS ratings, count({_GOOD}) AS rated, avg({_GOOD}) AS average_rating,
               count(DISTINCT user_id) AS users FROM doc_genres GROUP BY genre_name)
SELECT n.genre, coalesce(p.ratings, 0) AS ratings, coalesce(p.rated, 0) AS rated, p.average_rating,
       coalesce(p.users, 0) AS users
FROM names n LEFT JOIN per p ON p.genre_name = n.genre"""

USER_RATING_STATS_SQL = f"""WITH {_DOCS}
SELECT user_id, count(*) AS ratings, avg({_GOOD}) AS average_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM docs GROUP BY user_id"""

MOVIE_RATING_STATS_SQL = f"""WITH {_DOCS}
SELECT movie_id, arg_min(movie_title, rating_id) AS movie_title, count(*) AS ratings,
       count({_GOOD}) AS rated, avg({_GOOD}) AS average_rating,
       count(*) FILTER (WHERE {_USABLE} AND rating >= 4) AS great,
       count(*) FILTER (WHERE {_USABLE} AND rating >= 2 AND rating < 4) AS ok,
       count(*) FILTER (WHERE {_USABLE} AND rating < 2) AS bad
FROM docs GROUP BY movie_id"""

RATINGS_BY_AGE_BAND_SQL = f"""WITH {_DOCS}
SELECT {_BAND} AS age_band, count(*) AS ratings, avg({_GOOD}) AS average_rating,
       count(DISTINCT user_id) AS users
FROM docs GROUP BY 1"""

GENRE_YEAR_COUNTS_SQL = f"""WITH {_DOCS}, {_GENRE_ROWS}
SELECT genre_name AS genre,
       CASE WHEN regexp_full_match(right(release_date, 4), '[0-9]{{4}}') AND length(release_date) >= 4
            THEN CAST(right(release_date, 4) AS INTEGER) END AS release_year,
       count(*) AS ratings, avg({_GOOD}) AS average_rating
FROM doc_genres GROUP BY 1, 2"""

AGE_GENRE_RATINGS_SQL = f"""WITH {_DOCS}, {_GENRE_ROWS}
SELECT {_BAND} AS age_band, genre_name AS genre, count(*) AS ratings, avg({_GOOD}) AS average_rating
FROM doc_genres GROUP BY 1, 2"""

MOVIE_TITLE_CONFLICTS_SQL = f"""WITH {_DOCS}
SELECT movie_title, list_sort(list(DISTINCT movie_id)) AS movie_ids, count(*) AS ratings
FROM docs GROUP BY movie_title HAVING count(DISTINCT movie_id) >= 2"""

USER_PROFILE_CONFLICTS_SQL = f"""WITH {_DOCS}
SELECT user_id,
       list_sort(list(DISTINCT age) FILTER (WHERE age IS NOT NULL)) AS ages,
       list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)) AS genders,
       count(*) AS documents
FROM docs GROUP BY user_id
HAVING count(DISTINCT age) >= 2 OR count(DISTINCT gender) >= 2"""

LATE_RATINGS_SQL = f"""WITH {_DOCS},
f AS (SELECT rating_id, rated_at,
             max(rated_at) OVER (ORDER BY rating_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
      FROM docs)
SELECT rating_id, rated_at,
       CAST(floor((epoch_us(front) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM f WHERE epoch_us(front) - epoch_us(rated_at) > CAST(3600000000 AS BIGINT)"""

GENRE_PAIR_COUNTS_SQL = f"""WITH {_DOCS}, {_GENRE_ROWS}
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS ratings,
       avg(CASE WHEN (a.rating IS NOT NULL AND NOT isnan(a.rating)) THEN a.rating END) AS average_rating
FROM doc_genres a JOIN doc_genres b ON a.rating_id = b.rating_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name"""
