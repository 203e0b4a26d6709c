"""DuckDB SQL reference queries that compute the expected results of the movie jobs and reports."""

from cellreel.plans.sql import (
    MOVIE_GENRES,
    MOVIE_RECORDS,
    RATING_RECORDS,
    UTC_TIME,
    body,
    explode_genres,
    trim,
)

_LISTED = explode_genres("movies")
_BY_GENRE = f"{MOVIE_GENRES} JOIN ratings USING (movie_id)"
_MOST_RATED_FIRST = "n DESC, title NULLS LAST, movie_id"
_ENTRY = "{movie_id: movie_id, title: title, n: n}"
_FINITE_RATINGS = "(SELECT * FROM ratings WHERE isfinite(rating))"


def _top_five_sql(relation: str, partition_by: str, order: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank
        FROM {relation} QUALIFY rank <= 5)"""


def _bias_iteration_ctes(i: int) -> str:
    return f"""
        movies{i} AS MATERIALIZED (
            SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, any_value(mu) AS mean,
                   sum(rating - mu - user_offset) / (count(*) + 5) AS movie_offset
            FROM used JOIN users{i - 1} USING (user_id) GROUP BY movie_id),
        users{i} AS MATERIALIZED (
            SELECT user_id, sum(rating - mu - movie_offset) / (count(*) + 5) AS user_offset
            FROM used JOIN movies{i} USING (movie_id) GROUP BY user_id)"""


AVERAGE_RATING_PER_GENRE = f"""
    SELECT genre, avg(rating) AS avg_rating, count(*) AS n
    FROM {explode_genres(MOVIE_RECORDS)} JOIN {RATING_RECORDS} USING (movie_id)
    WHERE rating IS NOT NULL GROUP BY genre"""

RATING_TOTALS_PER_TITLE_GENRE = f"""
    WITH split_movies AS (
        SELECT {trim("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
        FROM (SELECT string_split(line, ',') AS f FROM {body("movie_lines")}) WHERE len(f) = 3)
    SELECT title, genre, sum(rating) AS rating_sum, count(*) AS n
    FROM {explode_genres("split_movies")} JOIN {RATING_RECORDS} USING (movie_id)
    WHERE rating IS NOT NULL GROUP BY title, genre"""

TOP_MOVIES_PER_GENRE = f"""
    WITH counts AS (SELECT movie_id, count(*) AS n FROM {RATING_RECORDS} GROUP BY movie_id),
    entries AS (SELECT * FROM {explode_genres(MOVIE_RECORDS)} JOIN counts USING (movie_id))
    SELECT genre, rank, title, n FROM {_top_five_sql("entries", "genre", _MOST_RATED_FIRST)}"""

EXPLODE_MOVIE_GENRES = f"SELECT * FROM {_LISTED}"

COUNT_RATINGS_PER_MOVIE = (
    "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id"
)

MEAN_RATING_PER_MOVIE = f"""
    SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n
    FROM {_FINITE_RATINGS} GROUP BY movie_id"""

JOIN_GENRES_RATINGS = f"""
    SELECT genre, movie_id, title, user_id, rating, ts
    FROM {_LISTED} JOIN ratings USING (movie_id)"""

RATINGS_BY_TITLE_AND_GENRE = f"SELECT title, genre, rating FROM ({JOIN_GENRES_RATINGS})"

JOIN_GENRES_RATING_COUNTS = f"""
    SELECT genre, movie_id, title, n
    FROM {_LISTED} JOIN ({COUNT_RATINGS_PER_MOVIE}) USING (movie_id)"""

MOST_RATED_PER_GENRE = f"""
    SELECT genre, rank, movie_id, title, n
    FROM {_top_five_sql(f"({JOIN_GENRES_RATING_COUNTS})", "genre", _MOST_RATED_FIRST)}"""

MOST_RATED_LISTS = f"""
    SELECT genre, list({_ENTRY} ORDER BY rank) AS movies
    FROM ({MOST_RATED_PER_GENRE}) GROUP BY genre"""

COLLECT_MOVIES_PER_GENRE = f"""
    SELECT genre, count(*) AS n_entries, list({_ENTRY} ORDER BY {_MOST_RATED_FIRST}) AS entries
    FROM ({JOIN_GENRES_RATING_COUNTS}) GROUP BY genre"""

MOVIE_PAGES_PER_GENRE = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY genre ORDER BY {_MOST_RATED_FIRST}) AS rank
        FROM ({JOIN_GENRES_RATING_COUNTS}))
    SELECT genre, (rank + 99) // 100 AS page, list({_ENTRY} ORDER BY rank) AS entries
    FROM ranked GROUP BY genre, page"""

MOVIE_POPULARITY_RANKING = """
    WITH counts AS (
        SELECT movie_id, count(*) AS n, avg(rating) FILTER (isfinite(rating)) AS avg_rating
        FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
    SELECT row_number() OVER popularity AS position, movie_id, title, n, avg_rating,
           sum(n) OVER popularity / sum(n) OVER () AS cumulative_share
    FROM counts LEFT JOIN movies USING (movie_id)
    WINDOW popularity AS (ORDER BY n DESC, movie_id)"""

TOP_MOVIE_LISTS_PER_GENRE_YEAR = f"""
    WITH entries AS (
        SELECT genre, year({UTC_TIME})::INT AS year, movie_id, title, count(*) AS n
        FROM {_BY_GENRE} WHERE ts IS NOT NULL GROUP BY ALL)
    SELECT genre, year, list({_ENTRY} ORDER BY rank) AS top_movies
    FROM {_top_five_sql("entries", "genre, year", _MOST_RATED_FIRST)} GROUP BY genre, year"""

BEST_RATED_MOVIES_PER_GENRE = f"""
    WITH entries AS (
        SELECT genre, movie_id, title, sum(rating) / count(*) AS avg_rating, count(*) AS n
        FROM {_BY_GENRE} WHERE isfinite(rating) GROUP BY ALL HAVING n >= 10)
    SELECT genre, rank, movie_id, title, avg_rating, n
    FROM {_top_five_sql("entries", "genre", "avg_rating DESC, n DESC, movie_id")}"""

SHARED_MOVIE_TITLES = f"""
    SELECT movie_id, title, count(*) OVER same AS n_movies, count(rating) AS n,
           avg(rating) AS avg_rating,
           sum(sum(rating)) OVER same / sum(count(rating)) OVER same AS merged_avg_rating
    FROM movies LEFT JOIN {_FINITE_RATINGS} USING (movie_id)
    WHERE title IS NOT NULL GROUP BY movie_id, title
    WINDOW same AS (PARTITION BY title) QUALIFY n_movies > 1"""

SIMILAR_MOVIES = f"""
    WITH audiences AS (
        SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS size
        FROM ratings JOIN movies USING (movie_id)
        WHERE user_id IS NOT NULL GROUP BY movie_id, user_id),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING n_common >= 3)
    SELECT movie_id, rank, similar_movie_id, n_common, similarity
    FROM {_top_five_sql("pairs", "movie_id", "similarity DESC, similar_movie_id")}"""

GENRE_RATING_TREND = f"""
    WITH months AS (
        SELECT genre, date_trunc('month', {UTC_TIME})::DATE AS month, count(*) AS n,
               sum(rating) AS total
        FROM {_BY_GENRE} WHERE ts IS NOT NULL AND isfinite(rating) GROUP BY ALL)
    SELECT genre, month, n, total / n AS avg_rating, (sum(n) OVER last_year)::BIGINT AS n_12m,
           sum(total) OVER last_year / sum(n) OVER last_year AS avg_rating_12m
    FROM months
    WINDOW last_year AS (PARTITION BY genre ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)"""

GENRE_RATING_DISTRIBUTION = f"""
    WITH counts AS (
        SELECT genre, rating, count(*) AS n, sum(count(*)) OVER (PARTITION BY genre) AS total
        FROM {_BY_GENRE} WHERE isfinite(rating) GROUP BY genre, rating)
    SELECT genre, rating, n, n / total AS share,
           sum(n) OVER (PARTITION BY genre ORDER BY rating) / total AS cumulative_share
    FROM counts"""

GENRE_DECADE_RATINGS = f"""
    WITH rated AS (
        SELECT movie_id, rating,
               try_cast(regexp_extract({trim("title")}, '[(]([0-9]{{4}})[)]$', 1) AS INT) // 10 * 10
                   AS decade
        FROM movies JOIN {_FINITE_RATINGS} USING (movie_id)),
    by_genre AS (SELECT * FROM rated JOIN {MOVIE_GENRES} USING (movie_id)),
    levels AS (
        SELECT 'genre_decade' AS level, genre, decade, movie_id, rating FROM by_genre
        UNION ALL SELECT 'genre', genre, NULL, movie_id, rating FROM by_genre
        UNION ALL SELECT 'decade', NULL, decade, movie_id, rating FROM rated
        UNION ALL SELECT 'all', NULL, NULL, movie_id, rating FROM rated)
    SELECT level, genre, decade, count(DISTINCT movie_id) AS n_movies, count(*) AS n,
           avg(rating) AS avg_rating
    FROM levels GROUP BY level, genre, decade"""

GENRE_PAIR_RATINGS = f"""
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS n_movies,
           count(rating) AS n, avg(rating) AS avg_rating
    FROM {MOVIE_GENRES} a JOIN {MOVIE_GENRES} b USING (movie_id)
    LEFT JOIN {_FINITE_RATINGS} USING (movie_id)
    WHERE a.genre < b.genre GROUP BY a.genre, b.genre"""

TOP_GENRES_PER_USER = f"""
    WITH counts AS (
        SELECT user_id, genre, count(*) AS n, avg(rating) FILTER (isfinite(rating)) AS avg_rating
        FROM {_BY_GENRE} WHERE user_id IS NOT NULL GROUP BY user_id, genre)
    SELECT user_id, rank, genre, n, avg_rating
    FROM {_top_five_sql("counts", "user_id", "n DESC, genre")}"""

TOP_RATERS_PER_GENRE = f"""
    WITH raters AS (
        SELECT genre, user_id, count(*) AS n, sum(rating) AS total,
               sum(count(*)) OVER same AS genre_n, sum(sum(rating)) OVER same AS genre_total
        FROM {_BY_GENRE} WHERE isfinite(rating) GROUP BY genre, user_id
        WINDOW same AS (PARTITION BY genre) QUALIFY user_id IS NOT NULL)
    SELECT genre, rank, user_id, n, total / n AS avg_rating, n / genre_n AS share,
           (genre_total - total) / nullif(genre_n - n, 0) AS avg_without
    FROM {_top_five_sql("raters", "genre", "n DESC, user_id")}"""

RATER_ADJUSTED_MOVIE_RATINGS = f"""
    WITH used AS MATERIALIZED (
        SELECT user_id, movie_id, rating, avg(rating) OVER () AS mu FROM {_FINITE_RATINGS}
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
    users0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS user_offset FROM used),
    {", ".join(map(_bias_iteration_ctes, range(1, 11)))}
    SELECT movie_id, n, avg_rating, mean + movie_offset AS adjusted_rating FROM movies10"""

RATING_SESSIONS = """
    SELECT user_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
           count(DISTINCT movie_id) AS n_movies, avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM (
        SELECT *, (1 + count_if(pause > 1800e6) OVER (PARTITION BY user_id ORDER BY ts))::BIGINT
                  AS session_no
        FROM (
            SELECT *, epoch_us(ts) - epoch_us(lag(ts, 1, ts) OVER in_time) AS pause
            FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL
            WINDOW in_time AS (PARTITION BY user_id ORDER BY ts)))
    GROUP BY user_id, session_no"""
