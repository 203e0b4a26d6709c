"""DuckDB reference queries for each stream's expected output after all input is processed."""

from cellreel.plans.clustering.sql import EXACT_TRIM_CUTOFFS
from cellreel.plans.sql import (
    IS_COMPLETE,
    IS_POINT,
    MOVIE_GENRES,
    UTC_TIME,
    assign_clusters,
    count_cells_per_researcher,
    parse_measurement_records,
    parse_rating_records,
)

_STREAMED_CELLS = parse_measurement_records("measurement_lines")

CURRENT_GENRE_AVERAGES = f"""
    WITH latest AS (
        SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
        WHERE {IS_COMPLETE} ORDER BY ts DESC, rating DESC)
    SELECT genre, avg(rating) AS avg_rating, count(*) AS n
    FROM latest JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY genre"""

TOP_MOVIES_PER_GENRE = f"""
    WITH counts AS (
        SELECT movie_id, count(*) AS n FROM {parse_rating_records("rating_lines")} GROUP BY movie_id)
    SELECT genre, row_number() OVER most_rated AS rank, movie_id, title, n
    FROM counts JOIN {MOVIE_GENRES} USING (movie_id)
    WINDOW most_rated AS (PARTITION BY genre ORDER BY n DESC, title NULLS LAST, movie_id)
    QUALIFY rank <= 5"""

WEEKLY_GENRE_ACTIVITY = f"""
    SELECT genre, date_trunc('week', {UTC_TIME})::DATE AS week_start, count(*) AS n,
           avg(rating) AS avg_rating
    FROM (SELECT DISTINCT * FROM ratings WHERE {IS_COMPLETE}) JOIN {MOVIE_GENRES} USING (movie_id)
    GROUP BY genre, week_start"""

RESEARCHER_COUNTS = (
    f"SELECT * FROM {count_cells_per_researcher('experiments', _STREAMED_CELLS)}"
)

LABELED_CELLS = f"""
    SELECT file_name, line_no, sample_id, cluster_id, dist_sq,
           cutoff IS NULL OR dist_sq > cutoff AS is_outlier
    FROM {assign_clusters(f"(SELECT * FROM {_STREAMED_CELLS} WHERE {IS_POINT})", "known_centroids")}
    LEFT JOIN ({EXACT_TRIM_CUTOFFS}) USING (cluster_id)"""
