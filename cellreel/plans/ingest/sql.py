"""DuckDB reference queries for the expected results of the audits, loads, merges and refreshes."""

from cellreel.plans import sql
from cellreel.plans.sql import (
    CELL_RECORDS,
    CELLS,
    IS_COMPLETE,
    IS_VALID,
    EXPERIMENT_RECORDS,
)


def _classify_lines_sql(
    table: str, shape_check: str, numeric_check: str = "true"
) -> str:
    return f"""
        SELECT '{table}' AS source, file_name, line_no, line,
               CASE WHEN line = {sql.header(table)} THEN 'header'
                    WHEN text = '' THEN 'blank'
                    WHEN NOT ({shape_check}) THEN 'bad_shape'
                    WHEN NOT ({numeric_check}) THEN 'bad_number'
                    ELSE 'ok' END AS class
        FROM (SELECT *, {sql.trim("line")} AS text, {sql.split_and_trim("line", ",")} AS f FROM {table})"""


def _unmatched_keys_sql(source: str, own: str, other: str, key: str) -> str:
    return f"""
        SELECT '{source}' AS source, {key} AS join_key, count(*) AS n_rows
        FROM {own} ANTI JOIN {other} USING ({key}) GROUP BY {key}"""


_RATING_LINES = _classify_lines_sql(
    "rating_lines", "len(f) = 4", f"{sql.parse_decimal('f[3]')} IS NOT NULL"
)
_MEASUREMENT_LINES = _classify_lines_sql(
    "measurement_lines",
    "len(f) = 17",
    f"{sql.parse_integer('f[2]')} IS NOT NULL AND {sql.parse_integer('f[3]')} IS NOT NULL",
)
_IS_BAD = "class NOT IN ('header', 'ok')"

AUDIT_INPUT_FILES = f"""
    WITH classed AS (
        {_classify_lines_sql("movie_lines", f"regexp_matches(text, '{sql.csv_record_pattern(3)}')")}
        UNION ALL
        {_classify_lines_sql("experiment_lines", f"regexp_matches(text, '{sql.csv_record_pattern(8)}')")}
        UNION ALL {_RATING_LINES}
        UNION ALL {_MEASUREMENT_LINES})
    SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (class = 'header') AS n_header,
           count(*) FILTER (class = 'blank') AS n_blank,
           count(*) FILTER (class = 'bad_shape') AS n_bad_shape,
           count(*) FILTER (class = 'bad_number') AS n_bad_number,
           count(*) FILTER (class = 'ok') AS n_ok, min(line_no) FILTER ({_IS_BAD}) AS first_bad_line
    FROM classed GROUP BY source, file_name"""

UNMATCHED_JOIN_KEYS = f"""
    WITH sheet AS (SELECT {sql.trim("sample_id")} AS sample_id FROM experiments),
    cells AS (SELECT sample_id FROM {CELLS} WHERE {IS_VALID})
    {_unmatched_keys_sql("movies", "movies", "ratings", "movie_id")}
    UNION ALL {_unmatched_keys_sql("ratings", "ratings", "movies", "movie_id")}
    UNION ALL {_unmatched_keys_sql("experiments", "sheet", "cells", "sample_id")}
    UNION ALL {_unmatched_keys_sql("measurements", "cells", "sheet", "sample_id")}"""

DELIVERED_MOVIES = f"SELECT * FROM {sql.MOVIE_RECORDS}"

DELIVERED_RATINGS = f"SELECT * FROM {sql.RATING_RECORDS} WHERE rating IS NOT NULL"

REJECTED_RATING_LINES = f"""
    SELECT file_name, line_no, line, class AS reason FROM ({_RATING_LINES}) WHERE {_IS_BAD}"""

MEASUREMENT_DATA_LINES = f"SELECT * FROM {sql.body('measurement_lines')}"

LOAD_MEASUREMENT_SHARDS = f"""
    SELECT * FROM {CELL_RECORDS}
    WHERE file_name NOT IN (SELECT file_name FROM ({_MEASUREMENT_LINES}) WHERE {_IS_BAD})"""

LOAD_MOVIE_GENRES = f"""
    SELECT file_name, line_no, generate_subscripts(listed, 1) AS position, movie_id, title,
           unnest(listed) AS genre
    FROM (SELECT *, {sql.split_and_trim("genres", "|")} AS listed FROM {sql.MOVIE_RECORDS})"""

LOAD_SAMPLE_RESEARCHERS = f"""
    SELECT sample_id, researcher, count(*) AS n_listings
    FROM {sql.explode_researchers(EXPERIMENT_RECORDS)} GROUP BY sample_id, researcher"""

UPSERT_RATINGS = f"""
    WITH old AS (
        SELECT DISTINCT ON (user_id, movie_id) *, false AS delivered
        FROM ratings WHERE {IS_COMPLETE} ORDER BY ts DESC, rating DESC),
    candidates AS (
        SELECT * FROM old
        UNION ALL
        SELECT user_id, movie_id, rating, ts, true FROM {sql.parse_rating_records("rating_lines")}
        WHERE {IS_COMPLETE} AND user_id <> '' AND movie_id <> ''),
    new AS (
        SELECT DISTINCT ON (user_id, movie_id) * FROM candidates
        ORDER BY ts DESC, delivered DESC, rating DESC)
    SELECT user_id, movie_id, new.rating, new.ts,
           CASE WHEN old.ts IS NULL THEN 'inserted'
                WHEN old.ts = new.ts AND old.rating = new.rating THEN 'kept'
                ELSE 'updated' END AS action
    FROM new LEFT JOIN old USING (user_id, movie_id)"""

MERGE_MOVIE_CATALOG = f"""
    WITH new AS (
        SELECT DISTINCT ON (movie_id) * FROM {sql.MOVIE_RECORDS}
        WHERE movie_id <> '' ORDER BY file_name DESC, line_no DESC)
    SELECT movie_id, coalesce(new.title, old.title) AS title,
           coalesce(new.genres, old.genres) AS genres,
           CASE WHEN old.movie_id IS NULL THEN 'inserted'
                WHEN new.movie_id IS NULL THEN 'absent'
                WHEN old.title = new.title AND old.genres = new.genres THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM movies old FULL JOIN new USING (movie_id)"""

REFRESH_GENRE_AVERAGES = f"""
    WITH together AS (
        SELECT movie_id, rating, true AS is_old FROM ratings
        UNION ALL SELECT movie_id, rating, false FROM {sql.parse_rating_records("rating_lines")})
    SELECT genre, count(*) FILTER (is_old) AS n_before, avg(rating) FILTER (is_old) AS avg_before,
           count(*) AS n, avg(rating) AS avg_rating
    FROM {sql.explode_genres("movies")} JOIN together USING (movie_id)
    WHERE isfinite(rating) GROUP BY genre"""

REFRESH_RESEARCHER_COUNTS = f"""
    WITH new_sheet AS (
        SELECT * FROM {EXPERIMENT_RECORDS}
        UNION ALL
        SELECT sample_id, researchers FROM experiments
        WHERE {sql.trim("sample_id")} NOT IN (SELECT sample_id FROM {EXPERIMENT_RECORDS})),
    all_cells AS (
        SELECT sample_id, fsc_a, ssc_a FROM {CELLS}
        UNION ALL
        SELECT sample_id, fsc_a, ssc_a FROM {sql.parse_measurement_records("measurement_lines")})
    SELECT researcher, coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after
    FROM {sql.count_cells_per_researcher("experiments", CELLS)} old
    FULL JOIN {sql.count_cells_per_researcher("new_sheet", "all_cells")} new USING (researcher)"""
