"""DuckDB SQL fragments for the reference queries that compute each job's expected result.

They favor simplicity over scalability and share no code with the jobs.
"""

MARKERS = "c04 c05 c06 sca1 cd11b c09 c10 c11 ly6c c13 c14 c15 c16 c17".split()
FEATURES = ["ly6c", "cd11b", "sca1"]

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a trimmed string as a bigint, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a trimmed string as a finite double, or null if invalid."""
    number = f"try_cast({expr} AS DOUBLE)"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def split_and_trim(expr: str, separator: str) -> str:
    """Return SQL that splits a delimited string into a list of trimmed tokens."""
    return f"[{trim('piece')} FOR piece IN string_split({expr}, '{separator}')]"


def header(table: str) -> str:
    """Return a subquery for the header: the first line of the first file in a raw lines table."""
    return f"(SELECT line FROM {table} ORDER BY file_name, line_no LIMIT 1)"


def body(table: str) -> str:
    """Return a subquery for the non-header rows of a raw lines table."""
    return f"(SELECT * FROM {table} WHERE line <> {header(table)})"


def csv_record_pattern(n_fields: int) -> str:
    """Return a regex for an RFC 4180 record, with one capture group per field."""
    return "^" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + "$"


def parse_quoted_records(lines: str, n_fields: int) -> str:
    """Return a subquery for RFC 4180 records with ``n_fields`` fields, unquoted into ``f``."""
    pattern = csv_record_pattern(n_fields)
    fields = ", ".join(
        f"regexp_extract(text, '{pattern}', {i + 1})" for i in range(n_fields)
    )
    return f"""(
        SELECT file_name, line_no,
               [if(x[1] = '"', replace(x[2:-2], '""', '"'), x) FOR x IN [{fields}]] AS f
        FROM (SELECT *, {trim("line")} AS text FROM {lines})
        WHERE regexp_matches(text, '{pattern}'))"""


def parse_unquoted_records(lines: str, n_fields: int) -> str:
    """Return a subquery for lines with ``n_fields`` comma-separated fields, trimmed into ``f``."""
    return f"""(
        SELECT file_name, line_no, {split_and_trim("line", ",")} AS f
        FROM {lines} WHERE len(string_split(line, ',')) = {n_fields})"""


def parse_rating_records(lines: str) -> str:
    """Return a subquery parsing 4-field rating lines. Invalid ratings and timestamps are null."""
    seconds = parse_integer("f[4]")
    return f"""(
        SELECT file_name, line_no, f[1] AS user_id, f[2] AS movie_id, {parse_decimal("f[3]")} AS rating,
               to_timestamp(CASE WHEN {seconds} BETWEEN 0 AND 4102444800 THEN {seconds} END) AS ts
        FROM {parse_unquoted_records(lines, 4)})"""


def parse_measurement_records(lines: str) -> str:
    """Return a subquery parsing 17-field measurement lines. Invalid numbers are null."""
    return f"""(
        SELECT file_name, line_no, f[1] AS sample_id,
               {parse_integer("f[2]")} AS fsc_a, {parse_integer("f[3]")} AS ssc_a,
               {parse_decimal("f[12]")} AS ly6c, {parse_decimal("f[8]")} AS cd11b, {parse_decimal("f[7]")} AS sca1
        FROM {parse_unquoted_records(lines, 17)})"""


def explode_genres(movies: str) -> str:
    """Return a subquery with one row per movie and listed genre."""
    return f"(SELECT movie_id, title, unnest({split_and_trim('genres', '|')}) AS genre FROM {movies})"


def explode_researchers(experiments: str) -> str:
    """Return a subquery with one row per experiment record and listed researcher."""
    return f"""(
        SELECT {trim("sample_id")} AS sample_id, unnest({split_and_trim("researchers", ";")}) AS researcher
        FROM {experiments})"""


def count_cells_per_researcher(experiments: str, cells: str) -> str:
    """Return a subquery that counts valid cells per researcher."""
    return f"""(
        SELECT researcher, count(*) AS n
        FROM {explode_researchers(experiments)} JOIN {cells} USING (sample_id)
        WHERE {IS_VALID} GROUP BY researcher)"""


def assign_clusters(
    points: str, centroids: str, features: list[str] = FEATURES, group_key: str = ""
) -> str:
    """Return a subquery that adds the ``cluster_id`` and ``dist_sq`` of the nearest centroid.

    If ``group_key`` is set, each group of points uses its own centroids.
    """
    distance = " + ".join(
        f"(p.{name} - c.{name}) * (p.{name} - c.{name})" for name in features
    )
    grouping = f"{group_key}," if group_key else ""
    return f"""(
        SELECT * EXCLUDE (best), -best.id AS cluster_id, best.distance AS dist_sq
        FROM (
            SELECT p.*,
                   list_min([{{distance: {distance}, id: -c.cluster_id}} FOR c IN model]) AS best
            FROM {points} p
            JOIN (SELECT {grouping} list(each) AS model FROM {centroids} each GROUP BY ALL)
            {f"USING ({group_key})" if group_key else "ON true"}))"""


IS_VALID = "fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000"
IS_POINT = f"{IS_VALID} AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)"
IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)"
UTC_TIME = "make_timestamp(epoch_us(ts))"

MOVIE_GENRES = f"(SELECT DISTINCT * FROM {explode_genres('movies')})"
CELLS = f"(SELECT * REPLACE ({trim('sample_id')} AS sample_id) FROM measurements)"
POINTS = f"(SELECT sample_id, ly6c, cd11b, sca1 FROM {CELLS} WHERE {IS_POINT})"
LABELED_POINTS = assign_clusters(POINTS, "known_centroids")

MOVIE_RECORDS = f"""(
    SELECT file_name, line_no, {trim("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
    FROM {parse_quoted_records(body("movie_lines"), 3)})"""
EXPERIMENT_RECORDS = f"""(
    SELECT {trim("f[1]")} AS sample_id, f[8] AS researchers
    FROM {parse_quoted_records(body("experiment_lines"), 8)})"""
RATING_RECORDS = parse_rating_records(body("rating_lines"))
CELL_RECORDS = parse_measurement_records(body("measurement_lines"))
