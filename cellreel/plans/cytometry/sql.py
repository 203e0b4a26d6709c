"""DuckDB reference queries for the cytometry jobs and reports."""

from cellreel.plans.sql import (
    CELL_RECORDS,
    CELLS,
    IS_VALID,
    MARKERS,
    POINTS,
    EXPERIMENT_RECORDS,
    count_cells_per_researcher,
    explode_researchers,
)

_POSITION = "row_number() OVER (ORDER BY n DESC, researcher) AS position"
_TEAMS = f"""(
    SELECT DISTINCT * FROM {explode_researchers("experiments")}
    WHERE sample_id IS NOT NULL AND researcher <> '')"""

VALID_MEASUREMENTS_PER_RESEARCHER = f"""
    SELECT {_POSITION}, * FROM {count_cells_per_researcher(EXPERIMENT_RECORDS, CELL_RECORDS)}"""

ANALYSIS_COLUMNS = f"SELECT sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1 FROM {CELLS}"

VALID_MEASUREMENTS = f"{ANALYSIS_COLUMNS} WHERE {IS_VALID}"

COUNT_VALID_PER_SAMPLE = f"""
    SELECT sample_id, count(*) AS n FROM ({VALID_MEASUREMENTS}) GROUP BY sample_id"""

EXPLODE_SAMPLE_RESEARCHERS = f"SELECT * FROM {explode_researchers('experiments')}"

JOIN_RESEARCHERS_SAMPLE_COUNTS = f"""
    SELECT sample_id, researcher, count(*) AS n_listings, n
    FROM ({EXPLODE_SAMPLE_RESEARCHERS}) JOIN ({COUNT_VALID_PER_SAMPLE}) USING (sample_id)
    GROUP BY sample_id, researcher, n"""

SUM_COUNTS_PER_RESEARCHER = (
    f"SELECT * FROM {count_cells_per_researcher('experiments', CELLS)}"
)

RESEARCHER_RANKING = f"SELECT {_POSITION}, * FROM ({SUM_COUNTS_PER_RESEARCHER})"

RESEARCHER_RANKING_LINES = f"""
    SELECT concat_ws(chr(9), position, researcher, n) AS line FROM ({RESEARCHER_RANKING})"""

RESEARCHER_COLLABORATIONS = f"""
    SELECT a.researcher AS researcher_a, b.researcher AS researcher_b, count(*) AS n_samples,
           coalesce(sum(n), 0)::BIGINT AS n
    FROM {_TEAMS} a JOIN {_TEAMS} b USING (sample_id)
    LEFT JOIN ({COUNT_VALID_PER_SAMPLE}) USING (sample_id)
    WHERE a.researcher < b.researcher GROUP BY a.researcher, b.researcher"""

RESEARCHER_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT a.researcher, b.researcher AS colleague
        FROM {_TEAMS} a JOIN {_TEAMS} b USING (sample_id)),
    reached(researcher, origin) AS (
        SELECT researcher, researcher FROM links
        GROUP BY researcher HAVING researcher = min(colleague)
        UNION
        SELECT colleague, origin FROM reached JOIN links USING (researcher)
        WHERE origin < colleague),
    members AS (SELECT researcher, min(origin) AS group_name FROM reached GROUP BY researcher),
    cells AS (
        SELECT group_name, sum(n)::BIGINT AS n
        FROM (SELECT DISTINCT group_name, sample_id FROM members JOIN {_TEAMS} USING (researcher))
        JOIN ({COUNT_VALID_PER_SAMPLE}) USING (sample_id) GROUP BY group_name)
    SELECT researcher, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
           coalesce(n, 0) AS group_n
    FROM members LEFT JOIN cells USING (group_name)"""

SAMPLE_VALIDITY_REPORT = f"""
    WITH classed AS (
        SELECT *, CASE WHEN fsc_a IS NULL OR ssc_a IS NULL THEN 'missing'
                       WHEN fsc_a < 1 OR ssc_a < 1 THEN 'low'
                       WHEN fsc_a > 150000 OR ssc_a > 150000 THEN 'high'
                       ELSE 'valid' END AS class
        FROM {CELLS})
    SELECT sample_id, count(*) AS n_rows, count(*) FILTER (class = 'missing') AS n_missing,
           count(*) FILTER (class = 'low') AS n_low, count(*) FILTER (class = 'high') AS n_high,
           count(*) FILTER (class = 'valid') AS n_valid, n_valid / n_rows AS valid_share,
           n_rows - count(DISTINCT (fsc_a, ssc_a, {", ".join(MARKERS)})) AS n_repeats
    FROM classed GROUP BY sample_id"""

MARKER_STATS_PER_SAMPLE = f"""
    WITH raw AS (
        SELECT sample_id, unnest({MARKERS}) AS marker, unnest([{", ".join(MARKERS)}]) AS raw
        FROM {CELLS} WHERE {IS_VALID} AND sample_id IS NOT NULL)
    SELECT sample_id, marker, count(x) AS n, count(*) - count(x) AS n_unusable,
           if(abs(avg(x)) <= 1e-7, 0, avg(x)) AS mean_value,
           if(stddev_samp(x) <= 1e-7, 0, stddev_samp(x)) AS sd_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, if(isfinite(raw), raw, NULL) AS x FROM raw) GROUP BY sample_id, marker"""

SCATTER_DENSITY_GRID = f"""
    SELECT if(fsc_a < 1, -1, if(fsc_a > 150000, 100, (fsc_a - 1) // 1500))::INT AS fsc_bin,
           if(ssc_a < 1, -1, if(ssc_a > 150000, 100, (ssc_a - 1) // 1500))::INT AS ssc_bin,
           count(*) AS n, count(DISTINCT sample_id) AS n_samples
    FROM {CELLS} WHERE fsc_a IS NOT NULL AND ssc_a IS NOT NULL GROUP BY fsc_bin, ssc_bin"""

SAMPLE_MARKER_DRIFT = f"""
    WITH steps AS (
        SELECT sample_id, marker,
               abs(cume_dist() OVER own - cume_dist() OVER pool) AS gap_at,
               abs((rank() OVER own - 1) / count(*) OVER (PARTITION BY sample_id, marker)
                   - (rank() OVER pool - 1) / count(*) OVER (PARTITION BY marker)) AS gap_below
        FROM {POINTS} UNPIVOT (x FOR marker IN (ly6c, cd11b, sca1))
        WHERE sample_id IS NOT NULL
        WINDOW own AS (PARTITION BY sample_id, marker ORDER BY x),
               pool AS (PARTITION BY marker ORDER BY x))
    SELECT sample_id, marker, count(*) AS n, max(greatest(gap_at, gap_below)) AS ks_distance
    FROM steps GROUP BY sample_id, marker"""
