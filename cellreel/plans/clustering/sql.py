"""DuckDB reference queries for the clustering jobs, with iterations unrolled into CTEs."""

from cellreel.plans.sql import (
    CELL_RECORDS,
    CELLS,
    FEATURES,
    IS_POINT,
    LABELED_POINTS,
    MARKERS,
    POINTS,
    assign_clusters,
    explode_researchers,
    parse_measurement_records,
)

_CLUSTER = "cluster_id, n, ly6c, cd11b, sca1"
_NEAREST_FIRST = "dist_sq, ly6c, cd11b, sca1, sample_id NULLS LAST"
_STORED = f"points AS MATERIALIZED {POINTS}"
_DELIVERED = f"points AS MATERIALIZED (SELECT * FROM {CELL_RECORDS} WHERE {IS_POINT})"
_FULL_PANEL = f"""(
    SELECT {", ".join(MARKERS)} FROM measurements
    WHERE {IS_POINT} AND {" AND ".join(f"isfinite({name})" for name in MARKERS)})"""


def _update_centroids_sql(
    assignments: str, centroids: str, features: list[str] = FEATURES, per: str = ""
) -> str:
    keys = f"{per}, cluster_id" if per else "cluster_id"
    means = ", ".join(
        f"coalesce(avg(m.{name}), any_value(c.{name})) AS {name}" for name in features
    )
    return f"""(
        SELECT {keys}, count(dist_sq) AS n, {means}, coalesce(sum(dist_sq), 0) AS sse
        FROM {centroids} c LEFT JOIN {assignments} m USING ({keys}) GROUP BY {keys})"""


def _kmeans_ctes(
    name: str,
    start: str,
    points: str = "points",
    iterations: int = 10,
    features: list[str] = FEATURES,
    per: str = "",
) -> str:
    """Build CTEs from ``<name>0`` (initial centroids) to ``<name><iterations>`` (final centroids)."""
    ctes = [f"{name}0 AS MATERIALIZED (SELECT * FROM {start})"]
    for i in range(iterations):
        assignments = assign_clusters(points, f"{name}{i}", features, per)
        updated_centroids = _update_centroids_sql(
            assignments, f"{name}{i}", features, per
        )
        ctes.append(f"{name}{i + 1} AS MATERIALIZED {updated_centroids}")
    return ", ".join(ctes)


def _union_iterations_sql(name: str, iterations: int) -> str:
    selects = (
        f"SELECT {i}::BIGINT AS step, * FROM {name}{i}" for i in range(iterations + 1)
    )
    return f"({' UNION ALL BY NAME '.join(selects)})"


def _flag_inliers_sql(assignments: str, group_col: str = "cluster_id") -> str:
    return f"""(
        SELECT *, 10 * row_number() OVER (PARTITION BY {group_col} ORDER BY {_NEAREST_FIRST})
                  <= 9 * count(*) OVER (PARTITION BY {group_col}) AS kept
        FROM {assignments})"""


def _seeded_uniform_sql(feature_index: int) -> str:
    return f"('0x' || md5('42:' || cluster_id || ':{feature_index}')[:8])::BIGINT / 4294967296"


def _trimmed_iteration_ctes(i: int) -> str:
    return f"""
        flagged{i + 1} AS MATERIALIZED {_flag_inliers_sql(assign_clusters("points", f"fit{i}"))},
        fit{i + 1} AS MATERIALIZED {_update_centroids_sql(f"(FROM flagged{i + 1} WHERE kept)", f"fit{i}")}"""


_FIT_TRIM_REFIT = f"""
    {_kmeans_ctes("fit", "start_centroids")},
    flagged AS MATERIALIZED {_flag_inliers_sql(assign_clusters("points", "fit10"))},
    inliers AS MATERIALIZED (SELECT ly6c, cd11b, sca1 FROM flagged WHERE kept),
    {_kmeans_ctes("refit", "fit10", points="inliers")}"""
_SHIFT = (
    "sqrt((a.ly6c - b.ly6c) ** 2 + (a.cd11b - b.cd11b) ** 2 + (a.sca1 - b.sca1) ** 2)"
)

CLUSTER_MEASUREMENTS = f"""
    WITH {_DELIVERED}, {_kmeans_ctes("fit", "start_centroids")} SELECT {_CLUSTER} FROM fit10"""

CLUSTER_MEASUREMENTS_TRIMMED = f"""
    WITH {_DELIVERED}, {_FIT_TRIM_REFIT} SELECT {_CLUSTER} FROM refit10"""

UNIFORM_START = f"""
    WITH drawn AS (
        SELECT cluster_id, {_seeded_uniform_sql(1)} AS ly6c, {_seeded_uniform_sql(2)} AS cd11b, {_seeded_uniform_sql(3)} AS sca1
        FROM range(1, 6) ids(cluster_id))
    SELECT cluster_id, count(dist_sq) AS n, drawn.ly6c, drawn.cd11b, drawn.sca1
    FROM drawn LEFT JOIN {assign_clusters(POINTS, "drawn")} USING (cluster_id) GROUP BY ALL"""

CENTROID_UPDATE = f"""
    SELECT a.*, {_SHIFT} AS shift
    FROM {_update_centroids_sql(LABELED_POINTS, "known_centroids")} a JOIN known_centroids b USING (cluster_id)"""

KMEANS_FIT = f"WITH {_STORED}, {_kmeans_ctes('fit', 'start_centroids')} SELECT {_CLUSTER} FROM fit10"

KMEANS_HISTORY = f"""
    WITH {_STORED}, {_kmeans_ctes("fit", "start_centroids")}
    SELECT step - 1 AS iteration, {_CLUSTER}, sse FROM {_union_iterations_sql("fit", 10)} WHERE step > 0"""

STORED_AND_DELIVERED_POINTS = f"""
    SELECT ly6c, cd11b, sca1 FROM {POINTS}
    UNION ALL
    SELECT ly6c, cd11b, sca1 FROM {parse_measurement_records("measurement_lines")} WHERE {IS_POINT}"""

KMEANS_WARM_START = f"""
    WITH points AS MATERIALIZED ({STORED_AND_DELIVERED_POINTS}), {_kmeans_ctes("fit", "known_centroids")}
    SELECT {_CLUSTER} FROM fit10"""

KMEANS_UNTIL_CONVERGED = f"""
    WITH {_STORED}, {_kmeans_ctes("fit", "start_centroids", iterations=50)},
    steps AS MATERIALIZED {_union_iterations_sql("fit", 50)},
    ending AS (
        SELECT a.step, max({_SHIFT}) <= 0.0001 AS converged
        FROM steps a JOIN steps b ON a.cluster_id = b.cluster_id AND a.step = b.step + 1
        GROUP BY a.step HAVING converged OR a.step = 50 ORDER BY a.step LIMIT 1)
    SELECT {_CLUSTER}, step AS rounds, converged FROM steps JOIN ending USING (step)"""

KMEANS_COMPARE_STARTS = f"""
    WITH points AS MATERIALIZED (
        SELECT *, unnest((SELECT list(DISTINCT trial_id) FROM trial_starts)) AS trial_id
        FROM {POINTS}),
    {_kmeans_ctes("fit", "trial_starts", iterations=11, per="trial_id")},
    trials AS (
        SELECT trial_id, count(*) AS k, sum(sse) AS sse, min(n) AS smallest_n
        FROM fit11 GROUP BY trial_id)
    SELECT *, sse <= 1.000001 * min(sse) OVER (PARTITION BY k) AS is_best FROM trials"""

KMEANS_MANY_CLUSTERS = f"""
    WITH {_STORED},
    moments AS (
        SELECT unnest(range(1, 101)) AS cluster_id, [avg(ly6c), avg(cd11b), avg(sca1)] AS mean,
               [stddev_pop(ly6c), stddev_pop(cd11b), stddev_pop(sca1)] AS sd
        FROM points HAVING count(*) > 0),
    drawn AS (
        SELECT cluster_id, mean[1] + (4 * ({_seeded_uniform_sql(1)}) - 2) * sd[1] AS ly6c,
               mean[2] + (4 * ({_seeded_uniform_sql(2)}) - 2) * sd[2] AS cd11b,
               mean[3] + (4 * ({_seeded_uniform_sql(3)}) - 2) * sd[3] AS sca1
        FROM moments),
    {_kmeans_ctes("fit", "drawn")}
    SELECT {_CLUSTER} FROM fit10"""

KMEANS_PER_SAMPLE = f"""
    WITH points AS MATERIALIZED (SELECT * FROM {POINTS} WHERE sample_id IS NOT NULL),
    starts AS (
        SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM points)) AS sample_id
        FROM known_centroids),
    {_kmeans_ctes("fit", "starts", per="sample_id")}
    SELECT sample_id, {_CLUSTER} FROM fit10"""

KMEANS_ALL_MARKERS = f"""
    WITH points AS MATERIALIZED {_FULL_PANEL},
    starts AS (
        SELECT cluster_id, {", ".join(f"avg({name}) AS {name}" for name in MARKERS)}
        FROM {assign_clusters("points", "known_centroids")} GROUP BY cluster_id),
    {_kmeans_ctes("fit", "starts", features=MARKERS)}
    SELECT cluster_id, marker, n, center
    FROM fit10 UNPIVOT (center FOR marker IN ({", ".join(MARKERS)}))"""

KMEANS_TRIM_EACH_ITERATION = f"""
    WITH {_STORED}, fit0 AS (FROM start_centroids), {", ".join(map(_trimmed_iteration_ctes, range(10)))}
    SELECT cluster_id, (SELECT count(*) FROM flagged10 f WHERE f.cluster_id = c.cluster_id) AS n,
           c.n AS n_kept, ly6c, cd11b, sca1
    FROM fit10 c"""

TRIMMING_CLUSTER_MIGRATION = f"""
    WITH {_STORED}, {_FIT_TRIM_REFIT},
    earlier AS (SELECT ly6c, cd11b, sca1, cluster_id AS cluster_before, kept FROM flagged)
    SELECT cluster_before, cluster_id AS cluster_after, kept, count(*) AS n
    FROM {assign_clusters("earlier", "refit10")} GROUP BY ALL"""

LABELED_CELLS = f"SELECT * FROM {LABELED_POINTS}"

CELL_LABELS = f"SELECT * EXCLUDE (dist_sq) FROM {LABELED_POINTS}"

CLUSTER_MEMBERS = f"""
    {LABELED_CELLS} WHERE cluster_id = (SELECT max(cluster_id) FROM known_centroids)"""

COUNT_CLUSTER_MEMBERS = f"""
    SELECT cluster_id, count(*) AS n FROM {LABELED_POINTS} GROUP BY cluster_id"""

NEAREST_CELLS = f"{LABELED_CELLS} ORDER BY {_NEAREST_FIRST} LIMIT 100"

NEAREST_CELLS_PER_CLUSTER = f"""
    SELECT cluster_id, row_number() OVER nearest AS rank, sample_id, ly6c, cd11b, sca1, dist_sq
    FROM {LABELED_POINTS}
    WINDOW nearest AS (PARTITION BY cluster_id ORDER BY {_NEAREST_FIRST}) QUALIFY rank <= 100"""

CLUSTER_SHARES_PER_SAMPLE = f"""
    WITH cells AS MATERIALIZED ({LABELED_CELLS} WHERE sample_id IS NOT NULL),
    grid AS (
        SELECT unnest((SELECT list(DISTINCT sample_id) FROM cells)) AS sample_id, cluster_id
        FROM known_centroids),
    counts AS (
        SELECT sample_id, cluster_id, count(dist_sq) AS n
        FROM grid LEFT JOIN cells USING (sample_id, cluster_id) GROUP BY sample_id, cluster_id)
    SELECT *, n / sum(n) OVER (PARTITION BY sample_id) AS share,
           share / nullif(sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER (), 0) AS enrichment
    FROM counts"""

RESEARCHER_CLUSTER_COUNTS = f"""
    SELECT researcher, cluster_id, count(*) AS n, count(DISTINCT sample_id) AS n_samples,
           count(*) / sum(count(*)) OVER (PARTITION BY researcher) AS share
    FROM {explode_researchers("experiments")} JOIN {LABELED_POINTS} USING (sample_id)
    GROUP BY researcher, cluster_id"""

CLUSTER_MARKER_MEDIANS = f"""
    WITH sorted AS (
        SELECT cluster_id, marker, count(*) AS n, list(x ORDER BY x) AS xs
        FROM {assign_clusters(f"(SELECT * FROM {CELLS} WHERE {IS_POINT})", "known_centroids")}
        UNPIVOT (x FOR marker IN ({", ".join(MARKERS)}))
        WHERE isfinite(x) GROUP BY cluster_id, marker)
    SELECT cluster_id, marker, n, xs[(n + 3) // 4] AS q1, xs[(n + 1) // 2] AS median,
           xs[(3 * n + 3) // 4] AS q3
    FROM sorted"""

CLUSTER_MARKER_CORRELATIONS = f"""
    WITH readings AS MATERIALIZED (
        SELECT cell, cluster_id, marker, x
        FROM (SELECT *, row_number() OVER () AS cell
              FROM {assign_clusters(_FULL_PANEL, "known_centroids")})
        UNPIVOT (x FOR marker IN ({", ".join(MARKERS)})))
    SELECT cluster_id, a.marker AS marker_a, b.marker AS marker_b, count(*) AS n,
           nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM readings a JOIN readings b USING (cell, cluster_id)
    WHERE a.marker < b.marker GROUP BY ALL"""

TRIM_CLUSTER_OUTLIERS = (
    f"SELECT * EXCLUDE (kept) FROM {_flag_inliers_sql(LABELED_POINTS)} WHERE kept"
)

TRIM_SAMPLE_OUTLIERS = f"""
    SELECT * EXCLUDE (kept) FROM {_flag_inliers_sql(LABELED_POINTS, "sample_id")} WHERE kept"""

OUTLIER_SHARE_PER_SAMPLE = f"""
    SELECT sample_id, count(*) AS n, count(*) FILTER (NOT kept) AS n_outliers,
           n_outliers / n AS outlier_share
    FROM {_flag_inliers_sql(LABELED_POINTS)} GROUP BY sample_id"""

EXACT_TRIM_CUTOFFS = f"""
    SELECT cluster_id, max(dist_sq) AS cutoff FROM ({TRIM_CLUSTER_OUTLIERS}) GROUP BY cluster_id"""

POPULATION_SIGNATURE_MARKERS = f"""
    WITH marker_values AS (
        SELECT cluster_id, unnest({MARKERS}) AS marker,
               unnest([if(isfinite(x), x, NULL) FOR x IN [{", ".join(MARKERS)}]]) AS value
        FROM {assign_clusters(f"(FROM measurements WHERE {IS_POINT})", "known_centroids")}),
    ranked AS (
        SELECT *, count(value) OVER (PARTITION BY marker) AS n_all,
               rank() OVER (PARTITION BY marker ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY marker, value) - 1) / 2 AS middle_rank
        FROM marker_values)
    SELECT cluster_id, marker, count(value) AS n, n_all - n AS n_rest,
           (sum(middle_rank) FILTER (value IS NOT NULL) - n * (n + 1) / 2) / nullif(n * n_rest, 0)
           AS auc
    FROM ranked GROUP BY cluster_id, marker, n_all"""
