"""DuckDB reference queries for the ``explore`` jobs."""

from foldwise.plans.biopsies.samples_sql import SAMPLE_CTES

BIOPSY_EXPLORATION_REPORT = f"""
    WITH {SAMPLE_CTES}
    SELECT count(*) AS n_samples, (SELECT count(*) FROM biopsies) - count(*) AS n_rejected,
        30 AS n_features, avg((diagnosis = 'M')::INT) AS malignant_share,
        (SELECT feature_no FROM scaling ORDER BY mean DESC, feature_no LIMIT 1)
            AS highest_mean_feature,
        (SELECT feature_no FROM scaling WHERE sd IS NOT NULL ORDER BY sd, feature_no LIMIT 1)
            AS lowest_sd_feature,
        stddev_samp(z_or_null) AS first_z_sd, quantile_cont(z_or_null, 0.5) AS first_z_median
    FROM scores WHERE feature_no = 1"""

FEATURE_STATISTICS = f"""
    WITH {SAMPLE_CTES}
    SELECT feature_no, count(*) AS n_samples, avg(x) AS mean, stddev_samp(x) AS sd,
        quantile_cont(x, 0.5) AS median
    FROM cells GROUP BY feature_no"""

STANDARDIZE_FEATURES = f"""
    WITH {SAMPLE_CTES} SELECT sample_id, feature_no, z_or_null AS z FROM scores"""

ANCHOR_CLASS_DISTANCES = f"""
    WITH {SAMPLE_CTES}, anchor AS (SELECT * FROM scaled ORDER BY sample_id LIMIT 1)
    SELECT s.diagnosis, a.sample_id AS anchor_id, count(*) AS n_samples,
        avg(list_distance(a.z, s.z)) AS mean_distance
    FROM anchor a JOIN scaled s ON s.sample_id <> a.sample_id GROUP BY ALL"""

SAMPLE_CLASS_DISTANCES = f"""
    WITH {SAMPLE_CTES}
    SELECT a.sample_id, a.diagnosis,
        avg(list_distance(a.z, b.z)) FILTER (b.diagnosis = 'B') AS mean_to_benign,
        avg(list_distance(a.z, b.z)) FILTER (b.diagnosis = 'M') AS mean_to_malignant
    FROM scaled a LEFT JOIN scaled b ON a.sample_id <> b.sample_id GROUP BY ALL"""

CLOSE_SAMPLE_PAIRS = f"""
    WITH {SAMPLE_CTES}
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, list_distance(a.z, b.z) AS distance,
        a.diagnosis = b.diagnosis AS same_diagnosis
    FROM scaled a JOIN scaled b ON a.sample_id < b.sample_id WHERE distance <= 1"""

CLOSE_VECTOR_PAIRS = f"""
    WITH {SAMPLE_CTES},
    distinct_vectors AS (
        SELECT z, min(sample_id) AS first_id, count(*) AS copies,
            count(*) FILTER (diagnosis = 'M') AS malignant
        FROM scaled GROUP BY z
    )
    SELECT a.first_id AS sample_a, a.copies AS copies_a, a.malignant AS malignant_a,
        b.first_id AS sample_b, b.copies AS copies_b, b.malignant AS malignant_b,
        list_distance(a.z, b.z) AS distance
    FROM distinct_vectors a JOIN distinct_vectors b ON a.first_id <= b.first_id
    WHERE distance <= 1 AND (a.first_id < b.first_id OR a.copies > 1)"""

FEATURE_DISTANCE_HEATMAP = f"""
    WITH {SAMPLE_CTES},
    distances AS (
        SELECT a::INT AS feature_a, b::INT AS feature_b,
            sqrt(coalesce(sum((z[a] - z[b]) ** 2), 0)) AS distance
        FROM range(1, 31) firsts(a), range(1, 31) seconds(b) LEFT JOIN scaled ON true GROUP BY a, b
    )
    SELECT *, (distance - avg(distance) OVER line) / nullif(stddev_samp(distance) OVER line, 0)
        AS row_z
    FROM distances WINDOW line AS (PARTITION BY feature_a)"""
