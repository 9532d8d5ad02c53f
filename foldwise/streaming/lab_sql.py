"""DuckDB SQL queries for the expected final results of the lab streaming jobs."""

from foldwise.plans.biopsies.classify_sql import class_centroids_cte
from foldwise.plans.biopsies.lab_sql import LAB_FEATURE_TABLE, LAB_SHEETS_TO_LONG
from foldwise.plans.biopsies.samples_sql import HAS_ALL_FEATURES, SAMPLE_CTES
from foldwise.sources.tables import FEATURE_NAMES

STREAM_LAB_FEATURE_STATISTICS = f"""
    WITH measured AS (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM ({LAB_SHEETS_TO_LONG})
    )
    SELECT feature_name, count(x) AS n_values, count(sheet_id) - count(x) AS n_missing,
        avg(x) AS mean, stddev_samp(x) AS sd
    FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature_name)
    LEFT JOIN measured USING (feature_name) GROUP BY feature_name"""

STREAM_LAB_CLASSIFICATION = f"""
    WITH {SAMPLE_CTES}, {class_centroids_cte("used")},
    pending AS (SELECT * FROM ({LAB_FEATURE_TABLE}) WHERE diagnosis IS NULL),
    distances AS (
        SELECT sheet_id, centre AS predicted, sqrt(sum(
            (coalesce((features[feature_no] - mean) / nullif(sd, 0), 0) - middle[feature_no]) ** 2
        )) AS distance
        FROM pending, scaling, centres WHERE {HAS_ALL_FEATURES} GROUP BY ALL
    )
    SELECT sheet_id, predicted, distance FROM pending LEFT JOIN distances USING (sheet_id)
    QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY distance, predicted) = 1"""
