"""DuckDB SQL equivalents of the ``samples`` jobs, and CTEs shared with other queries."""

HAS_ALL_FEATURES = (
    "len(features) = 30 AND len(list_filter(features, lambda x: isfinite(x))) = 30"
)
IS_TRAINABLE = f"coalesce(diagnosis IN ('B', 'M') AND {HAS_ALL_FEATURES}, false)"

SAMPLE_CTES = f"""
    used AS (SELECT * FROM biopsies WHERE {IS_TRAINABLE}),
    cells AS (
        SELECT sample_id, diagnosis, unnest(range(1, 31))::INT AS feature_no, unnest(features) AS x
        FROM used
    ),
    scaling AS MATERIALIZED (
        SELECT feature_no, avg(x) AS mean, stddev_samp(x) AS sd FROM cells GROUP BY feature_no
    ),
    scores AS MATERIALIZED (
        SELECT sample_id, diagnosis, feature_no, (x - mean) / nullif(sd, 0) AS z_or_null,
            coalesce(z_or_null, 0) AS z
        FROM cells JOIN scaling USING (feature_no)
    ),
    scaled AS MATERIALIZED (
        SELECT sample_id, diagnosis, list(z ORDER BY feature_no) AS z,
            row_number() OVER (PARTITION BY diagnosis ORDER BY md5('test:1:' || sample_id))
                <= (count(*) OVER (PARTITION BY diagnosis) + 4) // 5 AS is_test
        FROM scores GROUP BY sample_id, diagnosis
    ),
    train AS (SELECT * FROM scaled WHERE NOT is_test),
    test AS (SELECT * FROM scaled WHERE is_test)"""

_FOLD_WINDOW = "PARTITION BY diagnosis ORDER BY md5('fold:1:' || sample_id)"
FOLD_EXPR = f"((row_number() OVER ({_FOLD_WINDOW}) - 1) % 10)::INT"

BIOPSY_CLASS_SPLIT = f"""
    WITH {SAMPLE_CTES}
    SELECT sample_id, diagnosis, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split,
        count(*) OVER (PARTITION BY is_test, diagnosis) / count(*) OVER (PARTITION BY is_test)
            AS class_share
    FROM scaled"""

STRATIFIED_FOLDS = f"SELECT sample_id, diagnosis, {FOLD_EXPR} AS fold FROM biopsies WHERE {IS_TRAINABLE}"
