"""DuckDB reference queries for the ``classify`` jobs."""

from foldwise.plans.biopsies.samples_sql import FOLD_EXPR, SAMPLE_CTES


def class_centroids_cte(source: str) -> str:
    """Build the ``centres`` CTE, which holds the mean z-scores of each diagnosis in ``source``."""
    return f"""
    centres AS (
        SELECT diagnosis AS centre, list(mean ORDER BY feature_no) AS middle
        FROM (
            SELECT diagnosis, feature_no, avg(z) AS mean
            FROM scores SEMI JOIN {source} USING (sample_id) GROUP BY ALL
        )
        GROUP BY diagnosis
    )"""


_DISTANCE_RANK = (
    "rank() OVER (PARTITION BY a.sample_id ORDER BY round(list_distance(a.z, b.z), 9))"
)

NEAREST_CENTROID_ASSIGNMENT = f"""
    WITH {SAMPLE_CTES}, {class_centroids_cte("train")}
    SELECT sample_id, diagnosis, CASE centre WHEN 'B' THEN 1 WHEN 'M' THEN 2 END AS centre_no,
        list_distance(z, middle) AS distance, centre AS predicted
    FROM test LEFT JOIN centres ON true
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, centre) = 1"""


def _knn_predictions_sql(k: str) -> str:
    return f"""
    WITH {SAMPLE_CTES},
    neighbours AS (
        SELECT a.sample_id, a.diagnosis, b.diagnosis AS vote
        FROM test a LEFT JOIN train b ON true QUALIFY {_DISTANCE_RANK} <= {k}
    )
    SELECT sample_id, diagnosis, count(vote) AS n_neighbors,
        count(*) FILTER (vote = 'M') AS n_malignant,
        CASE WHEN 2 * n_malignant > n_neighbors THEN 'M' ELSE 'B' END AS predicted
    FROM neighbours GROUP BY sample_id, diagnosis"""


KNN_PREDICTIONS = _knn_predictions_sql("11")

KNN_CROSS_VALIDATION = f"""
    WITH {SAMPLE_CTES},
    dealt AS MATERIALIZED (SELECT *, {FOLD_EXPR} AS fold FROM train),
    ks AS (SELECT k::INT AS k FROM range(3, 22, 2) numbers(k)),
    neighbours AS (
        SELECT a.sample_id, a.fold, a.diagnosis, b.diagnosis AS vote, {_DISTANCE_RANK} AS nearness
        FROM dealt a LEFT JOIN dealt b ON a.fold <> b.fold QUALIFY nearness <= 21
    ),
    voted AS (
        SELECT k, fold, (diagnosis = 'M')::INT AS truth,
            (2 * count(*) FILTER (vote = 'M') > count(vote))::INT AS guess
        FROM ks JOIN neighbours ON nearness <= k GROUP BY k, fold, sample_id, diagnosis
    ),
    folds AS (
        SELECT k, avg((truth = guess)::INT) AS agreed,
            avg(truth) * avg(guess) + avg(1 - truth) * avg(1 - guess) AS chance,
            (agreed - chance) / nullif(1 - chance, 0) AS beyond
        FROM voted GROUP BY k, fold
    ),
    results AS (
        SELECT k, avg(agreed) AS accuracy, avg(beyond) AS kappa,
            stddev_samp(agreed) AS accuracy_sd, stddev_samp(beyond) AS kappa_sd
        FROM ks LEFT JOIN folds USING (k) GROUP BY k
    )
    SELECT *, row_number() OVER (ORDER BY round(accuracy, 9) DESC, k) = 1 AS is_best,
        printf('%.2f %%', round_even(round(accuracy * 1e9) / 1e5, 0) / 100) AS caption
    FROM results"""

KNN_TUNED_PREDICTIONS = f"""
    WITH best AS MATERIALIZED (SELECT k FROM ({KNN_CROSS_VALIDATION}) WHERE is_best)
    SELECT *, (FROM best) AS k FROM ({_knn_predictions_sql("(FROM best)")})"""

LABEL_NOISE_SCREENING = f"""
    WITH {SAMPLE_CTES},
    neighbours AS (
        SELECT a.sample_id, a.diagnosis, b.diagnosis AS vote
        FROM scaled a LEFT JOIN scaled b ON a.sample_id <> b.sample_id QUALIFY {_DISTANCE_RANK} <= 11
    )
    SELECT sample_id, diagnosis, count(vote) AS n_neighbors,
        count(*) FILTER (vote = diagnosis) AS n_agreeing,
        n_neighbors > 0 AND 10 * n_agreeing <= n_neighbors AS is_suspect
    FROM neighbours GROUP BY sample_id, diagnosis"""
