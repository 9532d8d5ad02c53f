"""DuckDB SQL equivalents of the ``trees`` jobs that have exact results."""

from foldwise.plans.biopsies.samples_sql import SAMPLE_CTES

_RANKED_VALUES_CTES = f"""
    {SAMPLE_CTES},
    counted AS (
        SELECT feature_no, x, count(*) AS n, count(*) FILTER (diagnosis = 'M') AS m
        FROM cells GROUP BY ALL
    ),
    ranked AS (
        SELECT *, lead(x) OVER upwards AS next_x,
            sum(n) OVER upwards AS n_up_to, sum(m) OVER upwards AS m_up_to,
            sum(n) OVER feature AS n_all, sum(m) OVER feature AS m_all
        FROM counted
        WINDOW feature AS (PARTITION BY feature_no), upwards AS (PARTITION BY feature_no ORDER BY x)
    )"""

FEATURE_RANK_BINS = f"""
    WITH {_RANKED_VALUES_CTES}
    SELECT feature_no, (rank() OVER (PARTITION BY feature_no ORDER BY min(x)))::INT AS bin_no,
        min(x) AS low, max(x) AS high, sum(n)::BIGINT AS n_samples, sum(m)::BIGINT AS n_malignant
    FROM ranked GROUP BY feature_no, (2 * n_up_to - n) * 20 // (2 * n_all)"""

BEST_FEATURE_SPLITS = f"""
    WITH {_RANKED_VALUES_CTES}
    SELECT feature_no, (x + next_x) / 2 AS threshold,
        n_up_to::BIGINT AS n_below, m_up_to::BIGINT AS n_malignant_below,
        2 * (m_up_to ^ 2 / n_up_to + (m_all - m_up_to) ^ 2 / (n_all - n_up_to) - m_all ^ 2 / n_all)
            / n_all AS gini_decrease
    FROM ranked
    WHERE n_up_to BETWEEN 7 AND n_all - 7 AND m_up_to * n_all <> n_up_to * m_all
    QUALIFY rank() OVER (PARTITION BY feature_no ORDER BY round(gini_decrease, 13) DESC, x) = 1"""
