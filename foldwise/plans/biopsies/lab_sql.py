"""DuckDB reference queries for the ``lab`` jobs."""

from foldwise.plans.biopsies.samples_sql import IS_TRAINABLE
from foldwise.sources.tables import FEATURE_NAMES

LAB_FEATURE_TABLE = f"""
    SELECT *, {IS_TRAINABLE} AS trainable
    FROM (
        SELECT DISTINCT sheet_id, diagnosis, [{", ".join(FEATURE_NAMES)}] AS features
        FROM lab_sheets
    )"""

LAB_SHEETS_TO_LONG = f"""
    SELECT sheet_id, diagnosis, unnest({list(FEATURE_NAMES)}) AS feature_name,
        unnest(features) AS value
    FROM ({LAB_FEATURE_TABLE})"""
