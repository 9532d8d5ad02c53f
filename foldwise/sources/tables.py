"""Input table schemas and readers. Each table is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten biopsy measurements, each reported as a mean, standard error and maximum.
_MEASURES = (
    "span grain rim extent evenness density dent notch balance roughness".split()
)
FEATURE_NAMES = tuple(
    f"{name}_{stat}" for stat in ("avg", "err", "peak") for name in _MEASURES
)
N_FEATURES = len(FEATURE_NAMES)

SCHEMAS = {
    "ratings": "row_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ltz"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint",
    "rating_lines": "line_no bigint, raw_line string",
    "movie_lines": "line_no bigint, raw_line string",
    "biopsies": "sample_id bigint, diagnosis string, features array<double>",
    "lab_sheets": "sheet_id bigint, measured_at timestamp_ltz, diagnosis string, "
    + ", ".join(f"{name} double" for name in FEATURE_NAMES),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Maximum micro-batch size when processing a backlog of input files.
STREAM_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    # A streaming source path must be a directory or a glob; this glob also matches a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(pattern)
