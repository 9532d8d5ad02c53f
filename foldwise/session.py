"""SparkSession setup and helpers for caching and materializing intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCK = threading.RLock()
# Paths of the intermediate results owned by the current ``tidy`` call, mapped to their sessions.
_TEMP_PATHS: ContextVar[dict[str, SparkSession]] = ContextVar("scratch")

Job = TypeVar("Job", bound=Callable)
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("foldwise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may only be left unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="foldwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, drop_shuffle_files: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so it survives executor loss.

    Spark retains the upstream shuffle files until a later garbage collection. Iterative jobs that
    would run out of disk before then can set ``drop_shuffle_files`` to delete them immediately.
    """
    get_shared_dir(frame.sparkSession)
    if drop_shuffle_files:
        with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            frame = frame.select("*")
    return _register_temp_paths(frame.checkpoint())


def materialize_as_parquet(
    frame: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Materialize a large, frequently read DataFrame as Parquet in the checkpoint directory.

    This has more setup overhead than ``materialize``, but the output is several times smaller and
    supports column and partition pruning. Vectors do not benefit, so a DataFrame with array columns
    falls back to a regular checkpoint.
    """
    if any(isinstance(field.dataType, ArrayType) for field in frame.schema):
        return materialize(frame)
    spark = frame.sparkSession
    get_shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    frame.write.options(**options).partitionBy(*partition_by).parquet(path)
    return _register_temp_paths(spark.read.schema(frame.schema).parquet(path))


def _register_temp_paths(frame: DataFrame) -> DataFrame:
    _TEMP_PATHS.get({}).update(
        dict.fromkeys(_get_input_paths(frame), frame.sparkSession)
    )
    return frame


def tidy(job: Job) -> Job:
    """Decorate a function to delete its materialized intermediate results on exit.

    The function must return a DataFrame or a plain value. Paths that the returned DataFrame still
    reads are retained, and their cleanup passes to the enclosing ``tidy`` call, if any.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        temp_paths, result = {}, None
        token = _TEMP_PATHS.set(temp_paths)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _TEMP_PATHS.reset(token)
            in_use = (
                _get_input_paths(result)
                if temp_paths and isinstance(result, DataFrame)
                else ()
            )
            for path, spark in temp_paths.items():
                if path in in_use:
                    _TEMP_PATHS.get({})[path] = spark
                else:
                    fs, hadoop_path = resolve_hadoop_path(spark, path)
                    fs.delete(hadoop_path, True)

    return wrapper


def delete_materialized(frame: DataFrame) -> None:
    """Immediately delete the files backing ``frame`` that the current ``tidy`` call owns."""
    temp_paths = _TEMP_PATHS.get({})
    for path in _get_input_paths(frame) & temp_paths.keys():
        fs, hadoop_path = resolve_hadoop_path(temp_paths.pop(path), path)
        fs.delete(hadoop_path, True)


def _get_input_paths(frame: DataFrame) -> set[str]:
    """Return the checkpoint paths and file source root paths in the logical plan of ``frame``."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    path_lists = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRDD":
            path_lists.append(leaf.rdd().getCheckpointFile().toList())
        elif leaf.nodeName() == "LogicalRelation":
            if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                path_lists.append(leaf.relation().location().rootPaths())
    return {path for paths in path_lists for path in paths.mkString("\n").splitlines()}


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within the block. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings while a query is being defined, then restore the previous values."""
    with _SETTINGS_LOCK:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently and return their results by name.

    Each job uses a scheduler pool named after it. A failed job does not cancel the others; its
    exception is raised after all jobs have finished.
    """

    def run_job(name: str) -> Result:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return jobs[name]()

    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), name
            )
            for name in jobs
        }
    return {name: future.result() for name, future in futures.items()}


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a step shared by ``run_concurrently`` jobs. Callers block while one computes it."""
    lock, memoized = threading.Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return memoized()

    return get_result


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise do not shuffle."""
    n_cores = parallelism(frame.sparkSession)
    return (
        frame.repartition(n_cores, key)
        if frame.rdd.getNumPartitions() < n_cores
        else frame
    )


def collect_bounded(
    frame: DataFrame, description: str, limit: int = 10_000
) -> list[Row]:
    """Collect a small DataFrame (e.g. one row per class or column); raise above ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation, embedded in the query plan, for parameters or summary statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
